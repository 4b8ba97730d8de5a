"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory.
Its output is materialized as Parquet in the shared scratch directory and read by the next stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.llm.decontamination import decontaminate
from threadmill.llm.jaccard_join import drop_near_duplicates
from threadmill.llm.language_id import filter_by_language, train_language_model
from threadmill.llm.queries import read_table, sequence_layout, training_sequences
from threadmill.scratch import materialize, release

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents to the languages that appear in the labelled rows.

    Drops null and empty texts, texts without letters, unknown scripts, encoded data and noise.
    Texts tied between two languages are kept, and long texts are scored without truncation.
    A null ``lang`` only excludes a row from training. Raises ``ValueError`` if there are texts
    but none is labelled, since every document would otherwise be dropped.
    """
    model = train_language_model(docs)
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError(
            "no document with a text has a lang, so no language can be learned"
        )
    return filter_by_language(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles of the full text.

    Keeps the row with the smallest ``doc_id`` in each connected component, and only one copy if
    that row is duplicated. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item anywhere in their text.

    Rows are filtered by text, regardless of id. Null and empty texts are kept, the overlap
    threshold is inclusive, and an empty benchmark drops nothing.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence.

    Null and empty texts yield only an end-of-document token, and long texts are split into chunks.
    Duplicate rows and null ids are all packed. Chunks of equal length are ordered by content hash.
    """
    return sequence_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sequence layout.

    The first stage drops texts that are null, empty or have no letters. The second deduplicates
    rows, breaking ties by smallest id. No stage truncates long texts. Extra columns and nulls in
    other columns pass through unchanged until the last stage. Empty input produces empty output.
    """
    return _apply_stages(spark, sf_dir, STAGES)


def build_token_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but return the training input: one row of token ids per sequence."""
    return training_sequences(_apply_stages(spark, sf_dir, STAGES[:-1]))


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Iterable[tuple[str, Stage]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
