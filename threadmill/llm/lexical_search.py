"""Ranked lexical search: BM25 in exact integer arithmetic, using Block-Max MaxScore.

Each task splits its partition into shards of bounded size and indexes them, so no text is shuffled
and the postings of frequent terms are spread across all shards. Queries are broadcast to the shards
in blocks. Each task keeps one top-k heap per query across its shards, and the heaps are then
merged. The results are identical to exhaustive scoring.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem, replacing
from threadmill.llm.frames import (
    ascii_lower,
    skew_safe_join,
    map_broadcast_blocks,
    text_or_empty,
)
from threadmill.llm.max_score import TopKHits, search_shard
from threadmill.llm.postings import (
    SHARD_SCHEMA,
    Shard,
    TermCounts,
    build_shard_row,
    split_terms,
)
from threadmill.llm.text_arrays import iter_batch_slices
from threadmill.llm.workers import map_batches
from threadmill.scratch import materialize, materialize_with_metric

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Shards from every Nth task are pilots, searched first to set pruning thresholds for the rest.
_TASKS_PER_PILOT = 256
_COUNTED_BYTES = 2**21
_DESCRIPTION = "_index.json"
_HITS = "query bigint, key bigint, score bigint"


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index: ``shards``, one per row, and the number of ``documents`` with any term."""

    shards: DataFrame
    documents: int
    has_pilots: bool


def build_index(
    docs: DataFrame,
    k1_tenths: int = 20,
    b_percent: int = 50,
    shard_bytes: int = 2**25,
    key: str = "doc_id",
    text: str = "text",
) -> LexicalIndex:
    """Index the full text of every row that has an integer ``key``; other columns are ignored.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. The
    corpus is read twice, since exact block maxima need the average document length. A shard is
    flushed once it reaches ``shard_bytes`` of text, so a very long text may get its own shard. Null
    and empty texts have no terms and do not count as documents. Duplicate rows are indexed
    separately, and empty input produces no shards.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100"
        )
    texts = docs.select(
        F.col(key).cast("bigint").alias("key"), text_or_empty(text).alias("text")
    )
    texts = texts.where(F.isnotnull("key"))
    n_docs, total_terms = _corpus_size(texts)

    def compute_norms(lengths: np.ndarray) -> np.ndarray:
        # In a large corpus the product can overflow 64 bits, although the quotient is small.
        relative_lengths = lengths.astype(object) * b_percent * n_docs // total_terms
        return (k1_tenths * (100 - b_percent + relative_lengths)).astype(np.int64)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_pilot = (TaskContext.get().partitionId() + 1) % _TASKS_PER_PILOT == 0
        for parts in _group_into_shards(batches, shard_bytes):
            yield pa.record_batch(
                {"is_pilot": [is_pilot], **build_shard_row(parts, compute_norms)}
            )

    shard_rows = map_batches(
        texts, index_partition, f"is_pilot boolean, {SHARD_SCHEMA}"
    )
    shards, n_pilots = materialize_with_metric(shard_rows, F.count_if("is_pilot"))
    return LexicalIndex(shards, n_docs, n_pilots > 0)


def save_index(index: LexicalIndex, path: str) -> None:
    """Write the index atomically to ``path`` for reuse by later applications."""
    spark = index.shards.sparkSession
    metadata = json.dumps(
        {"documents": index.documents, "has_pilots": index.has_pilots}
    )
    with replacing(spark, path) as staging_path:
        index.shards.write.parquet(staging_path)
        FileSystem(spark, staging_path).write_text(
            f"{staging_path}/{_DESCRIPTION}", metadata
        )


def open_index(spark: SparkSession, path: str) -> LexicalIndex:
    """Load an index written by :func:`save_index`. Searching it does not need the source texts."""
    fs = FileSystem(spark, path)
    metadata_path = f"{path}/{_DESCRIPTION}"
    if not fs.exists(metadata_path):
        raise FileNotFoundError(f"{path} is not a saved index")
    return LexicalIndex(
        spark.read.parquet(path), **json.loads(fs.read_text(metadata_path))
    )


def search(
    index: LexicalIndex,
    queries: DataFrame,
    count: int = 50,
    block_bytes: int = 2**23,
    query_key: str = "item_id",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``query_key``, ``rank``, ``key`` and ``score`` for each query's top ``count`` hits.

    Scores are positive: the sum, over the query's distinct terms, of IDF (in thousandths) times
    saturated term frequency (in millionths). Ties go to the smaller key. Queries may be any length.
    A query with no indexed terms, including a null or empty one, returns no rows, as does any query
    against an empty index. Identical query rows are deduplicated. Different texts that share a key,
    which may be null, are ranked independently. Other columns are ignored.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    weighted_queries = _weighted_queries(
        index, queries.select(query_key, text_or_empty(text))
    )
    schema = (
        f"asker {weighted_queries.schema['asker'].dataType.simpleString()}, {_HITS}"
    )

    def select_top_k(hits: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "key")
        )
        return hits.withColumn("rank", rank).where(F.col("rank") <= count)

    def find_hits(
        shards: DataFrame, block: Broadcast, min_scores: dict[int, int]
    ) -> DataFrame:
        return map_batches(
            shards,
            lambda batches: _search_shards(batches, block.value, count, min_scores),
            schema,
        )

    def run_query_block(block: Broadcast) -> DataFrame:
        if not index.has_pilots:
            return select_top_k(find_hits(index.shards, block, {}))
        pilot_hits = materialize(
            select_top_k(find_hits(index.shards.where("is_pilot"), block, {}))
        )
        min_scores = dict(
            pilot_hits.where(F.col("rank") == count).select("query", "score").collect()
        )
        remaining_hits = find_hits(
            index.shards.where(~F.col("is_pilot")), block, min_scores
        )
        return select_top_k(remaining_hits.union(pilot_hits.drop("rank")))

    results = map_broadcast_blocks(weighted_queries, block_bytes, run_query_block)
    return results.select("asker", "rank", "key", "score").toDF(
        query_key, "rank", key, "score"
    )


def _corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Return the number of texts with at least one term, and the total term count."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(split_terms(batch["text"])[1])
            yield pa.record_batch(
                {"texts": [np.count_nonzero(lengths)], "terms": [lengths.sum()]}
            )

    sizes = map_batches(
        texts.select("text"), count_partition, "texts bigint, terms bigint"
    )
    return tuple(total or 0 for total in sizes.groupBy().sum().first())


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[TermCounts]]:
    parts, size = [], 0
    for batch in batches:
        for rows in (
            batch[part]
            for part in iter_batch_slices(
                batch["text"], min(shard_bytes, _COUNTED_BYTES)
            )
        ):
            if (term_counts := TermCounts(rows["key"], rows["text"])).lengths.any():
                parts.append(term_counts)
                size += rows.nbytes
            if size >= shard_bytes:
                yield parts
                parts, size = [], 0
    if parts:
        yield parts


def _weighted_queries(index: LexicalIndex, queries: DataFrame) -> DataFrame:
    """Return each query's key (``asker``) and its indexed ``terms`` with positive IDF weights."""
    terms = F.array_distinct(
        F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), 0)
    )
    unique_queries = queries.toDF("asker", "text").distinct()
    tokenized = unique_queries.select(
        "asker", F.md5("text").alias("digest"), terms.alias("terms")
    )
    query_terms = tokenized.select("asker", "digest", F.explode("terms").alias("term"))

    doc_freqs = index.shards.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    matched = skew_safe_join(
        doc_freqs, query_terms.select("term").distinct(), "term", spread_by="holders"
    )
    idf = F.floor(
        1_000 * F.log((2.0 * index.documents + 2) / (2 * F.sum("holders") + 1))
    )
    weights = (
        matched.groupBy("term").agg(idf.alias("weight")).where(F.col("weight") > 0)
    )
    grouped = skew_safe_join(query_terms, weights, "term", spread_by="digest").groupBy(
        "asker", "digest"
    )
    return grouped.agg(F.collect_list(F.struct("term", "weight")).alias("terms")).drop(
        "digest"
    )


def _search_shards(
    batches: Iterable[pa.RecordBatch],
    queries: pa.Table,
    count: int,
    min_scores: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits across one task's shards. Queries are identified by row index."""
    term_lists = queries["terms"].combine_chunks()
    terms, weights = term_lists.flatten().flatten()
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    offsets = term_lists.offsets.tolist()
    heaps = [
        TopKHits(count, min_scores.get(query_id, 1)) for query_id in range(len(queries))
    ]
    for shard in (Shard(batch, row) for batch in batches for row in range(len(batch))):
        # Shard terms that appear in no query all map to a sentinel slot at the end.
        term_to_posting_list = np.full(len(terms.dictionary) + 1, -1)
        term_ids = pc.index_in(shard.terms, terms.dictionary).fill_null(-1).to_numpy()
        term_to_posting_list[term_ids] = np.arange(len(term_ids))
        posting_list_ids = term_to_posting_list[terms.indices.to_numpy()]
        for hits, start, end in zip(heaps, offsets, offsets[1:]):
            matched = start + np.flatnonzero(posting_list_ids[start:end] >= 0)
            search_shard(shard, posting_list_ids[matched], weights[matched], hits)
    if len(
        query_ids := np.repeat(
            np.arange(len(heaps)), [len(hits.keys) for hits in heaps]
        )
    ):
        keys, scores = np.hstack([(hits.keys, hits.scores) for hits in heaps])
        query_keys = queries["asker"].take(query_ids).combine_chunks()
        yield pa.record_batch(
            {"asker": query_keys, "query": query_ids, "key": keys, "score": scores}
        )
