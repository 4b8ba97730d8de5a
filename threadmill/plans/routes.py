"""End-to-end pipelines over a folder of compressed dumps, for any number of themes.

Every pipeline is resumable and picks up dumps that were added or changed since the last run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem, replacing
from threadmill.operators import activity
from threadmill.plans.counts import SUMMARY_FILE, write_counts
from threadmill.plans.ingest import IngestedDumps, ingest_dumps
from threadmill.plans.load import load_together
from threadmill.plans.samples import write_head_samples
from threadmill.schemas import COMMENTS, KINDS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import map_concurrently
from threadmill.sources.archive import union_by_kind
from threadmill.sources.batches import Batch
from threadmill.sources.jsonl import write_cleaned
from threadmill.sources.layout import collect_themes
from threadmill.sources.parquet import cluster_by_theme
from threadmill.sources.store import Store
from threadmill.sources.tsv import read_tsv, save_tsv, write_tsv


def dumps_to_user_summary(
    spark: SparkSession, folder: str, root: str, single_file: bool = True
) -> DataFrame:
    """Ingest, count and rank. Returns the summary as ``<root>/user_summary.tsv`` reads back.

    The cleaned records stay in ``ingested`` and the counts in ``counts/comments`` and
    ``counts/posts``, all as Parquet with a ``theme`` column.
    """
    ingested = ingest_dumps(spark, folder, root)
    version = ingested.version()

    def materialize_counts(kind: RecordKind) -> DataFrame:
        count_fn = activity.comment_counts if kind is COMMENTS else activity.post_counts
        counts_df = count_fn(ingested.records(kind))
        path = f"{root}/counts/{kind.table}"
        _write_once(
            cluster_by_theme(counts_df, "first_line_no"),
            path,
            version,
            DataFrameWriter.parquet,
        )
        return spark.read.schema(counts_df.schema).parquet(path)

    summary = activity.user_summary(*map_concurrently(materialize_counts, KINDS))
    path = f"{root}/user_summary.tsv"
    if single_file:
        write_tsv(
            summary,
            path,
            order=["theme", *activity.summary_ranking()],
            single_file=True,
        )
    else:
        _write_once(activity.sort_summary(summary), path, version, save_tsv)
    return read_tsv(spark, path, summary.schema)


def dumps_to_stored_tables(
    spark: SparkSession, folder: str, root: str, single_file: bool = True
) -> DataFrame:
    """Ingest, load and summarise the stored tables into ``<root>/stored_user_summary.tsv``."""
    load_ingested(spark, ingest_dumps(spark, folder, root), root)
    comments, posts = (table.read() for table in Store(spark, root).tables().values())
    summary = materialize(
        activity.user_summary_stored(activity.author_stats(comments, posts))
    )
    path = f"{root}/stored_user_summary.tsv"
    write_tsv(summary, path, order=activity.PER_THEME_KEYS, single_file=single_file)
    return summary


def publish_theme_folders(
    spark: SparkSession, folder: str, root: str, single_file: bool = True
) -> list[str]:
    """Write cleaned records, samples, counts and a ranked summary for each theme with a valid dump.

    All seven outputs are written as plain text, even if empty. Large themes are written by multiple
    tasks, and ``single_file=False`` leaves their part files unmerged. Returns the themes.
    """
    ingested = ingest_dumps(spark, folder, root)
    themes = collect_themes(ingested.sound_files())

    def publish(kind: RecordKind) -> DataFrame:
        records = ingested.records(kind)
        write_cleaned(records, root, themes, kind, single_file)
        write_head_samples(records, root, kind, themes=themes)
        return write_counts(records, root, themes, kind, single_file)

    summary = activity.user_summary(*map_concurrently(publish, KINDS))
    SUMMARY_FILE.write(summary, root, themes, activity.summary_ranking(), single_file)
    return themes


def sync_dumps(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Incrementally load new or replaced dumps and return the action taken for each file.

    ``action`` is ``new``, ``replaced``, ``unchanged`` or ``damaged``. ``added_rows`` and
    ``stored_rows`` are counted in the tables after the load. Existing rows are never updated.
    """
    tables_before = Store(spark, root).tables()
    ingested = ingest_dumps(spark, folder, root)
    loaded_batch_numbers = [
        batch.number for batch in load_ingested(spark, ingested, root)
    ]
    tables_after = Store(spark, root).tables()

    def count_rows_by_theme(kind: RecordKind) -> DataFrame:
        by_theme = tables_after[kind].read(with_load_id=True).groupBy("theme")
        added_count = F.count_if(~F.col("load_id").isin(tables_before[kind].load_ids()))
        return by_theme.agg(
            added_count.alias("added_rows"), F.count("*").alias("stored_rows")
        )

    is_loaded_or_corrupt = F.col("batch").isin(loaded_batch_numbers) | (
        F.col("status") == "damaged"
    )
    attempts_df = ingested.attempts().where(F.col("kind").isNotNull())
    log_df = attempts_df.join(
        union_by_kind(count_rows_by_theme), ["kind", "theme"], "left"
    ).select(
        "file_name",
        F.when(is_loaded_or_corrupt, F.col("action"))
        .otherwise("unchanged")
        .alias("action"),
        *("added_rows", "stored_rows"),
    )
    return activity.zero_fill(log_df, ["added_rows", "stored_rows"])


def load_ingested(
    spark: SparkSession, ingested: IngestedDumps, root: str
) -> list[Batch]:
    """Load and return the pending batches, using each batch's name as its load id.

    Idempotent: batches that were already loaded or rolled back are skipped.
    """
    states = [table.state for table in Store(spark, root).tables().values()]
    processed_load_ids = set.intersection(
        *({*state.loads, *state.withdrawn} for state in states)
    )
    pending_batches = [
        batch for batch in ingested.batches() if batch.name not in processed_load_ids
    ]
    for batch in pending_batches:
        records = map_concurrently(partial(ingested.records, batches=[batch]), KINDS)
        load_together(dict(zip(KINDS, records)), root, batch.name)
    return pending_batches


def _write_once(
    df: DataFrame,
    path: str,
    version: str,
    write_fn: Callable[[DataFrameWriter, str], None],
) -> None:
    """Write a stage's output unless it already exists for this input version.

    The marker file is committed together with the data, so partial output never has one.
    """
    fs = FileSystem(df.sparkSession, path)
    marker = f"_built_from-{version}"
    if not fs.exists(f"{path}/{marker}"):
        with replacing(df.sparkSession, path) as staging_path:
            write_fn(df.write, staging_path)
            fs.write_text(f"{staging_path}/{marker}", "")
