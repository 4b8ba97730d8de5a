"""Persisted stream history, used to recompute results when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import DAY, period_number
from threadmill.sources.batches import BatchFolder

MAX_BATCHES = 256
_WEEK = 7 * DAY


def append_to_history(
    df: DataFrame, path: str, name: str, time_col: str
) -> tuple[DataFrame, DataFrame]:
    """Idempotently append a micro-batch to the history. Return its rows and all previous rows.

    Parquet stores the history far more compactly than a state store with one key per row. Rows are
    sorted by the ``week`` of ``time_col``, so :func:`filter_to_overlapping_weeks` can skip most of
    the data. Once the history reaches ``MAX_BATCHES`` batches, they are compacted into one.
    """
    history = BatchFolder(df.sparkSession, path)
    with_week = df.withColumn("week", period_number(_WEEK, time_col))
    if name not in history:
        if len(history.batches()) >= MAX_BATCHES:
            with history.snapshot() as staging_path:
                compacted = history.read(with_week.schema).hint("rebalance", "week")
                compacted.sortWithinPartitions("week").write.parquet(staging_path)
        with history.commit(name) as staging_path:
            with_week.sortWithinPartitions("week").write.parquet(staging_path)
    *previous_batches, current_batch = history.batches()
    new_rows = history.read(with_week.schema, batches=[current_batch])
    return new_rows, history.read(with_week.schema, batches=previous_batches)


def filter_to_overlapping_weeks(
    history: DataFrame, spans: DataFrame, start: str, end: str
) -> DataFrame:
    """Filter ``history`` to the weeks that overlap ``spans``, using predicate pushdown.

    Collecting the weeks to the driver is safe: the entire valid time range has only 7,102.
    """
    week_range = F.sequence(period_number(_WEEK, start), period_number(_WEEK, end))
    weeks = spans.select(F.explode(week_range).alias("week")).distinct().collect()
    return history.where(F.col("week").isin([row.week for row in weeks]))
