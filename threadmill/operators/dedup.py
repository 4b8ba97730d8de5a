"""Deduplicate records.

Deduplication uses an aggregate, so duplicates are combined map-side before the shuffle.
Even an id that makes up a third of the input shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.times import has_valid_created_time
from threadmill.operators.skew import hot_keys, small_side


def first_by(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, lambda row: F.min_by(row, order_by))


def last_by(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key."""
    return _select_row_per_key(df, keys, lambda row: F.max_by(row, order_by))


def dedup_first(records: DataFrame) -> DataFrame:
    """Deduplicate by theme and id, keeping the first occurrence and all rows with a null id."""
    return _keep_first_lines(records).drop("_identity")


def filter_new_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_first` and drop ids already in ``stored`` for the same theme.

    The anti join reuses the aggregate's partitioning, so full rows are shuffled only once.
    """
    existing_keys = stored.where(F.col("id").isNotNull()).select(
        "theme", _id_dedup_key()
    )
    new_rows = _keep_first_lines(incoming).join(
        existing_keys, ["theme", "_identity"], "left_anti"
    )
    return new_rows.select(*incoming.columns)


def drop_hot_key_duplicates(records: DataFrame, max_key_count: int) -> DataFrame:
    """Deduplicate only hot ids, keeping the first occurrence, without shuffling the records.

    Hot key detection runs only if ``max_key_count``, the estimated maximum rows per id, is large.
    """
    if not (hot_ids := hot_keys(records, "id", max_key_count)):
        return records
    hot_groups = records.where(F.col("id").isin(list(hot_ids))).groupBy("theme", "id")
    first_lines = small_side(hot_groups.agg(F.min("line_no").alias("_first")))
    keep_row = F.isnull("_first") | (F.col("line_no") == F.col("_first"))
    return (
        records.join(first_lines, ["theme", "id"], "left")
        .where(keep_row)
        .select(records.columns)
    )


def get_first_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from the first occurrence of each id, for use in reports.

    Ids are deduplicated across all themes and null ids are dropped. Expressions in ``columns``
    are evaluated before the shuffle, so a text column can be reduced to a flag first.
    """
    projected = records.where(F.col("id").isNotNull()).select(
        "id", F.col("line_no").alias("_line"), *columns
    )
    row = F.struct(*projected.columns[2:])
    return (
        projected.groupBy("id")
        .agg(F.min_by(row, "_line").alias("_row"))
        .select("id", "_row.*")
    )


def get_dated_first_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first record per id with its ``created_utc``, dropping invalid timestamps."""
    return get_first_records(records, "created_utc", *columns).where(
        has_valid_created_time()
    )


def _id_dedup_key() -> Column:
    return F.concat(F.lit("="), "id").alias("_identity")


def _keep_first_lines(records: DataFrame) -> DataFrame:
    # Fall back to the line number for null ids, which also distributes those rows evenly.
    dedup_key = F.coalesce(_id_dedup_key(), F.col("line_no").cast("string"))
    return first_by(
        records.withColumn("_identity", dedup_key), ["theme", "_identity"], "line_no"
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_fn: Callable[[Column], Column]
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduped = df.groupBy(*keys).agg(agg_fn(payload).alias("_row"))
    return deduped.select(*keys, "_row.*").select(*df.columns)
