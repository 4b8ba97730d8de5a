"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import materialize, materialize_with_metric

MAX_BROADCAST_BYTES = 2**25
_STRIPES = 512


def text_or_empty(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster built-in ``lower`` for pure ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any of the same name."""
    struct_col = unique_column_name(df, "fields")
    nested_df = df.withColumn(struct_col, struct)
    fields = nested_df.schema[struct_col].dataType.names
    return nested_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def broadcast_if_small(df: DataFrame, max_size_bytes: int) -> DataFrame:
    """Broadcast ``df`` if ``max_size_bytes``, an upper bound on its size, is within the limit."""
    return F.broadcast(df) if max_size_bytes <= MAX_BROADCAST_BYTES else df


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and compute its JSON-serialized size in bytes in the same pass."""
    materialized_df, size_bytes = materialize_with_metric(
        df, F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    return materialized_df, size_bytes or 0


def materialize_and_maybe_broadcast(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and broadcast it if its measured size is within the limit."""
    return broadcast_if_small(*materialize_with_size(df))


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, key: str, *, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per ``key``.

    The lookup is materialized, and broadcast if its size is at most ``MAX_BROADCAST_BYTES``.
    Otherwise both sides are shuffled, with hot keys salted by the ``spread_by`` column.
    """
    materialized_lookup, size_bytes = materialize_with_size(lookup_df)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(materialized_lookup), key, how)
    return lookup_join(
        df,
        materialized_lookup,
        key,
        hot=hot_keys(df, key),
        spread_by=spread_by,
        how=how,
    )


def exclude_keys(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``excluded_keys``.

    Only duplicate rows are expected to share a key. Salting cannot separate identical rows, so
    this relies on adaptive query execution to split skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    flag_col = unique_column_name(df, "unwanted")
    flagged_keys = (
        excluded_keys.toDF(key_col).distinct().withColumn(flag_col, F.lit(True))
    )
    joined_df = df.withColumn(key_col, key).join(
        materialize_and_maybe_broadcast(flagged_keys), key_col, "left"
    )
    return joined_df.where(F.col(flag_col).isNull()).drop(key_col, flag_col)


def map_broadcast_blocks(
    queries: DataFrame, block_bytes: int, answer: Callable[[Broadcast], DataFrame]
) -> DataFrame:
    """Apply ``answer`` to each block of ``queries`` and union the results.

    Blocks are broadcast as Arrow tables of bounded size, and each block's result is materialized
    before the next is sent. Empty input produces one empty block.
    """
    materialized_queries, size_bytes = materialize_with_size(queries)
    block_count = max(1, math.ceil(size_bytes / block_bytes))
    results = []
    for block_index in range(block_count):
        block = materialized_queries.where(
            F.pmod(F.xxhash64("*"), F.lit(block_count)) == block_index
        )
        broadcast_block = queries.sparkSession.sparkContext.broadcast(block.toArrow())
        results.append(materialize(answer(broadcast_block)))
        broadcast_block.destroy()
    return reduce(DataFrame.union, results)


def number_rows_within_group(
    df: DataFrame, group: str, order_by: list[str], name: str
) -> DataFrame:
    """Assign zero-based row numbers within each non-null ``group``, in hashed ``order_by`` order.

    To avoid sending a whole group to one task, rows are numbered within hash buckets and offset
    by the cumulative bucket sizes. ``df`` is read twice, so it should be materialized.
    """
    bucket_col = unique_column_name(df, "stripe")
    offset_col = unique_column_name(df, "before")
    bucketed_df = df.withColumn(
        bucket_col, F.pmod(F.xxhash64(*order_by), F.lit(_STRIPES))
    )
    bucket_sizes = bucketed_df.groupBy(group, bucket_col).agg(
        F.count("*").alias(offset_col)
    )
    running_total = F.sum(offset_col).over(
        Window.partitionBy(group).orderBy(bucket_col)
    )
    bucket_offsets = bucket_sizes.withColumn(
        offset_col, running_total - F.col(offset_col)
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(group, bucket_col).orderBy(*order_by)
    )
    return (
        bucketed_df.join(bucket_offsets, [group, bucket_col])
        .withColumn(name, F.col(offset_col) + bucket_row_number - 1)
        .drop(bucket_col, offset_col)
    )
