"""Salted joins for data skewed by theme, thread, author or parent.

Adaptive query execution splits skewed joins only for certain plan shapes and only above a byte
threshold, so the many-to-one joins in this package salt their hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.scratch import materialize_with_count
from threadmill.session import shuffle_partitions

# Maps each hot key value to its number of salt buckets.
HotKeys = Mapping[Any, int]

SALT = "_salt"
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 200
MAX_BROADCAST_ROWS = 1_000_000
_SAMPLE_FRACTION = 0.01
_ROWS_PER_SALT = 2_000
_MOST_SALTS_PER_PARTITION = 8


def hot_keys(rows: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
    """Detect hot values of ``key`` from a sample of that column and return their salt counts.

    Hot keys affect only partitioning, never results. Any other value is below the row threshold
    or accounts for less than ``1 / MAX_HOT_KEYS`` of the rows. The scan is skipped if
    ``row_count``, either the total or that of the most frequent value, is below the threshold.
    """
    if row_count is not None and row_count < HOT_KEY_ROWS:
        return {}
    top_keys = (
        rows.select(key)
        .dropna()
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg((F.count("*") / _SAMPLE_FRACTION).alias("_rows"))
        .where(F.col("_rows") >= HOT_KEY_ROWS)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )
    max_salts = _MOST_SALTS_PER_PARTITION * shuffle_partitions(rows.sparkSession)
    return {
        value: min(math.ceil(n / _ROWS_PER_SALT), max_salts)
        for value, n in top_keys.collect()
    }


def sample_key(key: str) -> Column:
    """Return ``key`` for rows sampled at the same rate as :func:`hot_keys`, and null otherwise."""
    return F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.col(key))


def estimate_max_key_count(sample_col: str) -> Column:
    """Estimate the row count of the most frequent key from a :func:`sample_key` column.

    This aggregate does not group by the key, so it can share a scan with other aggregates.
    """
    top_k = F.expr(
        f"approx_top_k({sample_col}, 1) FILTER (WHERE {sample_col} IS NOT NULL)"
    )
    return (F.coalesce(F.get(top_k, 0)["count"], F.lit(0)) / _SAMPLE_FRACTION).cast(
        "bigint"
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    *,
    hot: HotKeys,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` table that has few rows per ``key``.

    Rows with a ``hot`` or null join key are salted by ``spread_by`` to distribute them across
    tasks. Only the lookup rows for hot keys are replicated.
    """
    if how == "inner" and not hot:
        return rows.join(lookup, key)
    salted = add_salt(rows, key, hot, spread_by)
    return salted.join(replicate_for_salts(lookup, key, hot), [key, SALT], how).drop(
        SALT
    )


def add_salt(rows: DataFrame, key: str, hot: HotKeys, spread_by: str) -> DataFrame:
    """Salt the large side of a join. Hashing keeps the salt deterministic across task retries."""
    row_hash = F.hash(spread_by)
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, _salt_count(key, hot))
    )
    return rows.withColumn(SALT, salt)


def replicate_for_salts(lookup: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Replicate each lookup row for every salt that :func:`add_salt` can assign to its key."""
    return lookup.withColumn(
        SALT, F.explode(F.sequence(F.lit(0), _salt_count(key, hot) - 1))
    )


def small_side(rows: DataFrame) -> DataFrame:
    """Materialize a narrow table, such as one row per theme, and broadcast it if it is small.

    Tables larger than ``MAX_BROADCAST_ROWS`` fall back to a regular shuffle join.
    """
    materialized, row_count = materialize_with_count(rows)
    return (
        F.broadcast(materialized) if row_count <= MAX_BROADCAST_ROWS else materialized
    )


def _salt_count(key: str, hot: HotKeys) -> Column:
    if not hot:
        return F.lit(1)
    salt_counts = F.map_from_arrays(F.lit(list(hot)), F.lit(list(hot.values())))
    # Map lookup is a linear scan, so rule out non-hot keys with a set membership check first.
    return F.when(F.col(key).isin(list(hot)), salt_counts[F.col(key)]).otherwise(1)
