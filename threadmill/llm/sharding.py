"""Stable shard assignment with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is
stored. Going from ``n`` to ``n + 1`` shards moves one row in ``n + 1``, always to the new shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from threadmill.filesystem import replacing
from threadmill.llm.frames import number_rows_within_group, unique_column_name
from threadmill.scratch import materialize

# The multiplier of the algorithm's linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Vectorized; a key takes ~``ln(shard_count)`` jumps."""
    states = keys.astype(np.uint64)
    shards = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        states = states * _MULTIPLIER + 1
        targets = (shards[active] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        in_range = targets < shard_count
        active = active[in_range]
        states = states[in_range]
        shards[active] = targets[in_range]
    return shards


def assign_shards(
    df: DataFrame, shard_count: int, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add or replace column ``name`` with each row's shard, without a shuffle.

    Integer keys are used directly and other types are hashed first. Rows with equal keys share a
    shard, and null keys go to shard 0. Only the key column is used. Empty input gives empty output.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be at least 1")

    @F.arrow_udf("int")
    def compute_shards(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.fill_null(0).to_numpy(), shard_count))

    return df.withColumn(name, compute_shards(_key_bits(df, key)))


def assign_slots(sharded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``slot``, a consecutive row number per ``shard`` in deterministic pseudo-random order.

    The order does not depend on partitioning. Duplicate rows get distinct slots.
    """
    df = sharded.drop("slot")
    hash_col = unique_column_name(df, "content")
    hashed = materialize(df.withColumn(hash_col, F.xxhash64(F.to_json(F.struct("*")))))
    return number_rows_within_group(hashed, "shard", [key, hash_col], "slot").drop(
        hash_col
    )


def rows_to_move(
    df: DataFrame, old_count: int, new_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that change shard on resharding, with ``old_shard`` and ``shard`` columns."""
    sharded = assign_shards(
        assign_shards(df, old_count, key, "old_shard"), new_count, key
    )
    return sharded.where(F.col("shard") != F.col("old_shard"))


def write_shards(
    df: DataFrame, folder: str, shard_count: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard. Large shards are split across several tasks."""
    sharded = assign_shards(df, shard_count, key).hint("rebalance", "shard")
    with replacing(df.sparkSession, folder) as staging_path:
        sharded.write.partitionBy("shard").parquet(staging_path)


def _key_bits(df: DataFrame, key: str) -> Column:
    if isinstance(df.schema[key].dataType, IntegralType):
        return F.col(key).cast("bigint")
    return F.when(F.col(key).isNotNull(), F.xxhash64(key))
