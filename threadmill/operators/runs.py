"""Run-length encoding for ordered groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.scratch import materialize


def run_length_encode(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per run of consecutive equal values (null-safe) within each group.

    The output has ``keys``, a 1-based ``run_no``, ``value_col`` and the run length in ``rows``.
    ``start`` and ``next_start`` hold the first ``order_by`` column at the start of this run and
    the next. ``order_by`` must be unique within a group.

    A window per group would sort the largest group in a single task. Instead, rows are
    range-partitioned into evenly sized chunks, and runs are computed within each chunk and then
    merged across boundaries using one summary row per group and chunk.
    """
    chunked = df.repartitionByRange(*keys, *order_by).withColumn(
        "chunk", F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both sides of the join the same chunks.
    local_runs = materialize(_runs_within_chunks(chunked, keys, order_by, value_col))
    joined = local_runs.join(
        _compute_chunk_boundaries(local_runs, keys, value_col), [*keys, "chunk"]
    )
    return joined.groupBy(
        *keys, (F.col("runs_before") + F.col("piece_no")).alias("run_no"), value_col
    ).agg(
        F.sum("rows").alias("rows"),
        F.min("start").alias("start"),
        F.max_by(F.coalesce("next_start", "next_chunk_start"), "chunk").alias(
            "next_start"
        ),
    )


def _runs_within_chunks(
    chunked: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    chunk_window = Window.partitionBy(*keys, "chunk")
    ordered_window = chunk_window.orderBy(*order_by)
    previous = F.lag(F.struct(value_col)).over(ordered_window)
    is_run_start = previous.isNull() | ~previous[value_col].eqNullSafe(F.col(value_col))
    return (
        chunked.withColumn("begins", is_run_start)
        .withColumn("piece_no", F.count_if("begins").over(ordered_window))
        .groupBy(*keys, "chunk", "piece_no", value_col)
        .agg(F.count("*").alias("rows"), F.min(order_by[0]).alias("start"))
        .withColumn(
            "next_start", F.lead("start").over(chunk_window.orderBy("piece_no"))
        )
    )


def _compute_chunk_boundaries(
    local_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the run number offset and the next chunk's start for each group and chunk."""
    chunks = local_runs.groupBy(*keys, "chunk").agg(
        F.count("*").alias("pieces"),
        F.min("start").alias("start"),
        F.min_by(value_col, "piece_no").alias("opening"),
        F.max_by(value_col, "piece_no").alias("closing"),
    )
    window = Window.partitionBy(*keys).orderBy("chunk")
    previous = F.lag(F.struct("closing")).over(window)
    continues_run = previous.isNotNull() & previous["closing"].eqNullSafe(
        F.col("opening")
    )
    cumulative_runs = F.sum(F.col("pieces") - F.col("continues")).over(window)
    return chunks.withColumn("continues", continues_run.cast("int")).select(
        *keys,
        "chunk",
        (cumulative_runs - F.col("pieces")).alias("runs_before"),
        F.lead("start").over(window).alias("next_chunk_start"),
    )
