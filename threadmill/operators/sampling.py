"""Take small per-theme samples without shuffling an entire theme to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.parsing import parse_records, select_records
from threadmill.operators.skew import small_side
from threadmill.scratch import materialize

HEAD_SIZE = 10_000
RANDOM_SIZE = 25


def head_sample(records: DataFrame, size: int = HEAD_SIZE) -> DataFrame:
    """Return the first ``size`` records of each theme, with a 1-based rank in ``place``."""
    return _bottom_k_per_theme(records, "line_no", size)


def random_sample(
    lines: DataFrame, size: int = RANDOM_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``size`` raw records per theme and add the theme's record count.

    Sampling hashes each record's position, so it is deterministic across runs and partitionings.
    """
    sample_hash = F.xxhash64(F.lit(seed), "theme", "line_no").alias("draw")
    records = materialize(select_records(parse_records(lines, []))).select(
        "*", sample_hash
    )
    theme_counts = records.groupBy("theme").agg(F.count("*").alias("theme_records"))
    sampled = small_side(
        _bottom_k_per_theme(records, "draw", size).join(theme_counts, "theme")
    )
    return lines.join(sampled, ["theme", "line_no"]).select(
        *lines.columns, "theme_records"
    )


def _bottom_k_per_theme(df: DataFrame, order_by: str, size: int) -> DataFrame:
    """Return the ``size`` rows per theme with the lowest values in the unique column ``order_by``.

    Values are hashed into ``2 * size`` buckets per theme. At least ``size`` rows fall at or
    below the ``size``-th lowest bucket minimum, and on average only 1.4 times that many,
    regardless of theme size. Only those rows are shuffled and ranked.
    """
    if size < 1:
        raise ValueError(f"the sample size must be positive, not {size}")
    rank = F.row_number().over(Window.partitionBy("theme").orderBy(order_by))
    bucket = F.pmod(F.xxhash64(order_by), F.lit(2 * size))
    bucket_minima = df.groupBy("theme", bucket).agg(F.min(order_by).alias(order_by))
    upper_bounds = small_side(
        bucket_minima.withColumn("place", rank)
        .where(F.col("place") == size)
        .select("theme", F.col(order_by).alias("_bound"))
    )
    candidates = df.join(upper_bounds, "theme", "left").where(
        F.col("_bound").isNull() | (F.col(order_by) <= F.col("_bound"))
    )
    ranked = candidates.select(*df.columns, rank.alias("place"))
    return ranked.where(F.col("place") <= size)
