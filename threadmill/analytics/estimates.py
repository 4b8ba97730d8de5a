"""Approximate reports using mergeable sketches, for archives too large to aggregate exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.analytics.trends import user_appearances, with_grand_total
from threadmill.functions.times import month_number
from threadmill.operators.activity import (
    PER_THEME_KEYS,
    filter_countable_comments,
    filter_countable_posts,
)
from threadmill.operators.dedup import get_first_records

# Log2 of the sketch sizes. The standard errors are 1.6% and 0.8%, respectively.
_POST_SKETCH_LG_K = 12
_USER_SKETCH_LG_K = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000

# Tracking this many items keeps the frequency error below 0.05% of the row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def approx_user_summary(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the ranked summary in one shuffle, estimating distinct posts with HyperLogLog."""
    records = filter_countable_comments(comments).select(*PER_THEME_KEYS, "link_id")
    records = records.union(
        filter_countable_posts(posts).select(*PER_THEME_KEYS, F.lit(None))
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("link_id", _POST_SKETCH_LG_K))
    return records.groupBy(*PER_THEME_KEYS).agg(
        F.count("link_id").alias("comment_count"),
        F.count_if(F.col("link_id").isNull()).alias("post_count"),
        F.least(estimate, F.count("link_id")).alias("unique_posts_estimate"),
    )


def monthly_user_sketches(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Build a theta sketch of users (at most 128 KiB) for each theme and month.

    A theta sketch keeps the smallest hashes, so row order and duplicates do not affect it.
    """
    return (
        user_appearances(comments, posts)
        .groupBy("theme", month_number().alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg("author", _USER_SKETCH_LG_K).alias("users"),
        )
    )


def approx_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users by theme and month, with subtotals, from the monthly sketches."""
    merged_sketch = F.theta_union_agg("users", _USER_SKETCH_LG_K)
    cube = sketches.cube("theme", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(merged_sketch).alias("users_estimate"),
    )
    return with_grand_total(cube)


def approx_score_quantiles(records: DataFrame) -> DataFrame:
    """Compute the exact score range and approximate p50, p90 and p99 for each theme."""
    quantiles = F.percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_first_records(records, "theme", "score")
        .where(F.col("score").isNotNull())
        .groupBy("theme")
        .agg(
            F.count("*").alias("score_count"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_hitters(
    records: DataFrame,
    fields: Sequence[str] = ("author", "link_id"),
    least_share: float = 0.004,
) -> DataFrame:
    """Find values estimated to cover at least ``least_share`` of a text field's non-null rows.

    A single scan builds a fixed-size frequent-items sketch per task. The sketches are merged
    in two stages, so no task has to merge a sketch from every input split.
    """

    def build_field_struct(field: str) -> Column:
        return F.struct(
            F.lit(field).alias("field_name"), F.col(field).alias("field_value")
        )

    def call_top_k(operation: str, column: str, size: int) -> Column:
        return F.call_function(f"approx_top_k_{operation}", F.col(column), F.lit(size))

    unpivoted = records.select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        F.inline(F.array(*map(build_field_struct, fields))),
    )
    merged_sketches = (
        unpivoted.where(F.col("field_value").isNotNull())
        .groupBy("field_name", "merge_group")
        .agg(
            F.count("*").alias("total_rows"),
            call_top_k("accumulate", "field_value", _MAX_TRACKED_ITEMS).alias("sketch"),
        )
        .groupBy("field_name")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            call_top_k("combine", "sketch", _MAX_TRACKED_ITEMS).alias("sketch"),
        )
    )
    most_frequent = F.inline(call_top_k("estimate", "sketch", int(2 / least_share)))
    return (
        merged_sketches.select("field_name", most_frequent, "total_rows")
        .toDF("field_name", "field_value", "rows_estimate", "total_rows")
        .where(F.col("rows_estimate") >= F.col("total_rows") * least_share)
    )
