"""Sketch-based approximate reports, tested against error bounds rather than reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import estimates
from threadmill.scratch import scratch_path
from threadmill.sources.archive import Archive, union_by_kind
from threadmill.sources.parquet import replace_table


def approx_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user summary with approximate distinct post counts."""
    archive = Archive(spark, folder)
    return estimates.approx_user_summary(archive.comments, archive.posts)


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write user sketches per theme and month, then estimate every rollup from that table."""
    archive = Archive(spark, folder)
    sketches = estimates.monthly_user_sketches(archive.comments, archive.posts)
    return estimates.approx_active_users(replace_table(sketches, scratch_path(spark)))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of scores per theme."""
    archive = Archive(spark, folder)
    return union_by_kind(
        lambda kind: estimates.approx_score_quantiles(archive.cleaned(kind))
    )


def approx_heavy_hitters(
    spark: SparkSession, folder: str, least_share: float = 0.004
) -> DataFrame:
    """Find the authors and threads that account for a large share of all comments."""
    return estimates.approx_heavy_hitters(
        Archive(spark, folder).comments, least_share=least_share
    )
