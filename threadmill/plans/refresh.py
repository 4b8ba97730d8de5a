"""Incrementally update a user summary from new deliveries without rescanning old records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.operators.activity import (
    COUNT_COLUMNS,
    PER_THEME_KEYS,
    filter_countable_comments,
    post_counts,
)
from threadmill.sources.batches import BatchFolder

_VISIT_KEYS = [*PER_THEME_KEYS, "link_id"]
_VISITS_SCHEMA = (
    "theme string, author string, link_id string, comments bigint, is_first boolean"
)
_SUMMARY_SCHEMA = (
    "theme string, author string, comment_count bigint, unique_posts bigint, post_count bigint, "
    "status string"
)


class SavedSummary:
    """The ranked summary's counts at ``path``, with the state needed for incremental refreshes.

    Counts are additive across deliveries, but distinct post counts are not. Each delivery therefore
    also saves ``visits``: which user commented on which post, and whether that pair is new.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._deliveries = BatchFolder(spark, path)

    def read(self) -> DataFrame:
        """Read the summary. ``status`` (new, updated, unchanged) refers to the latest delivery."""
        return self._deliveries.read(
            _SUMMARY_SCHEMA, "summary", self._deliveries.batches()[-1:]
        )

    def refresh(self, comments: DataFrame, posts: DataFrame, delivery: str) -> None:
        """Apply a delivery's cleaned records. No-op if that delivery name was already committed."""
        if delivery in self._deliveries:
            return
        with self._deliveries.commit(delivery) as staging_dir:
            self._visits(comments).write.parquet(f"{staging_dir}/visits")
            user_post_pairs = self._spark.read.schema(_VISITS_SCHEMA).parquet(
                f"{staging_dir}/visits"
            )
            self._summary_after(user_post_pairs, posts).write.parquet(
                f"{staging_dir}/summary"
            )

    def _visits(self, comments: DataFrame) -> DataFrame:
        existing_pairs = self._deliveries.read(_VISITS_SCHEMA, "visits").where(
            "is_first"
        )
        return (
            filter_countable_comments(comments)
            .groupBy(*_VISIT_KEYS)
            .agg(F.count("*").alias("comments"))
            .join(
                existing_pairs.select(*_VISIT_KEYS, F.lit(True).alias("seen")),
                _VISIT_KEYS,
                "left",
            )
            .select(*_VISIT_KEYS, "comments", F.col("seen").isNull().alias("is_first"))
        )

    def _summary_after(self, user_post_pairs: DataFrame, posts: DataFrame) -> DataFrame:
        deltas = user_post_pairs.select(
            *PER_THEME_KEYS,
            F.col("comments").alias("comment_count"),
            F.col("is_first").cast("bigint").alias("unique_posts"),
        ).unionByName(post_counts(posts), allowMissingColumns=True)
        previous_summary = self.read().withColumn("is_saved", F.lit(True))
        status = (
            F.when(F.count("is_saved") == 0, "new")
            .when(F.count("*") == 1, "unchanged")
            .otherwise("updated")
        )
        return (
            previous_summary.unionByName(deltas, allowMissingColumns=True)
            .groupBy(*PER_THEME_KEYS)
            .agg(
                *(total(name).alias(name) for name in COUNT_COLUMNS),
                status.alias("status"),
            )
        )
