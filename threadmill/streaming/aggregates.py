"""Streaming aggregates upserted into keyed tables. Late rows update the existing counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmill.functions.aggregates import total
from threadmill.functions.predicates import DELETED
from threadmill.functions.times import HOUR, has_valid_created_time, period_number
from threadmill.operators.activity import (
    COUNT_COLUMNS,
    PER_THEME_KEYS,
    filter_countable_comments,
    filter_countable_posts,
)
from threadmill.sources.keyed_table import KeyedTable
from threadmill.streaming.duplicates import deduplicate_stream
from threadmill.streaming.runner import start_upsert_stream

_SUMMARY_SCHEMA = "theme string, author string, comment_count bigint, unique_posts bigint, post_count bigint"
_HOURLY_SCHEMA = (
    "theme string, hour_start bigint, comment_count bigint, deleted_count bigint, "
    "controversial_count bigint, score_sum bigint"
)


def user_summary_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, output, StructType.fromDDL(_SUMMARY_SCHEMA), PER_THEME_KEYS
    )


def start_user_summary(
    comments: DataFrame, posts: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the counts for the ranked user summary in :func:`user_summary_table`.

    Distinct posts are counted by deduplicating (user, post) pairs and counting each as an event.
    The state therefore holds one small entry per pair rather than a set per user.
    """
    visits = filter_countable_comments(comments).select(*PER_THEME_KEYS, "link_id")

    def tag_events(df: DataFrame, counter_name: str) -> DataFrame:
        return df.select(*PER_THEME_KEYS, F.lit(counter_name).alias("counter"))

    summary = (
        tag_events(visits, "comment_count")
        .union(tag_events(deduplicate_stream(visits), "unique_posts"))
        .union(tag_events(filter_countable_posts(posts), "post_count"))
        .groupBy(*PER_THEME_KEYS)
        .agg(
            *(
                F.count_if(F.col("counter") == name).alias(name)
                for name in COUNT_COLUMNS
            )
        )
    )
    return start_upsert_stream(
        summary, user_summary_table(comments.sparkSession, output), interval
    )


def hourly_activity_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, output, StructType.fromDDL(_HOURLY_SCHEMA), ["theme", "hour_start"]
    )


def start_hourly_activity(
    comments: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain comment metrics by theme and event-time hour in :func:`hourly_activity_table`."""
    metrics = (
        comments.where(has_valid_created_time())
        .groupBy("theme", (period_number(HOUR) * HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("comment_count"),
            F.count_if(F.col("author") == DELETED).alias("deleted_count"),
            F.count_if(F.col("controversiality") == 1).alias("controversial_count"),
            total("score").alias("score_sum"),
        )
    )
    return start_upsert_stream(
        metrics, hourly_activity_table(comments.sparkSession, output), interval
    )
