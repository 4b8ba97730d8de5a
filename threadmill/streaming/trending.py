"""Detect trending threads by comment count over one-hour windows that slide every 15 minutes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmill.functions.predicates import has_link_id
from threadmill.functions.times import HOUR, has_valid_created_time, period_number
from threadmill.sources.keyed_table import KeyedTable
from threadmill.streaming.history import filter_to_overlapping_weeks, append_to_history
from threadmill.streaming.runner import start_foreach_batch

_SCHEMA = "link_id string, window_start bigint, comment_count bigint"
_SLIDE_SECONDS = HOUR // 4
_WINDOW_OVERLAP_SECONDS = HOUR - _SLIDE_SECONDS


def trending_posts_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = StructType.fromDDL(_SCHEMA)
    return KeyedTable(spark, f"{output}/windows", schema, ["link_id", "window_start"])


def start_trending_posts(
    comments: DataFrame,
    output: str,
    least_comments: int = 10,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain windows with at least ``least_comments`` comments in :func:`trending_posts_table`.

    To count duplicate comments only once, each micro-batch recomputes the affected windows from
    their distinct comment IDs. Counts never decrease, so rows are never deleted.
    """

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        table = trending_posts_table(batch_df.sparkSession, output)
        new_comments, history = append_to_history(
            batch_df.distinct(), f"{output}/comments", commit_name, "slot"
        )
        trending = _recompute_affected_windows(new_comments, history).where(
            F.col("comment_count") >= least_comments
        )
        table.merge(trending, commit_name)

    valid_comments = comments.where(
        F.col("id").isNotNull() & has_link_id() & has_valid_created_time()
    )
    events = valid_comments.select(
        "link_id", (period_number(_SLIDE_SECONDS) * _SLIDE_SECONDS).alias("slot"), "id"
    )
    return start_foreach_batch(events, process_batch, output, interval)


def _recompute_affected_windows(
    new_comments: DataFrame, history: DataFrame
) -> DataFrame:
    slot = F.col("slot")
    spans = new_comments.withColumns(
        {
            "first": slot - _WINDOW_OVERLAP_SECONDS,
            "last": slot + _WINDOW_OVERLAP_SECONDS,
        }
    )
    affected_slots = (
        new_comments.select("link_id", "slot")
        .distinct()
        .select(
            "link_id",
            _explode_slots(
                slot - _WINDOW_OVERLAP_SECONDS, slot + _WINDOW_OVERLAP_SECONDS
            ).alias("slot"),
        )
    )
    overlapping_history = filter_to_overlapping_weeks(
        history, spans, "first", "last"
    ).join(affected_slots, ["link_id", "slot"], "left_semi")
    return (
        new_comments.withColumn("is_new", F.lit(True))
        .unionByName(overlapping_history.withColumn("is_new", F.lit(False)))
        .withColumn(
            "window_start", _explode_slots(slot - _WINDOW_OVERLAP_SECONDS, slot)
        )
        .groupBy("link_id", "window_start")
        .agg(
            F.count_distinct("id").alias("comment_count"),
            F.bool_or("is_new").alias("is_touched"),
        )
        .where("is_touched")
    )


def _explode_slots(first_slot: Column, last_slot: Column) -> Column:
    return F.explode(F.sequence(first_slot, last_slot, F.lit(_SLIDE_SECONDS)))
