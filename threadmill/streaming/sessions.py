"""Sessionize each user's comments by inactivity gap.

Spark's session windows either require a watermark or rewrite every session in every batch. Here a
late comment can always extend a session or merge two, and only affected sessions are rewritten.

Event time is bucketed into slots the length of the session gap. A user's comments in one slot all
belong to the same session, so each batch is pre-aggregated to one row per user and slot before the
per-user sort. This limits even the most active account to one row per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from threadmill.functions.predicates import has_link_id, is_user
from threadmill.functions.times import has_valid_created_time, period_number
from threadmill.sources.keyed_table import KeyedTable
from threadmill.streaming.history import filter_to_overlapping_weeks, append_to_history
from threadmill.streaming.runner import start_foreach_batch

SESSION_GAP_SECONDS = 1_800

_SESSION_SCHEMA = (
    "author string, session_start bigint, session_end bigint, comment_count bigint, "
    "unique_posts bigint"
)


def sessions_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    return KeyedTable(spark, f"{output}/sessions", schema, ["author", "session_start"])


def start_user_sessions(
    comments: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain all sessions, including open ones, in :func:`sessions_table`."""

    def process_batch(batch_df: DataFrame, commit_name: str) -> None:
        update_sessions(batch_df, output, commit_name)

    events = comments.where(is_user() & has_valid_created_time()).select(
        "author", "link_id", "created_utc"
    )
    return start_foreach_batch(events, process_batch, output, interval)


def update_sessions(comments: DataFrame, output: str, commit_name: str) -> None:
    """Save a batch's visits, then upsert the affected sessions. Replays skip committed steps."""
    table = sessions_table(comments.sparkSession, output)
    if table.has_merged(commit_name):
        return
    new_visits, history = append_to_history(
        _visits(comments), f"{output}/visits", commit_name, "first"
    )
    spans = _find_affected_spans(new_visits, table.read()).persist()
    try:
        visits = new_visits.union(
            filter_to_overlapping_weeks(history, spans, "first", "last")
        )
        superseded = spans.where(
            ~F.col("is_new") & (F.col("first") != F.col("session_start"))
        )
        deletions = superseded.select("author", F.col("first").alias("session_start"))
        table.merge(_recompute_sessions(spans, visits), commit_name, deletions)
    finally:
        spans.unpersist()


def _visits(comments: DataFrame) -> DataFrame:
    slot = period_number(SESSION_GAP_SECONDS)
    link_id = F.when(has_link_id(), F.col("link_id"))
    return comments.groupBy("author", slot.alias("slot"), link_id.alias("link_id")).agg(
        F.min("created_utc").alias("first"),
        F.max("created_utc").alias("last"),
        F.count("*").alias("comments"),
    )


def _find_affected_spans(
    new_visits: DataFrame, stored_sessions: DataFrame
) -> DataFrame:
    """Return new slots and the stored sessions they affect, each with its new ``session_start``."""
    new_slots = new_visits.groupBy("author", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    min_session_end = new_visits.agg(F.min("first") - SESSION_GAP_SECONDS).scalar()
    candidate_sessions = stored_sessions.where(
        F.col("session_end") >= min_session_end
    ).join(new_visits.select("author").distinct(), "author", "left_semi")
    spans = new_slots.select(
        "author", "first", "last", F.lit(True).alias("is_new")
    ).union(
        candidate_sessions.select(
            "author", "session_start", "session_end", F.lit(False)
        )
    )
    author_window = Window.partitionBy("author").orderBy("first", "is_new")
    max_prev_end = F.max("last").over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prev_end.isNull() | (
        F.col("first") - max_prev_end > SESSION_GAP_SECONDS
    )
    session_window = Window.partitionBy("author", "session_start")
    return (
        spans.withColumn("opening", F.when(is_session_start, F.col("first")))
        .withColumn("session_start", F.max("opening").over(author_window))
        .withColumn("is_touched", F.bool_or("is_new").over(session_window))
        .where("is_touched")
        .select("author", "session_start", "first", "last", "is_new")
    )


def _recompute_sessions(spans: DataFrame, visits: DataFrame) -> DataFrame:
    """Recompute affected sessions from the visits in their slots. Sessions have no empty slots."""
    session_keys = ["author", "session_start"]
    session_bounds = spans.groupBy(*session_keys).agg(
        F.max("last").alias("session_end")
    )
    slots = F.sequence(
        period_number(SESSION_GAP_SECONDS, "session_start"),
        period_number(SESSION_GAP_SECONDS, "session_end"),
    )
    return (
        session_bounds.withColumn("slot", F.explode(slots))
        .join(visits, ["author", "slot"])
        .groupBy(*session_keys, "session_end")
        .agg(
            F.sum("comments").alias("comment_count"),
            F.count_distinct("link_id").alias("unique_posts"),
        )
    )
