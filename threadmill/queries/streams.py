"""Streaming queries that run until all available archive data has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.parsing import select_records
from threadmill.queries import sql_parts as sql
from threadmill.queries.cleaning import CLEAN_COMMENTS_SQL
from threadmill.queries.summaries import USER_SUMMARY_SQL
from threadmill.schemas import COMMENTS, LINE_SCHEMA, SUBMISSIONS, RecordKind
from threadmill.scratch import scratch_path
from threadmill.sources.archive import Archive
from threadmill.streaming import aggregates, early_comments, ingest, sessions, trending
from threadmill.streaming.runner import read_parquet_stream


def stream_clean_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw comment lines as they arrive, writing each record exactly once."""
    archive = Archive(spark, folder)
    output = scratch_path(spark)
    lines = read_parquet_stream(spark, archive.raw_path(COMMENTS), LINE_SCHEMA)
    ingest.start_cleaning(lines, output, COMMENTS).awaitTermination()
    return select_records(ingest.read_cleaning_output(spark, output, COMMENTS))


STREAM_CLEAN_COMMENTS_SQL = CLEAN_COMMENTS_SQL


def stream_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the user summary from the comment and post streams."""
    comments = _read_cleaned_stream(spark, folder, COMMENTS)
    posts = _read_cleaned_stream(spark, folder, SUBMISSIONS)
    output = scratch_path(spark)
    aggregates.start_user_summary(comments, posts, output).awaitTermination()
    return aggregates.user_summary_table(spark, output).read()


STREAM_USER_SUMMARY_SQL = USER_SUMMARY_SQL


def stream_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hourly comment metrics per theme, updating past hours when late data arrives."""
    output = scratch_path(spark)
    aggregates.start_hourly_activity(
        _read_cleaned_stream(spark, folder, COMMENTS), output
    ).awaitTermination()
    return aggregates.hourly_activity_table(spark, output).read()


STREAM_HOURLY_ACTIVITY_SQL = f"""
    SELECT theme, created_utc // 3600 * 3600 AS hour_start, count(*) AS comment_count,
        count(*) FILTER (author = '[deleted]') AS deleted_count,
        count(*) FILTER (controversiality = 1) AS controversial_count,
        coalesce(sum(score), 0)::BIGINT AS score_sum
    FROM forum_comments WHERE {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL"""


def stream_trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect threads that receive at least ten comments in a one-hour sliding window."""
    output = scratch_path(spark)
    trending.start_trending_posts(
        _read_cleaned_stream(spark, folder, COMMENTS), output
    ).awaitTermination()
    return trending.trending_posts_table(spark, output).read()


STREAM_TRENDING_POSTS_SQL = f"""
    SELECT link_id, window_start, count(DISTINCT id) AS comment_count
    FROM (SELECT link_id, id, (created_utc // 900 - unnest(range(4))) * 900 AS window_start
          FROM forum_comments WHERE link_id <> '' AND {sql.HAS_VALID_TIMESTAMP})
    GROUP BY ALL HAVING comment_count >= 10"""


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the comment stream by user with a 30-minute inactivity gap."""
    output = scratch_path(spark)
    sessions.start_user_sessions(
        _read_cleaned_stream(spark, folder, COMMENTS), output
    ).awaitTermination()
    return sessions.sessions_table(spark, output).read()


STREAM_USER_SESSIONS_SQL = f"""
    WITH gaps AS (
        SELECT author, link_id, created_utc,
            created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS gap
        FROM forum_comments WHERE {sql.IS_USER} AND {sql.HAS_VALID_TIMESTAMP})
    SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end,
        count(*) AS comment_count, count(DISTINCT nullif(link_id, '')) AS unique_posts
    FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY author ORDER BY created_utc)
              AS session_no FROM gaps)
    GROUP BY author, session_no"""


def stream_early_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Join the comment and post streams to find comments made within each post's first hour."""
    comments = _read_cleaned_stream(spark, folder, COMMENTS)
    posts = _read_cleaned_stream(spark, folder, SUBMISSIONS)
    output = scratch_path(spark)
    early_comments.start_early_comments(comments, posts, output).awaitTermination()
    return early_comments.read_early_comments(spark, output)


STREAM_EARLY_COMMENTS_SQL = f"""
    SELECT DISTINCT p.id AS post_id, c.id AS comment_id,
        c.created_utc - p.created_utc AS delay_seconds
    FROM forum_posts p JOIN forum_comments c ON link_id = 't3_' || p.id
    WHERE c.id IS NOT NULL AND c.{sql.HAS_VALID_TIMESTAMP} AND p.{sql.HAS_VALID_TIMESTAMP}
      AND delay_seconds BETWEEN 0 AND 3600"""


def _read_cleaned_stream(
    spark: SparkSession, folder: str, kind: RecordKind
) -> DataFrame:
    return read_parquet_stream(
        spark, Archive(spark, folder).cleaned_path(kind), kind.cleaned_schema
    )
