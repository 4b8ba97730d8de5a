"""Reports on threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import threads
from threadmill.plans import analysis_tables
from threadmill.queries import sql_parts as sql
from threadmill.scratch import scratch_path
from threadmill.sources.archive import Archive

_COMMENTS = sql.deduplicate_by_id("forum_comments")
_POSTS = sql.deduplicate_by_id("forum_posts")


def thread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each thread's size and compare it with the comment count reported by the site."""
    archive = Archive(spark, folder)
    return threads.thread_stats(archive.comments, archive.posts)


THREAD_STATS_SQL = f"""
    SELECT p.id AS post_id, p.theme, count(c.id) AS comment_count,
        count(*) FILTER (parent_id = link_id) AS top_level_count,
        count(DISTINCT c.author) FILTER (c.{sql.IS_USER}) AS commenters,
        max(c.created_utc) AS last_comment_utc, num_comments - count(c.id) AS missing_comments
    FROM {_POSTS} p LEFT JOIN {_COMMENTS} c ON link_id = 't3_' || p.id
    GROUP BY p.id, p.theme, num_comments"""


def comments_with_context(spark: SparkSession, folder: str) -> DataFrame:
    """Write a table of comments enriched with post title, post author and parent author."""
    archive = Archive(spark, folder)
    path = scratch_path(spark)
    return analysis_tables.write_comments_with_context(
        archive.comments, archive.posts, path
    )


COMMENTS_WITH_CONTEXT_SQL = f"""
    SELECT c.id, c.theme, c.author, c.link_id, p.title AS post_title, p.author AS post_author,
        c.created_utc - p.created_utc AS seconds_after_post, parent.author AS parent_author,
        coalesce(c.author = p.author AND c.{sql.IS_USER}, false) AS by_post_author
    FROM {_COMMENTS} c
    LEFT JOIN {_POSTS} p ON c.link_id = 't3_' || p.id
    LEFT JOIN {_COMMENTS} parent ON c.parent_id = 't1_' || parent.id"""


def top_comments_per_post(
    spark: SparkSession, folder: str, places: int = 3
) -> DataFrame:
    """Return the top comments per post by score, excluding empty, deleted and removed ones."""
    return threads.top_comments_per_post(Archive(spark, folder).comments, places)


TOP_COMMENTS_PER_POST_SQL = f"""
    SELECT link_id,
        row_number() OVER (PARTITION BY link_id ORDER BY score DESC, line_no)::INTEGER AS place,
        id, author, score, body
    FROM {_COMMENTS}
    WHERE link_id <> '' AND score IS NOT NULL AND body NOT IN ('', '[deleted]', '[removed]')
    QUALIFY place <= 3"""


def first_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts answered by another user and measure time to first reply, by theme and month."""
    archive = Archive(spark, folder)
    return threads.first_response_times(archive.comments, archive.posts)


FIRST_RESPONSE_TIMES_SQL = f"""
    SELECT theme, {sql.MONTH} AS year_month, count(*) AS post_count, count(wait) AS answered,
        count(*) FILTER (wait <= 3600) AS within_hour, median(wait::DOUBLE) AS median_wait
    FROM (SELECT p.id, p.theme, p.created_utc, min(c.created_utc - p.created_utc) AS wait
          FROM {sql.deduplicate_with_valid_timestamp("forum_posts")} p
          LEFT JOIN {sql.deduplicate_with_valid_timestamp("forum_comments")} c
            ON link_id = 't3_' || p.id AND c.created_utc >= p.created_utc
           AND c.{sql.IS_USER} AND c.author IS DISTINCT FROM p.author
          GROUP BY ALL)
    GROUP BY ALL"""


def reply_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write each theme's user reply graph as a table of weighted edges."""
    archive = Archive(spark, folder)
    return analysis_tables.write_reply_edges(
        archive.comments, archive.posts, scratch_path(spark)
    )


REPLY_EDGES_SQL = f"""
    SELECT theme, c.author AS from_author, t.author AS to_author,
        count(*) FILTER (NOT is_post) AS comment_replies, count(*) FILTER (is_post) AS post_replies,
        coalesce(sum(score), 0)::BIGINT AS score_sum
    FROM {_COMMENTS} c
    JOIN (SELECT 't1_' || id AS parent_id, author, false AS is_post FROM {_COMMENTS}
          UNION ALL SELECT 't3_' || id, author, true FROM {_POSTS}) t USING (parent_id)
    WHERE c.{sql.IS_USER} AND t.{sql.IS_USER} AND c.author <> t.author GROUP BY ALL"""
