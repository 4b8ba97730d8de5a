"""Queries for the user summary of the cleaned tables and each of its intermediate steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.functions.predicates import DELETED
from threadmill.operators import activity
from threadmill.queries import sql_parts as sql
from threadmill.sources.archive import Archive, union_by_kind


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments, distinct posts commented on, and posts per user and theme."""
    return activity.user_summary(
        comment_counts(spark, folder), post_counts(spark, folder)
    )


def sort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the summary by theme, then by distinct posts commented on in descending order."""
    return activity.sort_summary(user_summary(spark, folder))


def summary_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary with its columns renamed to the output file's headers."""
    return activity.select_summary_columns(user_summary(spark, folder))


USER_SUMMARY_SQL = f"""
    SELECT theme, author, count(link_id) AS comment_count, count(DISTINCT link_id) AS unique_posts,
        count(*) - count(link_id) AS post_count
    FROM {sql.counted_rows()} GROUP BY ALL"""
SORT_SUMMARY_SQL = f"{USER_SUMMARY_SQL} ORDER BY theme, unique_posts DESC, author"
SUMMARY_COLUMNS_SQL = f"""
    SELECT theme, author AS "Author", comment_count AS "#comments",
        unique_posts AS "#comments_on_unique_posts", post_count AS "#posts"
    FROM ({USER_SUMMARY_SQL})"""


def countable_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments that count toward the summary."""
    return activity.filter_countable_comments(Archive(spark, folder).comments)


COUNTABLE_COMMENTS_SQL = (
    f"SELECT * FROM forum_comments WHERE {sql.IS_USER} AND link_id <> ''"
)


def countable_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posts that count toward the summary."""
    return activity.filter_countable_posts(Archive(spark, folder).posts)


COUNTABLE_POSTS_SQL = f"SELECT * FROM forum_posts WHERE {sql.IS_USER}"


def comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return comment counts and the first counted line number per user and theme."""
    return activity.comment_counts(Archive(spark, folder).comments)


def first_seen_order(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the comment counts in output file order: by theme, then by first appearance."""
    return activity.first_seen_order(comment_counts(spark, folder))


COMMENT_COUNTS_SQL = f"""
    SELECT theme, author, count(*) AS comment_count, count(DISTINCT link_id) AS unique_posts,
        min(line_no) AS first_line_no
    FROM ({COUNTABLE_COMMENTS_SQL}) GROUP BY ALL"""
FIRST_SEEN_ORDER_SQL = f"{COMMENT_COUNTS_SQL} ORDER BY theme, first_line_no"


def post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the post count and the first counted line number per user and theme."""
    return activity.post_counts(Archive(spark, folder).posts)


POST_COUNTS_SQL = f"""
    SELECT theme, author, count(*) AS post_count, min(line_no) AS first_line_no
    FROM ({COUNTABLE_POSTS_SQL}) GROUP BY ALL"""


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Full outer join the comment and post counts, leaving nulls where either is missing."""
    return activity.merge_counts(
        comment_counts(spark, folder), post_counts(spark, folder)
    )


MERGE_COUNTS_SQL = f"""
    SELECT theme, author, comment_count, unique_posts, post_count
    FROM ({COMMENT_COUNTS_SQL}) FULL JOIN ({POST_COUNTS_SQL}) USING (theme, author)"""


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null post scores and comment counts with 0, leaving null authors unchanged."""
    posts = Archive(spark, folder).posts.select(
        "line_no", "author", "score", "num_comments"
    )
    return activity.zero_fill(posts, ["score", "num_comments"])


ZERO_FILL_SQL = """
    SELECT line_no, author, coalesce(score, 0) AS score, coalesce(num_comments, 0) AS num_comments
    FROM forum_posts"""


def drop_null_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comments with a non-null author, as used by the unfiltered summary."""
    return activity.drop_null_authors(Archive(spark, folder).comments)


DROP_NULL_AUTHORS_SQL = "SELECT * FROM forum_comments WHERE author IS NOT NULL"


def by_author(spark: SparkSession, folder: str, author: str = DELETED) -> DataFrame:
    """Filter comments by author, defaulting to deleted accounts."""
    return activity.by_author(Archive(spark, folder).comments, author)


BY_AUTHOR_SQL = "SELECT * FROM forum_comments WHERE author = '[deleted]'"


def comment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comments per author and theme for the unfiltered summary."""
    return activity.comment_stats(Archive(spark, folder).comments)


COMMENT_STATS_SQL = """
    SELECT theme, author, count(*) AS num_comments,
        count(DISTINCT link_id) AS num_comments_unique_posts
    FROM forum_comments GROUP BY ALL"""


def post_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate posts per author and theme for the unfiltered summary."""
    return activity.post_stats(Archive(spark, folder).posts)


POST_STATS_SQL = """
    SELECT theme, author, count(*) AS num_posts, count(DISTINCT id) AS num_posts_unique
    FROM forum_posts GROUP BY ALL"""


def distinct_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct authors per table and theme, including null."""
    archive = Archive(spark, folder)
    return union_by_kind(lambda kind: activity.distinct_authors(archive.cleaned(kind)))


DISTINCT_AUTHORS_SQL = sql.union_all_kinds(
    lambda kind: f"SELECT DISTINCT theme, author FROM forum_{kind.table}"
)


def all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct users who commented or posted in each theme."""
    archive = Archive(spark, folder)
    return activity.all_users(archive.comments, archive.posts)


ALL_USERS_SQL = f"""
    SELECT DISTINCT theme, author FROM ({DISTINCT_AUTHORS_SQL}) WHERE author IS NOT NULL"""


def attach_user_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each post with its author's unfiltered counts across all themes."""
    archive = Archive(spark, folder)
    stats = activity.author_stats(
        archive.comments, archive.posts, activity.ALL_THEMES_KEYS
    )
    return activity.attach_user_stats(
        archive.posts.select("line_no", "author"), stats, "line_no"
    )


ATTACH_USER_STATS_SQL = """
    SELECT line_no, author, c.*, p.* FROM forum_posts post,
        (SELECT count(*) AS num_comments, count(DISTINCT link_id) AS num_comments_unique_posts
         FROM forum_comments WHERE author = post.author) c,
        (SELECT count(*) AS num_posts, count(DISTINCT id) AS num_posts_unique
         FROM forum_posts WHERE author = post.author) p"""


def dataset_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments, posts and authors per theme, as used in unfiltered summary file names."""
    archive = Archive(spark, folder)
    stats = activity.author_stats(archive.comments, archive.posts)
    return activity.dataset_totals(stats, count_null_author=False)


DATASET_TOTALS_SQL = f"""
    SELECT theme, sum(num_comments)::BIGINT AS comment_count, sum(num_posts)::BIGINT AS post_count,
        count(author) AS user_count
    FROM {sql.author_stats("forum_comments", "forum_posts")} GROUP BY ALL"""
