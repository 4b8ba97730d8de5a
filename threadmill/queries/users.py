"""Reports on users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import affinity, users
from threadmill.queries import sql_parts as sql
from threadmill.sources.archive import Archive


def user_summary_across_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each user's activity across all themes, including their most active theme."""
    archive = Archive(spark, folder)
    return users.user_summary_across_themes(archive.comments, archive.posts)


USER_SUMMARY_ACROSS_THEMES_SQL = f"""
    SELECT author, count(link_id) AS comment_count, count(DISTINCT link_id) AS unique_posts,
        count(*) - count(link_id) AS post_count, count(DISTINCT theme) AS theme_count,
        first(theme ORDER BY theme_rows DESC, theme) AS main_theme
    FROM (SELECT *, count(*) OVER (PARTITION BY author, theme) AS theme_rows
          FROM {sql.counted_rows()})
    GROUP BY author"""


def top_users_by_month(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return the top users per theme and month, ranked by distinct posts commented on."""
    return users.top_users_by_month(Archive(spark, folder).comments, places)


TOP_USERS_BY_MONTH_SQL = f"""
    SELECT theme, year_month, CAST(row_number() OVER (PARTITION BY theme, year_month
            ORDER BY unique_posts DESC, comment_count DESC, author) AS INTEGER) AS place,
        author, unique_posts, comment_count
    FROM (SELECT theme, {sql.MONTH} AS year_month, author, count(*) AS comment_count,
              count(DISTINCT link_id) AS unique_posts
          FROM forum_comments WHERE {sql.IS_USER} AND link_id <> '' AND {sql.HAS_VALID_TIMESTAMP} GROUP BY ALL)
    QUALIFY place <= 10"""


def participation_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each theme's comments are among its most active users."""
    return users.participation_inequality(Archive(spark, folder).comments)


PARTICIPATION_INEQUALITY_SQL = f"""
    SELECT theme, n AS user_count, sum(written)::BIGINT AS comment_count,
        sum((n + 1 - 2 * place) * written) / (n * sum(written)) AS gini,
        sum(written) FILTER (place <= ceil(n / 100)) / sum(written) AS top_percent_share,
        count(*) FILTER (written = 1) / n AS one_time_share
    FROM (SELECT theme, count(*) AS written, count(*) OVER (PARTITION BY theme) AS n,
              row_number() OVER (PARTITION BY theme ORDER BY count(*) DESC) AS place
          FROM forum_comments WHERE {sql.IS_USER} AND link_id <> '' GROUP BY theme, author)
    GROUP BY theme, n"""


def user_score_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each commenter's active period, median score, controversial count and top comment."""
    return users.user_score_profile(Archive(spark, folder).comments)


USER_SCORE_PROFILE_SQL = f"""
    SELECT author, count(*) AS comment_count, min(created_utc) AS first_utc,
        max(created_utc) AS last_utc, count(DISTINCT {sql.DAY}) AS active_days,
        coalesce(sum(score), 0)::BIGINT AS score_sum, median(score::DOUBLE) AS median_score,
        first(id ORDER BY score DESC, line_no) FILTER (score IS NOT NULL) AS best_comment_id,
        count(*) FILTER (controversiality = 1) AS controversial_count
    FROM {sql.deduplicate_with_valid_timestamp("forum_comments")} WHERE {sql.IS_USER} GROUP BY author"""


def repetitive_accounts(
    spark: SparkSession, folder: str, least_comments: int = 10, least_share: float = 0.5
) -> DataFrame:
    """Find bot-like accounts that repeatedly post the same comment."""
    return users.repetitive_accounts(
        Archive(spark, folder).comments, least_comments, least_share
    )


REPETITIVE_ACCOUNTS_SQL = f"""
    SELECT author, sum(uses)::BIGINT AS comment_count, count(*) AS distinct_bodies,
        first(body ORDER BY uses DESC, body) AS top_body, max(uses) AS top_body_count
    FROM (SELECT author, body, count(*) AS uses FROM {sql.deduplicate_by_id("forum_comments")}
          WHERE {sql.IS_USER} AND body NOT IN ('', '[deleted]', '[removed]') GROUP BY ALL)
    GROUP BY author HAVING comment_count >= 10 AND 2 * top_body_count >= comment_count"""


def flair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's flair history per theme as validity intervals (SCD Type 2)."""
    return users.flair_history(Archive(spark, folder).comments)


FLAIR_HISTORY_SQL = f"""
    WITH worn AS (
        SELECT theme, author, created_utc, nullif(author_flair_text, '') AS flair,
            row_number() OVER (PARTITION BY theme, author ORDER BY created_utc, line_no) AS n,
            count(*) OVER (PARTITION BY theme, author) AS comments
        FROM {sql.deduplicate_with_valid_timestamp("forum_comments")} WHERE {sql.IS_USER}),
    starts AS (
        SELECT * FROM worn QUALIFY n = 1
            OR flair IS DISTINCT FROM lag(flair) OVER (PARTITION BY theme, author ORDER BY n))
    SELECT theme, author, CAST(row_number() OVER in_time AS INTEGER) AS period_no, flair,
        created_utc AS valid_from, lead(created_utc) OVER in_time AS valid_to,
        coalesce(lead(n) OVER in_time, comments + 1) - n AS comment_count
    FROM starts WINDOW in_time AS (PARTITION BY theme, author ORDER BY n)"""


def theme_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users shared by each pair of themes."""
    archive = Archive(spark, folder)
    return affinity.theme_overlap(archive.comments, archive.posts)


THEME_OVERLAP_SQL = f"""
    WITH members AS (
        SELECT *, count(*) OVER (PARTITION BY theme) AS users
        FROM (SELECT theme, author FROM forum_comments UNION SELECT theme, author FROM forum_posts)
        WHERE {sql.IS_USER})
    SELECT a.theme AS theme_a, b.theme AS theme_b, a.users AS users_a, b.users AS users_b,
        count(*) AS shared_users, count(*) / (a.users + b.users - count(*)) AS jaccard
    FROM members a JOIN members b ON a.author = b.author AND a.theme < b.theme
    GROUP BY a.theme, b.theme, a.users, b.users"""


def co_commenter_pairs(
    spark: SparkSession, folder: str, least_shared: int = 5
) -> DataFrame:
    """Find user pairs who commented on at least ``least_shared`` of the same posts."""
    return affinity.co_commenter_pairs(Archive(spark, folder).comments, least_shared)


def approx_similar_users(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs who each commented on at least five posts, with Jaccard similarity >= 0.5."""
    return affinity.similar_users(Archive(spark, folder).comments)


_USER_PAIRS = f"""(
    WITH visits AS (
        SELECT author, link_id, count(*) OVER (PARTITION BY author) AS posts
        FROM forum_comments WHERE {sql.IS_USER} AND link_id <> '' GROUP BY author, link_id)
    SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared_posts,
        a.posts AS posts_a, b.posts AS posts_b
    FROM visits a JOIN visits b ON a.link_id = b.link_id AND a.author < b.author GROUP BY ALL)"""
CO_COMMENTER_PAIRS_SQL = f"SELECT * FROM {_USER_PAIRS} WHERE shared_posts >= 5"
APPROX_SIMILAR_USERS_SQL = f"""
    SELECT author_a, author_b, shared_posts,
        shared_posts / (posts_a + posts_b - shared_posts) AS jaccard
    FROM {_USER_PAIRS} WHERE least(posts_a, posts_b) >= 5 AND jaccard >= 0.5"""
