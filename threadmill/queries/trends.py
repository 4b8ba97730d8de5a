"""Reports on activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import trends
from threadmill.queries import sql_parts as sql
from threadmill.sources.archive import Archive

_ACTIVE_DAYS = f"""(
    SELECT DISTINCT theme, author, {sql.DAY} AS utc_day
    FROM (SELECT theme, author, created_utc FROM forum_comments
          UNION ALL SELECT theme, author, created_utc FROM forum_posts)
    WHERE {sql.IS_USER} AND {sql.HAS_VALID_TIMESTAMP})"""


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate comments, posts, score and users by theme and month, with subtotals and a total."""
    archive = Archive(spark, folder)
    return trends.activity_rollup(archive.comments, archive.posts)


_DATED_RECORDS = sql.union_all_kinds(
    lambda kind: f"""SELECT theme, {sql.MONTH} AS year_month, author, score
        FROM {sql.deduplicate_with_valid_timestamp(f"forum_{kind.table}")}"""
)
ACTIVITY_ROLLUP_SQL = f"""
    SELECT theme, year_month, count(*) FILTER (kind = 'comments') AS comment_count,
        count(*) FILTER (kind = 'submissions') AS post_count,
        coalesce(sum(score), 0)::BIGINT AS score_sum,
        count(DISTINCT author) FILTER ({sql.IS_USER}) AS user_count
    FROM ({_DATED_RECORDS}) GROUP BY CUBE (theme, year_month)"""


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly retention per theme, with cohorts based on each user's first active month."""
    archive = Archive(spark, folder)
    return trends.cohort_retention(archive.comments, archive.posts)


COHORT_RETENTION_SQL = f"""
    WITH cells AS (
        SELECT theme, strftime(first_day, '%Y-%m') AS cohort_month,
            CAST(date_diff('month', first_day, utc_day) AS INTEGER) AS months_since,
            count(DISTINCT author) AS active_users
        FROM (SELECT *, min(utc_day) OVER (PARTITION BY theme, author) AS first_day
              FROM {_ACTIVE_DAYS})
        GROUP BY ALL)
    SELECT cells.*, cohort.active_users AS cohort_users,
        cells.active_users / cohort.active_users AS retention
    FROM cells JOIN cells cohort USING (theme, cohort_month) WHERE cohort.months_since = 0"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count each theme's distinct users per day and over trailing 7-day and 30-day windows."""
    archive = Archive(spark, folder)
    return trends.rolling_active_users(archive.comments, archive.posts)


ROLLING_ACTIVE_USERS_SQL = f"""
    SELECT d.theme, d.utc_day,
        count(DISTINCT author) FILTER (a.utc_day = d.utc_day) AS users_1d,
        count(DISTINCT author) FILTER (a.utc_day > d.utc_day - 7) AS users_7d,
        count(DISTINCT author) AS users_30d
    FROM (SELECT DISTINCT theme, utc_day FROM {_ACTIVE_DAYS}) d
    JOIN {_ACTIVE_DAYS} a ON a.theme = d.theme AND a.utc_day BETWEEN d.utc_day - 29 AND d.utc_day
    GROUP BY d.theme, d.utc_day"""


def activity_spikes(
    spark: SparkSession,
    folder: str,
    baseline_days: int = 28,
    deviations: int = 3,
    least_comments: int = 20,
) -> DataFrame:
    """Detect days when a theme's comment volume spikes above its trailing baseline."""
    comments = Archive(spark, folder).comments
    return trends.activity_spikes(comments, baseline_days, deviations, least_comments)


ACTIVITY_SPIKES_SQL = f"""
    WITH daily AS (
        SELECT theme, {sql.DAY} AS utc_day, count(*) AS comment_count
        FROM {sql.deduplicate_with_valid_timestamp("forum_comments")} GROUP BY ALL),
    judged AS (
        SELECT * FROM daily
        QUALIFY comment_count >= 20 AND utc_day >= min(utc_day) OVER (PARTITION BY theme) + 28)
    SELECT j.theme, j.utc_day, j.comment_count,
        avg(coalesce(earlier.comment_count, 0)) AS baseline_mean,
        stddev_pop(coalesce(earlier.comment_count, 0)) AS baseline_sd
    FROM (SELECT *, CAST(unnest(range(1, 29)) AS INTEGER) AS back FROM judged) j
    LEFT JOIN daily earlier ON earlier.theme = j.theme AND earlier.utc_day = j.utc_day - back
    GROUP BY ALL HAVING j.comment_count > baseline_mean + 3 * baseline_sd + 1e-9"""
