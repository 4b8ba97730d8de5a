"""Data quality audits of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import audits
from threadmill.queries import sql_parts as sql
from threadmill.schemas import COMMENTS, RecordKind
from threadmill.sources.archive import Archive, union_by_kind


def theme_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per theme, with authors split into commenters, posters and both."""
    archive = Archive(spark, folder)
    return audits.theme_totals(archive.comments, archive.posts)


THEME_TOTALS_SQL = f"""
    SELECT theme, sum(num_comments)::BIGINT AS comment_count, sum(num_posts)::BIGINT AS post_count,
        count(author) AS authors, count(author) FILTER (num_posts = 0) AS only_commenting,
        count(author) FILTER (num_comments = 0) AS only_posting,
        count(author) FILTER (num_comments > 0 AND num_posts > 0) AS doing_both
    FROM {sql.author_stats("forum_comments", "forum_posts")} GROUP BY theme"""


def duplicate_id_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate ids and their differing fields, showing what a load would discard."""
    archive = Archive(spark, folder)
    return union_by_kind(
        lambda kind: audits.duplicate_id_audit(archive.cleaned(kind), kind)
    )


def _changed_fields_sql(kind: RecordKind) -> str:
    field_names = sorted(kind.field_names)
    return ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in field_names
    )


DUPLICATE_ID_AUDIT_SQL = sql.union_all_kinds(
    lambda kind: f"""
    SELECT theme, id, count(*) AS copies,
        count(DISTINCT row({", ".join(kind.field_names)})) AS versions,
        min(line_no) AS kept_line_no, max(line_no) AS last_line_no,
        concat_ws(',', {_changed_fields_sql(kind)}) AS changed_fields
    FROM forum_{kind.table} WHERE id IS NOT NULL GROUP BY theme, id HAVING copies > 1"""
)


def uncounted_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the rows excluded from user counts, by theme and reason."""
    archive = Archive(spark, folder)
    return union_by_kind(
        lambda kind: audits.uncounted_rows_report(archive.cleaned(kind), kind)
    )


UNCOUNTED_ROWS_REPORT_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT *, row_count / sum(row_count) OVER (PARTITION BY theme) AS share
    FROM (SELECT theme, CASE
              WHEN author IS NULL THEN 'null_author'
              WHEN author = '' THEN 'empty_author'
              WHEN author = '[deleted]' THEN 'deleted_author'
              WHEN {"coalesce(link_id, '') = ''" if kind is COMMENTS else "false"} THEN 'no_link'
              ELSE 'counted' END AS outcome, count(*) AS row_count
          FROM forum_{kind.table} GROUP BY ALL)""")


def summary_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return authors whose counts differ across the three summaries, with counts side by side."""
    archive = Archive(spark, folder)
    return audits.summary_reconciliation(archive.comments, archive.posts)


SUMMARY_RECONCILIATION_SQL = f"""
    SELECT theme, author, coalesce(ranked.comments, 0) AS ranked_comments,
        everything.num_comments AS all_comments, coalesce(kept.num_comments, 0) AS stored_comments,
        coalesce(ranked.posts, 0) AS ranked_posts, everything.num_posts AS all_posts,
        coalesce(kept.num_posts_unique, 0) AS stored_posts
    FROM {sql.author_stats("forum_comments", "forum_posts")} everything
    LEFT JOIN {sql.author_stats(sql.stored_rows("forum_comments"), sql.stored_rows("forum_posts"))}
        kept USING (theme, author)
    LEFT JOIN (SELECT theme, author, count(link_id) AS comments, count(*) - count(link_id) AS posts
               FROM {sql.counted_rows()} GROUP BY ALL) ranked USING (theme, author)
    WHERE author IS NOT NULL
      AND (ranked_comments <> all_comments OR stored_comments <> all_comments
           OR ranked_posts <> all_posts OR stored_posts <> all_posts)"""


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per theme whose post or parent is missing or inconsistent."""
    archive = Archive(spark, folder)
    return audits.dangling_references(archive.comments, archive.posts)


DANGLING_REFERENCES_SQL = f"""
    SELECT c.theme, count(*) AS comment_count, count(*) FILTER (post.id IS NULL) AS missing_post,
        count(*) FILTER (starts_with(c.parent_id, 't1_') AND parent.id IS NULL) AS missing_parent,
        count(*) FILTER (c.link_id <> parent.link_id) AS link_mismatch,
        count(*) FILTER (c.created_utc < parent.created_utc) AS before_parent
    FROM {sql.deduplicate_by_id("forum_comments")} c
    LEFT JOIN {sql.deduplicate_by_id("forum_comments")} parent ON c.parent_id = 't1_' || parent.id
    LEFT JOIN {sql.deduplicate_by_id("forum_posts")} post ON c.link_id = 't3_' || post.id
    GROUP BY c.theme"""


def lookalike_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Find names that differ only in case or surrounding spaces and may split a user's counts."""
    archive = Archive(spark, folder)
    return audits.lookalike_authors(archive.comments, archive.posts)


LOOKALIKE_AUTHORS_SQL = f"""
    WITH names AS (
        SELECT author, count(*) AS records
        FROM (SELECT author FROM forum_comments UNION ALL SELECT author FROM forum_posts)
        WHERE {sql.IS_USER} GROUP BY author)
    SELECT a.author, a.records, first(b.author ORDER BY b.records DESC, b.author) AS main_spelling,
        count(*) AS spellings
    FROM names a JOIN names b ON lower(trim(a.author, ' ')) = lower(trim(b.author, ' '))
    GROUP BY a.author, a.records HAVING spellings > 1"""


def crawl_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report comment crawl lag by theme and month, indicating whether scores had stabilised."""
    return audits.crawl_lag(Archive(spark, folder).comments)


CRAWL_LAG_SQL = f"""
    SELECT theme, {sql.MONTH} AS year_month, count(*) AS comment_count,
        count(days) AS with_crawl_time, avg(days) AS mean_lag_days,
        count(*) FILTER (days < 7) / nullif(count(days), 0) AS unsettled_share
    FROM (SELECT *, CASE WHEN NOT isnan(retrieved_on) AND retrieved_on >= created_utc
              THEN (retrieved_on - created_utc) / 86400 END AS days
          FROM {sql.deduplicate_with_valid_timestamp("forum_comments")})
    GROUP BY theme, year_month"""
