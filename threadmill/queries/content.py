"""Reports on the text, links and media in comments and posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import content
from threadmill.queries import sql_parts as sql
from threadmill.schemas import COMMENTS
from threadmill.sources.archive import Archive, union_by_kind

TRACKED_TERMS = ("price", "recipe", "update", "café")


def link_domain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate link post counts and mean scores by theme and external domain."""
    return content.link_domain_stats(Archive(spark, folder).posts)


LINK_DOMAIN_STATS_SQL = f"""
    SELECT theme, regexp_replace(lower(domain), '^www[.]', '') AS site, count(*) AS post_count,
        count(DISTINCT author) FILTER ({sql.IS_USER}) AS user_count,
        count(DISTINCT url) AS url_count, avg(score) AS mean_score
    FROM {sql.deduplicate_by_id("forum_posts")} WHERE NOT is_self AND site <> '' GROUP BY ALL"""


def reposted_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return URLs posted more than once, with their earliest and highest-scoring posts."""
    return content.reposted_links(Archive(spark, folder).posts)


REPOSTED_LINKS_SQL = f"""
    SELECT url, count(*) AS post_count, count(DISTINCT theme) AS theme_count,
        first(id ORDER BY created_utc, line_no) AS first_post_id,
        first(score ORDER BY created_utc, line_no) AS first_score,
        first(id ORDER BY score DESC, created_utc, line_no) FILTER (score IS NOT NULL)
            AS best_post_id,
        max(score) AS best_score
    FROM {sql.deduplicate_with_valid_timestamp("forum_posts")} WHERE NOT is_self AND url <> ''
    GROUP BY url HAVING post_count > 1"""


def media_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count posts by theme and media provider."""
    return content.media_type_stats(Archive(spark, folder).posts)


MEDIA_TYPE_STATS_SQL = f"""
    SELECT theme, CASE
            WHEN media IS NULL OR media IN {sql.EMPTY_MEDIA} THEN 'none'
            WHEN {sql.json_type_of("type")} = 'VARCHAR' THEN {sql.extract_text("type")}
            ELSE 'other' END AS media_type,
        count(*) AS post_count, count(*) FILTER (over_18) AS over_18_count,
        count(*) FILTER ({sql.extract_text("oembed.type")} = 'video') AS embedded_videos
    FROM (SELECT *, TRY_CAST(media AS JSON) AS record FROM {sql.deduplicate_by_id("forum_posts")})
    GROUP BY ALL"""


def deletion_and_edit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of deleted, removed and edited content by theme and month."""
    archive = Archive(spark, folder)
    return union_by_kind(
        lambda kind: content.deletion_and_edit_rates(archive.cleaned(kind), kind)
    )


DELETION_AND_EDIT_RATES_SQL = sql.union_all_kinds(lambda kind: f"""
    SELECT theme, {sql.MONTH} AS year_month, count(*) AS row_count,
        count(*) FILTER (author = '[deleted]') / count(*) AS deleted_author_share,
        count(*) FILTER ({kind.text_field} = '[deleted]') / count(*) AS deleted_text_share,
        count(*) FILTER ({kind.text_field} = '[removed]') / count(*) AS removed_text_share,
        count(*) FILTER (edited > 0) / count(*) AS edited_share
    FROM {sql.deduplicate_with_valid_timestamp(f"forum_{kind.table}")} GROUP BY ALL""")


def term_mentions(
    spark: SparkSession, folder: str, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count the comments and posts that mention each term, by theme and month."""
    archive = Archive(spark, folder)
    return content.term_mentions(archive.comments, archive.posts, terms)


_WORDS = sql.union_all_kinds(lambda kind: f"""
    SELECT theme, {sql.MONTH} AS year_month, unnest(list_distinct(regexp_extract_all(
        lower({"body" if kind is COMMENTS else "concat_ws(' ', title, selftext)"}),
        '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'))) AS term
    FROM {sql.deduplicate_with_valid_timestamp(f"forum_{kind.table}")}""")
TERM_MENTIONS_SQL = f"""
    SELECT theme, year_month, term, count(*) FILTER (kind = 'comments') AS comment_count,
        count(*) FILTER (kind = 'submissions') AS post_count
    FROM ({_WORDS}) WHERE term IN {TRACKED_TERMS} GROUP BY ALL"""
