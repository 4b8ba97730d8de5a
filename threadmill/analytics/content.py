"""Content and link analytics. Records are deduplicated by id, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.aggregates import fraction_where
from threadmill.functions.json_values import as_text, is_string
from threadmill.functions.predicates import DELETED, REMOVED, has_media, is_user
from threadmill.functions.text import find_terms
from threadmill.functions.times import label_months, month_number
from threadmill.operators.dedup import get_dated_first_records, get_first_records
from threadmill.operators.parsing import parse_records
from threadmill.schemas import RecordKind


def link_domain_stats(posts: DataFrame) -> DataFrame:
    """Aggregate link post counts and mean score by theme and external domain."""
    site = F.regexp_replace(F.lower("domain"), r"\Awww\.", "").alias("site")
    return (
        get_first_records(posts, "theme", "is_self", site, "author", "url", "score")
        .where(_is_link_post() & (F.col("site") != ""))
        .groupBy("theme", "site")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct(F.when(is_user(), F.col("author"))).alias("user_count"),
            F.count_distinct("url").alias("url_count"),
            F.avg("score").alias("mean_score"),
        )
    )


def reposted_links(posts: DataFrame) -> DataFrame:
    """Return URLs shared by multiple link posts, with the earliest and highest-scoring post."""
    deduped = get_dated_first_records(
        posts, "line_no", "theme", "is_self", "url", "score"
    )
    time_order = F.struct("created_utc", "line_no")
    score_order = F.when(
        F.isnotnull("score"),
        F.struct(-F.col("score").cast("decimal(19,0)"), time_order),
    )
    return (
        deduped.where(_is_link_post() & (F.col("url") != ""))
        .groupBy("url")
        .agg(
            F.count("*").alias("post_count"),
            F.count_distinct("theme").alias("theme_count"),
            F.min_by("id", time_order).alias("first_post_id"),
            F.min_by("score", time_order).alias("first_score"),
            F.min_by("id", score_order).alias("best_post_id"),
            F.max("score").alias("best_score"),
        )
        .where(F.col("post_count") > 1)
    )


def media_type_stats(posts: DataFrame) -> DataFrame:
    """Count posts by theme and media provider (the media ``type``, ``none`` or ``other``)."""
    deduped = get_first_records(
        posts, "theme", "over_18", F.col("media").alias("json_line")
    )
    media = F.col("json_line")
    provider = F.col("type")
    media_type = (
        F.when(is_string(provider), as_text(provider))
        .when(has_media(media), "other")
        .otherwise("none")
    )
    is_video = F.try_variant_get("oembed", "$.type", "string") == "video"
    return (
        parse_records(deduped, ["type", "oembed"])
        .groupBy("theme", media_type.alias("media_type"))
        .agg(
            F.count("*").alias("post_count"),
            F.count_if(F.col("over_18").cast("boolean")).alias("over_18_count"),
            F.count_if(is_video).alias("embedded_videos"),
        )
    )


def deletion_and_edit_rates(records: DataFrame, kind: RecordKind) -> DataFrame:
    """Compute the share of deleted, removed and edited records by theme and month."""
    conditions = {
        "deleted_author": F.col("author") == DELETED,
        "deleted_text": F.col(kind.text_field) == DELETED,
        "removed_text": F.col(kind.text_field) == REMOVED,
        "edited": F.col("edited") > 0,
    }
    flags = (condition.alias(name) for name, condition in conditions.items())
    monthly_rates = (
        get_dated_first_records(records, "theme", *flags)
        .groupBy("theme", month_number().alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                fraction_where(F.col(name)).alias(f"{name}_share")
                for name in conditions
            ),
        )
    )
    return label_months(monthly_rates)


def term_mentions(
    comments: DataFrame, posts: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Count comments and posts containing each term as a whole word, by theme and month.

    Matching runs map-side, so the matched terms are shuffled instead of the full text.
    """
    terms = [term.lower() for term in terms]

    def extract_mentions(records: DataFrame, text: Column, is_post: bool) -> DataFrame:
        return get_dated_first_records(
            records, "theme", find_terms(text, terms).alias("terms")
        ).select(
            "theme",
            month_number().alias("month"),
            F.explode("terms").alias("term"),
            F.lit(is_post).alias("is_post"),
        )

    monthly_counts = (
        extract_mentions(comments, F.col("body"), False)
        .union(extract_mentions(posts, F.concat_ws(" ", "title", "selftext"), True))
        .groupBy("theme", "month", "term")
        .agg(
            F.count_if(~F.col("is_post")).alias("comment_count"),
            F.count_if("is_post").alias("post_count"),
        )
    )
    return label_months(monthly_counts)


def _is_link_post() -> Column:
    return ~F.col("is_self").cast("boolean")
