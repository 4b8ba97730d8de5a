"""Per-author counts and the three user summaries built from them.

=====================  ==================  ======================  =========================
Case                   ``user_summary``    ``user_summary_all``    ``user_summary_stored``
=====================  ==================  ======================  =========================
Empty, deleted author  excluded            included                included
Null author            excluded            excluded                one row of zeros
Comment without link   not counted         counted                 counted
Duplicate id           counted each time   counted each time       deduplicated on load
=====================  ==================  ======================  =========================

Distinct posts are counted in two stages, first by author and post and then by author, so a
high-volume author is distributed across all tasks and no set of posts is held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.predicates import has_link_id, is_user
from threadmill.operators.skew import hot_keys, lookup_join

PER_THEME_KEYS = ("theme", "author")
ALL_THEMES_KEYS = ("author",)

COUNT_COLUMNS = ("comment_count", "unique_posts", "post_count")
STAT_COLUMNS = (
    "num_comments",
    "num_comments_unique_posts",
    "num_posts",
    "num_posts_unique",
)

# Column headers of the ranked summary file, in output order.
SUMMARY_HEADINGS = {
    "author": "Author",
    "comment_count": "#comments",
    "unique_posts": "#comments_on_unique_posts",
    "post_count": "#posts",
}


def filter_countable_comments(comments: DataFrame) -> DataFrame:
    """Keep comments that count toward the ranked summary: those with a valid user and link id."""
    return comments.where(is_user() & has_link_id())


def filter_countable_posts(posts: DataFrame) -> DataFrame:
    """Keep posts that count toward the ranked summary: those with a valid user."""
    return posts.where(is_user())


def drop_null_authors(df: DataFrame) -> DataFrame:
    return df.where(F.col("author").isNotNull())


def by_author(df: DataFrame, author: str | None) -> DataFrame:
    """Filter to one author, allowing predicate pushdown. ``None`` matches nothing."""
    return df.where(F.col("author") == F.lit(author))


def comment_counts(
    comments: DataFrame, keys: Sequence[str] = PER_THEME_KEYS
) -> DataFrame:
    """Count eligible comments and distinct posts per user.

    Also returns ``first_line_no`` if the input has ``line_no``.
    """
    return (
        filter_countable_comments(comments)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("comment_count"),
            F.count_distinct("link_id").alias("unique_posts"),
            *_first_line_aggs(comments),
        )
    )


def post_counts(posts: DataFrame, keys: Sequence[str] = PER_THEME_KEYS) -> DataFrame:
    """Count eligible posts per user, adding ``first_line_no`` if the input has ``line_no``."""
    grouped = filter_countable_posts(posts).groupBy(*keys)
    return grouped.agg(F.count("*").alias("post_count"), *_first_line_aggs(posts))


def merge_counts(
    comment_counts_df: DataFrame,
    post_counts_df: DataFrame,
    keys: Sequence[str] = PER_THEME_KEYS,
) -> DataFrame:
    """Full outer join both counts, leaving nulls for users who only comment or only post."""
    return comment_counts_df.select(*keys, "comment_count", "unique_posts").join(
        post_counts_df.select(*keys, "post_count"), list(keys), "full_outer"
    )


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given count columns and cast them to bigint."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(0)).cast("bigint") for name in columns}
    )


def user_summary(
    comment_counts_df: DataFrame,
    post_counts_df: DataFrame,
    keys: Sequence[str] = PER_THEME_KEYS,
) -> DataFrame:
    """Combine :func:`comment_counts` and :func:`post_counts` results into one row per user."""
    return zero_fill(
        merge_counts(comment_counts_df, post_counts_df, keys), COUNT_COLUMNS
    )


def summary_ranking() -> list[Column]:
    """Return the sort order within a theme: distinct posts descending, then author."""
    return [F.desc("unique_posts"), F.asc("author")]


def sort_summary(summary: DataFrame) -> DataFrame:
    return summary.orderBy("theme", *summary_ranking())


def first_seen_order(counts: DataFrame) -> DataFrame:
    """Sort users by theme, then by the line number of their first counted record."""
    return counts.orderBy("theme", "first_line_no")


def select_summary_columns(summary: DataFrame) -> DataFrame:
    """Select ``theme`` and the summary columns, renamed to their output headers."""
    return summary.select("theme", *SUMMARY_HEADINGS).withColumnsRenamed(
        SUMMARY_HEADINGS
    )


def comment_stats(
    comments: DataFrame, keys: Sequence[str] = PER_THEME_KEYS
) -> DataFrame:
    """Count comments and distinct non-null link ids per author, without filtering."""
    return comments.groupBy(*keys).agg(
        F.count("*").alias("num_comments"),
        F.count_distinct("link_id").alias("num_comments_unique_posts"),
    )


def post_stats(posts: DataFrame, keys: Sequence[str] = PER_THEME_KEYS) -> DataFrame:
    """Count posts and distinct non-null post ids per author, without filtering."""
    return posts.groupBy(*keys).agg(
        F.count("*").alias("num_posts"),
        F.count_distinct("id").alias("num_posts_unique"),
    )


def author_stats(
    comments: DataFrame, posts: DataFrame, keys: Sequence[str] = PER_THEME_KEYS
) -> DataFrame:
    """Compute unfiltered comment and post statistics per author, including the null author."""
    combined = comment_stats(comments, keys).unionByName(
        post_stats(posts, keys), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        *(total(name).alias(name) for name in STAT_COLUMNS)
    )


def user_summary_all(stats: DataFrame) -> DataFrame:
    """Build the user summary for cleaned records from their :func:`author_stats`."""
    return drop_null_authors(stats)


def user_summary_stored(stats: DataFrame) -> DataFrame:
    """Build the user summary for stored records from their :func:`author_stats`.

    The null author is included with zero counts. Stored ids are unique, so the distinct
    post count replaces ``num_posts``.
    """
    adjusted_counts = {
        name: F.when(F.col("author").isNull(), 0).otherwise(F.col(name))
        for name in STAT_COLUMNS
    }
    return stats.withColumns(adjusted_counts).drop("num_posts")


def dataset_totals(stats: DataFrame, count_null_author: bool) -> DataFrame:
    """Aggregate :func:`author_stats` into comment, post and user totals per theme."""
    return stats.groupBy("theme").agg(
        F.sum("num_comments").alias("comment_count"),
        F.sum("num_posts").alias("post_count"),
        F.count("*" if count_null_author else "author").alias("user_count"),
    )


def distinct_authors(df: DataFrame) -> DataFrame:
    """Return the distinct authors per theme, including null."""
    return df.select(*PER_THEME_KEYS).distinct()


def all_users(
    comments: DataFrame, posts: DataFrame, keep_null: bool = False
) -> DataFrame:
    """Return the distinct authors who commented or posted in each theme."""
    authors = comments.select(*PER_THEME_KEYS).unionByName(
        posts.select(*PER_THEME_KEYS)
    )
    return distinct_authors(authors if keep_null else drop_null_authors(authors))


def attach_user_stats(users: DataFrame, stats: DataFrame, row_id_col: str) -> DataFrame:
    """Left join author statistics across all themes to ``users``, filling missing counts with 0.

    Null authors never match. ``row_id_col`` distinguishes rows with the same author for salting.
    """
    hot_authors = hot_keys(users, "author")
    joined = lookup_join(
        users, stats, "author", hot=hot_authors, spread_by=row_id_col, how="left"
    )
    return zero_fill(joined, STAT_COLUMNS).select(*users.columns, *STAT_COLUMNS)


def _first_line_aggs(df: DataFrame) -> list[Column]:
    return [F.min("line_no").alias("first_line_no")] if "line_no" in df.columns else []
