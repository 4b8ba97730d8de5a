"""Join comments to their parent comment or post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.ids import comment_key, post_key
from threadmill.operators.dedup import get_first_records
from threadmill.operators.skew import hot_keys, lookup_join


def join_parent(
    deduped: DataFrame, comments: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Add the parent comment's ``columns`` to deduplicated comments as ``parent_<column>``.

    ``has_parent`` is true or null. ``comments`` is the source table of ``deduped``; only its
    ``parent_id`` column is scanned, to detect hot keys.
    """
    parents = deduped.select(
        comment_key().alias("parent_id"),
        F.lit(True).alias("has_parent"),
        *(F.col(name).alias(f"parent_{name}") for name in columns),
    )
    hot_parents = hot_keys(comments, "parent_id")
    return lookup_join(
        deduped, parents, "parent_id", hot=hot_parents, spread_by="id", how=how
    )


def join_post(
    deduped: DataFrame, comments: DataFrame, posts: DataFrame, *columns: str
) -> DataFrame:
    """Add ``has_post`` and the post's ``columns`` as ``post_<column>``. See :func:`join_parent`."""
    threads = get_first_records(posts, *columns).select(
        post_key().alias("link_id"),
        F.lit(True).alias("has_post"),
        *(F.col(name).alias(f"post_{name}") for name in columns),
    )
    hot_threads = hot_keys(comments, "link_id")
    return lookup_join(
        deduped, threads, "link_id", hot=hot_threads, spread_by="id", how="left"
    )
