"""Precomputed joined tables that many downstream analyses share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadmill.analytics.threads import comments_with_context, reply_edges
from threadmill.sources.parquet import cluster_by_theme, replace_table


def write_comments_with_context(
    comments: DataFrame, posts: DataFrame, path: str
) -> DataFrame:
    """Overwrite the table at ``path``, clustered by theme and thread, and return it."""
    return replace_table(
        cluster_by_theme(comments_with_context(comments, posts), "link_id"), path
    )


def write_reply_edges(comments: DataFrame, posts: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path``, clustered by theme and reply author, and return it."""
    return replace_table(
        cluster_by_theme(reply_edges(comments, posts), "from_author"), path
    )
