"""Export complete threads from the stored tables in reading order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.functions.ids import post_key
from threadmill.functions.predicates import has_link_id
from threadmill.graph.reading_order import reading_order
from threadmill.scratch import materialize
from threadmill.sources.jsonl import object_format
from threadmill.sources.layout import build_theme_paths_df
from threadmill.sources.store import Store
from threadmill.sources.theme_files import write_theme_files

_OUTPUT_COLUMNS = (
    "thread_id place depth id author content created_utc score selftext".split()
)


def export_threads(
    spark: SparkSession, root: str, single_file: bool = True
) -> DataFrame:
    """Overwrite each theme's ``<theme>_threads.jsonl`` and return the rows with their ``theme``.

    A thread starts with its post, if stored, at ``place`` and ``depth`` 0. Its comments follow
    from ``place`` 1. Rows without an id and comments without a ``link_id`` are excluded.
    """
    comments, posts = (
        table.read_in_order() for table in Store(spark, root).tables().values()
    )
    paths = build_theme_paths_df(
        comments.select("theme").union(posts.select("theme")), root, "threads.jsonl"
    )
    comments = comments.where(F.col("id").isNotNull() & has_link_id())
    replies_df = comments.join(
        reading_order(comments).hint("merge"), "line_no"
    ).withColumns(
        {
            "thread_id": F.col("link_id"),
            "content": F.col("body"),
            "selftext": F.lit(None),
        }
    )
    root_posts_df = posts.where(F.col("id").isNotNull()).withColumns(
        {
            "thread_id": post_key(),
            "content": F.col("title"),
            "place": F.lit(0),
            "depth": F.lit(0),
        }
    )
    columns = ["theme", *_OUTPUT_COLUMNS]
    threads_df = materialize(
        replies_df.select(columns).union(root_posts_df.select(columns)), dense=True
    )
    text_format = object_format(_OUTPUT_COLUMNS)
    write_theme_files(
        threads_df, root, paths, text_format, ["thread_id", "place"], single_file
    )
    return threads_df
