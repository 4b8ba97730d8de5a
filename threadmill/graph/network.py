"""Build the user reply graph and pass messages along its edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.predicates import is_user
from threadmill.operators.dedup import get_first_records
from threadmill.operators.replies import join_parent
from threadmill.operators.skew import SALT, hot_keys, replicate_for_salts, add_salt
from threadmill.session import shuffle_partitions

MessageSender = Callable[[DataFrame], DataFrame]

_MIN_EDGES_PER_TASK = 50_000


def replies_between_users(comments: DataFrame) -> DataFrame:
    """Return one edge per reply from user ``source`` to a comment by another user, ``target``."""
    user_comments = get_first_records(comments, "author", "parent_id").where(is_user())
    replies = join_parent(user_comments, comments, "author", how="inner")
    edges = replies.select(
        F.col("author").alias("source"), F.col("parent_author").alias("target")
    )
    return edges.where(F.col("source") != F.col("target"))


def mutual_reply_edges(comments: DataFrame) -> DataFrame:
    """Return one edge in each direction for every pair of users who replied to each other."""
    is_forward = F.col("source") < F.col("target")
    pairs = (
        replies_between_users(comments)
        .groupBy(*sorted_endpoints())
        .agg((F.bool_or(is_forward) & F.bool_or(~is_forward)).alias("is_mutual"))
    )
    return add_reverse_edges(pairs.where("is_mutual").drop("is_mutual"))


def sorted_endpoints() -> list[Column]:
    """Return ``source`` and ``target`` in sorted order, so an edge and its reverse share a key."""
    return [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse, copying any other columns to both."""
    reverse_edge = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    other_cols = (name for name in edges.columns if name not in ("source", "target"))
    return edges.select(
        F.inline(F.array(F.struct("source", "target"), reverse_edge)), *other_cols
    )


@contextmanager
def message_passing(edges: DataFrame, edge_count: int) -> Iterator[MessageSender]:
    """Yield a function that joins per-``node`` values to the node's outgoing edges.

    The materialized ``edges`` are partitioned and sorted once, with hot keys salted across all
    partitions, so each iteration shuffles only the values and the aggregated messages.
    """
    hot_sources = hot_keys(edges, "source", edge_count)
    # Spark does not coalesce the partitions of a cached table, so request fewer for a small graph.
    num_partitions = min(
        shuffle_partitions(edges.sparkSession), 2 + edge_count // _MIN_EDGES_PER_TASK
    )
    partitioned_edges = (
        add_salt(edges, "source", hot_sources, "target")
        .repartition(num_partitions, "source", SALT)
        .sortWithinPartitions("source", SALT)
        .persist()
    )

    def send(values: DataFrame) -> DataFrame:
        salted_values = replicate_for_salts(
            values.withColumnRenamed("node", "source"), "source", hot_sources
        )
        return partitioned_edges.join(salted_values, ["source", SALT]).drop(SALT)

    try:
        partitioned_edges.count()
        yield send
    finally:
        partitioned_edges.unpersist()
