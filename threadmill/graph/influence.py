"""PageRank over the reply graph: a user is influential if influential users reply to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.graph.network import message_passing, replies_between_users
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import materialize_with_count, materialize_with_metric, release


def user_influence_rank(
    comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each user's weighted PageRank and number of replies received. Ranks sum to 1.

    The rank of a dangling node (a user who replies to nobody) is redistributed uniformly. That
    term and the teleport term are the same for all users, so only the inflow over edges is
    materialized, and the uniform base rank is derived from its total.
    """
    weighted_edges = replies_between_users(comments).groupBy("source", "target").count()
    edges, edge_count = materialize_with_count(weighted_edges)
    users, user_count = materialize_with_count(_count_replies(edges))

    base_rank = 1 / max(user_count, 1)
    inflows = users.select("node", F.lit(0.0).alias("inflow"))
    with message_passing(
        _normalize_edge_weights(edges, edge_count, users), edge_count + user_count
    ) as send:
        for iteration in range(iterations):
            contribution = F.col("share") * (base_rank + damping * F.col("inflow"))
            messages_by_target = send(inflows).groupBy(F.col("target").alias("node"))
            new_inflows, total_inflow = materialize_with_metric(
                messages_by_target.agg(F.sum(contribution).alias("inflow")),
                F.sum("inflow"),
            )
            if iteration:
                release(inflows)
            inflows = new_inflows
            base_rank = (1 - damping * (total_inflow or 0)) / max(user_count, 1)
    return users.join(inflows, "node").select(
        F.col("node").alias("author"),
        (base_rank + damping * F.col("inflow")).alias("influence"),
        F.col("received").alias("replies_received"),
    )


def _count_replies(edges: DataFrame) -> DataFrame:
    sent = edges.select("source", "count", F.lit(0))
    received = edges.select("target", F.lit(0), "count")
    by_node = sent.union(received).toDF("node", "sent", "received").groupBy("node")
    return by_node.agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))


def _normalize_edge_weights(
    edges: DataFrame, edge_count: int, users: DataFrame
) -> DataFrame:
    """Normalize edge weights per source, adding zero-weight self-loops so no user is dropped."""
    source_totals = users.select(F.col("node").alias("source"), "sent")
    hot_sources = hot_keys(edges, "source", edge_count)
    normalized = lookup_join(
        edges, source_totals, "source", hot=hot_sources, spread_by="target"
    ).select("source", "target", (F.col("count") / F.col("sent")).alias("share"))
    return normalized.union(users.select("node", "node", F.lit(0.0)))
