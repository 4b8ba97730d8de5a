"""K-core decomposition of the graph of mutual replies between users."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.graph.components import connected_components
from threadmill.graph.network import MessageSender, message_passing, mutual_reply_edges
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)

_STEPS_BETWEEN_COLLAPSES = 8


def reply_core_numbers(comments: DataFrame) -> DataFrame:
    """Return each user's partner count and the largest ``k`` whose ``k``-core contains them.

    Each estimate starts at the node's degree and is lowered to the h-index of its neighbours'
    estimates until convergence (Montresor, De Pellegrini and Miorandi, 2013). Each iteration
    recomputes only the neighbours of changed nodes. Whole chains are periodically lowered at once.
    """
    edges, edge_count = materialize_with_count(mutual_reply_edges(comments))
    hot_targets = hot_keys(edges, "target", edge_count)
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("partners")
    )
    nodes = active = materialize(degrees.withColumn("core", F.col("partners")))

    with message_passing(edges, edge_count) as send:

        def join_neighbour_cores(sources: DataFrame, estimates: DataFrame) -> DataFrame:
            cores = estimates.select(
                F.col("node").alias("target"), F.col("core").alias("heard")
            )
            return lookup_join(
                send(sources), cores, "target", hot=hot_targets, spread_by="source"
            )

        for iteration in count(1):
            bounds = _h_index(join_neighbour_cores(active.select("node"), nodes))
            if iteration % _STEPS_BETWEEN_COLLAPSES == 0:
                all_bounds = bounds.unionByName(
                    _collapse_chains(nodes.select("node", "core"), join_neighbour_cores)
                )
                bounds = all_bounds.groupBy("node").agg(F.min("bound").alias("bound"))
            updated = nodes.join(bounds, "node", "left").withColumns(
                {
                    "moved": F.col("bound") < F.col("core"),
                    "core": F.least("core", "bound"),
                }
            )
            updated, changed_count = materialize_with_metric(
                updated.drop("bound"), F.count_if("moved")
            )
            release(nodes)
            nodes, active = updated, _get_neighbours(updated.where("moved"), send)
            if not changed_count:
                break
    return nodes.select(
        F.col("node").alias("author"),
        "partners",
        F.col("core").cast("int").alias("core_number"),
    )


def _get_neighbours(nodes: DataFrame, send: MessageSender) -> DataFrame:
    return send(nodes.select("node")).select(F.col("target").alias("node")).distinct()


def _source_as_node() -> Column:
    return F.col("source").alias("node")


def _h_index(answers: DataFrame) -> DataFrame:
    """Return each node's largest ``bound`` such that ``bound`` neighbour estimates are >= it.

    Estimates are counted by value first, so a high-degree node sorts only its distinct values
    instead of one row per neighbour.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("heard"))
    )
    return (
        answers.groupBy(_source_as_node(), "heard")
        .count()
        .withColumn("supported", F.least("heard", cumulative_count))
        .groupBy("node")
        .agg(F.max("supported").alias("bound"))
    )


def _collapse_chains(
    nodes: DataFrame, join_neighbour_cores: Callable[..., DataFrame]
) -> DataFrame:
    """Return a tighter ``bound`` for nodes whose estimates would otherwise drop one by one.

    A node with estimate ``k`` is critical if at most ``k`` neighbours have an estimate of ``k`` or
    more, so it cannot lose any. If one has fewer than ``k``, the estimate must drop for its whole
    connected component of critical nodes with the same ``k``.
    """
    support = F.count_if(F.col("heard") >= F.col("core")).alias("support")
    support_counts = (
        join_neighbour_cores(nodes, nodes)
        .groupBy(_source_as_node(), "core")
        .agg(support)
    )
    critical = materialize(support_counts.where(F.col("support") <= F.col("core")))
    edges = (
        join_neighbour_cores(critical, critical)
        .where(F.col("heard") == F.col("core"))
        .select("source", "target")
    )
    members = materialize(
        connected_components(*materialize_with_count(edges)).join(critical, "node")
    )
    unsupported_labels = (
        members.where(F.col("support") < F.col("core")).select("label").distinct()
    )
    hot_labels = hot_keys(members, "label")
    nodes_to_lower = lookup_join(
        members, unsupported_labels, "label", hot=hot_labels, spread_by="node"
    )
    return nodes_to_lower.select("node", (F.col("core") - 1).alias("bound"))
