"""Community detection on the user reply network, using a parallel Louvain method.

Nodes move to the neighbouring community with the highest modularity gain (Blondel et al., 2008).
Moving all nodes at once would make neighbours oscillate between communities, so a hash selects
which nodes may move in each sweep. When sweeps stop improving modularity, communities are
contracted into the nodes of a smaller graph, and the process repeats until there is no further
gain. Weights are integers and ties are broken by name, so the result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.graph.components import (
    compose_labels,
    label_groups_by_min_node,
    relabel_edges,
)
from threadmill.graph.network import (
    MessageSender,
    add_reverse_edges,
    message_passing,
    replies_between_users,
)
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import materialize_with_count, materialize_with_metric, release

_MOVABLE_NODE_PERCENT = 65
# A single sweep can stall because of which nodes were sampled, so stop only after two in a row.
_MAX_STALLED_SWEEPS = 2


def reply_communities(comments: DataFrame) -> DataFrame:
    """Return each user's total reply weight and community, identified by its minimum node ID."""
    grouped_edges = add_reverse_edges(replies_between_users(comments)).groupBy(
        "source", "target"
    )
    edges, edge_count = materialize_with_count(
        grouped_edges.agg(F.count("*").alias("weight"))
    )
    communities = label_groups_by_min_node(louvain(edges, edge_count), "community")
    return communities.join(_compute_degrees(edges), "node").select(
        F.col("node").alias("author"),
        F.col("degree").alias("reply_weight"),
        "community",
        "community_size",
    )


def louvain(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign each ``node`` a community ``label``, given materialized, weighted, symmetric edges."""
    levels = []
    singleton_labels = _compute_degrees(edges).select(
        "node", F.col("node").alias("label")
    )
    total_weight, modularity = _weight_and_modularity(edges)
    gain = 1.0
    while edge_count and gain > 0:
        labels, node_count = _move_nodes(
            edges, edge_count, total_weight, level=len(levels)
        )
        grouped_edges = relabel_edges(edges, edge_count, labels).groupBy(
            "source", "target"
        )
        edges, edge_count = materialize_with_count(
            grouped_edges.agg(F.sum("weight").alias("weight"))
        )
        gain = _weight_and_modularity(edges)[1] - modularity
        modularity += gain
        if gain > 0:
            levels.append((labels, node_count))
    return compose_labels(levels) if levels else singleton_labels


def _compute_degrees(edges: DataFrame) -> DataFrame:
    self_loop_weight = F.when(F.col("source") == F.col("target"), F.col("weight"))
    return edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree"), total(self_loop_weight).alias("inside")
    )


def _weight_and_modularity(edges: DataFrame) -> tuple[int, float]:
    """Return the graph's total weight and its modularity with each node in its own community."""
    degree = F.col("degree").cast("decimal(19,0)")
    totals = _compute_degrees(edges).agg(
        total("degree"), total("inside"), total(degree * degree)
    )
    weight, internal_weight, degree_sq_sum = totals.first()
    return weight, (
        (internal_weight * weight - int(degree_sq_sum)) / weight**2 if weight else 0.0
    )


def _move_nodes(
    edges: DataFrame, edge_count: int, total_weight: int, level: int
) -> tuple[DataFrame, int]:
    nodes, node_count = materialize_with_count(
        _compute_degrees(edges).select("node", "degree", F.col("node").alias("label"))
    )
    initial_nodes = nodes
    neighbour_edges = _build_neighbour_edges(edges, edge_count, nodes)
    best_nodes = nodes
    best_quality = None
    sweep = 0
    stalled_sweeps = 0
    with message_passing(neighbour_edges, edge_count + node_count) as send:
        while stalled_sweeps < _MAX_STALLED_SWEEPS:
            sweep += 1
            sweep_result = _run_sweep(
                nodes, node_count, send, total_weight, seed=f"{level}.{sweep}"
            )
            next_nodes, quality = materialize_with_metric(
                sweep_result, F.sum("quality")
            )
            if best_quality is None or quality > best_quality:
                stale_nodes, best_nodes, best_quality, stalled_sweeps = (
                    best_nodes,
                    nodes,
                    quality,
                    0,
                )
            else:
                stale_nodes, stalled_sweeps = nodes, stalled_sweeps + 1
            if stale_nodes is not initial_nodes:
                release(stale_nodes)
            nodes = next_nodes
    release(nodes)
    return best_nodes.select("node", "label"), node_count


def _build_neighbour_edges(
    edges: DataFrame, edge_count: int, nodes: DataFrame
) -> DataFrame:
    """Return the edges between distinct nodes, joined with the target node's ``degree``.

    A zero-weight self-loop is added so that each node also receives its own community's message.
    """
    non_loop_edges = edges.where(F.col("source") != F.col("target"))
    target_degrees = nodes.select(F.col("node").alias("target"), "degree")
    hot_nodes = hot_keys(edges, "target", edge_count)
    joined = lookup_join(
        non_loop_edges, target_degrees, "target", hot=hot_nodes, spread_by="source"
    )
    return joined.unionByName(
        target_degrees.withColumns({"source": F.col("target"), "weight": F.lit(0)})
    )


def _run_sweep(
    nodes: DataFrame, node_count: int, send: MessageSender, total_weight: int, seed: str
) -> DataFrame:
    """Run one local-moving sweep and return each node's new label.

    ``quality`` is the node's contribution to the rescaled modularity of the previous labels.
    """
    volumes = nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    hot_labels = hot_keys(nodes, "label", node_count)
    members = lookup_join(
        nodes["node", "label"], volumes, "label", hot=hot_labels, spread_by="node"
    )

    is_self_loop = F.col("source") == F.col("target")
    is_movable = (
        F.pmod(F.xxhash64(F.lit(seed), "target"), F.lit(100)) < _MOVABLE_NODE_PERCENT
    )
    candidates = (
        send(members)
        .where(is_self_loop | is_movable)
        .groupBy(F.col("target").alias("node"), "degree", "label", "volume")
        .agg(F.sum("weight").alias("pull"), F.bool_or(is_self_loop).alias("is_own"))
    )
    degree = F.col("degree")
    volume_without_node = F.col("volume") - F.when(F.col("is_own"), degree).otherwise(0)
    gain = F.col("pull") - degree * (volume_without_node / total_weight)
    best_label = F.max(F.struct(gain, "is_own", "label"))["label"]
    weight_to_community, volume = (
        F.col(name).cast("decimal(18,0)") for name in ("pull", "volume")
    )
    quality = F.max(
        F.when(F.col("is_own"), weight_to_community * total_weight - volume * degree)
    )
    return candidates.groupBy("node", "degree").agg(
        best_label.alias("label"), quality.alias("quality")
    )
