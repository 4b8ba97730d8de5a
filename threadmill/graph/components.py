"""Connected components of the graph of users who have replied to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.graph import within_batch
from threadmill.graph.network import mutual_reply_edges
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import materialize_with_count, release


def mutual_reply_components(comments: DataFrame) -> DataFrame:
    """Return each user's partner count and component, identified by its minimum node ID."""
    edges, edge_count = materialize_with_count(mutual_reply_edges(comments))
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("partners")
    )
    components = label_groups_by_min_node(
        connected_components(edges, edge_count), "component"
    )
    return components.join(degrees, "node").select(
        F.col("node").alias("author"), "component", "component_size", "partners"
    )


def connected_components(edges: DataFrame, edge_count: int) -> DataFrame:
    """Assign each ``node`` a component ``label``, given materialized, symmetric edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is labelled with the
    connected node that has the lowest hash, and nodes with the same label are merged. Considering
    only direct neighbours would shrink even a long chain by a constant factor per iteration; each
    task also considers all nodes reachable through the edges in its batch.
    """
    levels = []
    while edge_count or not levels:
        labels, node_count = materialize_with_count(
            _pick_representatives(edges, seed=len(levels))
        )
        levels.append((labels, node_count))
        relabelled_edges = relabel_edges(edges, edge_count, labels).where(
            F.col("source") != F.col("target")
        )
        contracted_edges, edge_count = materialize_with_count(
            relabelled_edges.distinct()
        )
        if len(levels) > 1:
            release(edges)
        edges = contracted_edges
    release(edges)
    return compose_labels(levels)


def relabel_edges(edges: DataFrame, edge_count: int, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of materialized, symmetric edges with their ``label``."""
    hot_nodes = hot_keys(edges, "source", edge_count)
    # Salt on the original endpoints, since a single label can cover most of the graph.
    relabelled_edges = edges.withColumn("edge", F.xxhash64("source", "target"))
    for endpoint in ("source", "target"):
        lookup = labels.select(F.col("node").alias(endpoint), "label")
        joined = lookup_join(
            relabelled_edges, lookup, endpoint, hot=hot_nodes, spread_by="edge"
        )
        relabelled_edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return relabelled_edges.select(*edges.columns)


def compose_labels(levels: list[tuple[DataFrame, int]]) -> DataFrame:
    """Resolve the final label of each first-level node by joining the levels, smallest first.

    Each level is a pair of labels and row count, and its nodes are the previous level's labels.
    A label with no match in the next level is final.
    """
    labels, _ = levels[-1]
    for level_labels, node_count in reversed(levels[:-1]):
        next_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("later")
        )
        hot_labels = hot_keys(level_labels, "label", node_count)
        joined = lookup_join(
            level_labels,
            next_labels,
            "label",
            hot=hot_labels,
            spread_by="node",
            how="left",
        )
        labels = joined.select("node", F.coalesce("later", "label").alias("label"))
    return labels


def label_groups_by_min_node(labels: DataFrame, group_col: str) -> DataFrame:
    """Replace ``label`` with the group's minimum node in ``group_col``; add ``<group_col>_size``."""
    labels, node_count = materialize_with_count(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias(group_col), F.count("*").alias(f"{group_col}_size")
    )
    hot_labels = hot_keys(labels, "label", node_count)
    return lookup_join(labels, groups, "label", hot=hot_labels, spread_by="node").drop(
        "label"
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    order_columns = {
        f"{endpoint}_order": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("source", "target")
    }
    node_type = edges.schema["source"].dataType.simpleString()
    return (
        edges.withColumns(order_columns)
        .mapInArrow(
            within_batch.first_within_reach,
            f"node {node_type}, label {node_type}, order bigint",
        )
        .groupBy("node")
        .agg(F.min_by("label", "order").alias("label"))
    )
