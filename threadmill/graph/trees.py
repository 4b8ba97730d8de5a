"""Resolve reply trees of any depth, handling missing parents and cycles.

Nearly every parent is in the same thread as its reply. Comments are therefore sorted by thread
and split into fixed-size batches, and each batch resolves its own tree fragments. This leaves a
much smaller forest with one node per fragment whose parent is in another batch. That forest is
resolved by pointer jumping, in a number of joins logarithmic in its depth.
No fragment is larger than a batch, so joining or grouping by fragment cannot cause skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.functions.ids import (
    COMMENT_PREFIX,
    is_reply_to_comment,
    is_reply_to_post,
)
from threadmill.graph import within_batch
from threadmill.operators.dedup import get_first_records
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)
from threadmill.session import shuffle_partitions

_FRAGMENT_NODE_SCHEMA = (
    "id string, theme string, parent string, top string, depth bigint, ending string"
)
_SUBTREE_SIZE_SCHEMA = (
    "id string, theme string, direct_replies bigint, descendants bigint, height int"
)
_COMMENTS_PER_GROUP = 100_000


def comment_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's ``depth``, root ancestor ``top_id`` and parent chain ``status``.

    ``status`` is ``rooted`` if the root replies to a post, ``orphaned`` if the root's parent is
    missing, and ``loop`` if the chain leads into a cycle.
    """
    nodes, _ = _assign_fragments(comments)
    roots = _resolve_roots(*_build_fragment_links(nodes))
    has_root = ~F.coalesce("is_endless", F.lit(False))
    return nodes.join(roots, "top", "left").select(
        "id",
        "theme",
        F.when(has_root, F.coalesce("above", "top")).alias("top_id"),
        F.when(has_root, F.col("depth") + F.coalesce("steps", F.lit(0)))
        .cast("int")
        .alias("depth"),
        F.when(has_root, F.coalesce("ending_above", "ending"))
        .otherwise("loop")
        .alias("status"),
    )


def comment_subtree_sizes(comments: DataFrame) -> DataFrame:
    """Return each comment's direct reply count, descendant count and subtree height.

    Comments whose parent chain leads into a cycle are excluded.
    """
    nodes, node_count = _assign_fragments(comments)
    links, link_count = _build_fragment_links(nodes)
    fragment_stats = (
        nodes.join(links, "top", "left_semi")
        .groupBy("top")
        .agg(F.count("*").alias("size"), F.max("depth").alias("height"))
    )
    subtrees, cyclic = _sum_subtrees(
        materialize(links.join(fragment_stats, "top")), link_count
    )
    parent_stats = subtrees.groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("direct_replies"),
        (F.sum("size") + 1).alias("size"),
        (F.max("height") + 1).alias("height"),
    )
    acyclic = nodes.join(cyclic, "top", "left_anti").join(
        materialize(parent_stats), "id", "left"
    )
    return _aggregate_fragments(
        acyclic.fillna({"direct_replies": 0, "size": 1, "height": 0}), node_count
    )


def with_ancestors(comments: DataFrame, comment_ids: DataFrame) -> DataFrame:
    """Return the ``id`` of each comment in the single-column ``comment_ids`` and of its ancestors.

    If a parent chain leads into a cycle, the whole cycle is included. Unknown ids are ignored.
    """
    nodes, node_count = _assign_fragments(comments)
    links, link_count = _build_fragment_links(nodes)
    entry_ids = materialize(comment_ids.toDF("id").dropna().distinct())
    if link_count:
        fragments = _find_ancestor_fragments(
            nodes.join(entry_ids, "id", "left_semi"), links, link_count
        )
        entry_ids = entry_ids.union(
            links.join(fragments, "top", "left_semi").select("parent")
        ).distinct()
    # Set a size only where a chain enters a fragment, so that only those comments and their
    # ancestors have a nonzero total.
    flagged = nodes.join(
        entry_ids.withColumn("size", F.lit(1).cast("bigint")), "id", "left"
    )
    zero_cols = dict.fromkeys(["direct_replies", "height"], F.lit(0).cast("bigint"))
    totals = _aggregate_fragments(
        flagged.fillna({"size": 0}).withColumns(zero_cols), node_count
    )
    return totals.where(F.col("descendants") + 1 > 0).select("id")


def _aggregate_fragments(nodes: DataFrame, node_count: int) -> DataFrame:
    num_groups = max(
        4 * shuffle_partitions(nodes.sparkSession), node_count // _COMMENTS_PER_GROUP
    )
    fragments = nodes.groupBy(F.pmod(F.xxhash64("top"), F.lit(num_groups)))
    return fragments.applyInArrow(within_batch.add_up_fragments, _SUBTREE_SIZE_SCHEMA)


def _find_ancestor_fragments(
    start_nodes: DataFrame, links: DataFrame, link_count: int
) -> DataFrame:
    """Return the fragments containing ``start_nodes`` and all their ancestor fragments.

    When links span ``r`` fragments, every ancestor fewer than ``r`` hops away has been visited.
    If following those links finds no new fragment, there are no more distant ancestors.
    """
    visited, visited_count = materialize_with_count(
        start_nodes.select("top").distinct()
    )
    jumps = materialize(links.select("top", "above"))
    while True:
        ancestors = jumps.join(visited, "top", "left_semi").select("above")
        expanded, expanded_count = materialize_with_count(
            visited.union(ancestors).distinct()
        )
        if expanded_count == visited_count:
            return expanded
        doubled = _with_next_link(jumps, link_count, "above").select(
            "top", "onward.above"
        )
        next_jumps, link_count = materialize_with_count(doubled.dropna())
        release(visited, jumps)
        visited = expanded
        visited_count = expanded_count
        jumps = next_jumps


def _assign_fragments(comments: DataFrame) -> tuple[DataFrame, int]:
    parent = F.when(
        is_reply_to_comment(), F.substr("parent_id", F.lit(len(COMMENT_PREFIX) + 1))
    )
    status = F.when(is_reply_to_post(), "rooted").otherwise("orphaned")
    return materialize_with_count(
        get_first_records(comments, "line_no", "theme", "link_id", "parent_id")
        .orderBy("link_id", "line_no")
        .select("id", "theme", parent.alias("parent"), status.alias("ending"))
        .mapInArrow(within_batch.place_in_fragments, _FRAGMENT_NODE_SCHEMA)
    )


def _build_fragment_links(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Link each fragment root ``top`` that has a parent to the parent fragment's root ``above``.

    Returns the links, with the distance between the two roots in ``steps``, and the link count.
    """
    child_roots = nodes.where((F.col("depth") == 0) & F.col("parent").isNotNull())
    parents = nodes.select(
        F.col("id").alias("parent"),
        F.col("top").alias("above"),
        (F.col("depth") + 1).alias("steps"),
        F.col("ending").alias("ending_above"),
    )
    hot_parents = hot_keys(child_roots, "parent")
    return materialize_with_count(
        lookup_join(
            child_roots.select("top", "parent"),
            parents,
            "parent",
            hot=hot_parents,
            spread_by="top",
        )
    )


def _with_next_link(links: DataFrame, link_count: int, *columns: str) -> DataFrame:
    """Add an ``onward`` struct holding the given columns of the next link in the chain."""
    next_links = links.select(
        F.col("top").alias("above"), F.struct(*columns).alias("onward")
    )
    hot_targets = hot_keys(links, "above", link_count)
    return lookup_join(
        links, next_links, "above", hot=hot_targets, spread_by="top", how="left"
    )


def _resolve_roots(links: DataFrame, link_count: int) -> DataFrame:
    """Resolve each link to its root, or flag it ``is_endless`` if it leads into a cycle."""
    checkpoint = links
    links = links.withColumn("moved", F.lit(False))
    active_count = link_count
    while active_count:
        doubled = _with_next_link(
            links, link_count, "above", "steps", "ending_above"
        ).select(
            "top",
            F.coalesce("onward.above", "above").alias("above"),
            (F.col("steps") + F.coalesce("onward.steps", F.lit(0))).alias("steps"),
            F.coalesce("onward.ending_above", "ending_above").alias("ending_above"),
            F.col("onward").isNotNull().alias("moved"),
        )
        links, new_active_count = materialize_with_metric(doubled, F.count_if("moved"))
        release(checkpoint)
        checkpoint = links
        # An unresolved chain with a root resolves at least its topmost active link per iteration,
        # so an unchanged count means that all remaining links lead into cycles.
        active_count = 0 if new_active_count == active_count else new_active_count
    return links.select(
        "top", "above", "steps", "ending_above", F.col("moved").alias("is_endless")
    )


def _sum_subtrees(links: DataFrame, active_count: int) -> tuple[DataFrame, DataFrame]:
    """Return linked fragments with subtree ``size`` and ``height``, and those leading into cycles.

    When links span ``r`` fragments, each fragment holds the totals for its subtree fewer than ``r``
    levels down. It sends them along its link, giving the receiver the next ``r`` levels, and the
    link is doubled. A fragment becomes inactive once its link cannot be doubled.
    """

    def merge_partials(partials: DataFrame) -> DataFrame:
        max_exprs = (
            F.max(name).alias(name) for name in ("parent", "above", "steps", "height")
        )
        return partials.groupBy("top").agg(*max_exprs, F.sum("size").alias("size"))

    active = links.drop("ending_above")
    finished = [active.limit(0)]
    while active_count:
        doubled = _with_next_link(active, active_count, "above", "steps").withColumns(
            {
                "above": F.col("onward.above"),
                "steps": F.col("steps") + F.col("onward.steps"),
            }
        )
        messages = active.select(
            F.col("above").alias("top"),
            (F.col("height") + F.col("steps")).alias("height"),
            "size",
        )
        state, new_active_count = materialize_with_metric(
            merge_partials(doubled.unionByName(messages, allowMissingColumns=True)),
            F.count("above"),
        )
        finished.append(state.where(F.col("above").isNull()))
        active = state.where(F.col("above").isNotNull())
        active_count = 0 if new_active_count == active_count else new_active_count
    subtrees = merge_partials(reduce(DataFrame.unionByName, finished))
    return subtrees.where(F.col("parent").isNotNull()), active
