"""Compute each thread's reading order: a depth-first preorder traversal of its comments.

A thread of ordinary size is traversed in a single task. A larger one stays distributed: its
traversal is encoded as a linked list of entry and exit steps (an Euler tour), and the list is
ranked by pointer jumping. Both methods produce the same order. Large threads always use
sort-merge joins, because their tables compress so well that Spark would otherwise broadcast them
in full on every iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.ids import comment_key
from threadmill.graph import within_batch
from threadmill.operators.skew import hot_keys, lookup_join, small_side
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)
from threadmill.session import shuffle_partitions

LARGE_THREAD = 100_000

# The low bits of ``monotonically_increasing_id`` that hold the row number within a partition.
_ROW_BITS = 33


def reading_order(comments: DataFrame) -> DataFrame:
    """Return each comment's ``line_no`` with its 1-based ``place`` and ``depth`` in its thread.

    Comment ids must be unique within a thread. A comment is a root if its parent is not in the
    thread or if it is part of a cycle. Roots and sibling replies are ordered by ``created_utc``
    (nulls last), then by ``line_no``.
    """
    thread = F.to_json(F.array("theme", "link_id")).alias("thread")
    id_cols = comment_key().alias("id"), F.col("parent_id").alias("parent")
    nodes, node_count = materialize_with_count(
        comments.select(thread, *id_cols, "created_utc", "line_no")
    )
    large_thread_sizes = (
        nodes.groupBy("thread").count().where(F.col("count") > LARGE_THREAD)
    )
    large_threads = small_side(large_thread_sizes.select("thread"))

    num_groups = max(
        4 * shuffle_partitions(comments.sparkSession), node_count // LARGE_THREAD
    )
    ranked = (
        _with_unique_ids(nodes.join(large_threads, "thread", "left_anti"))
        .groupBy(F.pmod(F.xxhash64("thread"), F.lit(num_groups)))
        .applyInArrow(
            within_batch.walk_threads, "line_no bigint, place bigint, depth bigint"
        )
    )
    if not large_threads.isEmpty():
        forest = _break_cycles(
            _with_unique_ids(nodes.join(large_threads, "thread", "left_semi"))
        )
        ranked = ranked.union(_rank(_build_euler_tour(forest)))
    return ranked.withColumn("depth", F.col("depth").cast("int"))


def _with_unique_ids(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns(
        {name: F.concat("thread", name) for name in ("id", "parent")}
    )


def _break_cycles(nodes: DataFrame) -> DataFrame:
    """Replace ``parent`` with the parent's ``line_no``, or null for roots and cycle members."""
    parent_lines = nodes.select(
        F.col("id").alias("parent"), F.col("line_no").alias("above")
    )
    hot_parents = hot_keys(nodes, "parent")
    linked, node_count = materialize_with_count(
        lookup_join(
            nodes,
            parent_lines.hint("merge"),
            "parent",
            hot=hot_parents,
            spread_by="line_no",
            how="left",
        )
    )
    # After more hops than there are comments, the ancestors reached are exactly the cycle members.
    ancestors = _accumulate_by_pointer_jumping(
        linked.select(F.col("line_no").alias("key"), "above"), node_count.bit_length()
    )
    cycle_nodes = ancestors.select(
        F.col("above").alias("line_no"), F.lit(True).alias("in_loop")
    ).distinct()
    parent = F.when(F.col("in_loop").isNull(), F.col("above")).alias("parent")
    flagged = linked.join(cycle_nodes.hint("merge"), "line_no", "left")
    return flagged.select("thread", parent, "created_utc", "line_no")


def _build_euler_tour(forest: DataFrame) -> DataFrame:
    """Return each comment's entry and exit steps, as a ``key`` and its predecessor ``above``."""
    ordered = forest.orderBy(
        "thread", "parent", F.asc_nulls_last("created_utc"), "line_no"
    )
    indexed = materialize(ordered.withColumn("row", F.monotonically_increasing_id()))
    partition_bounds = indexed.groupBy(F.shiftright("row", _ROW_BITS)).agg(
        F.min("row").alias("first"), F.max("row").alias("row")
    )
    boundary_links = partition_bounds.select(
        "row", F.lead("first").over(Window.orderBy("row")).alias("next_row")
    )
    previous_rows = indexed.join(small_side(boundary_links), "row", "left").select(
        F.coalesce("next_row", F.col("row") + 1).alias("row"),
        F.struct("thread", "parent", "line_no").alias("elder"),
    )
    last_children = indexed.groupBy(F.col("parent").alias("line_no")).agg(
        F.max_by("line_no", "row").alias("youngest")
    )

    def step_key(line_col: str, is_entry: bool) -> Column:
        key = F.struct(
            F.col(line_col).alias("line_no"), F.lit(is_entry).alias("enters")
        )
        return F.when(F.col(line_col).isNotNull(), key)

    is_sibling = (F.col("elder.thread") == F.col("thread")) & F.equal_null(
        "elder.parent", "parent"
    )
    before_entry = F.when(is_sibling, step_key("elder.line_no", False)).otherwise(
        step_key("parent", True)
    )
    before_exit = F.coalesce(step_key("youngest", False), step_key("line_no", True))
    with_previous = indexed.join(previous_rows.hint("merge"), "row", "left")
    joined = materialize(
        with_previous.join(last_children.hint("merge"), "line_no", "left")
    )
    entries = joined.select(
        step_key("line_no", True), before_entry, F.lit(1).cast("bigint"), F.lit(1)
    )
    exits = joined.select(step_key("line_no", False), before_exit, F.lit(0), F.lit(-1))
    return entries.union(exits).toDF("key", "above", "place", "depth")


def _rank(tour: DataFrame) -> DataFrame:
    ranked = _accumulate_by_pointer_jumping(tour, most_steps=64)
    return ranked.where("key.enters").select("key.line_no", "place", "depth")


def _accumulate_by_pointer_jumping(links: DataFrame, most_steps: int) -> DataFrame:
    """Follow ``above`` by pointer jumping, summing the value columns along each path.

    Stops once every path has ended, or after ``most_steps`` iterations.
    """
    sums = {
        name: F.col(name) + F.coalesce(f"onward.{name}", F.lit(0))
        for name in links.columns[2:]
    }
    links, active_count = materialize_with_metric(links, F.count("above"))
    for _ in range(most_steps):
        if not active_count:
            break
        next_links = links.select(
            F.col("key").alias("above"), F.struct("*").alias("onward")
        )
        hot_targets = hot_keys(links, "above", active_count)
        joined = lookup_join(
            links,
            next_links.hint("merge"),
            "above",
            hot=hot_targets,
            spread_by="key",
            how="left",
        )
        doubled = joined.withColumns({"above": F.col("onward.above"), **sums}).select(
            links.columns
        )
        doubled, active_count = materialize_with_metric(doubled, F.count("above"))
        release(links)
        links = doubled
    return links
