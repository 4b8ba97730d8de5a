"""Compute exact set overlaps: posts shared between users and users shared between themes."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators import within_tile
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import materialize_with_count
from threadmill.session import shuffle_partitions

cloudpickle.register_pickle_by_value(within_tile)

_PAIRS = "author_a string, author_b string, shared_posts bigint, posts_a bigint, posts_b bigint"
_ROWS_PER_TILE = 500
# Each task holds two user groups. Smaller inputs still get several groups to keep all cores busy.
_VISITS_PER_GROUP, _FEW_GROUPS = 4_000_000, 16
_LINKS_PER_ROW = 2_000


def users_sharing_posts(
    visits: DataFrame,
    min_user_overlap: Callable[[Column], Column],
    min_pair_overlap: Callable[[Column, Column], Column],
) -> DataFrame:
    """Find user pairs that meet a shared-post threshold, without a full self-join per thread.

    ``visits`` holds distinct ``author`` and ``link_id`` pairs. ``min_pair_overlap`` returns the
    required overlap given two users' post counts. ``min_user_overlap`` returns the lower bound
    of that threshold given one user's post count.

    Users are hashed into groups, and each pair of groups (a tile) is processed by one task. That
    task computes the full overlaps, so the many pairs below the threshold are never shuffled or
    materialized.

    Each tile uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). For a user who needs ``k``
    shared posts, up to ``k - 1`` of their most popular threads form the suffix and the rest form
    the prefix. Every qualifying pair still shares a prefix thread, so candidates are generated from
    prefixes only, and suffixes are checked only for those candidates. A thread that all users
    visit falls in every user's suffix.
    """
    pairs = (
        _assign_tiles(visits, min_user_overlap)
        .groupBy("tile")
        .applyInArrow(within_tile.count_shared_posts, _PAIRS)
        .where(
            F.col("shared_posts")
            >= min_pair_overlap(F.col("posts_a"), F.col("posts_b"))
        )
    )
    user_a = F.struct(
        F.col("author_a").alias("author"), F.col("posts_a").alias("posts")
    )
    user_b = F.struct(
        F.col("author_b").alias("author"), F.col("posts_b").alias("posts")
    )
    first = F.least(user_a, user_b)
    second = F.greatest(user_a, user_b)
    return pairs.select(
        first["author"].alias("author_a"),
        second["author"].alias("author_b"),
        "shared_posts",
        first["posts"].alias("posts_a"),
        second["posts"].alias("posts_b"),
    )


def themes_sharing_users(memberships: DataFrame) -> DataFrame:
    """Count ``shared_users`` for each pair ``theme_a < theme_b``, given distinct memberships.

    Pair generation for a user in many themes is distributed across multiple tasks.
    """
    pairs = pair_rows_within_groups(
        memberships.select("author", "theme"), "author", "theme"
    )
    unique_pairs = pairs.where(F.col("theme_a") < F.col("theme_b"))
    return unique_pairs.groupBy("theme_a", "theme_b").agg(
        F.count("*").alias("shared_users")
    )


def pair_rows_within_groups(df: DataFrame, group: str, member_col: str) -> DataFrame:
    """Self-join on ``group``, suffixing the other columns with ``_a`` and ``_b``.

    Large groups are hashed on ``member_col`` into a grid of tiles distributed across tasks.
    """
    grid_sizes = (
        df.groupBy(group)
        .agg(F.ceil(F.count("*") / _ROWS_PER_TILE).cast("int").alias("grid"))
        .where(F.col("grid") > 1)
    )
    tiled = lookup_join(
        df, grid_sizes, group, hot=hot_keys(df, group), spread_by=member_col, how="left"
    ).fillna({"grid": 1})

    def replicate(suffix: str, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return tiled.select(
            group,
            F.pmod(F.hash(member_col), "grid").alias(hashed_axis),
            F.explode(F.sequence(F.lit(0), F.col("grid") - 1)).alias(replicated_axis),
            *(
                F.col(name).alias(f"{name}_{suffix}")
                for name in df.columns
                if name != group
            ),
        ).repartition(shuffle_partitions(df.sparkSession), group, "row", "column")

    return replicate("a", "row", "column").join(
        replicate("b", "column", "row"), [group, "row", "column"]
    )


def _assign_tiles(
    visits: DataFrame, min_user_overlap: Callable[[Column], Column]
) -> DataFrame:
    """Assign each user's ``links`` to one ``tile`` per (``group``, ``other``) pair of groups.

    A visit is replicated only to groups that have a user in the same thread. Long link lists
    are split across multiple rows.
    """
    visits, visit_count = materialize_with_count(visits)
    num_groups = max(
        1,
        min(_FEW_GROUPS, visit_count // _ROWS_PER_TILE),
        math.ceil(visit_count / _VISITS_PER_GROUP),
    )
    users = (
        visits.groupBy("author")
        .agg(F.count("*").alias("posts"))
        .withColumn("least", min_user_overlap(F.col("posts")).cast("bigint"))
        .where(F.col("posts") >= F.col("least"))
    )
    group = F.pmod(F.xxhash64("author"), F.lit(num_groups)).cast("int")
    threads = (
        visits.groupBy("link_id")
        .agg(
            F.count("*").alias("crowd"),
            F.sort_array(F.collect_set(group)).alias("groups"),
        )
        .where(F.col("crowd") > 1)
    )
    hot_users, hot_threads = (
        hot_keys(visits, key, visit_count) for key in ("author", "link_id")
    )
    eligible = lookup_join(visits, users, "author", hot=hot_users, spread_by="link_id")
    shared = lookup_join(
        eligible, threads, "link_id", hot=hot_threads, spread_by="author"
    )
    link_bucket = F.pmod(F.xxhash64("link_id"), F.ceil(F.col("posts") / _LINKS_PER_ROW))
    visit_lists = shared.groupBy("author", "posts", "least", link_bucket).agg(
        F.collect_list(F.struct("link_id", "groups")).alias("visits")
    )

    other_group = F.explode(F.array_distinct(F.flatten("visits.groups")))
    low = F.least("group", "other")
    high = F.greatest("group", "other")
    tile = (F.shiftright(high * (high + 1), 1) + low).alias("tile")
    matched = F.filter(
        "visits", lambda visit: F.array_contains(visit["groups"], F.col("other"))
    )
    tiled = visit_lists.withColumns({"group": group, "other": other_group}).select(
        tile,
        "group",
        "other",
        "author",
        "posts",
        "least",
        matched["link_id"].alias("links"),
    )
    num_partitions = max(
        shuffle_partitions(visits.sparkSession),
        visit_count * num_groups // _VISITS_PER_GROUP,
    )
    return tiled.repartitionById(
        min(num_partitions, num_groups * (num_groups + 1) // 2), "tile"
    )
