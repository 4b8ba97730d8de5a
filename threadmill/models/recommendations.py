"""Recommend new themes to commenters based on the activity of similar users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.predicates import is_user
from threadmill.operators.dedup import get_dated_first_records
from threadmill.operators.overlap import themes_sharing_users
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

# Lower than any similarity score, which reflects at least one shared user among a theme's members.
_FALLBACK_SCORE = 1e-12


def recommend_themes(comments: DataFrame, cutoff: int, top_k: int = 3) -> DataFrame:
    """Return the ``top_k`` new themes for each user, based on comments before ``cutoff``.

    Uses item-to-item collaborative filtering. Each of a user's themes adds to the score of every
    overlapping theme: the fraction of its members they share, weighted by the user's log comment
    count in it. All other themes rank below these by popularity and fill any remaining positions.
    """
    past_comments = get_dated_first_records(comments, "theme", "author").where(
        is_user() & (F.col("created_utc") < cutoff)
    )
    history, history_count = materialize_with_count(
        past_comments.groupBy("author", "theme").count()
    )
    themes = materialize(history.groupBy("theme").agg(F.count("*").alias("members")))

    related_themes = materialize(_related_themes(history, themes))
    hot_themes = hot_keys(history, "theme", history_count)
    scores = lookup_join(
        history, related_themes, "theme", hot=hot_themes, spread_by="author"
    ).select(
        "author",
        F.col("other").alias("theme"),
        (F.log1p("count") * F.col("share")).alias("vote"),
    )
    # A null vote marks a theme the user has already commented in, so it can be excluded.
    candidates = scores.union(_popular_themes(history, themes, top_k)).union(
        history.select("author", "theme", F.lit(None))
    )
    rank_window = Window.partitionBy("author").orderBy(F.desc("score"), "theme")
    return (
        candidates.groupBy("author", "theme")
        .agg(F.sum("vote").alias("score"), F.bool_or(F.isnull("vote")).alias("joined"))
        .where(~F.col("joined"))
        .select("author", F.row_number().over(rank_window).alias("place"), "theme")
        .where(F.col("place") <= top_k)
    )


def _related_themes(history: DataFrame, themes: DataFrame) -> DataFrame:
    forward = F.struct(F.col("theme_a").alias("theme"), F.col("theme_b").alias("other"))
    backward = F.struct(
        F.col("theme_b").alias("theme"), F.col("theme_a").alias("other")
    )
    return (
        themes_sharing_users(history)
        .select(F.inline(F.array(forward, backward)), "shared_users")
        .join(themes, "theme")
        .select(
            "theme", "other", (F.col("shared_users") / F.col("members")).alias("share")
        )
    )


def _popular_themes(history: DataFrame, themes: DataFrame, top_k: int) -> DataFrame:
    """Return fallback scores for enough popular themes that ``top_k`` are new to each user."""
    candidate_counts = history.groupBy("author").agg(
        (F.count("*") + top_k).cast("int").alias("wanted")
    )
    candidate_counts, max_candidates = materialize_with_metric(
        candidate_counts, F.max("wanted")
    )
    popularity_order = [F.desc("members"), F.asc("theme")]
    top_themes = themes.orderBy(popularity_order).limit(max_candidates or 0)
    ranked_themes = top_themes.withColumn(
        "popularity", F.row_number().over(Window.orderBy(popularity_order))
    )
    user_ranks = candidate_counts.select(
        "author", F.explode(F.sequence(F.lit(1), "wanted")).alias("popularity")
    )
    hot_ranks = hot_keys(user_ranks, "popularity")
    candidates = lookup_join(
        user_ranks, ranked_themes, "popularity", hot=hot_ranks, spread_by="author"
    )
    return candidates.select("author", "theme", _FALLBACK_SCORE / F.col("popularity"))
