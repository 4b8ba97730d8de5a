"""Reports on user overlap between themes and post overlap between commenters."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.functions.predicates import is_user
from threadmill.operators.activity import all_users, filter_countable_comments
from threadmill.operators.overlap import themes_sharing_users, users_sharing_posts
from threadmill.scratch import materialize


def theme_overlap(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the shared user count and Jaccard index for each pair of overlapping themes."""
    theme_users = materialize(all_users(comments, posts).where(is_user()))
    user_counts = theme_users.groupBy("theme").count()
    return (
        themes_sharing_users(theme_users)
        .join(user_counts.toDF("theme_a", "users_a"), "theme_a")
        .join(user_counts.toDF("theme_b", "users_b"), "theme_b")
        .select("theme_a", "theme_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", _jaccard_index("shared_users", "users_a", "users_b"))
    )


def co_commenter_pairs(comments: DataFrame, least_shared: int = 5) -> DataFrame:
    """Return all pairs of users who commented on at least ``least_shared`` of the same posts."""
    min_overlap = F.lit(least_shared)
    return users_sharing_posts(
        _visits(comments), lambda _: min_overlap, lambda _a, _b: min_overlap
    )


def similar_users(
    comments: DataFrame, least_jaccard: Fraction = Fraction(1, 2), least_posts: int = 5
) -> DataFrame:
    """Return pairs of users who comment on nearly the same posts, such as alternate accounts.

    Candidates are pruned by thread size rather than by hashing, so there are no false negatives.
    """
    numerator, denominator = least_jaccard.as_integer_ratio()

    def min_overlap_for_pair(post_count_a: Column, post_count_b: Column) -> Column:
        return F.ceil(
            (post_count_a + post_count_b) * numerator / (numerator + denominator)
        )

    def min_overlap_for_user(post_count: Column) -> Column:
        min_candidate_posts = F.greatest(
            F.lit(least_posts), F.ceil(post_count * numerator / denominator)
        )
        return F.when(
            post_count >= least_posts,
            min_overlap_for_pair(post_count, min_candidate_posts),
        )

    pairs = users_sharing_posts(
        _visits(comments), min_overlap_for_user, min_overlap_for_pair
    )
    jaccard = _jaccard_index("shared_posts", "posts_a", "posts_b").alias("jaccard")
    return pairs.select("author_a", "author_b", "shared_posts", jaccard)


def _visits(comments: DataFrame) -> DataFrame:
    return filter_countable_comments(comments).select("author", "link_id").distinct()


def _jaccard_index(overlap_col: str, size_a_col: str, size_b_col: str) -> Column:
    return F.col(overlap_col) / (
        F.col(size_a_col) + F.col(size_b_col) - F.col(overlap_col)
    )
