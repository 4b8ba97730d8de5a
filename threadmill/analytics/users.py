"""User analytics: activity across themes, scores and flair history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.predicates import has_readable_body, is_user
from threadmill.functions.times import (
    day_number,
    has_valid_created_time,
    month_label,
    month_number,
)
from threadmill.operators import activity
from threadmill.operators.dedup import get_dated_first_records, get_first_records
from threadmill.operators.medians import with_middle_values
from threadmill.operators.runs import run_length_encode


def user_summary_across_themes(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute the ranked summary counts across all themes, plus each user's most active theme."""
    records = activity.filter_countable_comments(comments).select(
        "author", "theme", "link_id"
    )
    records = records.union(
        activity.filter_countable_posts(posts).select("author", "theme", F.lit(None))
    )
    theme_stats = (
        records.groupBy("author", "theme")
        .agg(F.count("*").alias("rows"), F.count("link_id").alias("comments"))
        .groupBy("author")
        .agg(
            F.sum(F.col("rows") - F.col("comments")).alias("post_count"),
            F.count("*").alias("theme_count"),
            F.min_by("theme", F.struct(-F.col("rows"), "theme")).alias("main_theme"),
        )
    )
    counts = activity.comment_counts(comments, activity.ALL_THEMES_KEYS)
    summary = activity.zero_fill(
        theme_stats.join(counts, "author", "left"), activity.COUNT_COLUMNS
    )
    return summary.select(
        "author", *activity.COUNT_COLUMNS, "theme_count", "main_theme"
    )


def top_users_by_month(comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the users who commented on the most distinct posts in each theme and month."""
    dated_comments = comments.where(has_valid_created_time()).withColumn(
        "month", month_number()
    )
    rank_window = Window.partitionBy("theme", "month").orderBy(
        F.desc("unique_posts"), F.desc("comment_count"), "author"
    )
    return (
        activity.comment_counts(dated_comments, ["theme", "month", "author"])
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .withColumn("year_month", month_label())
        .select(
            "theme", "year_month", "place", "author", "unique_posts", "comment_count"
        )
    )


def participation_inequality(comments: DataFrame) -> DataFrame:
    """Compute each theme's Gini coefficient, top 1% comment share and one-time user share.

    All metrics are derived from a histogram of users by comment count, which has at most
    roughly sqrt(2 * n) rows for a theme with n comments.
    """
    comment_count = F.col("comment_count")
    users = F.col("users")
    theme_window = Window.partitionBy("theme")
    cumulative_users = F.sum(users).over(theme_window.orderBy(comment_count))
    histogram = (
        activity.comment_counts(comments)
        .groupBy("theme", comment_count)
        .agg(F.count("*").alias("users"))
        .withColumns(
            {
                "below": cumulative_users - users,
                "above": F.sum(users).over(theme_window) - cumulative_users,
            }
        )
    )
    users_below = F.col("below")
    users_above = F.col("above")
    top_rank_cutoff = F.ceil((users_below + users + users_above) / 100)
    users_in_top = F.greatest(F.lit(0), F.least(users, top_rank_cutoff - users_above))
    total_users = F.sum(users)
    total_comments = F.sum(users * comment_count)
    # Across all pairs, a count is added once per smaller count and subtracted once per larger one.
    pairwise_diff_sum = F.sum(
        (users * comment_count).cast("decimal(19,0)") * (users_below - users_above)
    ).cast("double")
    return histogram.groupBy("theme").agg(
        total_users.alias("user_count"),
        total_comments.alias("comment_count"),
        (pairwise_diff_sum / total_users / total_comments).alias("gini"),
        (F.sum(users_in_top * comment_count) / total_comments).alias(
            "top_percent_share"
        ),
        (total(F.when(comment_count == 1, users)) / total_users).alias(
            "one_time_share"
        ),
    )


def user_score_profile(comments: DataFrame) -> DataFrame:
    """Report active period, total and median score, best comment and controversy per commenter."""
    deduped = get_dated_first_records(
        comments, "line_no", "author", "score", "controversiality"
    )
    user_comments = deduped.where(is_user())
    histogram = user_comments.groupBy("author", "score").agg(
        F.count("*").alias("rows"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
        F.min_by("id", "line_no").alias("first_id"),
        F.count_if(F.col("controversiality") == 1).alias("controversial"),
    )
    score_stats = (
        with_middle_values(histogram, ["author"], "score")
        .groupBy("author")
        .agg(
            F.sum("rows").alias("comment_count"),
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            total(F.col("score") * F.col("rows")).alias("score_sum"),
            F.avg("middle").alias("median_score"),
            F.max_by("first_id", "score").alias("best_comment_id"),
            F.sum("controversial").alias("controversial_count"),
        )
    )
    active_days = user_comments.groupBy("author").agg(
        F.count_distinct(day_number()).alias("active_days")
    )
    return score_stats.join(active_days, "author").select(
        *("author", "comment_count", "first_utc", "last_utc", "active_days"),
        *("score_sum", "median_score", "best_comment_id", "controversial_count"),
    )


def repetitive_accounts(
    comments: DataFrame, min_comments: int = 10, min_share: float = 0.5
) -> DataFrame:
    """Find frequent commenters who repeat one text in at least ``min_share`` of readable comments."""
    body_counts = (
        get_first_records(comments, "author", "body")
        .where(is_user() & has_readable_body())
        .groupBy("author", "body")
        .agg(F.count("*").alias("uses"))
    )
    account_stats = body_counts.groupBy("author").agg(
        F.sum("uses").alias("comment_count"),
        F.count("*").alias("distinct_bodies"),
        F.min(F.struct(-F.col("uses"), "body"))["body"].alias("top_body"),
        F.max("uses").alias("top_body_count"),
    )
    comment_count = F.col("comment_count")
    return account_stats.where(
        (comment_count >= min_comments)
        & (F.col("top_body_count") >= comment_count * min_share)
    )


def flair_history(comments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 flair history per theme and user, including periods with no flair."""
    flair = F.nullif("author_flair_text", F.lit("")).alias("flair")
    user_flairs = get_dated_first_records(
        comments, "line_no", "theme", "author", flair
    ).where(is_user())
    periods = run_length_encode(
        user_flairs.drop("id"),
        activity.PER_THEME_KEYS,
        ["created_utc", "line_no"],
        "flair",
    )
    return periods.select(
        "theme",
        "author",
        F.col("run_no").cast("int").alias("period_no"),
        "flair",
        F.col("start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("rows").alias("comment_count"),
    )
