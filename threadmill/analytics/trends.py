"""Activity trends over time. Records without a valid creation time are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.predicates import is_user
from threadmill.functions.times import (
    day_number,
    has_valid_created_time,
    label_months,
    month_label,
    month_number,
)
from threadmill.operators.dedup import get_dated_first_records


def user_appearances(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Select ``theme``, ``author`` and ``created_utc`` from timestamped, user-authored records."""
    columns = ["theme", "author", "created_utc"]
    return (
        comments.select(*columns)
        .union(posts.select(*columns))
        .where(is_user() & has_valid_created_time())
    )


def activity_rollup(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Total comments, posts, score and distinct users by theme and month. Null marks a subtotal."""

    def select_facts(records: DataFrame, is_post: bool) -> DataFrame:
        return get_dated_first_records(records, "theme", "author", "score").select(
            "theme",
            month_number().alias("month"),
            F.when(is_user(), F.col("author")).alias("user"),
            "score",
            F.lit(is_post).alias("is_post"),
        )

    # The cube expands its input fourfold, so pre-aggregate by theme, month and user.
    per_user = (
        select_facts(comments, False)
        .union(select_facts(posts, True))
        .groupBy("theme", "month", "user")
        .agg(
            F.count_if(~F.col("is_post")).alias("comments"),
            F.count_if("is_post").alias("posts"),
            F.sum("score").alias("score"),
        )
    )
    cube = per_user.cube("theme", "month").agg(
        F.sum("comments").alias("comment_count"),
        F.sum("posts").alias("post_count"),
        total("score").alias("score_sum"),
        F.count_distinct("user").alias("user_count"),
    )
    return with_grand_total(cube)


def with_grand_total(cube: DataFrame) -> DataFrame:
    """Label a cube's months and add an all-zero grand total row if the cube is empty."""
    measures = cube.columns[2:]
    placeholder_row = cube.sparkSession.range(1, numPartitions=1).select()
    padded = cube.unionByName(placeholder_row, allowMissingColumns=True)
    merged = padded.groupBy("theme", "month").agg(
        *(total(name).alias(name) for name in measures)
    )
    return label_months(merged)


def cohort_retention(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute monthly retention, with cohorts defined by a user's first active month in a theme."""
    user_months = user_appearances(comments, posts).select(
        "theme", "author", month_number().alias("month")
    )
    months_since = (F.col("month") - F.col("cohort")).alias("months_since")
    cohort_users = F.max("active_users").over(Window.partitionBy("theme", "cohort"))
    return (
        user_months.distinct()
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("theme", "author"))
        )
        .groupBy("theme", "cohort", months_since)
        .agg(F.count("*").alias("active_users"))
        .select(
            "theme",
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "active_users",
            cohort_users.alias("cohort_users"),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def rolling_active_users(
    comments: DataFrame, posts: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count exact distinct users per theme, daily and over trailing ``window_sizes`` (in days).

    A user enters a window on an active day (+1) and exits one window length later (-1) unless
    they return first. A running sum of these deltas avoids exploding each day into every window.
    """
    user_days = user_appearances(comments, posts).select(
        "theme", "author", day_number().alias("day")
    )
    day = F.col("day")
    user_window = Window.partitionBy("theme", "author").orderBy("day")
    gaps = user_days.distinct().withColumns(
        {
            "since": day - F.lag(day).over(user_window),
            "until": F.lead(day).over(user_window) - day,
        }
    )

    def build_event(event_day: Column, size: int, delta: int) -> Column:
        return F.struct(
            event_day.alias("day"),
            F.lit(size).alias("span"),
            F.lit(delta).alias("change"),
        )

    def gap_exceeds(gap_col: str, size: int) -> Column:
        return F.col(gap_col).isNull() | (F.col(gap_col) > size)

    window_sizes = sorted({1, *window_sizes})
    events = [build_event(day, 1, 1), build_event(day + 1, 1, -1)]
    for size in window_sizes[1:]:
        events.append(F.when(gap_exceeds("since", size), build_event(day, size, 1)))
        events.append(
            F.when(gap_exceeds("until", size), build_event(day + size, size, -1))
        )

    count_cols = {size: f"users_{size}d" for size in window_sizes}
    daily_deltas = (
        gaps.select("theme", F.inline(F.array(*events)))
        .where(day.isNotNull())
        .groupBy("theme", "day")
        .agg(
            *(
                total(F.when(F.col("span") == s, F.col("change"))).alias(count_cols[s])
                for s in window_sizes
            )
        )
    )
    cumulative_window = Window.partitionBy("theme").orderBy("day")
    return daily_deltas.select(
        "theme",
        F.date_from_unix_date(day).alias("utc_day"),
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in count_cols.values()
        ),
    ).where(F.col("users_1d") > 0)


def activity_spikes(
    comments: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_comments: int = 20,
) -> DataFrame:
    """Detect daily comment spikes per theme against a trailing baseline, including empty days."""
    daily_counts = (
        get_dated_first_records(comments, "theme")
        .groupBy("theme", day_number().alias("day"))
        .agg(F.count("*").alias("comment_count"))
    )
    theme_window = Window.partitionBy("theme").orderBy("day")
    baseline_window = theme_window.rangeBetween(-baseline_days, -1)
    count = F.col("comment_count").cast("decimal(13,0)")
    baseline_sums = daily_counts.withColumns(
        {
            "age": F.col("day") - F.min("day").over(theme_window),
            "sum": F.coalesce(F.sum(count).over(baseline_window), F.lit(0)).cast(
                "decimal(16,0)"
            ),
            "squares": F.coalesce(F.sum(count * count).over(baseline_window), F.lit(0)),
        }
    )
    # Scale by the number of days instead of dividing, so the comparison is exact at the threshold.
    scaled_excess = baseline_days * count - F.col("sum")
    scaled_variance = baseline_days * F.col("squares") - F.col("sum") * F.col("sum")
    is_eligible = (F.col("age") >= baseline_days) & (count >= min_comments)
    is_spike = (scaled_excess > 0) & (
        scaled_excess * scaled_excess > z_threshold**2 * scaled_variance
    )
    return baseline_sums.where(is_eligible & is_spike).select(
        "theme",
        F.date_from_unix_date("day").alias("utc_day"),
        "comment_count",
        (F.col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )
