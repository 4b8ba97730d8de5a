"""Thread analytics. Posts and comments are deduplicated by id, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadmill.functions.aggregates import total
from threadmill.functions.ids import (
    is_reply_to_comment,
    is_reply_to_post,
    comment_key,
    post_key,
)
from threadmill.functions.predicates import has_link_id, has_readable_body, is_user
from threadmill.functions.times import HOUR, label_months, month_number
from threadmill.operators.activity import zero_fill
from threadmill.operators.dedup import get_dated_first_records, get_first_records
from threadmill.operators.medians import with_middle_values
from threadmill.operators.replies import join_parent, join_post
from threadmill.operators.skew import hot_keys, lookup_join


def thread_stats(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each thread's size and how many site-reported comments the archive is missing."""
    count_cols = ["comment_count", "top_level_count", "commenters"]
    deduped_comments = get_first_records(
        comments,
        "link_id",
        "created_utc",
        F.when(is_user(), F.col("author")).alias("user"),
        (F.col("parent_id") == F.col("link_id")).alias("is_top_level"),
    )
    comment_stats = deduped_comments.groupBy("link_id").agg(
        F.count("*").alias("comment_count"),
        F.count_if("is_top_level").alias("top_level_count"),
        F.count_distinct("user").alias("commenters"),
        F.max("created_utc").alias("last_comment_utc"),
    )
    deduped_posts = get_first_records(posts, "theme", "num_comments").withColumn(
        "link_id", post_key()
    )
    return zero_fill(
        deduped_posts.join(comment_stats, "link_id", "left"), count_cols
    ).select(
        F.col("id").alias("post_id"),
        "theme",
        *count_cols,
        "last_comment_utc",
        F.try_subtract("num_comments", "comment_count").alias("missing_comments"),
    )


def comments_with_context(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Enrich each comment with its post's title and author and its parent's author."""
    deduped = get_first_records(
        comments, "theme", "author", "link_id", "parent_id", "created_utc"
    )
    with_parent = join_parent(deduped, comments, "author")
    enriched = join_post(with_parent, comments, posts, "title", "author", "created_utc")
    by_post_author = is_user() & (F.col("author") == F.col("post_author"))
    return enriched.select(
        *("id", "theme", "author", "link_id", "post_title", "post_author"),
        F.try_subtract("created_utc", "post_created_utc").alias("seconds_after_post"),
        "parent_author",
        F.coalesce(by_post_author, F.lit(False)).alias("by_post_author"),
    )


def top_comments_per_post(comments: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each thread's highest-scoring readable comments, breaking ties by earliest line.

    Spark applies the limit within each task before the shuffle, so large threads do not cause skew.
    """
    rank_window = Window.partitionBy("link_id").orderBy(F.desc("score"), "line_no")
    return (
        get_first_records(comments, "line_no", "link_id", "author", "score", "body")
        .where(has_link_id() & F.col("score").isNotNull() & has_readable_body())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("link_id", "place", "id", "author", "score", "body")
    )


def first_response_times(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Report posts answered by another user and time to first response, by theme and month."""
    deduped_posts = get_dated_first_records(posts, "theme", "author").select(
        post_key().alias("link_id"),
        "theme",
        month_number().alias("month"),
        F.col("author").alias("post_author"),
        F.col("created_utc").alias("posted"),
    )
    replies = get_dated_first_records(comments, "link_id", "author").where(is_user())
    response_time = F.col("created_utc") - F.col("posted")
    responses = (
        lookup_join(
            replies,
            deduped_posts,
            "link_id",
            hot=hot_keys(comments, "link_id"),
            spread_by="id",
        )
        .where((response_time >= 0) & ~F.equal_null("author", "post_author"))
        .select("theme", "month", "link_id", response_time.alias("wait"))
    )
    histogram = (
        responses.union(deduped_posts.select("theme", "month", "link_id", F.lit(None)))
        .groupBy("theme", "month", "link_id")
        .agg(F.min("wait").alias("wait"))
        .groupBy("theme", "month", "wait")
        .agg(F.count("*").alias("rows"))
    )
    monthly_stats = (
        with_middle_values(histogram, ["theme", "month"], "wait")
        .groupBy("theme", "month")
        .agg(
            F.sum("rows").alias("post_count"),
            total(F.when(F.col("wait").isNotNull(), F.col("rows"))).alias("answered"),
            total(F.when(F.col("wait") <= HOUR, F.col("rows"))).alias("within_hour"),
            F.avg("middle").alias("median_wait"),
        )
    )
    return label_months(monthly_stats)


def reply_edges(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Build user-to-user edges per theme, with comment and post reply counts and total score."""
    user_comments = get_first_records(
        comments, "theme", "author", "parent_id", "score"
    ).where(is_user())
    parent_authors = (
        user_comments.select(comment_key(), "author")
        .union(
            get_first_records(posts, "author")
            .where(is_user())
            .select(post_key(), "author")
        )
        .toDF("parent_id", "to_author")
    )
    hot_parent_ids = hot_keys(comments, "parent_id")
    return (
        lookup_join(
            user_comments,
            parent_authors,
            "parent_id",
            hot=hot_parent_ids,
            spread_by="id",
        )
        .where(F.col("author") != F.col("to_author"))
        .groupBy("theme", F.col("author").alias("from_author"), "to_author")
        .agg(
            F.count_if(is_reply_to_comment()).alias("comment_replies"),
            F.count_if(is_reply_to_post()).alias("post_replies"),
            total("score").alias("score_sum"),
        )
    )
