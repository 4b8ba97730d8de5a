"""Stream-stream join of comments to posts, regardless of arrival order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadmill.filesystem import FileSystem, replacing
from threadmill.functions.ids import POST_PREFIX, post_key
from threadmill.functions.times import HOUR, has_valid_created_time, period_number
from threadmill.streaming.duplicates import (
    deduplicate_within_batches,
    deduplicate_stream,
)
from threadmill.streaming.runner import (
    get_checkpoint_path,
    start_append_stream,
    state_partitions,
)

_SCHEMA = "post_id string, comment_id string, delay_seconds bigint"
_MIN_SALT_COUNT = 4


def start_early_comments(
    comments: DataFrame,
    posts: DataFrame,
    output: str,
    salts: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each comment created within an hour of its post to ``output`` exactly once.

    The join key combines the thread, the hour bucket and one of ``salts`` salt values, which
    spreads a hot thread's state across partitions. Each post is replicated for every salt in its
    own hour and the next, so the default salt count is the square root of the partition count.
    The count is persisted with the output: a restart reuses it regardless of cluster size and
    rejects a different value.

    Comments are shuffled only once, for the join. Any remaining duplicates produce identical
    matches, which are deduplicated afterwards. Posts are deduplicated first to avoid join fan-out.
    """
    salts = _get_or_init_salt_count(comments.sparkSession, output, salts)
    is_valid = F.col("id").isNotNull() & has_valid_created_time()
    valid_comments = comments.where(is_valid & F.col("link_id").startswith(POST_PREFIX))
    comment_events = deduplicate_within_batches(
        valid_comments.select("link_id", "id", "created_utc")
    ).select(
        "link_id",
        F.col("id").alias("comment_id"),
        F.col("created_utc").alias("written"),
    )
    # A slot encodes the hour bucket and the salt as a single integer.
    first_slot = period_number(HOUR) * salts
    salted_posts = deduplicate_stream(
        posts.where(is_valid).select("id", "created_utc")
    ).select(
        "id",
        F.col("created_utc").alias("posted"),
        F.explode(F.sequence(first_slot, first_slot + 2 * salts - 1)).alias("slot"),
    )
    # Compute the key in the join condition to avoid shuffling it as an extra column.
    comment_slot = period_number(HOUR, "written") * salts + F.pmod(
        F.hash("comment_id"), F.lit(salts)
    )
    delay = F.col("written") - F.col("posted")
    matches = (
        comment_events.join(
            salted_posts,
            (F.col("link_id") == post_key()) & (comment_slot == F.col("slot")),
        )
        .where(delay.between(0, HOUR))
        .select(
            F.col("id").alias("post_id"), "comment_id", delay.alias("delay_seconds")
        )
    )
    return start_append_stream(deduplicate_stream(matches), output, interval)


def read_early_comments(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches committed so far."""
    return spark.read.schema(_SCHEMA).parquet(output)


def _get_or_init_salt_count(
    spark: SparkSession, output: str, requested: int | None
) -> int:
    """Return the persisted salt count, initializing it on the first run.

    The count must not change, or new comments would fail to match posts already in the join state.
    """
    if requested is not None and requested < 1:
        raise ValueError("salts must be at least 1")
    fs = FileSystem(spark, output)
    path = f"{output}/_salts"
    if not fs.exists(path):
        # Default to the minimum for an existing checkpoint with no recorded salt count.
        num_partitions = (
            1 if fs.exists(get_checkpoint_path(output)) else state_partitions(spark)
        )
        with replacing(spark, path) as staging_path:
            fs.write_text(
                staging_path,
                str(requested or max(_MIN_SALT_COUNT, math.isqrt(num_partitions))),
            )
    salts = int(fs.read_text(path))
    if requested not in (None, salts):
        raise ValueError(f"{output} was started with {salts} salts, not {requested}")
    return salts
