"""Keep the most recent crawl of each comment, unlike the stored table, which keeps the first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from threadmill.operators.dedup import last_by
from threadmill.schemas import COMMENTS
from threadmill.sources.keyed_table import KeyedTable

_KEY_COLUMNS = ["theme", "id"]
_SCHEMA = StructType([StructField("delivery", IntegerType()), *COMMENTS.cleaned_schema])


def latest_comments(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path`` that :func:`merge_delivery` maintains."""
    return KeyedTable(spark, path, _SCHEMA, _KEY_COLUMNS)


def merge_delivery(comments: DataFrame, path: str, delivery: int) -> KeyedTable:
    """Upsert the cleaned ``comments`` of a numbered delivery, dropping rows with a null id.

    The row with the highest ``retrieved_on`` is kept, with ties broken by latest delivery, then
    latest line. Only the key and those three columns are read from the existing rows, and only
    inserted or updated rows are written.
    """
    table = latest_comments(comments.sparkSession, path)
    incoming = comments.where(F.col("id").isNotNull()).withColumn(
        "delivery", F.lit(delivery)
    )
    existing = table.read().select(
        *_KEY_COLUMNS, _recency_key().alias("stored_recency")
    )
    candidates = last_by(incoming, _KEY_COLUMNS, _recency_key()).join(
        existing, _KEY_COLUMNS, "left"
    )
    is_newer = F.col("stored_recency").isNull() | (
        _recency_key() > F.col("stored_recency")
    )
    table.merge(candidates.where(is_newer), f"delivery-{delivery}")
    return table


def _recency_key() -> Column:
    # Spark sorts NaN above all numbers, so map it to null to rank unknown crawl times lowest.
    crawl_time = F.when(~F.isnan("retrieved_on"), F.col("retrieved_on"))
    return F.struct(crawl_time.alias("crawled"), "delivery", "line_no")
