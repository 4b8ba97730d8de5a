"""Read user-supplied lists of authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.sources.positions import number_lines, with_block_position


def read_names(spark: SparkSession, path: str) -> DataFrame:
    """Read ``request_id`` and ``author`` from a ``.parquet`` table or a one-name-per-line file."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema("request_id bigint, author string").parquet(path)
    lines_df = spark.read.text(path).select(
        F.lit(path).alias("theme"), F.col("value").alias("author")
    )
    numbered_df = number_lines(with_block_position(lines_df))
    return numbered_df.select(F.col("line_no").alias("request_id"), "author")
