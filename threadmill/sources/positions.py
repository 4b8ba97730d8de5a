"""Compute exact line numbers for text files that are read in parallel.

A task knows only the order of the lines in its own block of a file. :func:`with_block_position`
records that order during the scan, and :func:`number_lines` later converts it to line numbers using
the row count of each block. In between, the caller parses and projects the rows, so the text is
read once and only the required columns are materialized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem
from threadmill.scratch import materialize, materialize_with_count
from threadmill.sources.layout import decode_theme_column

# Identifies a run of consecutive lines read by one task. Run IDs sort in line order.
RUN = "line_run"

_BLOCK_COLUMNS = ["_file", "_block"]
_MAX_BROADCAST_BLOCKS = 2_000_000


def theme_from_file_path(spark: SparkSession, root: str) -> Column:
    """Derive a scanned row's theme from the first folder below ``root`` in its file path."""
    prefix = FileSystem(spark, root).uri(root).rstrip("/") + "/"
    relative_path = F.substr(F.col("_metadata.file_path"), F.lit(len(prefix) + 1))
    folder = F.replace(
        F.substring_index(relative_path, "/", 1), F.lit("%25"), F.lit("%")
    )
    return decode_theme_column(folder)


def with_block_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's file name, block offset and row ID. Apply this directly to a file scan."""
    return scan_df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_block": F.col("_metadata.file_block_start"),
            "_row": F.monotonically_increasing_id(),
        }
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and replace its block position with ``line_no``, 1-based per theme.

    Rows must not be filtered out after the position is added. The window and the small side of
    the join have one row per block, not per line. When that side is broadcast, the result also has
    a ``RUN`` column, which allows writing in line order without a shuffle.
    """
    materialized_df = materialize(df, dense=True)
    blocks_df = materialized_df.groupBy("theme", *_BLOCK_COLUMNS).agg(
        F.count("*").alias("lines"), F.min("_row").alias("first_row")
    )
    part_number = F.regexp_extract("_file", r"\Apart-(\d+)", 1).try_cast("bigint")
    block_window = Window.partitionBy("theme").orderBy(part_number, *_BLOCK_COLUMNS)
    lines_before = F.sum("lines").over(block_window) - F.col("lines")
    offsets_df, block_count = materialize_with_count(
        blocks_df.select(
            "theme", *_BLOCK_COLUMNS, "first_row", lines_before.alias("_before")
        )
    )
    can_broadcast = block_count <= _MAX_BROADCAST_BLOCKS
    line_no = F.col("_before") + F.col("_row") - F.col("first_row") + 1
    run_id = F.concat(F.lpad("_before", 15, "0"), F.lit("x"), F.lpad("_split", 15, "0"))
    numbered_df = (
        materialized_df.withColumn("_split", F.col("_metadata.file_block_start"))
        .join(
            F.broadcast(offsets_df) if can_broadcast else offsets_df,
            ["theme", *_BLOCK_COLUMNS],
        )
        .select(line_no.alias("line_no"), "*", run_id.alias(RUN))
        .drop(*_BLOCK_COLUMNS, "_row", "first_row", "_before", "_split")
    )
    return numbered_df if can_broadcast else numbered_df.drop(RUN)
