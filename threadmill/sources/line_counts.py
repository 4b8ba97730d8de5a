"""Count the lines of text files by key and find the first line number for each key.

Numbering every line would require materializing every line. Instead each line gets a *position*:
a single number that encodes its file, block and order in the block, and sorts like its line number.
One scan computes the count and minimum position per key and, as a second grouping set, the row
count per block. Only these aggregates are materialized and numbered.
"""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadmill.operators.skew import MAX_BROADCAST_ROWS
from threadmill.scratch import materialize
from threadmill.sources.parts import part_order

POSITION = "first_position"

# ``monotonically_increasing_id`` stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33
_BYTES_PER_FILE = 10**16


class LineCounts:
    """Line counts of ``df`` by theme and non-null ``key``. ``df`` must have block positions.

    ``counts`` has ``theme``, ``key``, ``lines``, ``distinct`` (the distinct count of
    ``distinct_col``, if given) and the ``POSITION`` of the key's first line. To exclude a line, set
    its key to null, since filtering it out would shift all later line numbers.
    """

    def __init__(
        self, df: DataFrame, key: str, distinct_col: str | None = None
    ) -> None:
        key_cols = [key, *([distinct_col] if distinct_col else [])]
        block_cols = ["_rank", "_block"]
        min_position = F.min(POSITION).alias(POSITION)
        totals_df = (
            _with_position(df)
            .groupingSets(
                [["theme", *key_cols], ["theme", *block_cols]],
                "theme",
                *key_cols,
                *block_cols,
            )
            .agg(F.count("*").alias("lines"), min_position)
        )
        if distinct_col:
            totals_df = totals_df.groupBy("theme", key, *block_cols).agg(
                F.sum("lines").alias("lines"),
                F.count(distinct_col).alias("distinct"),
                min_position,
            )
        self.saved = materialize(totals_df)
        self.counts = self.saved.where(F.col(key).isNotNull()).drop(*block_cols)

    def numbered(self) -> DataFrame:
        """Return the counts with ``first_line_no`` (1-based per theme) in place of the position."""
        running_total = F.sum("lines").over(
            Window.partitionBy("theme").orderBy(POSITION)
        )
        blocks_df = self.saved.where(F.col("_block").isNotNull()).select(
            "theme",
            _block_start().alias("_start"),
            (running_total - F.col("lines") + 1 - F.col(POSITION)).alias("_shift"),
        )
        counts_df = self.counts.withColumn("_start", _block_start())
        line_no = (
            (F.col(POSITION) + F.col("_shift")).cast("bigint").alias("first_line_no")
        )
        return counts_df.join(blocks_df, ["theme", "_start"]).select(
            *self.counts.columns[:-1], line_no
        )


def _with_position(df: DataFrame) -> DataFrame:
    """Add the position as a decimal, because ``min`` over a struct would require a sort."""
    file_names = sorted(
        {path.rpartition("/")[2] for path in df.inputFiles()}, key=part_order
    )
    columns = [
        pa.array(file_names, pa.string()),
        pa.array(range(len(file_names)), pa.int32()),
    ]
    file_ranks_df = df.sparkSession.createDataFrame(
        pa.table(columns, ["_file", "_rank"])
    )
    can_broadcast = len(file_names) <= MAX_BROADCAST_ROWS
    ranked_df = df.join(
        F.broadcast(file_ranks_df) if can_broadcast else file_ranks_df, "_file", "left"
    )
    file_rank = F.coalesce(
        "_rank", F.raise_error(F.concat("_file", F.lit(" was not listed")))
    )
    block_id = file_rank * F.lit(Decimal(_BYTES_PER_FILE)) + F.col("_block")
    position = (
        block_id * F.lit(Decimal(_ROWS_PER_TASK)) + F.col("_row") % _ROWS_PER_TASK
    )
    return ranked_df.withColumn(POSITION, position)


def _block_start() -> Column:
    return F.col(POSITION) - F.col(POSITION) % _ROWS_PER_TASK
