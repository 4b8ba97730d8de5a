"""Compute exact medians without moving all of a group's records to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_middle_values(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add a ``middle`` column whose average over a group is the group's median.

    ``histogram`` has one row per group and distinct ``value_col`` value, with its frequency in
    ``rows``. ``middle`` holds the value on the one or two rows covering the median ranks and is
    null elsewhere. Null values are not ranked. The window processes only distinct values,
    regardless of the group's record count.
    """
    weight = F.when(F.col(value_col).isNotNull(), F.col("rows")).otherwise(0)
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
    group_size = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_median_row = (2 * (running_count - weight) <= group_size) & (
        group_size <= 2 * running_count
    )
    return histogram.withColumn(
        "middle", F.when(is_median_row, F.col(value_col).cast("double"))
    )
