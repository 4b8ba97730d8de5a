"""Format doubles for text output, where Spark would write epoch 1644112095 as ``1.644112095E9``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_exact_integer(value: Column) -> Column:
    """Cast a double to bigint if the cast is lossless; otherwise return null."""
    int_value = value.try_cast("bigint")
    return F.when(int_value == value, int_value)


def format_double(value: Column) -> Column:
    """Format a double as a string, avoiding scientific notation for whole numbers."""
    fixed_point_text = F.concat(to_exact_integer(value).cast("string"), F.lit(".0"))
    return F.coalesce(fixed_point_text, value.cast("string"))
