"""Aggregate expressions shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows in the group for which ``condition`` is true."""
    return F.count_if(condition) / F.count("*")
