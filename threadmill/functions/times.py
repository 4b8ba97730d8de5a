"""UTC calendar values derived from ``created_utc``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400

# Dumps use 0 and negative numbers for "unknown"; valid timestamps fit in 32 bits.
MIN_VALID_TIME = 1
MAX_VALID_TIME = 2**32 - 1


def is_valid_time(epoch_seconds: Column) -> Column:
    return epoch_seconds.between(MIN_VALID_TIME, MAX_VALID_TIME)


def has_valid_created_time() -> Column:
    """Check that ``created_utc`` is valid, which is a precondition for the functions below."""
    return is_valid_time(F.col("created_utc"))


def period_number(period_seconds: int, time_col: str = "created_utc") -> Column:
    """Return the number of complete periods between the epoch and ``time_col``."""
    return F.call_function("div", F.col(time_col), F.lit(period_seconds))


def day_number() -> Column:
    return period_number(DAY).try_cast("int")


def month_number() -> Column:
    """Return months since January 1970, which is cheaper to group by and subtract than a label."""
    created_date = F.date_from_unix_date(day_number())
    return (F.year(created_date) - 1970) * 12 + F.month(created_date) - 1


def month_label(month_col: str = "month") -> Column:
    """Format a column of month numbers as ``yyyy-MM``."""
    month_start = F.add_months(F.date_from_unix_date(F.lit(0)), F.col(month_col))
    return F.substring(month_start.cast("string"), 1, 7)


def label_months(df: DataFrame) -> DataFrame:
    """Replace the numeric ``month`` column with a ``year_month`` label, preserving column order."""
    return df.withColumn("month", month_label()).withColumnRenamed(
        "month", "year_month"
    )
