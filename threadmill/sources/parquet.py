"""Plain Parquet tables that a job overwrites in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.filesystem import replacing

_SLICES_PER_THEME = 16


def cluster_by_theme(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Cluster rows for writing so that a filter on ``theme`` skips most row groups.

    Each theme is salted into a few even slices. Rebalancing splits large slices and coalesces
    small ones, whereas a folder per theme would produce tens of thousands of tiny files.
    """
    salted_df = df.withColumn(
        "_slice", F.pmod(F.hash(*df.columns), F.lit(_SLICES_PER_THEME))
    )
    rebalanced_df = salted_df.hint("rebalance", "theme", "_slice").drop("_slice")
    return rebalanced_df.sortWithinPartitions("theme", *sort_cols)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a scan of the new table."""
    with replacing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
