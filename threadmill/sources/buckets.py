"""Bucketed Parquet files that can be joined on the bucket key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each read or write temporarily registers
an external table. Dropping the table keeps the files and leaves no metadata in the catalog.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmill.filesystem import FileSystem


@dataclass(frozen=True)
class BucketSpec:
    """Bucketing on ``keys`` into ``count`` buckets, using the same hash as Spark's shuffles."""

    count: int
    keys: Sequence[str]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if it is redundant."""
        return df.repartition(self.count, *self.keys)

    def write(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str],
        options: Mapping[str, str],
    ) -> None:
        """Write the output of :meth:`arrange` as one sorted file per bucket and table partition."""
        df = df.select(*df.drop(*partition_by).columns, *partition_by)
        layout = (
            f"PARTITIONED BY ({', '.join(partition_by)}) CLUSTERED BY ({', '.join(self.keys)}) "
            f"SORTED BY ({', '.join(sort_by)}) INTO {self.count} BUCKETS"
        )
        schema = ", ".join(map(" ".join, df.dtypes))
        with _temporary_table(df.sparkSession, path, schema, layout, options) as name:
            df.write.insertInto(name)

    def read(
        self, spark: SparkSession, base: str, folders: list[str], schema: str
    ) -> DataFrame:
        """Recursively read the given ``folders`` under ``base``, with one partition per bucket."""
        layout = f"CLUSTERED BY ({', '.join(self.keys)}) INTO {self.count} BUCKETS"
        pattern = f"{base}/{{{','.join(folders)}}}"
        with _temporary_table(
            spark, pattern, schema, layout, {"recursiveFileLookup": "true"}
        ) as name:
            return spark.table(name)


@contextmanager
def _temporary_table(
    spark: SparkSession, path: str, schema: str, layout: str, options: Mapping[str, str]
) -> Iterator[str]:
    name = f"spark_catalog.default.threadmill_{uuid.uuid4().hex}"
    options_sql = ", ".join(f"'{key}' = '{value}'" for key, value in options.items())
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet OPTIONS ({options_sql}) {layout} LOCATION :at",
        args={"at": FileSystem(spark, path).qualified(path)},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
