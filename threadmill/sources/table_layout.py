"""Physical layout of a stored batch, designed so that each query pattern skips most files.

* Themes are hashed into 16 **partitions** (the ``shelf`` column), so a query for a theme reads just
  one. Partitioning by theme itself would create tens of thousands of small files per load.
* Each partition has one file per **bucket** of theme and id, so a load finds existing ids without
  shuffling them, and a point lookup opens one file. Every theme, whatever its size, is
  distributed across all buckets.
* Files are sorted by theme and author and have a **Bloom filter** on the author, so Parquet skips
  the row groups of other themes and authors.
"""

from __future__ import annotations

import math
import zlib

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem
from threadmill.session import shuffle_partitions
from threadmill.sources.buckets import BucketSpec
from threadmill.sources.manifest import StoredBatch

SHELVES = 16
KEYS = ["theme", "id", "spread"]
KEY_SCHEMA = "theme string, id string, spread bigint"
RESERVE = "_reserve/rows"

# A task holds its bucket twice: sorted by id for deduplication and by author for writing.
ROWS_PER_BUCKET = 500_000
# A smaller batch still gets up to this many buckets, so that it is not written by a single task.
_FEW_BUCKETS, _FEWEST_ROWS_PER_BUCKET = 8, 20_000
_SHELF_AND_BUCKET = r"/shelf=(\d+)/[^/]*_(\d+)\.[^/]*\z"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.bloom.filter.enabled#author": "true",
    # Parquet does not write Bloom filters for dictionary-encoded columns.
    "parquet.enable.dictionary#author": "false",
    # Each row group gets the smallest filter, of twelve sizes up to 1 MB, that fits its authors.
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#author": "12",
}


def shelf_of(theme: str) -> int:
    """Return the theme's hash partition, which is the same in every batch."""
    return zlib.crc32(theme.encode()) % SHELVES


def shelf() -> Column:
    """Return the ``shelf`` partition column, the Spark equivalent of :func:`shelf_of`."""
    return (F.crc32(F.coalesce("theme", F.lit("")).cast("binary")) % SHELVES).alias(
        "shelf"
    )


def with_salt(rows: DataFrame) -> DataFrame:
    """Add the ``spread`` salt column, which keeps null-id rows distinct and avoids bucket skew."""
    return rows.withColumn(
        "spread", F.when(F.isnull("id"), F.col("line_no")).otherwise(0)
    )


def row_partition_id(buckets: Column) -> Column:
    """Compute a row's combined bucket and partition id from its ``KEYS`` and the bucket count."""
    return F.pmod(F.hash(*KEYS), buckets) * SHELVES + shelf()


def file_partition_id() -> Column:
    """Derive :func:`row_partition_id` from the source file path. Filtering on it prunes files."""
    partition, bucket = (
        F.regexp_extract("_metadata.file_path", _SHELF_AND_BUCKET, group).try_cast(
            "bigint"
        )
        for group in (1, 2)
    )
    return bucket * SHELVES + partition


def choose_bucket_spec(spark: SparkSession, rows: int) -> BucketSpec:
    """Choose a power-of-two bucket count for ``rows``, capped at the shuffle partition count."""
    target_buckets = max(
        1, rows / ROWS_PER_BUCKET, min(_FEW_BUCKETS, rows / _FEWEST_ROWS_PER_BUCKET)
    )
    return BucketSpec(
        min(2 ** math.ceil(math.log2(target_buckets)), shuffle_partitions(spark)), KEYS
    )


def write_batch(
    rows: DataFrame, count: int, path: str, loads: list[str]
) -> StoredBatch:
    """Write up to ``count`` rows with their ``KEYS``, hiding ``is_reserve`` rows from readers.

    The row count is observed during the write, so later rewrites can size buckets without a scan.
    """
    spark = rows.sparkSession
    temp_path = f"{path}.written"
    observation = Observation()
    spec = choose_bucket_spec(spark, count)
    fs = FileSystem(spark, path)
    observed_df = spec.arrange(rows).observe(observation, F.count("*").alias("rows"))
    output_df = observed_df.withColumn("shelf", shelf())
    spec.write(
        output_df,
        temp_path,
        ["is_reserve", "shelf"],
        ["theme", "author"],
        _PARQUET_OPTIONS,
    )

    fs.write_text(f"{temp_path}/is_reserve=false/_SUCCESS", "")
    fs.rename(f"{temp_path}/is_reserve=false", path)
    if has_reserve := fs.exists(f"{temp_path}/is_reserve=true"):
        fs.rename(f"{temp_path}/is_reserve=true", f"{path}/{RESERVE}")
    partitions = sorted(int(name.removeprefix("shelf=")) for name in fs.names_in(path))
    folder = path.rpartition("/")[2]
    count = observation.get["rows"]
    return StoredBatch(
        folder, loads, count, spec.count, partitions, has_reserve, fs.size(path)
    )
