"""Integrity checks for the stored tables, e.g. after a copy, a restore or an external change.

Parquet has no key constraints, and loads and lookups prune files that should not contain a row. A
missing or unexpected file therefore causes wrong results instead of an error. This read-only job
validates the keys of all rows against the manifest, without scanning the text columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.filesystem import FileSystem
from threadmill.functions.aggregates import total
from threadmill.sources import table_layout as layout
from threadmill.sources.archive import union_by_kind
from threadmill.sources.layout import store_path, table_path
from threadmill.sources.manifest import StoredBatch
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store

FAULT_COLUMNS = (
    "changed_bytes",
    "misplaced_rows",
    "foreign_rows",
    "erased_rows",
    "repeated_rows",
    "orphaned_copies",
)

_KEY_COLUMNS = f"{layout.KEY_SCHEMA}, author string, load_id string"
_BATCH_SCHEMA = pa.schema(
    {
        "batch": pa.string(),
        "buckets": pa.int32(),
        "loads": pa.list_(pa.string()),
        "changed_bytes": pa.int64(),
    }
)


class DamagedStoreError(ValueError):
    """Raised when a stored batch no longer matches its committed state."""


def verify_tables(spark: SparkSession, root: str) -> DataFrame:
    """Report ``stored_rows``, ``reserve_rows`` and violations for each ``batch`` of both tables.

    ===================  ======================================================================
    ``changed_bytes``    change in total file size since the commit, negative if it shrank
    ``misplaced_rows``   rows in the wrong partition or bucket, where lookups miss them
    ``foreign_rows``     rows from a load that was rolled back or is not listed for the batch
    ``erased_rows``      rows by an erased author, or duplicates of an erased record
    ``repeated_rows``    extra rows for an id, attributed to the last batch that stores it
    ``orphaned_copies``  duplicates in the reserve whose stored row no longer exists
    ===================  ======================================================================

    ``is_sound`` is true if all six are 0. Corrupt files are skipped in batches whose size has
    changed, and fail the job otherwise. Raises ``FileNotFoundError`` if ``root`` has no store.
    """
    if not FileSystem(spark, root).exists(store_path(root)):
        raise FileNotFoundError(f"{root} has no stored tables")
    tables = Store(spark, root).tables()
    return union_by_kind(
        lambda kind: _verify_table(spark, table_path(root, kind), tables[kind])
    )


def require_integrity(report: DataFrame) -> None:
    """Raise :class:`DamagedStoreError`, naming the first corrupt batch, if there is one."""
    corrupt_df = report.where(~F.col("is_sound"))
    count, first = corrupt_df.agg(
        F.count("*"), F.min(F.struct("kind", "batch"))
    ).first()
    if count:
        raise DamagedStoreError(
            f"{count} damaged batch(es), such as {first.batch} of {first.kind}"
        )


def _verify_table(spark: SparkSession, path: str, table: RecordTable) -> DataFrame:
    fs, state = FileSystem(spark, path), table.state
    size_deltas = {
        batch.folder: _size_delta_bytes(fs, path, batch) for batch in state.batches
    }
    batch_metadata = [
        {
            "batch": batch.folder,
            "buckets": batch.buckets,
            "loads": sorted(set(batch.loads).intersection(state.loads)),
            "changed_bytes": size_deltas[batch.folder],
        }
        for batch in state.batches
    ]
    batches = spark.createDataFrame(pa.Table.from_pylist(batch_metadata, _BATCH_SCHEMA))
    changed = [batch for batch in state.batches if size_deltas[batch.folder]]
    unchanged = [batch for batch in state.batches if not size_deltas[batch.folder]]
    keys_df = _read_batch_keys(spark, path, unchanged).union(
        _read_batch_keys(spark, path, changed, lenient=True)
    )

    metric_dfs = [
        batches.select("batch", "changed_bytes"),
        _check_rows(keys_df, batches),
        _check_id_uniqueness(keys_df),
    ]
    metric_dfs.append(
        _check_erased_rows(keys_df if state.erasures else keys_df.limit(0), table)
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    agg_exprs = (
        total(name).alias(name)
        for name in ("stored_rows", "reserve_rows", *FAULT_COLUMNS)
    )
    is_valid = F.greatest(*map(F.abs, FAULT_COLUMNS)) == 0
    return combined_df.groupBy("batch").agg(*agg_exprs).withColumn("is_sound", is_valid)


def _size_delta_bytes(fs: FileSystem, path: str, batch: StoredBatch) -> int:
    """Return the size change since commit. With no recorded size, -1 if missing and 0 otherwise."""
    folder = f"{path}/{batch.folder}"
    if not fs.exists(folder):
        return -(batch.size or 1)
    return 0 if batch.size is None else fs.size(folder) - batch.size


def _read_batch_keys(
    spark: SparkSession,
    path: str,
    batches: Sequence[StoredBatch],
    lenient: bool = False,
) -> DataFrame:
    """Read the keys of stored and reserve rows, with their file's partition id as ``place``."""
    fs, scans = FileSystem(spark, path), []
    for is_reserve, subfolder in ((False, ""), (True, layout.RESERVE)):
        folders = filter(
            fs.exists, (f"{path}/{batch.folder}/{subfolder}" for batch in batches)
        )
        reader = spark.read.schema(_KEY_COLUMNS).option("ignoreCorruptFiles", lenient)
        metadata_columns = {
            "batch": F.regexp_extract("_metadata.file_path", ".*/(batch=[^/]+)/", 1),
            "place": layout.file_partition_id(),
            "is_reserve": F.lit(is_reserve),
        }
        scans.append(
            reader.parquet(*folders, recursiveFileLookup=True).withColumns(
                metadata_columns
            )
        )
    return reduce(DataFrame.union, scans)


def _check_rows(keys_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Count rows and row-level violations. ``batches`` is manifest-sized, so safe to broadcast."""
    expected_partition = layout.row_partition_id(F.nullif("buckets", F.lit(0)))
    predicates = {
        "stored_rows": ~F.col("is_reserve"),
        "reserve_rows": F.col("is_reserve"),
        "misplaced_rows": expected_partition.isNotNull()
        & ~expected_partition.eqNullSafe(F.col("place")),
        "foreign_rows": ~F.array_contains("loads", F.col("load_id")),
    }
    agg_exprs = (
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    return keys_df.join(F.broadcast(batches), "batch").groupBy("batch").agg(*agg_exprs)


def _check_id_uniqueness(keys_df: DataFrame) -> DataFrame:
    is_stored = ~F.col("is_reserve")
    by_key = keys_df.dropna(subset="id").groupBy("theme", "id")
    key_counts_df = by_key.agg(
        F.count_if(is_stored).alias("stored"),
        F.count_if("is_reserve").alias("waiting"),
        F.coalesce(F.max(F.when(is_stored, F.col("batch"))), F.max("batch")).alias(
            "batch"
        ),
    )
    return key_counts_df.where(F.col("stored") != 1).select(
        "batch",
        F.greatest(F.col("stored") - 1, F.lit(0)).alias("repeated_rows"),
        F.when(F.col("stored") == 0, F.col("waiting")).alias("orphaned_copies"),
    )


def _check_erased_rows(keys_df: DataFrame, table: RecordTable) -> DataFrame:
    """Emit +1 per row and -1 per permitted row, so the sum counts rows that should be erased."""
    decrements_df = table.permitted(keys_df).select("batch", F.lit(-1))
    return keys_df.select("batch", F.lit(1).alias("erased_rows")).union(decrements_df)
