"""Helpers for reading streams and starting streaming queries."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from threadmill.filesystem import FileSystem
from threadmill.session import is_local, shuffle_partitions
from threadmill.sources.keyed_table import KeyedTable

BATCH_BYTES = 2**36
# Copies and downloads often keep the original mtime, and Spark skips files over a week old.
UNLIMITED_FILE_AGE = "36500d"

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a Parquet file, or the files that arrive in a folder, oldest first."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    # The streaming file source accepts a single file only if its path is a glob pattern.
    folder, name = posixpath.split(path.rstrip("/"))
    pattern = posixpath.join(folder, f"{{{re.escape(name)}}}")
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(pattern)


def start_foreach_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    output: str,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a commit name that is stable across replays."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"stream-{batch_id}")
    )
    return _start_query(writer.outputMode(mode), output, interval)


def start_append_stream(
    df: DataFrame, output: str, interval: str | None, *partition_by: str
) -> StreamingQuery:
    """Append the stream to the Parquet table at ``output`` with exactly-once semantics."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", output)
        .partitionBy(*partition_by)
    )
    with _state_store_defaults(df.sparkSession):
        return _start_query(writer, output, interval)


def start_upsert_stream(
    updates: DataFrame, table: KeyedTable, interval: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregate into ``table`` on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, merge_id: str) -> None:
        if table.has_merged(merge_id):
            # Already merged, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, merge_id)

    with _state_store_defaults(updates.sparkSession):
        return start_foreach_batch(
            updates, upsert_batch, table.path, interval, mode="update"
        )


def get_checkpoint_path(output: str) -> str:
    """Return the checkpoint path, a hidden folder inside ``output`` so the two stay in sync."""
    return f"{output}/_checkpoint"


def state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions that a new streaming query would use."""
    with _state_store_defaults(spark):
        return shuffle_partitions(spark)


def _start_query(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", get_checkpoint_path(output))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults that a query captures at startup.

    Explicit session settings take precedence. Without a watermark, state grows with the archive,
    so it is stored in RocksDB rather than on the heap. State partitions are never coalesced, so
    local mode uses one per core instead of 200.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
