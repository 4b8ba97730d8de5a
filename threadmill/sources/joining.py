"""Concatenate the part files of a large output in parallel, on a local or mounted file system.

Each part's offset is derived from the part sizes, and tasks write to those offsets concurrently.
Not every mount supports writes to one file from several machines, so the result is read back and
verified by checksum. If verification fails, the parts are left for a single task to concatenate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import Any

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.session import max_partition_bytes
from threadmill.sources import parts

cloudpickle.register_pickle_by_value(parts)

RowDict = dict[str, Any]

_MAX_BYTES_PER_TASK = 2**24


def bytes_per_task(spark: SparkSession) -> int:
    """Return the target number of uncompressed bytes for one task to concatenate."""
    return min(max_partition_bytes(spark), _MAX_BYTES_PER_TASK)


def concat_parts_on_executors(
    spark: SparkSession, folder_sizes: Mapping[str, int], spec: parts.PublishSpec
) -> None:
    """Concatenate each folder's parts into a file ready to publish, given their total size."""
    fs = parts.ExecutorFileSystem(pyarrow.fs.LocalFileSystem())
    task_bytes = bytes_per_task(spark)
    *first_task_ids, num_tasks = accumulate(
        (size // task_bytes + 1 for size in folder_sizes.values()), initial=0
    )

    def assign_parts(file: RowDict) -> Iterator[RowDict]:
        paths = parts.list_parts(fs, file["folder"])
        header_size = spec.header_bytes(fs, paths[0])
        starts = accumulate(map(fs.weight, paths), initial=0)
        for index, (path, start) in enumerate(zip(paths, starts)):
            task_id = file["first_task"] + start // task_bytes
            yield {
                "task": task_id,
                "number": index,
                "path": path,
                "skip": header_size if index else 0,
            }

    def measure_part(part: RowDict) -> Iterator[RowDict]:
        size, crc = parts.compute_size_and_crc(fs.chunks(part["path"], part["skip"]))
        yield {"size": size, "crc": crc}

    def write_part(part: RowDict) -> Iterator[RowDict]:
        chunks = fs.chunks(part["path"], part["skip"])
        yield {
            "written": parts.SharedStagingFile(part["folder"]).write(
                part["offset"], chunks
            )
        }

    def verify_part(part: RowDict) -> Iterator[RowDict]:
        staging_file = parts.SharedStagingFile(part["folder"])
        yield {
            "sound": part["written"]
            and staging_file.holds(part["offset"], part["size"], part["crc"])
        }

    def finalize_file(file: RowDict) -> Iterator[RowDict]:
        yield {
            "ready": file["sound"] and parts.SharedStagingFile(file["folder"]).finish()
        }

    def partition_by_task(df: DataFrame) -> DataFrame:
        return df.repartitionById(num_tasks, "task")

    folders_df = spark.createDataFrame(
        pa.table({"folder": list(folder_sizes), "first_task": first_task_ids})
    )
    assigned_df = _flat_map_fields(
        folders_df, assign_parts, "task int, number int, path string, skip int"
    )
    measured_df = _flat_map_fields(
        partition_by_task(assigned_df), measure_part, "size bigint, crc bigint"
    )
    end_offset = F.sum("size").over(Window.partitionBy("folder").orderBy("number"))
    offsets_df = measured_df.withColumn("offset", end_offset - F.col("size"))
    written_df = _flat_map_fields(
        partition_by_task(offsets_df), write_part, "written boolean"
    )
    # This shuffle is a barrier: verification starts only after all parts have been written.
    verified_df = _flat_map_fields(
        partition_by_task(written_df), verify_part, "sound boolean"
    )
    status_df = verified_df.groupBy("folder").agg(F.bool_and("sound").alias("sound"))
    _flat_map_fields(status_df, finalize_file, "ready boolean").write.format(
        "noop"
    ).mode("append").save()


def _flat_map_fields(
    df: DataFrame, func: Callable[[RowDict], Iterable[RowDict]], fields_ddl: str
) -> DataFrame:
    """Emit each row once per result of ``func``, with the fields in ``fields_ddl`` appended."""
    schema = StructType([*df.schema, *StructType.fromDDL(fields_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = [
                row | fields for row in batch.to_pylist() for fields in func(row)
            ]
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
