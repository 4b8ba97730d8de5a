"""Compressed dumps as downloaded: ``<theme>_comments.zst`` and ``<theme>_submissions.zst``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadmill.filesystem import FileSystem
from threadmill.operators.skew import small_side
from threadmill.schemas import KINDS, RecordKind
from threadmill.scratch import materialize
from threadmill.session import shuffle_partitions
from threadmill.sources import zst_decoder
from threadmill.sources.zst_decoder import locate

cloudpickle.register_pickle_by_value(zst_decoder)

_KIND_BY_NAME = {kind.name: kind for kind in KINDS}
_DUMP_NAME = re.compile(rf"(.+)_({'|'.join(_KIND_BY_NAME)})\.zst", re.DOTALL)

# Compressed sizes. Between these bounds, a file is large if it exceeds the input size per core.
_MIN_LARGE_FILE_THRESHOLD_BYTES = 2**18
_MAX_LARGE_FILE_THRESHOLD_BYTES = 2**29
_BYTES_PER_TASK = 2**26


@dataclass(frozen=True)
class DumpFile:
    """A downloaded file. ``theme`` and ``kind`` are ``None`` if its name is not recognized."""

    uri: str
    size: int
    theme: str | None = None
    kind: RecordKind | None = None
    modified_ns: int = 0

    @classmethod
    def at(cls, uri: str, size: int, modified_ns: int) -> DumpFile:
        """Create a ``DumpFile`` for ``uri``, parsing the theme and kind from the file name."""
        file = cls(uri, size, modified_ns=modified_ns)
        match = _DUMP_NAME.fullmatch(file.name)
        return (
            replace(file, theme=match[1], kind=_KIND_BY_NAME[match[2]])
            if match
            else file
        )

    @property
    def version(self) -> str:
        """A fingerprint of size and modification time that changes on re-download."""
        return f"{self.size} bytes at {self.modified_ns}"

    @property
    def name(self) -> str:
        return unquote(self.uri.rpartition("/")[2])


def list_dumps(spark: SparkSession, folder: str) -> list[DumpFile]:
    """List all files in ``folder``, including the empty and hidden ones that Spark scans skip."""
    folder_uri = FileSystem(spark, folder).uri(folder).rstrip("/")
    fs, path = locate(folder_uri)
    entries = fs.get_file_info(pyarrow.fs.FileSelector(path))
    return [
        DumpFile.at(f"{folder_uri}/{quote(file.base_name)}", file.size, file.mtime_ns)
        for file in sorted(entries, key=lambda entry: entry.base_name)
        if file.is_file
    ]


def read_zst(spark: SparkSession, dumps: Sequence[DumpFile]) -> DataFrame:
    """Read dumps of one record kind as ``theme``, ``line_no`` and ``json_line``.

    Each file also produces one status row, with ``line_no`` 0, its ``digest``, and its decompressed
    size as ``content_bytes``. The size is null for a corrupt file, whose lines must be discarded.

    A compressed stream is not splittable, so each file is decoded by a single task. Small files
    are parsed in that task. Lines from large files are repartitioned first to avoid skew.
    """
    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = sum(dump.size for dump in dumps) // cores
    threshold = min(
        max(bytes_per_core, _MIN_LARGE_FILE_THRESHOLD_BYTES),
        _MAX_LARGE_FILE_THRESHOLD_BYTES,
    )
    lines = _decode(spark, [dump for dump in dumps if dump.size <= threshold])
    if large_dumps := [dump for dump in dumps if dump.size > threshold]:
        num_tasks = max(
            shuffle_partitions(spark),
            sum(dump.size for dump in large_dumps) // _BYTES_PER_TASK,
        )
        lines = lines.union(
            _decode(spark, large_dumps).repartition(num_tasks, "theme", "line_no")
        )
    return lines.withColumn("json_line", F.col("json_line").cast("string"))


def read_intact_dump_lines(spark: SparkSession, dumps: Sequence[DumpFile]) -> DataFrame:
    """Read ``theme``, ``line_no`` and ``json_line``, excluding corrupt or truncated dumps."""
    decoded = materialize(read_zst(spark, dumps))
    intact_themes = small_side(
        decoded.where(F.col("content_bytes").isNotNull()).select("theme")
    )
    lines = decoded.where(~is_status_row()).select("theme", "line_no", "json_line")
    return lines.join(intact_themes, "theme", "left_semi")


def is_status_row() -> Column:
    """Return a predicate matching the per-file status row emitted by :func:`read_zst`."""
    return F.col("line_no") == 0


def compute_dump_digests(spark: SparkSession, dumps: Sequence[DumpFile]) -> DataFrame:
    """Compute the same ``digest`` as :func:`read_zst` for each ``file_name``, without decoding."""
    schema = "file_name string, digest string"
    return _distribute_dumps(spark, dumps).mapInArrow(zst_decoder.digest_files, schema)


def _decode(spark: SparkSession, dumps: Sequence[DumpFile]) -> DataFrame:
    schema = from_arrow_schema(zst_decoder.SCHEMA)
    return _distribute_dumps(spark, dumps).mapInArrow(zst_decoder.decode_files, schema)


def _distribute_dumps(spark: SparkSession, dumps: Sequence[DumpFile]) -> DataFrame:
    target_tasks = sum(dump.size for dump in dumps) // _BYTES_PER_TASK
    num_tasks = max(
        1, min(len(dumps), max(spark.sparkContext.defaultParallelism, target_tasks))
    )
    largest_first = sorted(dumps, key=lambda dump: -dump.size)
    files = pa.table(
        {
            "task": pa.array(
                (index % num_tasks for index in range(len(dumps))), pa.int32()
            ),
            "theme": pa.array((dump.theme for dump in largest_first), pa.string()),
            "path": pa.array((dump.uri for dump in largest_first), pa.string()),
            "file_name": pa.array((dump.name for dump in largest_first), pa.string()),
        }
    )
    return spark.createDataFrame(files).repartitionById(num_tasks, "task")
