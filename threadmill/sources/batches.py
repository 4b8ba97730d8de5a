"""A folder of named batches, each appended atomically.

A batch is written to a hidden staging folder and committed by renaming it to
``batch=<number>-<name>``. An interrupted job leaves nothing visible to readers, and a retry that
finds its batch name already committed is a no-op. This requires a file system with atomic rename
and a single writer at a time.

A *snapshot* is a batch that supersedes all earlier batches and records their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadmill.filesystem import REPLACED_FOLDER, FileSystem, generate_unique_name

_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_PATTERN = rf"batch=([0-9]+)-({_NAME_PATTERN})"
_SNAPSHOT_PREFIX = "snapshot."
_COVERED_NAMES = "_covers"
_WRITTEN_BY_THIS_RUN: set[Batch] = set()


class ConcurrentWriteError(RuntimeError):
    """Another job committed first, so this batch was computed from stale data."""


@dataclass(frozen=True, order=True)
class Batch:
    number: int
    name: str
    path: str

    @property
    def is_snapshot(self) -> bool:
        return self.name.startswith(_SNAPSHOT_PREFIX)


class BatchFolder:
    """Reader and writer for the committed batches under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)

    def batches(self) -> list[Batch]:
        """Return the committed batches starting from the latest snapshot, oldest first."""
        batches = self._all_batches()
        snapshot_indices = [
            index for index, batch in enumerate(batches) if batch.is_snapshot
        ]
        return batches[max(snapshot_indices, default=0) :]

    def names(self) -> list[str]:
        """Return committed batch names, oldest first, including those superseded by a snapshot."""
        names = []
        for batch in self.batches():
            if batch.is_snapshot:
                names += self.files.read_text(f"{batch.path}/{_COVERED_NAMES}").split()
            else:
                names.append(batch.name)
        return names

    def __contains__(self, name: str) -> bool:
        return name in self.names()

    def commit(self, name: str) -> AbstractContextManager[str]:
        """Yield a staging path and commit it as the next batch if the block succeeds."""
        validate_batch_name(name)
        return self._commit(name)

    @contextmanager
    def snapshot(self) -> Iterator[str]:
        """Like :meth:`commit`, but the new batch supersedes all existing batches.

        Superseded batches written by this run are deleted. Those from earlier runs are moved to
        ``_replaced``, which readers ignore.
        """
        with self._commit(
            f"{_SNAPSHOT_PREFIX}{generate_unique_name()}"
        ) as staging_path:
            yield staging_path
            self.files.write_text(
                f"{staging_path}/{_COVERED_NAMES}", "\n".join(self.names())
            )
        superseded = set(self._all_batches()) - set(self.batches())
        for batch in superseded - _WRITTEN_BY_THIS_RUN:
            name = batch.path.rpartition("/")[2]
            self.files.rename(batch.path, f"{self.path}/{REPLACED_FOLDER}/{name}")
        for batch in _WRITTEN_BY_THIS_RUN & superseded:
            self.files.remove(batch.path)
            _WRITTEN_BY_THIS_RUN.remove(batch)

    def read(
        self,
        schema: StructType | str,
        subfolder: str = "",
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        """Read Parquet data from ``subfolder`` of each batch, defaulting to all current batches."""
        selected_batches = self.batches() if batches is None else batches
        paths = [f"{batch.path}/{subfolder}" for batch in selected_batches]
        paths = [path for path in paths if not subfolder or self.files.exists(path)]
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        # An always-false filter lets the optimizer eliminate joins against an empty folder.
        return df if paths else df.where(F.lit(False))

    def _all_batches(self) -> list[Batch]:
        matches = (
            re.fullmatch(_FOLDER_PATTERN, name)
            for name in self.files.names_in(self.path)
        )
        return sorted(
            Batch(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches if m
        )

    @contextmanager
    def _commit(self, name: str) -> Iterator[str]:
        initial_batches = self.batches()
        number = initial_batches[-1].number + 1 if initial_batches else 1
        batch = Batch(number, name, f"{self.path}/batch={number:06d}-{name}")
        with self.files.staging_folder(self.path) as staging:
            yield f"{staging}/batch"
            if self.batches() != initial_batches:
                raise ConcurrentWriteError(
                    f"{self.path} changed while {name} was written"
                )
            self.files.rename(f"{staging}/batch", batch.path)
        _WRITTEN_BY_THIS_RUN.add(batch)


def validate_batch_name(name: str) -> None:
    """Raise ``ValueError`` unless ``name`` can be part of a batch's folder name."""
    if not re.fullmatch(_NAME_PATTERN, name) or name.startswith(_SNAPSHOT_PREFIX):
        raise ValueError(
            f"{name!r} must match {_NAME_PATTERN} and not start with {_SNAPSHOT_PREFIX!r}"
        )


def batch_number() -> Column:
    """Return the batch number of each row read by :meth:`BatchFolder.read`."""
    return _extract_from_folder_name(1).cast("bigint")


def batch_name() -> Column:
    """Return the batch name of each row read by :meth:`BatchFolder.read`."""
    return _extract_from_folder_name(2)


def _extract_from_folder_name(group: int) -> Column:
    folder = F.concat(
        F.lit("batch="), F.substring_index("_metadata.file_path", "/batch=", -1)
    )
    return F.regexp_extract(folder, _FOLDER_PATTERN, group)
