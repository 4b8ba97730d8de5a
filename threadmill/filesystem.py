"""Utilities for listing and publishing outputs on the Hadoop file system used by Spark.

Jobs write to a hidden staging directory and rename the completed output into place, so readers
never see partial output and a failed job leaves the previous output intact.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"
STAGING_PREFIX = "_staging"


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the absolute URI of ``path`` in the format used by Spark's file metadata."""
        return self._path(self.qualified(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names_in(self, directory: str, hidden: bool = False) -> list[str]:
        """List the sorted entry names in a directory, or return an empty list if it is missing.

        Names starting with ``_`` are included only if ``hidden``. Dotfiles are always excluded.
        """
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(
            name for name in names if not name.startswith("." if hidden else ("_", "."))
        )

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str | bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode() if isinstance(text, str) else text)
        finally:
            stream.close()

    def head(self, path: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing it if gzipped."""
        with closing(self._open_part(path)) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def join(self, part_paths: Iterable[str], target: str, header_bytes: int) -> None:
        """Concatenate part files that share a header into a new file, writing the header once."""
        io_utils = getattr(self._jvm, "org.apache.hadoop.io.IOUtils")
        with closing(self._fs.create(self._path(target), False)) as output_stream:
            for index, path in enumerate(part_paths):
                with closing(self._open_part(path)) as input_stream:
                    input_stream.readNBytes(header_bytes if index else 0)
                    io_utils.copyBytes(input_stream, output_stream, 2**16)

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, which must not exist yet."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(target)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory created by this run."""
        self._fs.delete(self._path(directory), True)

    def publish(self, staged_path: str, target: str) -> None:
        """Move ``staged_path`` to ``target``.

        Any previous output is backed up to the sibling ``_replaced`` directory.
        """
        if self.exists(target):
            parent, name = posixpath.split(target.rstrip("/"))
            self.rename(
                target,
                posixpath.join(
                    parent, REPLACED_FOLDER, f"{name}.{generate_unique_name()}"
                ),
            )
        self.rename(staged_path, target)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden staging directory under ``parent`` and delete it on exit."""
        directory = self._new_folder(parent, STAGING_PREFIX)
        try:
            yield directory
        finally:
            self.remove(directory)

    def application_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent, "threadmill")
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def _open_part(self, path: str) -> JavaObject:
        stream = self._fs.open(self._path(path))
        if path.endswith(".gz"):
            return getattr(self._jvm, "java.util.zip.GZIPInputStream")(stream, 2**16)
        return stream

    def _new_folder(self, parent: str, prefix: str) -> str:
        directory = posixpath.join(parent, f"{prefix}-{generate_unique_name()}")
        if not self._fs.mkdirs(self._path(directory)):
            raise OSError(f"could not create {directory}")
        return directory


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path whose contents replace ``target`` if the block succeeds."""
    fs = FileSystem(spark, target)
    with fs.staging_folder(posixpath.dirname(target.rstrip("/"))) as staging_dir:
        staged_path = f"{staging_dir}/output"
        yield staged_path
        fs.publish(staged_path, target)
