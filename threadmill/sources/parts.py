"""Publish a folder of completed, ordered part files as an output file, without reparsing them.

This runs inside tasks, so every step is safe to retry after a failure at any point. Its only
dependency in the package is the decoder's ``locate``, which is shipped to executors with it.
"""

from __future__ import annotations

import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import TYPE_CHECKING

import pyarrow.fs

if TYPE_CHECKING:
    from threadmill.filesystem import FileSystem

_COPY_BYTES = 2**20
# Spark numbers a task's part files c000, c001 and so on, and c999 is followed by c1000.
_COUNT_IN_TASK = re.compile(r"(?<=[-.]c)[0-9]+(?=\.[^-]*\Z)")
_FIRST_RECORD = re.compile(rb'(?:[^"\n]++|"[^"]*+")*+\n')


def part_order(name: str) -> tuple[int, str]:
    """Return a sort key that orders part files numerically by part number, then by name."""
    part_match = re.match(r"part-([0-9]+)", name)
    return int(part_match[1]) if part_match else -1, _COUNT_IN_TASK.sub(
        lambda m: m[0].zfill(9), name
    )


def list_parts(fs: ExecutorFileSystem | FileSystem, folder: str) -> list[str]:
    """Flatten the run partition directories into ``folder`` and return its part paths in order."""
    for run_dir in (name for name in fs.names_in(folder) if "=" in name):
        for name in fs.names_in(f"{folder}/{run_dir}"):
            fs.rename(
                f"{folder}/{run_dir}/{name}",
                f"{folder}/part-{run_dir.split('=')[1]}-{name}",
            )
        fs.remove(f"{folder}/{run_dir}")
    return [f"{folder}/{name}" for name in sorted(fs.names_in(folder), key=part_order)]


def compute_size_and_crc(chunks: Iterable[bytes]) -> tuple[int, int]:
    size = crc = 0
    for chunk in chunks:
        size = size + len(chunk)
        crc = zlib.crc32(chunk, crc)
    return size, crc


@dataclass(frozen=True)
class PublishSpec:
    """Settings for publishing the staged folders of one write.

    Every part starts with a header record, unless ``header`` is empty; ``header`` itself is the
    content of a file without rows. ``retired`` is the backup path template for a replaced file,
    relative to its folder and formatted with its name. Parts of a ``single_file`` may be gzipped.
    """

    header: str
    single_file: bool
    even_if_empty: bool
    retired: str

    def publish(
        self,
        fs: ExecutorFileSystem | FileSystem,
        folder: str,
        target: str,
        lines: bytes | None = None,
    ) -> None:
        """Publish ``folder`` to ``target``, falling back to ``lines`` if the folder is missing."""
        ready = _ready_path(folder)
        marker = f"{folder}.prepared"
        if not fs.exists(marker):
            if not fs.exists(ready):
                if not (
                    self.even_if_empty
                    or lines
                    or fs.exists(folder)
                    or fs.exists(target)
                ):
                    return
                fs.rename(self._content(fs, folder, lines or b""), ready)
            fs.write_text(marker, "")
        if fs.exists(ready):
            self._swap(fs, ready, target)

    def _content(
        self, fs: ExecutorFileSystem | FileSystem, folder: str, lines: bytes
    ) -> str:
        """Prepare the output and return its path: the flattened folder or one concatenated file."""
        parts = list_parts(fs, folder)
        # Each attempt uses a unique temp file, so a retried task never sees a partial write.
        temp_path = f"{folder}.{uuid.uuid4().hex}"
        if not parts:
            parts = [f"{folder}/part-00000"]
            fs.write_text(temp_path, self.header.encode() + lines)
            fs.rename(temp_path, parts[0])
        if not self.single_file:
            return folder
        if len(parts) == 1 and not parts[0].endswith(".gz"):
            return parts[0]
        fs.join(parts, temp_path, self.header_bytes(fs, parts[0]))
        return temp_path

    def header_bytes(self, fs: ExecutorFileSystem | FileSystem, part_path: str) -> int:
        """Return the header's byte length as written. Quoting at most triples a column name."""
        if not self.header:
            return 0
        return _FIRST_RECORD.match(
            fs.head(part_path, 3 * len(self.header.encode()))
        ).end()

    def _swap(
        self, fs: ExecutorFileSystem | FileSystem, ready: str, target: str
    ) -> None:
        folder, name = posixpath.split(target)
        backup_path = posixpath.join(folder, self.retired.format(name))
        if target_existed := fs.exists(target):
            fs.rename(target, backup_path)
        try:
            fs.rename(ready, target)
        except OSError:
            if target_existed:
                fs.rename(backup_path, target)
            raise


class SharedStagingFile:
    """A local staging file to which several tasks write the parts of ``folder``.

    A retried task writes the same bytes at the same offset. Each step returns whether it succeeded.
    """

    def __init__(self, folder: str) -> None:
        self._path = f"{folder}.shared"
        self._ready = _ready_path(folder)

    def write(self, offset: int, chunks: Iterable[bytes]) -> bool:
        with suppress(OSError):
            with open(
                os.open(self._path, os.O_WRONLY | os.O_CREAT, 0o666), "wb"
            ) as file:
                file.seek(offset)
                file.writelines(chunks)
            return True
        return False

    def holds(self, offset: int, size: int, crc: int) -> bool:
        with suppress(OSError), open(self._path, "rb") as file:
            file.seek(offset)
            chunk_sizes = (
                min(remaining, _COPY_BYTES)
                for remaining in range(size, 0, -_COPY_BYTES)
            )
            return compute_size_and_crc(map(file.read, chunk_sizes)) == (size, crc)
        return False

    def finish(self) -> bool:
        if not os.path.exists(self._ready):
            with suppress(OSError):
                os.rename(self._path, self._ready)
        return os.path.exists(self._ready)


class ExecutorFileSystem:
    """The ``FileSystem`` operations needed for publishing, backed by Arrow for use on executors."""

    def __init__(self, arrow_fs: pyarrow.fs.FileSystem) -> None:
        self._store = arrow_fs

    def exists(self, path: str) -> bool:
        return self._store.get_file_info(path).type != pyarrow.fs.FileType.NotFound

    def weight(self, path: str) -> int:
        """Estimate the uncompressed size, for load balancing only: gzip stores it modulo 4 GB."""
        with self._store.open_input_file(path) as part:
            size_trailer = (
                part.read_at(4, part.size() - 4) if path.endswith(".gz") else b""
            )
            return max(part.size(), int.from_bytes(size_trailer, "little"))

    def names_in(self, folder: str) -> list[str]:
        entries = self._store.get_file_info(
            pyarrow.fs.FileSelector(folder, allow_not_found=True)
        )
        return sorted(
            e.base_name for e in entries if not e.base_name.startswith(("_", "."))
        )

    def head(self, path: str, size: int) -> bytes:
        with self._store.open_input_stream(path, compression="detect") as stream:
            return stream.read(size)

    def chunks(self, path: str, skip: int) -> Iterator[bytes]:
        with self._store.open_input_stream(path, compression="detect") as stream:
            stream.read(skip)
            while chunk := stream.read(_COPY_BYTES):
                yield chunk

    def write_text(self, path: str, text: str | bytes) -> None:
        self._store.create_dir(posixpath.dirname(path))
        with self._store.open_output_stream(path, compression=None) as stream:
            stream.write(text.encode() if isinstance(text, str) else text)

    def join(self, parts: Sequence[str], target: str, header_bytes: int) -> None:
        with self._store.open_output_stream(target, compression=None) as output:
            for index, path in enumerate(parts):
                output.writelines(self.chunks(path, header_bytes if index else 0))

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        self._store.create_dir(posixpath.dirname(target))
        if self.exists(source_crc_path := _checksum_path(source)):
            self._store.move(source_crc_path, _checksum_path(target))
        elif self.exists(_checksum_path(target)):
            # Hadoop would verify the new file against this stale checksum. Its own rename handles it.
            raise FileExistsError(_checksum_path(target))
        self._store.move(source, target)

    def remove(self, folder: str) -> None:
        self._store.delete_dir(folder)


def _ready_path(folder: str) -> str:
    return f"{folder}.ready"


def _checksum_path(path: str) -> str:
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.crc"
