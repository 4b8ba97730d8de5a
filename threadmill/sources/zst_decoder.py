"""Executor-side decoding of compressed dumps.

Spark's built-in codec rejects the 2 GiB windows that the dumps use, and its binary source loads a
whole file into memory. This module streams each file in bounded chunks instead. It imports nothing
from the package, so it can be shipped to executors that do not have the package installed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard

SCHEMA = pa.schema(
    [
        ("theme", pa.string()),
        ("line_no", pa.int64()),
        ("json_line", pa.binary()),
        ("content_bytes", pa.int64()),
        ("digest", pa.string()),
    ]
)

_MAX_WINDOW = 2**31
_READ_BYTES = 2**20
# Keep input chunks small, since no other setting limits the output of one decompress call.
_FEED_BYTES = 2**13
_BATCH_BYTES = 2**22


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a local path or Hadoop URI to an Arrow file system and a path within it."""
    uri = urlsplit(path)
    if uri.scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), unquote(uri.path) if uri.scheme else path
    scheme = "s3" if uri.scheme == "s3a" else uri.scheme
    return pyarrow.fs.FileSystem.from_uri(uri._replace(scheme=scheme).geturl())


def decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of ``theme`` and ``path``, yield the file's lines followed by its status row.

    Files are read in a single pass, so lines may be emitted before corruption is detected. The
    status row then has a null ``content_bytes``.
    """
    for file in (file for batch in batches for file in batch.to_pylist()):
        digest = hashlib.sha256()
        content_bytes = 0
        next_line_no = 1
        try:
            for text in _align_to_lines(
                _decompress(_read(file["path"], digest.update))
            ):
                yield (lines := _build_line_batch(file["theme"], text, next_line_no))
                content_bytes, next_line_no = content_bytes + len(
                    text
                ), next_line_no + len(lines)
        except zstandard.ZstdError:
            content_bytes = None
        status = {
            "line_no": 0,
            "content_bytes": content_bytes,
            "digest": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([file | status], SCHEMA)


def digest_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each row of ``file_name`` and ``path``, yield the name and the file's SHA-256 digest."""
    for file in (file for batch in batches for file in batch.to_pylist()):
        fs, fs_path = locate(file["path"])
        with fs.open_input_stream(fs_path, compression=None) as stream:
            digest = hashlib.file_digest(stream, "sha256").hexdigest()
        yield pa.record_batch({"file_name": [file["file_name"]], "digest": [digest]})


def _read(path: str, on_chunk: Callable[[bytes], None]) -> Iterator[bytes]:
    fs, fs_path = locate(path)
    with fs.open_input_stream(
        fs_path, compression=None, buffer_size=_READ_BYTES
    ) as stream:
        while chunk := stream.read(_FEED_BYTES):
            on_chunk(chunk)
            yield chunk


def _decompress(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress all frames. Raise ``ZstdError`` unless the input ends with a complete frame."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=_MAX_WINDOW)
    frame = decompressor.decompressobj()
    for chunk in chunks:
        while chunk:
            if frame.eof:
                frame = decompressor.decompressobj()
            yield frame.decompress(chunk)
            chunk = frame.unused_data if frame.eof else b""
    if not frame.eof:
        raise zstandard.ZstdError("the file ends in the middle of a frame")


def _align_to_lines(chunks: Iterable[bytes]) -> Iterator[bytearray]:
    """Rechunk the input so that every chunk except the last ends with a newline."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BATCH_BYTES and b"\n" in chunk:
            end = buffer.rindex(b"\n") + 1
            yield buffer[:end]
            buffer = buffer[end:]
    if buffer:
        yield buffer


def _build_line_batch(
    theme: str, text: bytearray, first_line_no: int
) -> pa.RecordBatch:
    """Build a batch of lines as offsets into one buffer, including an unterminated last line."""
    newlines = np.flatnonzero(np.frombuffer(text, np.uint8)[:-1] == ord("\n"))
    data = text.replace(b"\n", b"")
    num_lines = len(newlines) + 1
    offsets = np.concatenate(
        [[0], newlines - np.arange(len(newlines)), [len(data)]], dtype=np.int32
    )
    columns = [
        pa.repeat(theme, num_lines),
        pa.array(np.arange(first_line_no, first_line_no + num_lines, dtype=np.int64)),
        pa.Array.from_buffers(
            pa.binary(), num_lines, [None, *map(pa.py_buffer, (offsets, data))]
        ),
        pa.nulls(num_lines, pa.int64()),
        pa.nulls(num_lines, pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, schema=SCHEMA)
