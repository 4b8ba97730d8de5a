"""Streaming conversion between WARC 1.1 records (ISO 28500) and chunk rows, one chunk at a time."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

Chunk = dict[str, Any]

# Maps chunk row fields to WARC headers. The last three are extension headers.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "Page-ID",
    "refers_to": "Refers-To-Page-ID",
    "payload_bytes": "Payload-Length",
}
_NUMERIC_FIELDS = ("page_id", "refers_to", "payload_bytes")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_GZIP_LEVEL, _GZIP_FORMAT = 3, 31


def encode_records(chunks: Iterable[Chunk]) -> Iterator[bytes]:
    """Encode each record as one gzip member. Raise on missing, out-of-order or corrupt chunks."""
    expected_key = None
    for chunk in chunks:
        record_id = chunk["record_id"]
        chunk_no = chunk["chunk_no"]
        if (record_id, chunk_no) != (expected_key or (record_id, 0)):
            raise ValueError(f"chunk {chunk_no} of record {record_id} is out of place")
        if not chunk_no:
            compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_FORMAT)
            digest = hashlib.sha256()
            yield compressor.compress(_encode_headers(chunk))
        digest.update(chunk["data"])
        yield compressor.compress(chunk["data"])
        expected_key = None if chunk["is_last"] else (record_id, chunk_no + 1)
        if chunk["is_last"]:
            _verify(chunk, digest.hexdigest())
            yield compressor.compress(b"\r\n\r\n") + compressor.flush()
    if expected_key:
        raise ValueError(f"record {expected_key[0]} lacks its last chunk")


def decode_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield at least one chunk per record. Raise on a truncated record or a SHA-256 mismatch."""
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.partition(b":")
            headers[name.lower()] = value.strip().decode(errors="replace")
        record = {
            field: headers.get(name.lower().encode())
            for field, name in _HEADERS.items()
        }
        record |= {
            field: int(record[field]) if record[field] else None
            for field in _NUMERIC_FIELDS
        }

        remaining_bytes = int(headers[b"content-length"])
        in_http_headers = headers.get(b"content-type", "").startswith(
            "application/http"
        )
        while in_http_headers and remaining_bytes:
            remaining_bytes -= len(line := stream.readline(remaining_bytes))
            in_http_headers = bool(line.strip())
        if record["record_type"] != "revisit":
            record["payload_bytes"] = remaining_bytes
        yield from _read_chunks(stream, record, remaining_bytes, chunk_bytes)


def _read_chunks(
    stream: BinaryIO, record: Chunk, size: int, chunk_bytes: int
) -> Iterator[Chunk]:
    digest = hashlib.sha256()
    for chunk_no, offset in enumerate(range(0, max(size, 1), chunk_bytes)):
        if (
            len(data := stream.read(read_size := min(chunk_bytes, size - offset)))
            < read_size
        ):
            raise ValueError(f"record {record['record_id']} is cut off")
        digest.update(data)
        if is_last := offset + read_size == size:
            _verify(record, digest.hexdigest())
        position = {"chunk_no": chunk_no, "is_last": is_last}
        yield record | position | {"data": data, "running_digest": digest.hexdigest()}


def _verify(record: Chunk, digest: str) -> None:
    declared = re.fullmatch("sha256:([0-9a-f]{64})", record["payload_digest"] or "")
    if declared and record["record_type"] != "revisit" and declared[1] != digest:
        raise ValueError(
            f"the payload of record {record['record_id']} does not match its digest"
        )


def _encode_headers(record: Chunk) -> bytes:
    is_revisit = record["record_type"] == "revisit"
    size = record["payload_bytes"]
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {size}\r\n\r\n"
    )
    lines = ["WARC/1.1"]
    for field, name in _HEADERS.items():
        if record[field] is not None:
            value = _UNSAFE_IN_HEADER.sub(
                lambda match: quote(match[0]), str(record[field])
            )
            lines.append(f"{name}: {value}")
    if is_revisit:
        lines.append(f"WARC-Profile: {_REVISIT_PROFILE}")
    lines.append("Content-Type: application/http; msgtype=response")
    lines.append(f"Content-Length: {len(http_headers) + (0 if is_revisit else size)}")
    return "\r\n".join([*lines, "", http_headers]).encode()
