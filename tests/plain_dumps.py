"""Plain Python reference implementation of the dump jobs, used to compute expected results."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping

import zstandard

Dumps = Mapping[str, bytes]


def report(dumps: Dumps) -> Iterator[tuple]:
    for file_name, compressed in dumps.items():
        theme_and_kind = _parse_dump_name(file_name)
        content = _decompress(compressed)
        if not theme_and_kind:
            yield file_name, None, None, "ignored", None, None, None, None
        elif content is None:
            yield file_name, *theme_and_kind, "damaged", None, None, None, None
        else:
            lines = _split_lines(content)
            num_valid = sum(_parse_record(line) is not None for line in lines)
            num_blank = sum(not line.strip(b" \t\r") for line in lines)
            yield file_name, *theme_and_kind, "ok", num_valid, num_blank, len(
                lines
            ) - num_valid - num_blank, len(content)


def iter_numbered_lines(dumps: Dumps) -> Iterator[tuple[str, str, int, bytes]]:
    for file_name, compressed in dumps.items():
        if theme_and_kind := _parse_dump_name(file_name):
            for line_no, line in enumerate(
                _split_lines(_decompress(compressed) or b""), 1
            ):
                yield *theme_and_kind, line_no, line


def records(dumps: Dumps, stored: bool = False) -> Iterator[tuple[str, str, int, dict]]:
    seen_keys = set()
    for theme, kind, line_no, line in iter_numbered_lines(dumps):
        if (record := _parse_record(line)) is not None:
            if (
                not stored
                or record["id"] is None
                or (theme, kind, record["id"]) not in seen_keys
            ):
                yield theme, kind, line_no, record
            seen_keys.add((theme, kind, record["id"]))


def stored_rows(dumps: Dumps) -> list[tuple]:
    return [
        (*location, row["id"], row["author"])
        for *location, row in records(dumps, stored=True)
    ]


def ranked_summary(dumps: Dumps) -> Iterator[tuple]:
    for (theme, author), (link_ids, post_ids) in _group_by_author(
        records(dumps)
    ).items():
        link_ids = [link_id for link_id in link_ids if link_id]
        if author not in (None, "", "[deleted]") and (link_ids or post_ids):
            yield theme, author, len(link_ids), len(set(link_ids)), len(post_ids)


def stored_summary(dumps: Dumps) -> Iterator[tuple]:
    for (theme, author), (link_ids, post_ids) in _group_by_author(
        records(dumps, stored=True)
    ).items():
        counts = len(link_ids), len(set(link_ids) - {None}), len(set(post_ids) - {None})
        yield theme, author, *((0, 0, 0) if author is None else counts)


def _group_by_author(rows) -> dict:
    groups = defaultdict(lambda: ([], []))
    for theme, kind, _, record in rows:
        link_ids, post_ids = groups[theme, record["author"]]
        if kind == "comments":
            link_ids.append(record["link_id"])
        else:
            post_ids.append(record["id"])
    return groups


def _parse_dump_name(file_name: str) -> tuple[str, str] | None:
    match = re.fullmatch(r"(.+)_(comments|submissions)\.zst", file_name)
    return match and match.groups()


def _decompress(compressed: bytes) -> bytes | None:
    decompressor = zstandard.ZstdDecompressor(max_window_size=2**31).decompressobj()
    try:
        content = decompressor.decompress(compressed)
    except zstandard.ZstdError:
        return None
    remainder = (
        _decompress(decompressor.unused_data) if decompressor.unused_data else b""
    )
    return content + remainder if decompressor.eof and remainder is not None else None


def _split_lines(content: bytes) -> list[bytes]:
    *lines, last = content.split(b"\n")
    return [*lines, last] if last else lines


def _parse_record(line: bytes) -> dict | None:
    def as_text(value):
        is_null_or_str = value is None or isinstance(value, str)
        return value if is_null_or_str else json.dumps(value, separators=(",", ":"))

    try:
        parsed = json.loads(line.decode())
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {key: as_text(parsed.get(key)) for key in ("id", "author", "link_id")}
