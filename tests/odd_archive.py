"""Generate a small synthetic test archive in which nearly every row is an edge case."""

from __future__ import annotations

import json
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import to_jsonl_bytes, compress, table
from threadmill.schemas import COMMENTS, KINDS, LINE_SCHEMA, RecordKind, ValueType

THEMES = ["alpha", "alpha", "Alpha", "007", "_a b/é%41*", "", "x_comments"]
AUTHORS = [
    None,
    "",
    "[deleted]",
    "NA",
    "null",
    "007",
    "7",
    "ann",
    "Ann",
    "ann ",
    "o'x",
    "#a",
]
AUTHORS += ['"q"', "\uffee", "😀", "tab\there", "ann", "ann", "ann"]
TEXTS = [
    None,
    "",
    "[deleted]",
    "[removed]",
    ' a\t"b"\r\nc\\ ',
    "half-PRICE, prices",
    "Café",
]
TEXTS += [
    "cafe\u0301 update",
    "\u2028recipe\u0301 𝒜price",
    "\r",
    "{}",
    "same",
    "same",
    "same",
]
MEDIA = [
    None,
    None,
    "{}",
    "[]",
    '""',
    "0",
    "false",
    "1",
    '"x"',
    '{"type":5}',
    '[{"type":"a"}]',
]
MEDIA += [
    '{"oembed":{"type":"video"},"type":"é.example"}',
    '{"oembed":"video","type":"none"}',
]
MALFORMED_LINES = [
    "",
    " \t\r",
    "null",
    "[]",
    "5",
    "not json",
    '{"id":"cut',
    '{"id":"a"}{"id":"b"}',
]
MID_2023 = 1_688_169_600


def write_edge_case_archive(
    output_dir: Path,
    num_comments: int = 600,
    seed: int = 7,
    on_top_of: Path | None = None,
) -> str:
    """Write tables for ``num_comments`` comments, prepending the rows of ``on_top_of`` if given."""
    for name, arrow_table in _generate_tables(num_comments, random.Random(seed)):
        if on_top_of:
            arrow_table = pa.concat_tables(
                [pq.read_table(on_top_of / f"{name}.parquet"), arrow_table]
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(
    num_comments: int, rng: random.Random
) -> Iterator[tuple[str, pa.Table]]:
    dumps = {
        "none_comments.zst": compress(b""),
        "zero_comments.zst": b"",
        "_comments.zst": b"x",
    }
    for kind in KINDS:
        cleaned_rows = [
            _random_record(rng, kind, num_comments)
            for _ in range(num_comments if kind is COMMENTS else num_comments // 6)
        ]
        raw_rows = [
            {"json_line": _random_raw_line(rng, kind, num_comments)}
            for _ in range(num_comments // 3)
        ]
        yield f"forum_{kind.table}", table(
            _assign_line_and_theme(cleaned_rows, rng), kind.cleaned_schema
        )
        yield f"raw_{kind.table}", table(
            _assign_line_and_theme(raw_rows, rng), LINE_SCHEMA
        )
        content = to_jsonl_bytes(row["json_line"] for row in raw_rows)
        dumps[f"x_comments_{kind.name}.zst"] = compress(content[:99]) + compress(
            content[99:-1]
        )
        dumps[f"a é%41_{kind.name}.zst"] = compress(content + b'{"id":"\xff"}\n')
        dumps[f"cut_{kind.name}.zst"] = compress(content)[:-9]
    dump_files = pa.table({"file_name": list(dumps), "zst_bytes": list(dumps.values())})
    yield "dump_files", dump_files[:num_comments]
    authors = [*AUTHORS, "nobody", " ann"]
    yield "author_lookups", pa.table(
        {"request_id": range(-len(authors), 0), "author": authors}
    )[:num_comments]


def _assign_line_and_theme(rows: list[dict], rng: random.Random) -> list[dict]:
    line_numbers = rng.sample(range(-(2**60), 2**62), len(rows))
    return [
        row | {"line_no": n, "theme": rng.choice(THEMES)}
        for row, n in zip(rows, line_numbers)
    ]


def _random_timestamp(rng: random.Random) -> int | None:
    burst_ts = MID_2023 + rng.choice([-1, 0, 1, 899, 900, 1_800, 3_600, 3_601, 5_402])
    wide_range_ts = (
        MID_2023 + rng.randrange(-300, 100) * 86_400 + rng.choice([0, 1_800, 86_399])
    )
    return rng.choice(
        [burst_ts] * 4
        + [wide_range_ts] * 5
        + [rng.choice([None, 0, -5, 1, 2**32 - 1, 2**32])]
    )


def _random_record(rng: random.Random, kind: RecordKind, num_comments: int) -> dict:
    def random_id(cardinality: int, prefix: str = "") -> str | None:
        return rng.choice(
            [None, "", prefix, *[f"{prefix}{rng.randrange(cardinality)}"] * 25]
        )

    values_by_type = {
        ValueType.TEXT: TEXTS,
        ValueType.INTEGER: [None, 0, 1, 1, -3, 2, 40, 2**40],
        ValueType.REAL: [None, 0.0, 2.5, 1e9, float("nan")],
        ValueType.FLAG: [None, True, False],
        ValueType.JSON: MEDIA,
    }
    overrides = {
        "id": random_id(num_comments if kind is COMMENTS else num_comments // 15),
        "author": rng.choice(AUTHORS),
        "created_utc": _random_timestamp(rng),
        "link_id": random_id(num_comments // 20, "t3_"),
        "parent_id": rng.choice(
            [
                random_id(num_comments // 20, "t3_"),
                *[random_id(num_comments, "t1_")] * 4,
            ]
        ),
        "domain": rng.choice(
            [None, "", "www.", "WWW.A.example", "a.example", "www.www.b", " a"]
        ),
    }
    record = {
        f.name: overrides.get(f.name, rng.choice(values_by_type[f.value_type]))
        for f in kind.fields
    }
    return record | ({kind.text_field: "same"} if record["author"] == "007" else {})


def _random_raw_line(rng: random.Random, kind: RecordKind, num_comments: int) -> str:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_LINES)
    record = {"extra": {"id": "nested"}, "a.b": [1], "Score": 1.5, "é,": None, "": True}
    for name, value in _random_record(rng, kind, num_comments).items():
        if name == "media" and value:
            value = json.loads(
                value, object_pairs_hook=lambda pairs: dict(reversed(pairs))
            )
        elif isinstance(value, int | float):
            value = 0 if value != value else value
            variants = [
                str(int(value)),
                float(value),
                -5.5,
                "5.5",
                "x",
                True,
                [1],
                1e30,
            ]
            value = rng.choice([value] * 12 + variants)
        elif rng.random() < 0.03:
            value = rng.choice([5, 5.0, False, [1, "a"]])
        record[name] = value
    sampled_fields = [item for item in record.items() if rng.random() < 0.9]
    rng.shuffle(sampled_fields)
    return rng.choice(["", " "]) + json.dumps(
        dict(sampled_fields), ensure_ascii=rng.random() < 0.5
    )
