"""Builders for small test inputs and readers for job output."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill.schemas import COMMENTS, KINDS, LINE_SCHEMA, SUBMISSIONS
from threadmill.sources.parts import part_order


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    """Return all non-empty strings over ``alphabet`` of up to ``max_length`` characters."""
    return [
        "".join(chars)
        for n in range(1, max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table, defaulting to theme ``demo``, 1-based line numbers and null fields."""
    records = [{"line_no": n, "theme": "demo", **row} for n, row in enumerate(rows, 1)]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def comments(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(rows, COMMENTS.cleaned_schema))


def posts(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(table(rows, SUBMISSIONS.cleaned_schema))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return spark.createDataFrame(
        table(({"json_line": line} for line in lines), LINE_SCHEMA)
    )


def generate_rows(spark: SparkSession, count: int, **columns: str) -> DataFrame:
    """Generate ``count`` rows from SQL expressions over the zero-based row index ``n``."""
    columns = {"line_no": "n", "id": "string(n)", "theme": "'demo'", **columns}
    df = spark.range(count, numPartitions=5).toDF("n")
    return df.select(*(F.expr(expr).alias(name) for name, expr in columns.items()))


def write_archive(folder: Path, **tables: Iterable[dict]) -> str:
    """Write an archive with the given ``forum_comments`` and ``forum_posts`` rows."""
    for kind in KINDS:
        name = f"forum_{kind.table}"
        pq.write_table(
            table(tables.get(name, []), kind.cleaned_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def write_lines(path: Path, records: Iterable[str | dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(to_jsonl_bytes(records))
    return path


def to_jsonl_bytes(records: Iterable[str | dict]) -> bytes:
    return "".join(
        f"{r if isinstance(r, str) else json.dumps(r)}\n" for r in records
    ).encode()


def compress(content: bytes, window_log: int = 31) -> bytes:
    """Compress to a single zstd frame with no content size, as a streaming compressor does."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=window_log, write_checksum=True
    )
    compressor = zstandard.ZstdCompressor(compression_params=parameters).compressobj()
    return compressor.compress(content) + compressor.flush()


def list_part_files(path: Path) -> list[Path]:
    parts = [path] if path.is_file() else path.glob("part-*")
    return sorted(parts, key=lambda part: part_order(part.name))


def read_output_lines(path: Path) -> list[str]:
    return (
        b"".join(part.read_bytes() for part in list_part_files(path))
        .decode()
        .split("\n")[:-1]
    )


def read_output_json(path: Path) -> list[dict]:
    return [json.loads(line) for line in read_output_lines(path)]


def read_output_tsv(path: Path) -> list[list[str]]:
    """Parse TSV output with Python's ``csv`` reader and return the header followed by the rows."""
    rows_by_file = [
        list(
            csv.reader(
                io.StringIO(part.read_bytes().decode(), newline=""), delimiter="\t"
            )
        )
        for part in list_part_files(path)
    ]
    assert all(rows[0] == rows_by_file[0][0] for rows in rows_by_file)
    return [rows_by_file[0][0], *(row for rows in rows_by_file for row in rows[1:])]


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a stream crash after the last batch is written but before its checkpoint commit."""
    (commits_dir,) = output_dir.glob("**/_checkpoint/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
