"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 345 !?",
    "it's  two\n\n spaces \u00a0 and\u2003wide\x85 ones \x1c ",
    "Ünïcödé ß é 語彙 テスト 🙂 \x00 nul",
    "a special <|endoftext|> name",
    "x" * 5_000,
    "the same row",
    "the same row",
]
# Temporary column names used internally by the operators.
_TEMP_COLUMN_NAMES = (
    "address anchor before content count fate fields first found id key label number prediction "
    "row size spread stripe unwanted wrapper"
).split()


def make_df(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a multi-partition DataFrame from tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that collide with temporary columns, a dotted column, and ``extra_columns``."""
    names = [
        name
        for name in [*_TEMP_COLUMN_NAMES, "odd.name", *extra_columns]
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("extra")))


def assert_extras_unchanged(result_df: DataFrame, row) -> None:
    """Assert that ``row`` preserves the colliding columns and the result's columns are unique."""
    assert {row[name] for name in [*_TEMP_COLUMN_NAMES, "odd.name"]} == {"extra"}
    assert len(result_df.columns) == len(set(result_df.columns))


def prose(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(count)]
