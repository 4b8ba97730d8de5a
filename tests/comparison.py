"""Compare Spark results with DuckDB results over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_TABLES = (
    "forum_comments",
    "forum_posts",
    "raw_comments",
    "raw_posts",
    "author_lookups",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the archive's tables registered as views."""
    connection = duckdb.connect()
    for table in _TABLES:
        path = Path(archive_dir) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, archive_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query, ignoring row order."""
    with connect_duckdb(archive_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to 11 significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"found {found}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) and value % 1 else repr(value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted
