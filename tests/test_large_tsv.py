"""Test that splitting a large TSV read across tasks preserves its rows. All text is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    generate_all_strings,
    generate_rows,
    collect_tuples,
    write_lines,
)
from tests.comparison import assert_same_rows
from threadmill import COMMENTS
from threadmill.plans.clean import extract_to_tsv
from threadmill.plans.counts import POST_COUNT_FILE
from threadmill.sources.tsv import read_tsv, write_tsv


@pytest.fixture(autouse=True)
def small_blocks(settings):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})


def max_partition_share(df) -> float:
    counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


def test_split_read_preserves_special_characters(spark, tmp_path):
    texts = [
        *generate_all_strings('\t\n\r"\\ #\0\ufeff\uffff😀', 3),
        "NA",
        "007",
        "a\t1\tb\n" * 4_000,
    ]
    schema = StructType.fromDDL("`two\nlines` string, n int, last string")
    rows = [(text, n, text) for n, text in enumerate([*texts, None])]
    path = str(tmp_path / "t.tsv")
    write_tsv(spark.createDataFrame(rows, schema), path, order=["n"], single_file=True)
    result_df = read_tsv(spark, path, schema)
    assert sorted(collect_tuples(result_df), key=lambda row: row[1]) == rows
    assert max_partition_share(result_df) < 0.5


@pytest.mark.parametrize(
    "header, line",
    [("b\ta", "1\tx"), ("a\tb", "one\tx"), ("a\tb", "1\tx\ty"), ("a\tb", '1\t"open')],
)
def test_split_read_fails_on_schema_mismatch_or_malformed_row(
    spark, tmp_path, header, line
):
    path = write_lines(tmp_path / "t.tsv", [header, *["1\tx"] * 3_000, line])
    with pytest.raises(Exception, match="does not fit|does not conform"):
        read_tsv(spark, str(path), StructType.fromDDL("a int, b string")).collect()


def test_reading_large_and_small_count_files_preserves_themes(spark, tmp_path):
    row_counts = {"large": 2_000, "larger": 3_000, "small": 2, "empty": 0}
    for theme, row_count in row_counts.items():
        lines = ["Author\tPost Count", *(f"u{n}\t{n}" for n in range(row_count))]
        write_lines(tmp_path / theme / f"{theme}_user_post_count.tsv", lines)
    expected = [
        (theme, f"u{n}", n)
        for theme, row_count in row_counts.items()
        for n in range(row_count)
    ]
    assert_same_rows(
        POST_COUNT_FILE.read(spark, str(tmp_path), row_counts).collect(), expected
    )


def test_extract_writes_single_splittable_file(spark, tmp_path):
    null_record = dict.fromkeys(COMMENTS.field_names)
    target = tmp_path / "out.tsv"
    rows = [(str(n), 'say\n"x"' if n % 9 == 0 else "y" * 30, n / 2) for n in range(900)]
    records = [null_record | dict(zip(("id", "body", "ups"), row)) for row in rows]
    extract_to_tsv(
        spark,
        str(write_lines(tmp_path / "raw", [*records, "{"])),
        str(target),
        COMMENTS,
    )
    result_df = read_tsv(spark, str(target), COMMENTS.cleaned_schema[2:])
    assert_same_rows(collect_tuples(result_df, "id", "body", "ups"), rows)
    assert target.is_file() and max_partition_share(result_df) < 0.5


def test_split_read_of_sorted_file_preserves_types(spark, tmp_path):
    ups_expr = (
        "array(double('nan'), double('inf'), double('-inf'), 1e300, n / 8, null)[n % 6]"
    )
    df = generate_rows(
        spark, 1_500, score="n % 7 - 3", ups=ups_expr, is_self="n % 2 = 0"
    )
    path = str(tmp_path / "sorted.tsv")
    write_tsv(df, path, order=[F.desc("score"), "line_no"], single_file=True)
    result_df = read_tsv(spark, path, df.schema)
    assert repr(sorted(collect_tuples(result_df))) == repr(collect_tuples(df))
    assert max_partition_share(result_df) < 0.5
