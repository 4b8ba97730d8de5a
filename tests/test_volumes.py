"""Tests that bound how much record text each job shuffles and writes. All text is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    comments,
    generate_rows,
    read_output_lines,
    collect_tuples,
    write_lines,
)
from tests.costs import measured
from threadmill import COMMENTS
from threadmill.plans.load import load_cleaned, load_records
from threadmill.plans.period import read_extract, retrieve_period
from threadmill.plans.split import split_mixed_dumps
from threadmill.scratch import materialize
from threadmill.sources import table_layout
from threadmill.sources.jsonl import write_cleaned
from threadmill.sources.store import Store

ROWS, BODY_BYTES = 2_000, 1_024
TEXT_BYTES = ROWS * BODY_BYTES
BODY_EXPR = (
    "array_join(transform(sequence(1, 8), k -> sha2(concat(n, '-', k), 512)), '')"
)


@pytest.fixture(autouse=True)
def fewer_buckets_than_partitions(monkeypatch):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", ROWS // 2)


def with_all_fields(df):
    return materialize(
        comments(df.sparkSession, []).unionByName(df, allowMissingColumns=True)
    )


@pytest.fixture(scope="module")
def long_comments(spark):
    reference_exprs = {"link_id": "'t3_p'", "parent_id": "concat('t1_', n div 2)"}
    df = generate_rows(
        spark,
        ROWS,
        body=BODY_EXPR,
        author="string(n % 50)",
        created_utc="n",
        **reference_exprs,
    )
    return with_all_fields(df)


def test_load_shuffles_text_only_for_bucketing(spark, tmp_path, long_comments):
    with measured(spark) as metrics:
        table = load_records(long_comments, str(tmp_path), COMMENTS)
    assert table.read().count() == ROWS
    assert metrics["shuffleWriteBytes"] < 1.5 * TEXT_BYTES


def test_hot_key_is_deduplicated_before_bucket_shuffle(spark, tmp_path):
    df = with_all_fields(
        generate_rows(spark, 60_000, id="if(n < 3, null, 'x')", theme="hex(n % 2)")
    )
    with measured(spark) as metrics:
        table = load_records(
            df.union(df.where(F.col("line_no") == 3)), str(tmp_path), COMMENTS
        )
    assert sorted(collect_tuples(table.read(), "line_no")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert metrics["shuffleWriteRecords"] < 1_000


def test_short_period_extract_does_not_shuffle_unrelated_rows(
    spark, tmp_path, long_comments, like_a_cluster
):
    root = str(tmp_path)
    output = str(tmp_path / "out")
    load_records(long_comments, root, COMMENTS)
    with measured(spark) as metrics:
        retrieve_period(spark, root, None, (9, 10), output)
    assert collect_tuples(read_extract(spark, output, COMMENTS), "id") == list(
        zip("01249")
    )
    assert metrics["shuffleWriteBytes"] < 0.5 * TEXT_BYTES


def test_erase_above_broadcast_threshold_shuffles_text_once(
    spark, tmp_path, long_comments, like_a_cluster, monkeypatch
):
    monkeypatch.setattr("threadmill.operators.skew.MAX_BROADCAST_ROWS", 5)
    table = load_records(long_comments, str(tmp_path), COMMENTS)
    with measured(spark) as metrics:
        Store(spark, str(tmp_path)).erase(comments(spark, [{"author": "7"}]))
    assert sorted(collect_tuples(table.read(), "line_no")) == [
        (n,) for n in range(ROWS) if n % 50 != 7
    ]
    assert metrics["shuffleWriteBytes"] < 1.5 * TEXT_BYTES


def test_load_cleaned_bounds_shuffle_and_output_bytes(spark, tmp_path, long_comments):
    write_cleaned(long_comments, str(tmp_path), "demo", COMMENTS, single_file=True)
    with measured(spark) as metrics:
        table = load_cleaned(spark, str(tmp_path), "demo", COMMENTS)[COMMENTS]
    assert sorted(collect_tuples(table.read(), "id", "body")) == sorted(
        collect_tuples(long_comments, "id", "body")
    )
    assert (
        metrics["shuffleWriteBytes"] < 1.5 * TEXT_BYTES
        and metrics["outputBytes"] < 1.4 * TEXT_BYTES
    )


def test_split_compresses_intermediate_copy_of_input(spark, tmp_path, long_comments):
    records = [{"subreddit": "a", "body": row.body} for row in long_comments.collect()]
    source = write_lines(tmp_path / "mixed", records)
    with measured(spark) as metrics:
        split_mixed_dumps(spark, str(source), str(tmp_path), COMMENTS)
    assert read_output_lines(tmp_path / "a/a_comments") == read_output_lines(source)
    assert metrics["outputBytes"] < 1.75 * source.stat().st_size


def test_split_writes_uncompressed_text_only_to_theme_files(
    spark, tmp_path, like_a_cluster
):
    null_fields = dict.fromkeys(f"setting_{n}" for n in range(50))
    records = [{"subreddit": "ab"[n % 2], "id": n, **null_fields} for n in range(ROWS)]
    source = write_lines(tmp_path / "mixed", records)
    with measured(spark) as metrics:
        split_mixed_dumps(spark, str(source), str(tmp_path), COMMENTS)
    for offset, path in enumerate(
        [tmp_path / "a/a_comments", tmp_path / "b/b_comments"]
    ):
        assert (
            path.is_file()
            and read_output_lines(path) == read_output_lines(source)[offset::2]
        )
    # Spark's metrics include intermediate writes but not the final concatenated files.
    assert (
        metrics["shuffleWriteBytes"] + metrics["outputBytes"]
        < 0.3 * source.stat().st_size
    )
