"""Tests that store jobs avoid redundant scans. All records are synthetic."""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    comments,
    generate_rows,
    make_lines_df,
    collect_tuples,
    write_archive,
)
from tests.costs import measured
from threadmill import COMMENTS
from threadmill.plans.load import load_records
from threadmill.queries.store import erase_requested_authors
from threadmill.scratch import materialize
from threadmill.sources import table_layout
from threadmill.sources.store import Store

ROW_COUNT = 30_000


def make_comment_batch(spark, row_count, **columns):
    df = generate_rows(spark, row_count, **columns)
    return materialize(comments(spark, []).unionByName(df, allowMissingColumns=True))


@pytest.mark.parametrize(
    ("ids", "stored"), [("string(n div 2)", ROW_COUNT // 2), ("null", ROW_COUNT)]
)
def test_load_without_hot_id_scans_input_twice(spark, tmp_path, ids, stored):
    df = make_comment_batch(spark, ROW_COUNT, id=ids)
    with measured(spark) as metrics:
        table = load_records(df, str(tmp_path), COMMENTS)
    assert table.read().count() == stored
    assert metrics["inputRecords"] == 2 * ROW_COUNT


def test_load_detects_hot_id_among_unique_and_null_ids(spark, tmp_path):
    id_expr = "CASE WHEN n % 5 = 0 THEN 'hot' WHEN n % 5 < 3 THEN string(n) END"
    df = make_comment_batch(spark, 5 * ROW_COUNT, id=id_expr)
    with measured(spark) as metrics:
        table = load_records(df, str(tmp_path), COMMENTS)
    assert table.read().count() == 4 * ROW_COUNT + 1
    assert metrics["shuffleWriteRecords"] < 4.1 * ROW_COUNT


def test_compaction_scans_store_once_and_preserves_edge_case_rows(spark, tmp_path):
    root = str(tmp_path)
    edge_cases = [
        {"id": "a"},
        {"id": "a"},
        {"id": None},
        {"id": "", "theme": None},
        {"id": None},
    ]
    for load_id, rows in enumerate((edge_cases, [], edge_cases)):
        table = load_records(comments(spark, rows), root, COMMENTS, str(load_id))
    before = collect_tuples(
        table.contents(), "load_id", "line_no", "theme", "id", "is_reserve"
    )
    with measured(spark) as metrics:
        Store(spark, root).compact()
    after = collect_tuples(
        table.contents(), "load_id", "line_no", "theme", "id", "is_reserve"
    )
    assert sorted(after) == sorted(before)
    assert metrics["inputRecords"] == len(before) == 8


def test_compaction_derives_bucket_count_from_remaining_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", 10)
    root = str(tmp_path)
    df = make_comment_batch(spark, 100, id="string(n % 10)")
    for _ in range(2):
        table = load_records(df, root, COMMENTS)
    for settle, expected in ((False, (20, 2)), (True, (10, 1))):
        Store(spark, root).compact(settle)
        assert [(batch.rows, batch.buckets) for batch in table.state.batches] == [
            expected
        ]


def test_author_erasure_counts_edge_case_rows_without_redundant_scans(spark, tmp_path):
    edge_cases = [
        {"id": "a", "author": "ann"},
        {"id": "a", "author": "bob"},
        {"id": None, "author": "ann"},
        {"id": None, "author": None},
        {"id": "z", "author": "ann", "theme": "emptied"},
    ]
    regular_rows = [{"id": str(n), "author": "bob"} for n in range(1_000)]
    archive_dir = write_archive(tmp_path, forum_comments=edge_cases + regular_rows)
    later_rows = [
        {"id": "a", "author": "bob"},
        {"author": "ann"},
        {"id": "0"},
        {"id": "new"},
        {},
    ]
    make_lines_df(spark, map(json.dumps, later_rows)).write.parquet(
        f"{archive_dir}/raw_comments.parquet"
    )
    make_lines_df(spark, []).write.parquet(f"{archive_dir}/raw_posts.parquet")
    requests = {"request_id": [1, 2, 3, 4], "author": ["ann", "ann", None, ""]}
    pq.write_table(pa.table(requests), f"{archive_dir}/author_lookups.parquet")

    with measured(spark) as metrics:
        counts = collect_tuples(erase_requested_authors(spark, archive_dir))
    assert sorted(counts) == [
        ("comments", "demo", 1_003, 2, 2, 1_003),
        ("comments", "emptied", 1, 1, 0, 0),
    ]
    # Loading, erasing and counting take two scans each; the later load scans the stored IDs once.
    assert metrics["inputRecords"] < 7.5 * len(regular_rows)
