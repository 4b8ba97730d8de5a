"""Tests for record tables, keyed tables and the jobs that maintain them."""

from __future__ import annotations

import random
import shutil

import pytest
from pyspark.sql.types import StructType

from tests.builders import (
    comments,
    make_lines_df,
    read_output_json,
    posts,
    collect_tuples,
)
from threadmill import COMMENTS
from threadmill.plans.latest import merge_delivery
from threadmill.plans.load import load_delivery, load_records
from threadmill.plans.refresh import SavedSummary
from threadmill.sources.batches import ConcurrentWriteError
from threadmill.sources.keyed_table import KeyedTable
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store


def test_incremental_load_appends_only_new_or_null_ids(spark, tmp_path):
    root = str(tmp_path)
    first_rows = [
        {"id": "1", "body": "late", "line_no": 9},
        {"id": "1"},
        {"id": ""},
        {"line_no": 1},
    ]
    load_records(comments(spark, first_rows), root, COMMENTS)
    second_lines = [
        '{"id":"1","body":"changed"}',
        '{"id":""}',
        "{}",
        '{"id":"3"}',
        "made-up fault",
    ]
    load_delivery({COMMENTS: make_lines_df(spark, second_lines)}, root, "second")
    table = load_records(
        comments(spark, [{"id": "1", "theme": "other"}]), root, COMMENTS
    )

    stored = collect_tuples(table.read("demo").orderBy("id"), "id", "body")
    assert stored == [(None, None), (None, None), ("", None), ("1", None), ("3", None)]
    assert spark.read.parquet(f"{root}/tables/comments").count() == 6
    assert read_output_json(tmp_path / "rejected/comments.second.jsonl") == [
        {"theme": "demo", "line_no": 5, "json_line": "made-up fault"}
    ]


def test_retry_with_same_load_id_is_idempotent(spark, tmp_path):
    for _ in range(2):
        table = load_records(
            comments(spark, [{}, {}]), str(tmp_path), COMMENTS, "monday"
        )
    assert (table.load_ids(), table.read().count()) == (["monday"], 2)


def test_load_is_invisible_until_commit_and_fails_on_concurrent_write(spark, tmp_path):
    table = RecordTable(spark, str(tmp_path), COMMENTS)
    df = comments(spark, [{"id": "a"}])
    store = Store(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), store.loading({COMMENTS: df}, "slow"):
        assert (len(list(tmp_path.rglob("*.parquet"))), table.read().count()) == (1, 0)
        store.load({COMMENTS: df}, "fast")
        assert table.read().count() == 1
    assert table.load_ids() == ["fast"]


def test_orphan_files_from_killed_load_are_invisible_and_do_not_block_retry(
    spark, tmp_path
):
    df = comments(spark, [{"id": "a"}, {}])
    with Store(spark, str(tmp_path / "running")).loading({COMMENTS: df}, "monday"):
        shutil.copytree(tmp_path / "running", tmp_path / "killed")

    table = RecordTable(spark, str(tmp_path / "killed"), COMMENTS)
    assert table.read().count() == 0
    load_records(df, str(tmp_path / "killed"), COMMENTS, "monday")
    assert spark.read.parquet(str(tmp_path / "killed/tables/comments")).count() == 2


def test_load_id_cannot_be_a_path(spark, tmp_path):
    with pytest.raises(ValueError):
        load_records(comments(spark, [{}]), str(tmp_path), COMMENTS, "../x")


def test_keyed_table_behaves_like_a_dictionary(spark, tmp_path):
    schema = StructType.fromDDL("key int, value int")
    table, expected, rng = (
        KeyedTable(spark, str(tmp_path), schema, ["key"]),
        {},
        random.Random(1),
    )
    for step, size in enumerate([2_000, 20, 20, 2_000, 2_000, 20]):
        keys = rng.sample(range(2 * size), size)
        upserts, deletions = {key: rng.randrange(10**9) for key in keys[9:]}, keys[:9]
        table.merge(
            spark.createDataFrame(list(upserts.items()), schema),
            f"step-{step}",
            spark.createDataFrame([(key,) for key in deletions], "key int"),
        )
        expected = {k: v for k, v in (expected | upserts).items() if k not in deletions}
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
    assert len(list(tmp_path.glob("*/snapshot"))) > 1 and list(
        tmp_path.glob("*/changes")
    )

    table.merge(spark.createDataFrame([(-1, 0)], schema), "step-0")
    assert dict(collect_tuples(spark.read.parquet(table.compact()))) == expected


def test_merge_keeps_latest_crawl_regardless_of_delivery_order(spark, tmp_path):
    def make_delivery(*crawls):
        return comments(
            spark,
            [
                {"id": record_id, "retrieved_on": timestamp}
                for record_id, timestamp in crawls
            ],
        )

    first_df = make_delivery(
        ("a", 9.0), ("b", 1.0), ("c", 1.0), ("d", None), (None, 1.0)
    )
    second_df = make_delivery(
        ("a", 2.0), ("b", float("nan")), ("c", 1.0), ("d", None), ("d", None)
    )
    merge_delivery(first_df, str(tmp_path), 1)
    merge_delivery(second_df, str(tmp_path), 2)
    table = merge_delivery(second_df, str(tmp_path), 2)
    latest_records = sorted(collect_tuples(table.read(), "id", "delivery", "line_no"))
    assert latest_records == [("a", 1, 1), ("b", 1, 2), ("c", 2, 3), ("d", 2, 5)]


def test_refresh_counts_distinct_posts_and_is_idempotent_per_delivery(spark, tmp_path):
    def make_comments(*events):
        return comments(
            spark,
            [{"author": author, "link_id": link_id} for author, link_id in events],
        )

    summary = SavedSummary(spark, str(tmp_path))
    post_df = posts(spark, [{"author": "poster"}])
    summary.refresh(make_comments(("ann", "p"), ("bob", "p")), post_df, "first")
    summary.refresh(make_comments(("ann", "p")), posts(spark, []), "second")
    for _ in range(2):
        summary.refresh(
            make_comments(("ann", "p"), ("ann", "q"), ("cy", "p")), post_df, "third"
        )
    assert sorted(collect_tuples(summary.read().drop("theme"))) == [
        ("ann", 4, 2, 0, "updated"),
        ("bob", 1, 1, 0, "unchanged"),
        ("cy", 1, 1, 0, "new"),
        ("poster", 0, 0, 2, "updated"),
    ]
