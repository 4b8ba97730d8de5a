"""Tests for multi-table commits, rollbacks and file layout. All records are synthetic."""

from __future__ import annotations

import random
import shutil
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    to_jsonl_bytes,
    comments,
    compress,
    generate_rows,
    posts,
    collect_tuples,
    write_lines,
)
from tests.comparison import assert_same_rows
from threadmill import COMMENTS, KINDS, SUBMISSIONS
from threadmill.cli import main
from threadmill.filesystem import FileSystem
from threadmill.plans import lookup, routes, upkeep
from threadmill.plans.clean import clean_to_jsonl
from threadmill.plans.load import load_records, load_together, preview_load
from threadmill.sources import table_layout
from threadmill.sources.record_table import RecordTable
from threadmill.sources.store import Store, WithdrawalError


def make_comments_and_posts(spark, *rows):
    return {COMMENTS: comments(spark, rows), SUBMISSIONS: posts(spark, rows)}


def read_stored_ids(spark, root):
    tables = Store(spark, str(root)).tables().values()
    return [
        "".join(sorted(row.id for row in table.read().collect())) for table in tables
    ]


def count_scanned_rows(df) -> int:
    """Run a simple query and count the rows its file scans output after data skipping."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = (scans.apply(i).metrics() for i in range(scans.size()))
    return sum(metric.apply("numOutputRows").value() for metric in metrics)


def test_multi_table_commit_is_atomic_on_crash_at_any_rename(
    spark, tmp_path, monkeypatch
):
    root = tmp_path / "a root é%41"
    original_rename = FileSystem.rename
    counter = count()
    snapshots = []

    def rename_and_snapshot(fs, source, target):
        original_rename(fs, source, target)
        if "_staging" not in target:
            snapshots.append(
                shutil.copytree(root, tmp_path / f"killed-{next(counter)}")
            )

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", rename_and_snapshot)
        load_together(make_comments_and_posts(spark, {"id": "a"}), str(root), "monday")
        upkeep.roll_back_delivery(spark, str(root), "monday")
    empty, loaded = ["", ""], ["a", "a"]
    assert [read_stored_ids(spark, snapshot) for snapshot in snapshots] == [
        *[empty] * 3,
        *[loaded] * 3,
        empty,
    ]

    mid_commit_root = snapshots[1]
    assert len(list(mid_commit_root.glob("tables/*/batch=*"))) == 1
    load_together(
        make_comments_and_posts(spark, {"id": "a"}), str(mid_commit_root), "monday"
    )
    assert read_stored_ids(spark, mid_commit_root) == loaded
    assert spark.read.parquet(str(mid_commit_root / "tables/comments")).count() == 1


def test_concurrent_writes_to_different_tables_succeed(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    dfs_by_kind = make_comments_and_posts(spark, {"id": "a"})
    with store.loading({COMMENTS: dfs_by_kind[COMMENTS]}, "same-name"):
        load_records(dfs_by_kind[SUBMISSIONS], str(tmp_path), SUBMISSIONS, "same-name")
    assert read_stored_ids(spark, tmp_path) == ["a", "a"]


def test_rollback_is_equivalent_to_loading_only_remaining_deliveries(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", 30)
    rng = random.Random(0)
    store = Store(spark, str(tmp_path))
    deliveries = {}

    def load_random_rows(load_id, size):
        ids = [rng.choice([None, *map(str, range(30))]) for _ in range(size)]
        rows = [
            {"theme": rng.choice("xy"), "id": record_id, "line_no": n}
            for n, record_id in enumerate(ids)
        ]
        deliveries[load_id] = rows
        load_records(
            comments(spark, rng.sample(rows, size)), str(tmp_path), COMMENTS, load_id
        )

    def roll_back_and_verify(load_id):
        deliveries.pop(load_id, None)
        store.withdraw(load_id)
        expected = {}
        for active_load_id, rows in deliveries.items():
            for row in rows:
                key = (
                    (row["theme"], row["id"])
                    if row["id"]
                    else (active_load_id, row["line_no"])
                )
                expected.setdefault(key, (active_load_id, *row.values()))
        actual_df = store.tables()[COMMENTS].read(with_load_id=True)
        assert_same_rows(
            collect_tuples(actual_df, "load_id", "theme", "id", "line_no"),
            expected.values(),
        )

    for load_id, size in {
        "a": 10,
        "b": 50,
        "c": 90,
        "d": 25,
        "e": 50,
        "none": 0,
    }.items():
        load_random_rows(load_id, size)
    assert [batch.buckets for batch in store.tables()[COMMENTS].state.batches] == [
        1,
        2,
        3,
        1,
        2,
    ]
    roll_back_and_verify("b")
    roll_back_and_verify("b")
    load_random_rows("b", 40)
    roll_back_and_verify("c")
    store.compact()
    for load_id in ("d", "none", "a", "b", "e"):
        roll_back_and_verify(load_id)


def test_rollback_does_not_restore_erased_records(spark, tmp_path, capsys):
    root = str(tmp_path / "root")
    for load_id, authors in {"wrong": "BAB", "next": "ABB", "last": "CCC"}.items():
        rows = [{"id": str(n), "author": author} for n, author in enumerate(authors)]
        load_records(comments(spark, rows), root, COMMENTS, load_id)
    upkeep.erase_authors(spark, root, str(write_lines(tmp_path / "names", ["A"])))
    arrow_tables = [
        pq.read_table(path) for path in tmp_path.glob("root/**/shelf=*/*.parquet")
    ]
    assert {
        author for rows in arrow_tables for author in rows["author"].to_pylist()
    } == {"B", "C"}

    assert main(["withdraw", root, "wrong"]) == 0
    table = RecordTable(spark, root, COMMENTS)
    actual = sorted(
        collect_tuples(table.read(with_load_id=True), "id", "author", "load_id")
    )
    assert actual == [("0", "C", "last"), ("2", "B", "next")]
    incoming_rows = [
        {"id": "1"},
        {"author": "A"},
        {"id": "2"},
        {"id": "3"},
        {"id": "3"},
        {},
    ]
    assert collect_tuples(preview_load(comments(spark, incoming_rows), table)) == [
        ("demo", 6, 2, 1, 1, 2)
    ]

    assert main(["compact", root, "--settle"]) == 0 and not list(
        tmp_path.rglob("_reserve")
    )
    log = sorted(
        collect_tuples(
            upkeep.delivery_log(spark, root), "load_id", "status", "stored_rows"
        )
    )
    assert log == [
        ("last", "settled", 1),
        ("next", "settled", 1),
        ("wrong", "withdrawn", 0),
    ]
    assert (
        main(["withdraw", root, "next"]) == 1
        and "is settled" in capsys.readouterr().err
    )
    with pytest.raises(WithdrawalError, match="has no load"):
        upkeep.roll_back_delivery(spark, root, "never")


def test_erasure_excludes_text_from_new_outputs_and_reports_stale_outputs(
    spark, tmp_path
):
    records = [
        {"id": author, "author": author, "link_id": "p", "body": f"by {author}"}
        for author in "XY"
    ]
    (dumps_dir := tmp_path / "dumps").mkdir()
    (dumps_dir / "t_comments.zst").write_bytes(compress(to_jsonl_bytes(records)))
    root = tmp_path / "root"
    paths = (str(dumps_dir), str(tmp_path / "root"))
    write_lines(root / "u/u_comments", records)

    def find_files_with_erased_text():
        files = {path for path in root.rglob("[!.]*") if path.is_file()}
        parquet_files = {path for path in files if path.suffix == ".parquet"}
        matches = {
            path
            for path in parquet_files
            if "by X" in str(pq.ParquetFile(path).read().to_pylist())
        }
        return matches | {
            path for path in files - parquet_files if b"by X" in path.read_bytes()
        }

    routes.sync_dumps(spark, *paths)
    routes.dumps_to_user_summary(spark, *paths)
    reported_paths = upkeep.erase_authors(
        spark, str(root), str(write_lines(tmp_path / "names", ["X"]))
    )
    stale_files = find_files_with_erased_text()
    assert len(stale_files) == 2 and all(
        any(map(path.is_relative_to, reported_paths)) for path in stale_files
    )

    routes.publish_theme_folders(spark, *paths)
    clean_to_jsonl(spark, str(root), "u", COMMENTS)
    assert collect_tuples(routes.dumps_to_user_summary(spark, *paths), "author") == [
        ("Y",)
    ]
    assert (
        find_files_with_erased_text() == stale_files
        and "by Y" in (root / "t/t_comments.jsonl").read_text()
    )

    (synced_load_id,) = RecordTable(spark, str(root), COMMENTS).load_ids()
    upkeep.roll_back_delivery(spark, str(root), synced_load_id)
    assert collect_tuples(routes.sync_dumps(spark, *paths)) == [
        ("t_comments.zst", "unchanged", 0, 0)
    ]


def test_line_numbers_stay_unique_and_ordered_when_offsets_would_overflow(
    spark, tmp_path
):
    for batch_record_ids in ("ab", "cd"):
        rows = [
            {"id": record_id, "line_no": line_no}
            for record_id, line_no in zip(batch_record_ids, (-(2**62), 2**62))
        ]
        table = load_records(comments(spark, rows), str(tmp_path), COMMENTS)
    line_numbers, ids = zip(
        *sorted(collect_tuples(table.read_in_order(), "line_no", "id"))
    )
    assert ids == tuple("abcd") and len(set(line_numbers)) == 4


def test_store_without_manifest_accepts_new_loads(spark, tmp_path):
    existing_df = comments(spark, [{"id": "a"}])
    existing_df.write.parquet(str(tmp_path / "tables/comments/batch=000001-old"))
    incoming_df = comments(spark, [{"id": "a"}, {"id": "b"}])
    table = load_records(incoming_df, str(tmp_path), COMMENTS, "new")
    actual = collect_tuples(table.read("demo", with_load_id=True), "id", "load_id")
    assert sorted(actual) == [("a", "old"), ("b", "new")]


@pytest.fixture(scope="module")
def busy_root(spark, tmp_path_factory):
    """Build a store with four loads of 40 themes and return its root.

    Each author has two rows. Author names are hashed, so they do not correlate with load order.
    """
    root = str(tmp_path_factory.mktemp("busy"))
    df = generate_rows(
        spark, 16_000, theme="string(n % 40)", author="md5(string(n div 2))"
    )
    for batch_index in range(4):
        batch_df = df.where(F.floor(F.col("line_no") / 4_000) == batch_index)
        load_records(batch_df.to(COMMENTS.cleaned_schema), root, COMMENTS)
    return root


def test_single_theme_query_prunes_other_partitions(spark, busy_root):
    full_df = RecordTable(spark, busy_root, COMMENTS).read()
    theme_df = lookup.query_table(
        spark, busy_root, "SELECT * FROM comments", themes="7"
    )
    assert theme_df.count() == 400 and len(theme_df.inputFiles()) == 4
    assert len(full_df.inputFiles()) == 4 * table_layout.SHELVES


def test_bloom_filters_skip_most_row_groups_in_author_lookup(
    spark, busy_root, settings, monkeypatch
):
    requests_df = generate_rows(spark, 12, author="md5(string(n * 20))").select(
        "author"
    )
    author = requests_df.first().author
    sql = "SELECT * FROM comments WHERE author = ?"
    assert (
        count_scanned_rows(lookup.query_table(spark, busy_root, sql, [author])) < 1_600
    )
    history_df = lookup.author_history(requests_df, busy_root)
    assert count_scanned_rows(history_df) < 4_000 and history_df.count() == 24

    settings({"parquet.filter.bloom.enabled": "false"})
    assert (
        count_scanned_rows(lookup.query_table(spark, busy_root, sql, [author])) > 15_000
    )
    monkeypatch.setattr(lookup, "MOST_NAMES_IN_FILTER", 11)
    assert_same_rows(
        lookup.author_history(requests_df, busy_root).collect(), history_df.collect()
    )


def test_rows_with_null_ids_are_distributed_across_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", 1)
    load_together(make_comments_and_posts(spark, *[{}] * 900), str(tmp_path))
    for kind in KINDS:
        files = (tmp_path / "tables" / kind.table).rglob("*.parquet")
        assert [round(pq.read_metadata(path).num_rows, -2) for path in files] == [
            300
        ] * 3
