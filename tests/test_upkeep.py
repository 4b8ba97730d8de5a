"""Tests for compaction, author erasure and reports on the stored tables."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest

from tests.builders import comments, posts, table, collect_tuples, write_lines
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.cli import main
from threadmill.plans.load import load_records
from threadmill.plans.upkeep import compact_tables, erase_authors
from threadmill.sources.archive import Archive
from threadmill.sources.record_table import RecordTable


def test_compaction_preserves_rows_and_load_ids(spark, tmp_path):
    root = str(tmp_path)
    table_dir = tmp_path / "tables/comments"
    for batch_no in range(1, 101):
        (batch_dir := table_dir / f"batch={batch_no:06}-load-{batch_no}").mkdir(
            parents=True
        )
        pq.write_table(
            table([{"id": str(batch_no)}, {}], COMMENTS.stored_schema),
            batch_dir / "a.parquet",
        )
    record_table = RecordTable(spark, root, COMMENTS)
    before = collect_tuples(record_table.read(with_load_id=True))
    load_ids = record_table.load_ids()

    assert len(compact_tables(spark, root)) == 100
    load_records(comments(spark, [{}]), root, COMMENTS, "load-7")
    assert sorted(
        collect_tuples(record_table.read(with_load_id=True)), key=str
    ) == sorted(before, key=str)
    assert (
        record_table.load_ids() == load_ids
        and len(record_table.read().inputFiles()) == 1
    )
    assert spark.read.parquet(str(table_dir)).count() == 200


def test_erased_authors_and_ids_cannot_be_reloaded_after_compaction(spark, tmp_path):
    root = tmp_path / "root"
    authors_file = write_lines(tmp_path / "names", ["ann", "[deleted]", ""])
    initial_rows = [
        {"id": "1", "author": "ann"},
        {"id": "2", "author": "[deleted]"},
        {"author": "Ann"},
    ]
    load_records(comments(spark, initial_rows), str(root), COMMENTS)
    assert erase_authors(spark, str(root), str(authors_file)) == []
    arrow_tables = [
        pq.read_table(path) for path in root.glob("tables/**/shelf=*/*.parquet")
    ]
    assert sorted(name for t in arrow_tables for name in t["author"].to_pylist()) == [
        "Ann",
        "[deleted]",
    ]

    compact_tables(spark, str(root))
    new_rows = [
        {"id": "1"},
        {"id": "3", "author": "ann"},
        {"id": "1", "theme": "other"},
    ]
    stored_df = load_records(comments(spark, new_rows), str(root), COMMENTS).read()
    assert set(collect_tuples(stored_df, "theme", "id")) == {
        ("demo", "2"),
        ("demo", None),
        ("other", "1"),
    }


def test_erase_retains_and_reports_files_from_previous_runs(spark, tmp_path, capsys):
    load_records(
        comments(spark, [{"author": "ann"}]), str(tmp_path / "first"), COMMENTS, "old"
    )
    root = shutil.copytree(tmp_path / "first", tmp_path / "root")
    assert (
        main(["erase", str(root), str(write_lines(tmp_path / "names", ["ann"]))]) == 0
    )
    (retained_path,) = root.glob("tables/comments/_replaced/*")
    assert str(retained_path) in capsys.readouterr().out
    assert RecordTable(spark, str(root), COMMENTS).read().count() == 0


def test_archive_reads_store_as_cleaned_records_in_load_order(spark, tmp_path):
    for row in (
        {"id": "a", "line_no": 9, "stickied": True},
        {"id": "b", "media": "[1]"},
    ):
        load_records(posts(spark, [row]), str(tmp_path), SUBMISSIONS)
    result_df = Archive(spark, str(tmp_path)).posts.orderBy("line_no")
    assert collect_tuples(result_df, "id", "stickied", "media") == [
        ("a", True, None),
        ("b", None, "[1]"),
    ]


def test_report_on_store_supports_parameters_and_author_filter(spark, tmp_path, capsys):
    rows = [
        {"id": str(n), "author": name}
        for n, name in enumerate(["007", "7", "ann", "007"])
    ]
    root = str(tmp_path / "root")
    output = tmp_path / "report.tsv"
    load_records(comments(spark, rows), root, COMMENTS)
    authors_file = str(write_lines(tmp_path / "names", ["ann"]))

    def get_report_authors(report, *options):
        assert (
            main(
                [
                    "report",
                    report,
                    root,
                    *options,
                    "--output",
                    str(output),
                    "--single-file",
                ]
            )
            == 0
        )
        header, *report_rows = (
            line.split("\t") for line in output.read_text().splitlines()
        )
        return [row[header.index("author")] for row in report_rows]

    assert get_report_authors("by_author", "--arg", "author=007") == ["007", "007"]
    assert get_report_authors("author_history", "--authors", authors_file) == ["ann"]
    assert get_report_authors("comment_stats", "--authors", authors_file) == ["ann"]
    assert main(["report", "top_users_by_month", root, "--arg", "places=many"]) == 1
    assert "places must be like 10" in capsys.readouterr().err
