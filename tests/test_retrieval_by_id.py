"""Test lookup of stored records by ID. All records are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    comments,
    generate_rows,
    posts,
    read_output_tsv,
    collect_tuples,
    write_lines,
)
from tests.comparison import assert_same_rows
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.cli import main
from threadmill.plans.load import load_records, load_together
from threadmill.sources import record_table, table_layout
from threadmill.sources.record_table import RecordTable


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Build a table with unbucketed, one-bucket and three-bucket batches. Five themes share IDs."""
    root = tmp_path_factory.mktemp("by id é%41")
    unbucketed_df = comments(spark, [{"theme": "0", "id": "old"}, {"theme": "0"}])
    unbucketed_df.write.parquet(str(root / "tables/comments/batch=000001-old"))
    df = generate_rows(
        spark, 600, theme="string(n % 5)", id="string(n div 5)", body="string(n)"
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table_layout, "ROWS_PER_BUCKET", 100)
        for batch_df in (df.where(F.col("line_no") < 100), df):
            loaded_table = load_records(
                batch_df.to(COMMENTS.cleaned_schema), str(root), COMMENTS
            )
    assert [batch.buckets for batch in loaded_table.state.batches] == [0, 1, 3]
    return loaded_table


def find_body_scans(df) -> list:
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return [scan for scan in scans if "body" in scan.schema().simpleString()]


@pytest.mark.parametrize("most_in_filter", [0, 500])
def test_read_ids_matches_full_scan_above_and_below_filter_limit(
    spark, table, like_a_cluster, monkeypatch, most_in_filter
):
    monkeypatch.setattr(record_table, "MOST_IDS_IN_FILTER", most_in_filter)
    rng = random.Random(0)
    lookup_keys = [(rng.choice("012x"), str(rng.randrange(150))) for _ in range(200)]
    lookup_keys += [("0", "old"), ("1", "old"), ("0", None), (None, "7"), ("0", "")]
    keys_df = comments(
        spark, [{"theme": theme, "id": record_id} for theme, record_id in lookup_keys]
    )
    expected = [
        row
        for row in table.read().collect()
        if row.id and (row.theme, row.id) in lookup_keys
    ]
    result_df = table.read_ids(keys_df)
    assert len(expected) > 50 and result_df.columns == table.read().columns
    assert_same_rows(result_df.collect(), expected)


def test_single_id_lookup_scans_one_file_per_bucketed_batch(spark, table, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    result_df = table.read_ids(comments(spark, [{"theme": "3", "id": "77"}]))
    file_counts = [
        scan.metrics().apply("numFiles").value() for scan in find_body_scans(result_df)
    ]
    assert collect_tuples(result_df, "body") == [("388",)] and file_counts[1:] == [1, 1]


def test_large_id_list_uses_bucketed_join_without_shuffling_table(
    spark, tmp_path, like_a_cluster, settings, monkeypatch
):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", 300)
    df = generate_rows(spark, 2_000).to(COMMENTS.cleaned_schema)
    loaded_table = load_records(df, str(tmp_path), COMMENTS)
    settings({"spark.sql.adaptive.enabled": "false"})
    result_df = loaded_table.read_ids(generate_rows(spark, 600, id="string(3 * n)"))
    (scan,) = find_body_scans(result_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        result_df.count() == 600 and scan.bucketedScan() and plan.count("Exchange") == 1
    )


def test_read_ids_returns_no_rows_for_empty_input_or_missing_table(
    spark, table, tmp_path
):
    assert table.read_ids(comments(spark, [])).collect() == []
    missing_table = RecordTable(spark, str(tmp_path), COMMENTS)
    assert missing_table.read_ids(comments(spark, [{"id": "a"}])).collect() == []


def test_fetch_selects_table_by_id_prefix(spark, tmp_path):
    root = str(tmp_path / "root")
    output_path = tmp_path / "found.tsv"
    rows = [{"id": record_id} for record_id in "abc"]
    load_together(
        {COMMENTS: comments(spark, rows), SUBMISSIONS: posts(spark, rows)}, root
    )
    ids_path = write_lines(
        tmp_path / "ids", ["t1_a", " t3_b ", "t1_a", "c", "", "t5_c", "t3_z"]
    )
    assert (
        main(
            [
                "fetch",
                root,
                str(ids_path),
                "demo",
                "other",
                "--output",
                str(output_path),
            ]
        )
        == 0
    )
    actual = sorted((row[0], row[4]) for row in read_output_tsv(output_path)[1:])
    assert actual == [("comments", "a"), ("submissions", "b")]
