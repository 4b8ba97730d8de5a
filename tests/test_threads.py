"""Tests for thread reading order, checked against a recursive depth-first traversal."""

from __future__ import annotations

import random

import pytest

from tests.builders import comments, generate_rows, read_output_json, posts
from tests.comparison import assert_same_rows
from tests.costs import measured
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.graph import reading_order
from threadmill.plans.load import load_records
from threadmill.plans.threads import export_threads


def walk(rows):
    rows_by_id = {f"t1_{row['id']}": row for row in rows}

    def get_parent(row):
        ancestor = row
        for _ in rows:
            if (ancestor := ancestor and rows_by_id.get(ancestor["parent_id"])) is row:
                return None
        return rows_by_id.get(row["parent_id"])

    def iter_descendants(parent, depth):
        for row in sorted(
            rows, key=lambda row: (row["created_utc"] or 99, row["line_no"])
        ):
            if get_parent(row) is parent:
                yield row["line_no"], depth
                yield from iter_descendants(row, depth + 1)

    return [
        (line_no, pos, depth)
        for pos, (line_no, depth) in enumerate(iter_descendants(None, 1), 1)
    ]


@pytest.mark.parametrize("large_thread", [1_000, 10])
def test_order_with_cycles_orphans_and_ties(
    spark, like_a_cluster, monkeypatch, large_thread
):
    monkeypatch.setattr(reading_order, "LARGE_THREAD", large_thread)
    rng, threads = random.Random(3), []
    for index, (theme, link_id, size) in enumerate(
        [("a", "p", 40), ("b", "p", 25), ("a", "q", 6)]
    ):
        parent_ids = ["t1_1", "t1_0", "t1_2", None]
        parent_ids += (f"t1_{rng.randrange(size + 3)}" for _ in range(size))
        threads.append(
            [
                {
                    "theme": theme,
                    "link_id": link_id,
                    "id": str(n),
                    "parent_id": parent_ids[n],
                }
                | {"line_no": 100 * index + n, "created_utc": rng.choice([1, 2, None])}
                for n in range(size)
            ]
        )
    result_df = reading_order.reading_order(comments(spark, sum(threads, [])))
    assert_same_rows(result_df.collect(), sum(map(walk, threads), []))


def test_large_thread_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(reading_order, "LARGE_THREAD", 1_000)
    parent_expr = "if(n < 3, null, concat('t1_', n % 3))"
    df = generate_rows(
        spark, 9_000, line_no="xxhash64(n)", link_id="'p'", parent_id=parent_expr
    )
    with measured(spark) as metrics:
        result_df = reading_order.reading_order(
            df.withColumn("created_utc", df.line_no)
        )
        assert result_df.select("place").distinct().count() == 9_000
    assert metrics["resultSize"] < 3_000_000


def test_exported_thread_starts_with_post(spark, tmp_path):
    comment_rows = [
        {"id": "b", "link_id": "t3_p", "parent_id": "t1_a", "body": "second"},
        {"id": "a", "link_id": "t3_p", "parent_id": "t3_p", "body": "first"},
        {"id": "c", "link_id": ""},
        {"link_id": "t3_p"},
    ]
    load_records(comments(spark, comment_rows), str(tmp_path), COMMENTS)
    post_rows = [{"id": "p", "title": "question", "selftext": "details"}, {}]
    load_records(posts(spark, post_rows), str(tmp_path), SUBMISSIONS)
    export_threads(spark, str(tmp_path))
    written = read_output_json(tmp_path / "demo/demo_threads.jsonl")
    assert [(row["depth"], row["content"], row["selftext"]) for row in written] == [
        (0, "question", "details"),
        (1, "first", None),
        (2, "second", None),
    ]
