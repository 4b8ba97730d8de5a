"""Test period extracts against a Python reference ancestor traversal. All records are synthetic."""

from __future__ import annotations

import random

from tests.builders import comments, read_output_json, posts
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.cli import main
from threadmill.plans.load import load_records, load_together
from threadmill.plans.period import retrieve_period


def test_extract_includes_all_ancestors_across_batches_and_cycles(
    spark, tmp_path, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    rng, rows = random.Random(0), []
    for theme in ("a", "a1"):
        for n in range(500):
            parent = n - 1 if n < 300 else rng.randrange(300, 510)
            timestamp = (
                15
                if n == 250 or n > 300 and rng.random() < 0.04
                else rng.choice([None, 9, 20])
            )
            references = {
                "parent_id": f"t1_{parent}",
                "link_id": f"t3_{rng.randrange(n // 40 + 1)}",
            }
            rows.append(
                {"theme": theme, "id": str(n), "created_utc": timestamp, **references}
            )
    rows.append({"theme": "a", "id": None, "created_utc": 10, "parent_id": "t1_260"})
    load_records(comments(spark, rows), str(tmp_path), COMMENTS)
    retrieve_period(spark, str(tmp_path), None, (10, 20), str(tmp_path / "out"))

    for theme in ("a", "a1"):
        rows_by_id = {f"t1_{row['id']}": row for row in rows if row["theme"] == theme}
        visited, stack = set(), [
            key for key, row in rows_by_id.items() if row["created_utc"] in (10, 15)
        ]
        while stack:
            if (key := stack.pop()) in rows_by_id.keys() - visited:
                visited.add(key)
                stack.append(rows_by_id[key]["parent_id"])
        actual = read_output_json(
            tmp_path / f"out/{theme}/{theme}_comments.extract.jsonl"
        )
        assert [row["id"] for row in actual] == [
            row["id"] for k, row in rows_by_id.items() if k in visited
        ]
        assert 260 < len(actual) < 450


def test_cli_writes_full_rows_for_selected_themes_in_load_order(spark, tmp_path):
    day = 86_400
    root = str(tmp_path)
    output_dir = tmp_path / "out"
    reply = {"id": "c", "link_id": "t3_p", "created_utc": day, "line_no": 7}
    post_rows = [
        {"id": "p"},
        {"id": "q", "created_utc": 2 * day},
        {"id": "p", "theme": "other"},
    ]
    load_together(
        {COMMENTS: comments(spark, [reply]), SUBMISSIONS: posts(spark, post_rows)}, root
    )
    load_records(comments(spark, [{"created_utc": 2 * day - 1}]), root, COMMENTS)
    theme_args = ["--theme", "demo", "--theme", "silent"]
    assert (
        main(
            [
                "period",
                root,
                "1970-01-02",
                "1970-01-03",
                "--to",
                str(output_dir),
                *theme_args,
            ]
        )
        == 0
    )

    assert [path.is_file() for path in output_dir.glob("*/[!.]*")] == [True] * 4
    actual = read_output_json(output_dir / "demo/demo_comments.extract.jsonl")
    assert [(row["line_no"], row["in_period"]) for row in actual] == [
        (7, True),
        (1, True),
    ]
    (post,) = read_output_json(output_dir / "demo/demo_submissions.extract.jsonl")
    assert list(post) == [*SUBMISSIONS.stored_schema.names, "in_period"]
    assert (post["id"], post["title"], post["in_period"]) == ("p", None, False)
