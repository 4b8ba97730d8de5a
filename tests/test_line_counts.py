"""Test counts and first-seen line numbers against a Python reference that numbers every line."""

from __future__ import annotations

import random
from unittest.mock import Mock

from tests.builders import read_output_tsv, write_lines
from tests.comparison import assert_same_rows
from threadmill import COMMENTS
from threadmill.plans.counts import counts_to_tsv
from threadmill.scratch import materialize
from threadmill.sources import line_counts
from threadmill.sources.layout import cleaned_paths

# Part files of each theme's cleaned data, in line order. An empty name means a single file.
PARTS = {
    "plain": [""],
    "a é%41": ["part-9", "part-10", "part-100000-c000", "part-100000-c001"],
    "split": ["x a", "xaa", "xab"],
}


def test_first_seen_line_numbers_are_exact_without_materializing_input(
    spark, tmp_path, settings, monkeypatch
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rng, expected = random.Random(0), {}
    for theme, path in cleaned_paths(str(tmp_path), PARTS, COMMENTS).items():
        records = []
        for part_name in PARTS[theme]:
            line_numbers = range(
                len(records) + 1, len(records) + rng.randrange(300, 900)
            )
            authors = [
                rng.choice([None, "[deleted]", f"u{rng.randrange(n) // 40}"])
                for n in line_numbers
            ]
            part_records = [
                {"author": a, "link_id": rng.choice([None, "", *"pqr"])}
                for a in authors
            ]
            write_lines(tmp_path / path / part_name, part_records)
            records += part_records
        for line_no, record in enumerate(records, 1):
            if record["author"] not in (None, "[deleted]") and record["link_id"]:
                _, link_ids = expected.setdefault(
                    (theme, record["author"]), (line_no, [])
                )
                link_ids.append(record["link_id"])
    rows = [
        (*key, len(link_ids), len(set(link_ids)), first_line)
        for key, (first_line, link_ids) in expected.items()
    ]

    monkeypatch.setattr(
        line_counts, "materialize", materialize_spy := Mock(wraps=materialize)
    )
    assert_same_rows(
        counts_to_tsv(spark, str(tmp_path), PARTS, COMMENTS).collect(), rows
    )
    expected_tsv_rows = [
        [str(value) for value in row[1:4]] for row in rows if row[0] == "split"
    ]
    assert (
        read_output_tsv(tmp_path / "split/split_user_comment_count.tsv")[1:]
        == expected_tsv_rows
    )

    (totals_df,) = (call.args[0] for call in materialize_spy.call_args_list)
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Sort" not in plan
    assert totals_df.count() < len(rows) + 50
