"""Tests for splitting mixed dumps by subreddit. All records and malformed lines are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.builders import (
    to_jsonl_bytes,
    compress,
    read_output_lines,
    read_output_json,
    collect_tuples,
    write_lines,
)
from threadmill import COMMENTS
from threadmill.cli import main
from threadmill.plans.clean import clean_to_jsonl
from threadmill.plans.split import split_mixed_dumps
from threadmill.sources.dumps import DamagedDumpError

ROUTABLE_LINES = [
    ' {"subreddit":"Cooking","id":"a"}\r',
    '{"subreddit":"bikes","x":{"subreddit":"no"},"subreddit":"c\\u004Foking"}',
]
INVALID_SUBREDDIT_RECORDS = [
    {"subreddit": name} for name in (None, 7, "", "_a", "../a", "é", "a\n", "a" * 101)
]


def test_split_preserves_text_and_order_across_plain_and_zstd_files(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines = [
        json.dumps({"subreddit": ["cooking", "0.-_"][n % 2], "id": n})
        for n in range(1_500)
    ]
    sources = [tmp_path / name for name in ("march", "april.zst", "may")]
    write_lines(sources[0], [*ROUTABLE_LINES, "", *lines[:500]])
    sources[1].write_bytes(
        compress(to_jsonl_bytes([*lines[500:1_000], '{"subreddit":"cooking"']))
    )
    write_lines(sources[2], [*INVALID_SUBREDDIT_RECORDS, *lines[1_000:]])
    root = tmp_path / "root"
    counts_df = split_mixed_dumps(spark, list(map(str, sources)), str(root), COMMENTS)

    assert dict(collect_tuples(counts_df)) == {"cooking": 752, "0.-_": 750}
    expected = [
        ROUTABLE_LINES[0].replace("\r", " "),
        ROUTABLE_LINES[1],
        *lines[::2],
        "",
    ]
    assert (root / "cooking/cooking_comments").read_bytes().decode().split(
        "\n"
    ) == expected
    rejected = read_output_json(root / "rejected/comments.unrouted.jsonl")
    assert [(row["source"], row["line_no"], row["reason"]) for row in rejected] == [
        (str(sources[1]), 501, "malformed"),
        *(
            (str(sources[2]), n + 1, "no_usable_subreddit")
            for n in range(len(INVALID_SUBREDDIT_RECORDS))
        ),
    ]
    assert (
        clean_to_jsonl(spark, str(root), "cooking", COMMENTS, strict=True).count()
        == 752
    )


def test_split_writes_only_selected_themes_and_overwrites_existing_output(
    spark, tmp_path
):
    source = write_lines(tmp_path / "mixed", [*ROUTABLE_LINES, {"subreddit": "bikes"}])
    existing_file = write_lines(tmp_path / "root/gone/gone_comments", ["earlier"])
    theme_args = ["--theme", "COOKING", "--theme", "gone"]
    assert (
        main(["split", "comments", str(tmp_path / "root"), str(source), *theme_args])
        == 0
    )
    assert sorted(path.name for path in tmp_path.glob("root/*")) == [
        "cooking",
        "gone",
        "rejected",
    ]
    assert (
        len(read_output_lines(tmp_path / "root/cooking/cooking_comments")),
        read_output_lines(existing_file),
    ) == (2, [])


def test_corrupt_source_fails_before_writing_output(spark, tmp_path):
    (source := tmp_path / "mixed.zst").write_bytes(
        compress(to_jsonl_bytes(ROUTABLE_LINES))[:-1]
    )
    with pytest.raises(DamagedDumpError):
        split_mixed_dumps(spark, str(source), str(tmp_path / "root"), COMMENTS)
    assert list(tmp_path.iterdir()) == [source]
