"""End-to-end CLI tests that run each job on one small theme and check hand-computed results."""

from __future__ import annotations

import pytest

from tests.builders import (
    read_output_lines,
    read_output_json,
    read_output_tsv,
    collect_tuples,
    write_lines,
)
from tests.comparison import assert_same_rows
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.cli import main
from threadmill.sources.record_table import RecordTable

# All records are synthetic.
RAW_COMMENTS = [
    {"id": "c1", "author": "bob", "link_id": "t3_p1", "edited": False}
    | {"created_utc": "1400000000", "body": ' héllo\t"x"\nbye ', "gilded": 0},
    {
        "id": "c2",
        "author": "alice",
        "link_id": "t3_p1",
        "edited": True,
        "score": 5.0,
        "ups": 5,
    },
    {"id": "c3", "author": "alice", "link_id": "t3_p1", "edited": 1400000100},
    {"id": "c4", "author": "alice", "link_id": "t3_p2", "edited": 1400000200.0},
    {"id": "c5", "author": "[deleted]", "link_id": "t3_p1", "edited": None},
    {"id": "c6", "author": None, "link_id": "t3_p2"},
    {"id": "c7", "link_id": "t3_p2"},
    {"id": "c8", "author": "bob", "link_id": None, "score": None},
    {"id": "c9", "author": "", "link_id": "t3_p3"},
    {"id": "c1", "author": "carol", "link_id": "t3_p3"},
    {"id": None, "author": "NA", "link_id": "t3_p1"},
    {"id": None, "author": "NA", "link_id": ""},
]
RAW_POSTS = [
    {"id": "p1", "author": "alice", "is_self": True, "over_18": False, "edited": False}
    | {"stickied": False, "media": None},
    {
        "id": "p2",
        "author": "dave",
        "is_self": False,
        "over_18": True,
        "edited": 1400000300.9,
    }
    | {"stickied": True, "media": {"type": "video", "oembed": {"width": 600}}},
    {"id": "p2", "author": "dave", "is_self": True, "over_18": False, "edited": False},
    {"id": "p3", "author": "[deleted]", "is_self": 1.0, "over_18": 0.0, "edited": True}
    | {"stickied": None, "media": {}},
    {"author": "erin", "thumbnail": "self"},
    {"author": "frank"},
    {"id": None, "author": "erin"},
]


def run(*args) -> None:
    assert main(list(map(str, args))) == 0


def raw_root(root_dir):
    write_lines(root_dir / "demo/demo_comments", RAW_COMMENTS)
    write_lines(root_dir / "demo/demo_submissions", RAW_POSTS)
    return root_dir


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root_dir = raw_root(tmp_path_factory.mktemp("root") / "a root é")
    run("clean", root_dir, "demo", "--strict")
    return root_dir


def test_cleaned_records_have_all_fields_in_schema_order(root):
    comments = read_output_json(root / "demo/demo_comments.jsonl")
    assert [list(record) for record in comments] == [COMMENTS.field_names] * 12
    assert [record["id"] for record in comments] == [
        record["id"] for record in RAW_COMMENTS
    ]
    assert comments[0]["created_utc"] == 1400000000
    assert "héllo" in read_output_lines(root / "demo/demo_comments.jsonl")[0]

    posts = read_output_json(root / "demo/demo_submissions.jsonl")
    assert [list(record) for record in posts] == [SUBMISSIONS.field_names] * 7
    assert [post["media"] for post in posts] == [
        post.get("media") for post in RAW_POSTS
    ]


def test_count_files_and_ranked_summary(root):
    run("count", root, "demo", "--single-file")
    run("rank", root, "demo", "--single-file")
    assert (root / "demo/demo_user_comment_count.tsv").read_text() == (
        "Author\tComment Count\tUnique Posts\nbob\t1\t1\nalice\t3\t2\ncarol\t1\t1\nNA\t1\t1\n"
    )
    assert (root / "demo/demo_user_post_count.tsv").read_text() == (
        "Author\tPost Count\nalice\t1\ndave\t2\nerin\t2\nfrank\t1\n"
    )
    assert (root / "demo/demo_user_summary.tsv").read_text().splitlines() == [
        "Author\t#comments\t#comments_on_unique_posts\t#posts",
        *("alice\t3\t2\t1", "NA\t1\t1\t0", "bob\t1\t1\t0", "carol\t1\t1\t0"),
        *("dave\t0\t0\t2", "erin\t0\t0\t2", "frank\t0\t0\t1"),
    ]


def test_unfiltered_summary(root):
    run("summarize", root, "demo")
    assert read_output_tsv(root / "demo/user_summary_12comments_7posts_9users.tsv") == [
        [
            "user",
            "num_comments",
            "num_comments_unique_posts",
            "num_posts",
            "num_posts_unique",
        ],
        ["", "1", "1", "0", "0"],
        ["NA", "2", "2", "0", "0"],
        ["[deleted]", "1", "1", "1", "1"],
        ["alice", "3", "2", "1", "1"],
        ["bob", "2", "1", "0", "0"],
        ["carol", "1", "1", "0", "0"],
        ["dave", "0", "0", "2", "1"],
        ["erin", "0", "0", "2", "0"],
        ["frank", "0", "0", "1", "0"],
    ]


def test_load_summarize_query_and_reload(spark, root):
    run("load", root, "demo")
    run("summarize", root, "demo", "--stored")
    assert read_output_tsv(root / "demo/user_summary_11comments_6posts_9users.tsv") == [
        ["user", "num_comments", "num_comments_unique_posts", "num_posts_unique"],
        ["", "0", "0", "0"],
        ["", "1", "1", "0"],
        ["NA", "2", "2", "0"],
        ["[deleted]", "1", "1", "1"],
        ["alice", "3", "2", "1"],
        ["bob", "2", "1", "0"],
        ["dave", "0", "0", "1"],
        ["erin", "0", "0", "0"],
        ["frank", "0", "0", "0"],
    ]

    sql = "SELECT id FROM comments WHERE author IN (:a, :b) AND edited > :n ORDER BY id"
    query_args = ("--arg", "a=alice", "--arg", "b=' OR 1=1 --", "--arg", "n=1")
    run("sql", root, sql, *query_args, "--output", root / "answer.tsv")
    assert read_output_tsv(root / "answer.tsv") == [["id"], ["c3"], ["c4"]]

    run("load", root, "demo")
    assert RecordTable(spark, str(root), COMMENTS).read().count() == 11 + 2
    assert RecordTable(spark, str(root), SUBMISSIONS).read().count() == 6 + 3


def test_loading_raw_dumps_fills_in_defaults(spark, tmp_path):
    run("load", raw_root(tmp_path), "demo", "--raw")
    comments = RecordTable(spark, str(tmp_path), COMMENTS).read().orderBy("line_no")
    assert collect_tuples(
        comments, "id", "author", "score", "created_utc", "edited"
    ) == [
        ("c1", "bob", -1, 1400000000, 0),
        ("c2", "alice", 5, -1, 1),
        ("c3", "alice", -1, -1, 1400000100),
        ("c4", "alice", -1, -1, -1),
        ("c5", "[deleted]", -1, -1, -1),
        ("c6", None, -1, -1, -1),
        ("c7", "unknown", -1, -1, -1),
        ("c8", "bob", None, -1, -1),
        ("c9", "", -1, -1, -1),
        (None, "NA", -1, -1, -1),
        (None, "NA", -1, -1, -1),
    ]
    posts = RecordTable(spark, str(tmp_path), SUBMISSIONS).read().orderBy("line_no")
    assert collect_tuples(
        posts, "id", "author", "is_self", "over_18", "edited", "stickied", "media"
    ) == [
        ("p1", "alice", 1, 0, 0, 0, "unknown"),
        ("p2", "dave", 0, 1, 1400000300, 1, '{"oembed":{"width":600},"type":"video"}'),
        ("p3", "[deleted]", 1, 0, 1, -1, "unknown"),
        ("unknown", "erin", 0, 0, -1, -1, "unknown"),
        (None, "erin", 0, 0, -1, -1, "unknown"),
    ]


def test_extract_rejects_missing_fields_and_accepts_cleaned_file(root, capsys):
    target = root / "comments.tsv"
    assert (
        main(["extract", "comments", str(root / "demo/demo_comments"), str(target)])
        == 1
    )
    assert "subreddit, parent_id, downs" in capsys.readouterr().err
    assert not target.exists()

    run(
        "extract",
        "comments",
        root / "demo/demo_comments.jsonl",
        target,
        "--single-file",
    )
    header, *rows = read_output_tsv(target)
    assert target.is_file() and header == COMMENTS.field_names
    assert [row[header.index("id")] for row in rows] == [
        c["id"] or "" for c in RAW_COMMENTS
    ]
    assert rows[0][header.index("body")] == RAW_COMMENTS[0]["body"]


def test_head_sample_matches_first_lines_of_cleaned_file(root):
    run("sample", root, "demo", "--kind", "submissions", "--size", 3)
    sample = root / "demo/demo_submissions.3.jsonl"
    assert sample.is_file()
    assert (
        read_output_lines(sample)
        == read_output_lines(root / "demo/demo_submissions.jsonl")[:3]
    )


def test_report_runs_on_archived_theme(spark, root, tmp_path):
    run("archive", root, "demo", "--to", tmp_path, "--raw")
    run("report", "theme_totals", tmp_path, "--output", tmp_path / "totals")
    totals = spark.read.parquet(str(tmp_path / "totals"))
    assert_same_rows(totals.collect(), [("demo", 12, 7, 9, 4, 3, 2)])
    assert spark.read.parquet(str(tmp_path / "raw_posts.parquet")).count() == 7


def test_missing_dump_error_includes_filename(root, capsys):
    assert main(["clean", str(root), "absent"]) == 1
    assert "absent_comments.zst" in capsys.readouterr().err
