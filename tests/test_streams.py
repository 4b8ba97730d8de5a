"""Tests that streaming matches batch results across micro-batches, late data, restarts and replays."""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import comments, delete_last_commit, posts, collect_tuples
from tests.comparison import assert_matches_sql
from tests.costs import get_job_group_metrics
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.operators.parsing import select_records, select_rejects
from threadmill.queries import sql_parts, streams
from threadmill.queries.cleaning import PARSE_RECORDS_SQL
from threadmill.schemas import LINE_SCHEMA
from threadmill.sources.record_table import RecordTable
from threadmill.streaming import (
    aggregates,
    early_comments,
    history,
    ingest,
    sessions,
    trending,
)
from threadmill.streaming.runner import read_parquet_stream

SCHEMAS = {
    "forum_comments": COMMENTS.cleaned_schema,
    "forum_posts": SUBMISSIONS.cleaned_schema,
    "raw_comments": LINE_SCHEMA,
}
BATCH_COUNT = 3
YEAR = 365 * 86_400


@pytest.fixture
def deliver(spark, mixed_archive, tmp_path):
    """Return a helper that feeds tables to a streaming job in three runs, replaying the second.

    Each batch's file modification times are a year before the previous batch's, as in a backfill.
    """

    def run_in_batches(
        start_query: Callable, *tables: str, in_order: bool = False
    ) -> str:
        output = tmp_path / "output"
        for batch_index in range(BATCH_COUNT):
            for name in tables:
                rows = pq.read_table(Path(mixed_archive) / f"{name}.parquet").sort_by(
                    "line_no"
                )
                size = len(rows) // BATCH_COUNT + 1
                batch = (
                    rows.slice(batch_index * size, size)
                    if in_order
                    else rows[batch_index::BATCH_COUNT]
                )
                (tmp_path / name).mkdir(exist_ok=True)
                pq.write_table(batch, tmp_path / name / f"{batch_index}.parquet")
                mtime = time.time() - batch_index * YEAR
                os.utime(tmp_path / name / f"{batch_index}.parquet", (mtime, mtime))
            inputs = (
                read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in tables
            )
            start_query(*inputs, str(output)).awaitTermination()
            if batch_index == 1:
                delete_last_commit(output)
        return str(output)

    return run_in_batches


def test_cleaning(spark, mixed_archive, deliver):
    output = deliver(partial(ingest.start_cleaning, kind=COMMENTS), "raw_comments")
    parsed_df = ingest.read_cleaning_output(spark, output, COMMENTS)
    assert_matches_sql(
        select_records(parsed_df), streams.STREAM_CLEAN_COMMENTS_SQL, mixed_archive
    )
    rejected_sql = (
        f"SELECT line_no FROM ({PARSE_RECORDS_SQL}) WHERE outcome = 'rejected'"
    )
    assert_matches_sql(
        select_rejects(parsed_df).select("line_no"), rejected_sql, mixed_archive
    )


def test_loading(spark, mixed_archive, deliver):
    root = deliver(
        partial(ingest.start_loading, kind=COMMENTS), "forum_comments", in_order=True
    )
    expected_sql = f"SELECT * FROM {sql_parts.stored_table(COMMENTS)}"
    assert_matches_sql(
        RecordTable(spark, root, COMMENTS).read(), expected_sql, mixed_archive
    )


def test_user_summary(spark, mixed_archive, deliver):
    output = deliver(aggregates.start_user_summary, "forum_comments", "forum_posts")
    actual_df = aggregates.user_summary_table(spark, output).read()
    assert_matches_sql(actual_df, streams.STREAM_USER_SUMMARY_SQL, mixed_archive)


def test_hourly_activity(spark, mixed_archive, deliver):
    output = deliver(aggregates.start_hourly_activity, "forum_comments")
    actual_df = aggregates.hourly_activity_table(spark, output).read()
    assert_matches_sql(actual_df, streams.STREAM_HOURLY_ACTIVITY_SQL, mixed_archive)


def test_trending_posts(spark, mixed_archive, deliver):
    output = deliver(trending.start_trending_posts, "forum_comments")
    actual_df = trending.trending_posts_table(spark, output).read()
    assert_matches_sql(actual_df, streams.STREAM_TRENDING_POSTS_SQL, mixed_archive)


def test_early_comments(spark, mixed_archive, deliver):
    output = deliver(
        early_comments.start_early_comments, "forum_comments", "forum_posts"
    )
    actual_df = early_comments.read_early_comments(spark, output)
    assert_matches_sql(actual_df, streams.STREAM_EARLY_COMMENTS_SQL, mixed_archive)


def test_early_comments_keep_salt_count_when_shuffle_partitions_grow(
    spark, tmp_path, settings
):
    output = str(tmp_path / "output")

    def append_and_run(comment_ids, post_ids, **options):
        comment_rows = [
            {"id": str(comment_id), "link_id": "t3_p", "created_utc": 200}
            for comment_id in comment_ids
        ]
        post_rows = [{"id": post_id, "created_utc": 100} for post_id in post_ids]
        inputs = []
        for name, df in {
            "c": comments(spark, comment_rows),
            "p": posts(spark, post_rows),
        }.items():
            df.write.parquet(str(tmp_path / name), mode="append")
            inputs.append(read_parquet_stream(spark, str(tmp_path / name), df.schema))
        early_comments.start_early_comments(
            *inputs, output, **options
        ).awaitTermination()

    append_and_run([0], ["p"])
    settings({"spark.sql.shuffle.partitions": "400"})
    append_and_run(range(1, 40), [])
    actual = early_comments.read_early_comments(spark, output).collect()
    assert sorted(int(row.comment_id) for row in actual) == list(range(40))
    with pytest.raises(ValueError, match="with 4 salts, not 20"):
        append_and_run([], [], salts=20)


def append_and_match(spark, base_dir, comment_rows, post_rows):
    """Append synthetic rows, run the early comments query to completion and return the query.

    Comments are ``(id, link_id, created_utc)`` tuples and posts are ``(id, created_utc)`` tuples.
    """
    batches = {
        "c": comments(
            spark,
            (dict(zip(("id", "link_id", "created_utc"), row)) for row in comment_rows),
        ),
        "p": posts(spark, (dict(zip(("id", "created_utc"), row)) for row in post_rows)),
    }
    inputs = []
    for name, df in batches.items():
        df.coalesce(1).write.parquet(str(base_dir / name), mode="append")
        inputs.append(read_parquet_stream(spark, str(base_dir / name), df.schema))
    query = early_comments.start_early_comments(*inputs, str(base_dir / "output"))
    query.awaitTermination()
    return query


def test_early_comments_are_deduplicated_before_a_single_shuffle(spark, tmp_path):
    comment_rows = [(str(n), "t3_other", 200) for n in range(1_000)] + [
        ("hot", "t3_p", 200)
    ] * 5_000
    query = append_and_match(spark, tmp_path, comment_rows, [("p", 100)] * 5_000)
    assert (
        1_000
        < get_job_group_metrics(spark, str(query.runId))["shuffleWriteRecords"]
        < 1_100
    )


def test_early_comments_are_emitted_once_with_duplicate_and_edge_case_rows(
    spark, tmp_path
):
    max_timestamp = 2**32 - 1
    comment_rows = [
        ("c", "t3_p", 7_199),
        ("c", "t3_p", 7_200),
        ("", "t3_", max_timestamp),
        ("d", "t3_p", 3_598),
    ]
    comment_rows += [
        (None, "t3_p", 3_600),
        ("e", None, 3_600),
        ("f", "t3_p", None),
        ("g", "p", 3_600),
    ]
    append_and_match(
        spark,
        tmp_path,
        comment_rows,
        [("p", 3_599), (None, max_timestamp), ("p", None)],
    )
    append_and_match(
        spark, tmp_path, comment_rows, [("p", 3_599), ("p", 3_600), ("", max_timestamp)]
    )
    actual = early_comments.read_early_comments(
        spark, str(tmp_path / "output")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("", "", 0),
        ("p", "c", 3_599),
        ("p", "c", 3_600),
    ]


def test_sessions(spark, mixed_archive, deliver):
    output = deliver(sessions.start_user_sessions, "forum_comments")
    actual_df = sessions.sessions_table(spark, output).read()
    assert_matches_sql(actual_df, streams.STREAM_USER_SESSIONS_SQL, mixed_archive)


def test_late_comment_merges_two_sessions_at_exact_gap_threshold(spark, tmp_path):
    def apply_batch(batch_name, *events):
        rows = [
            {"author": "a", "created_utc": timestamp, "link_id": link_id}
            for timestamp, link_id in events
        ]
        sessions.update_sessions(comments(spark, rows), str(tmp_path), batch_name)
        return sorted(
            collect_tuples(
                sessions.sessions_table(spark, str(tmp_path)).read().drop("author")
            )
        )

    assert len(apply_batch("first", (1_000, "p"), (4_600, "p"), (6_401, ""))) == 3
    assert apply_batch("late", (2_800, "q")) == [
        (1_000, 4_600, 3, 2),
        (6_401, 6_401, 1, 0),
    ]


def test_history_compaction_preserves_rows_and_batch_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "MAX_BATCHES", 2)
    for batch_index in (0, 1, 2, 3, 3):
        df = spark.range(batch_index, batch_index + 1)
        current_df, previous_df = history.append_to_history(
            df, str(tmp_path), f"batch-{batch_index}", "id"
        )
    assert (
        collect_tuples(current_df, "id"),
        sorted(collect_tuples(previous_df, "id")),
    ) == ([(3,)], [(0,), (1,), (2,)])
    assert len(list(tmp_path.iterdir())) == 2
