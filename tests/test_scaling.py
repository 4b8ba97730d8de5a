"""Tests that query plans are scalable and that skew handling does not change results."""

from __future__ import annotations

import random
import re
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import comments, generate_rows, collect_tuples
from tests.comparison import assert_same_rows
from tests.costs import measured
from threadmill import COMMENTS, SUBMISSIONS
from threadmill.analytics.affinity import co_commenter_pairs, similar_users
from threadmill.graph.network import replies_between_users
from threadmill.operators import overlap, skew, within_tile
from threadmill.operators.cleaning import clean_lines
from threadmill.operators.runs import run_length_encode
from threadmill.operators.skew import hot_keys, lookup_join
from threadmill.plans.load import load_records
from threadmill.queries import summaries, threads
from threadmill.scratch import materialize
from threadmill.sources import table_layout
from threadmill.sources.archive import Archive
from threadmill.sources.record_table import RecordTable


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_parses_each_line_once_without_python_udfs_or_shuffle(
    spark, sample_archive
):
    lines_df = spark.read.parquet(Archive(spark, sample_archive).raw_path(SUBMISSIONS))
    plan = get_executed_plan(clean_lines(lines_df, SUBMISSIONS))
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_user_summary_prunes_columns_and_joins_without_extra_shuffle(
    spark, sample_archive
):
    plan = get_executed_plan(summaries.user_summary(spark, sample_archive))
    assert "ReadSchema: struct<theme:string,author:string,link_id:string>" in plan
    assert "ReadSchema: struct<theme:string,author:string>" in plan
    assert plan.count("Exchange") == 3


def test_author_filter_is_pushed_down_to_scan(spark, sample_archive):
    assert "EqualTo(author,ann)" in get_executed_plan(
        summaries.by_author(spark, sample_archive, "ann")
    )


def test_load_shuffles_incoming_rows_once_and_never_shuffles_stored_ids(
    spark, tmp_path, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(table_layout, "ROWS_PER_BUCKET", 1)
    table = RecordTable(spark, str(tmp_path), COMMENTS)
    for stored_count in (0, 8, 16):
        df = materialize(
            comments(spark, [{"id": str(n)} for n in range(stored_count + 8)])
        )
        incoming_df, row_count = table.offer(df)
        bucketed_df = table_layout.choose_bucket_spec(spark, row_count).arrange(
            incoming_df
        )
        assert sum(row.is_reserve for row in bucketed_df.collect()) == stored_count
        plan = get_executed_plan(bucketed_df).partition("== Initial Plan ==")[0]
        assert "partial_min_by" in plan and plan.count("Exchange") == 1
        load_records(df, str(tmp_path), COMMENTS)
    assert (
        "struct<theme:string,id:string,spread:bigint>, SelectedBucketsCount: 3 out of 3"
        in plan
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_theme_pairs_for_one_author_are_distributed_across_all_tasks(spark):
    members_df = generate_rows(spark, 5_000, author="'bot'", theme="string(n)").select(
        "author", "theme"
    )
    pairs_df = overlap.pair_rows_within_groups(members_df, "author", "theme")
    task_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(task_sizes) == 5_000**2
        and len(task_sizes) == 3
        and max(task_sizes) < 5_000**2 / 2
    )


def test_both_sides_of_parent_join_reuse_one_shuffle(
    spark, sample_archive, like_a_cluster
):
    replies_df = replies_between_users(Archive(spark, sample_archive).comments)
    replies_df.collect()
    final_plan = get_executed_plan(replies_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1


def test_top_comments_are_limited_before_the_shuffle(spark, sample_archive):
    plan = get_executed_plan(threads.top_comments_per_post(spark, sample_archive))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_join_side_is_broadcast_only_within_row_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 5)
    small_df, large_df = (
        spark.range(9).join(skew.small_side(spark.range(n)), "id") for n in (5, 6)
    )
    assert "Broadcast" in get_executed_plan(
        small_df
    ) and "Broadcast" not in get_executed_plan(large_df)


def test_lookup_join_distributes_hot_and_null_keys(spark, like_a_cluster, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    df = spark.range(300_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 300_000, 2).select(
        F.col("id").alias("key"), F.lit(1).alias("found")
    )
    skewed_keys = hot_keys(df, "key")
    assert list(skewed_keys) == [0]

    joined_df = lookup_join(
        df, lookup_df, "key", hot=skewed_keys, spread_by="id", how="left"
    )
    task_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert [sum(row[n] for row in task_counts) for n in (1, 2)] == [300_000, 150_000]
    assert max(row[1] for row in task_counts) < 30_000


def test_run_length_encode_merges_runs_across_chunks(spark, like_a_cluster, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    rng = random.Random(3)
    values = [
        v
        for _ in range(40)
        for v in [rng.choice([None, "a", "b"])] * rng.choice([1, 2, 60])
    ]
    rows = [("hot", time, value) for time, value in enumerate(values)] + [
        ("other", 5, None)
    ]

    expected = [("other", 1, None, 1, 5, None)]
    start = 0
    for run_number, (value, run) in enumerate(groupby(values), 1):
        end = start + len(list(run))
        next_start = end if end < len(values) else None
        expected.append(("hot", run_number, value, end - start, start, next_start))
        start = end
    df = spark.createDataFrame(rows, "key string, time int, value string")
    assert_same_rows(
        run_length_encode(df, ["key"], ["time"], "value").collect(), expected
    )


@pytest.fixture(scope="module")
def post_sets():
    """Return post IDs per user, with two threads common to all and some near-duplicate users."""
    rng = random.Random(5)
    base_sets = {
        f"u{n}": {0, 1, *rng.sample(range(30), rng.randrange(14))} for n in range(60)
    }
    similar_sets = {
        f"twin{n}": set(list(base_sets[f"u{n}"])[: 4 + n]) | {100 + n}
        for n in range(12)
    }
    return base_sets | similar_sets | {"bot": set(range(200))}


def make_comments_on_posts(spark, post_sets):
    rows = [
        {"author": user, "link_id": str(n)}
        for user, posts in post_sets.items()
        for n in posts
    ]
    edge_cases = [{"author": "[deleted]", "link_id": str(n)} for n in range(9)] + [
        {"author": "u1"}
    ]
    return comments(spark, [*rows, *rows[:50], *edge_cases])


def brute_force_overlaps(post_sets):
    for (a, posts_a), (b, posts_b) in combinations(sorted(post_sets.items()), 2):
        yield a, b, len(posts_a & posts_b), len(posts_a), len(posts_b)


def test_co_commenters_are_exact_when_threads_are_tiled(spark, post_sets, monkeypatch):
    monkeypatch.setattr(overlap, "_ROWS_PER_TILE", 3)
    expected = [pair for pair in brute_force_overlaps(post_sets) if pair[2] >= 5]
    assert_same_rows(
        co_commenter_pairs(make_comments_on_posts(spark, post_sets)).collect(), expected
    )


def test_similar_users_matches_brute_force(spark, post_sets):
    expected = [
        (a, b, shared, shared / (size_a + size_b - shared))
        for a, b, shared, size_a, size_b in brute_force_overlaps(post_sets)
        if min(size_a, size_b) >= 5 and 3 * shared >= size_a + size_b
    ]
    assert len(expected) > 10
    assert_same_rows(
        similar_users(make_comments_on_posts(spark, post_sets)).collect(), expected
    )


def test_thread_shared_by_all_users_generates_no_candidate_pairs(spark):
    # Pairing up this thread's users would produce five billion rows.
    users_df = spark.range(100_000).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(4)))
    )
    link_id = F.expr("if(n = 0, 'standing', concat(greatest(id, 1), '-', n))")
    df = users_df.select(
        F.col("id").cast("string").alias("author"), link_id.alias("link_id")
    )
    assert collect_tuples(co_commenter_pairs(df)) == [("0", "1", 5, 5, 5)]


def test_pairs_below_overlap_threshold_are_not_shuffled(spark):
    # Threads are five sets of parallel lines in a 101 x 101 grid of users, so 2.6 million
    # user pairs each share exactly one thread.
    users_df = spark.range(101**2).withColumn(
        "n", F.explode(F.sequence(F.lit(0), F.lit(4)))
    )
    link_id = F.expr("concat(n, '-', (id + n * (id div 101)) % 101)")
    df = users_df.select(
        F.col("id").cast("string").alias("author"), link_id.alias("link_id")
    )
    with measured(spark) as metrics:
        assert collect_tuples(co_commenter_pairs(df)) == []
    assert metrics["shuffleWriteRecords"] < 500_000


@pytest.mark.parametrize("rows_per_tile", [300, 10_000])
def test_overlaps_are_exact_with_deferred_threads_and_chunked_lists(
    spark, post_sets, monkeypatch, rows_per_tile
):
    monkeypatch.setattr(overlap, "_ROWS_PER_TILE", rows_per_tile)
    monkeypatch.setattr(overlap, "_LINKS_PER_ROW", 4)
    monkeypatch.setattr(within_tile, "_SMALL_CROWD", 1)
    monkeypatch.setattr(within_tile, "_MEETINGS_AT_ONCE", 50)
    expected = [pair for pair in brute_force_overlaps(post_sets) if pair[2] >= 5]
    assert_same_rows(
        co_commenter_pairs(make_comments_on_posts(spark, post_sets)).collect(), expected
    )
