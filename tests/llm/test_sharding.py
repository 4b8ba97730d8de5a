"""Tests for jump consistent hashing against a scalar reference implementation."""

from __future__ import annotations

import numpy as np

from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    with_clashing_columns,
)
from threadmill.llm import sharding


def reference_jump_hash(key: int, shard_count: int) -> int:
    shard, target = -1, 0
    while target < shard_count:
        shard = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_vectorized_jump_hash_matches_scalar_reference():
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(1_000, 1_500)]
    for count in (1, 2, 40, 100_000):
        expected = [reference_jump_hash(key, count) for key in keys]
        assert sharding.jump_hash(np.array(keys), count).tolist() == expected


def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard():
    before, after = (sharding.jump_hash(np.arange(82_000), count) for count in (40, 41))
    assert set(after[before != after]) == {40}
    assert np.allclose(np.bincount(after), 2_000, rtol=0.1)


def test_slots_are_contiguous_and_independent_of_partitioning(spark, like_a_cluster):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 9),
        (None, "a"),
        (None, None),
        (7, "twice"),
        (7, "twice"),
    ]
    docs = with_clashing_columns(make_df(spark, rows), "shard", "slot")
    first_df, second_df = (
        sharding.assign_slots(sharding.assign_shards(docs.repartition(n), 3))
        for n in (1, 5)
    )
    assignments = sorted(collect_tuples(first_df, "shard", "slot", "doc_id", "text"))
    assert assignments == sorted(
        collect_tuples(second_df, "shard", "slot", "doc_id", "text")
    )
    assert len(assignments) == len(rows)
    assert all(
        shard == reference_jump_hash(key or 0, 3) for shard, _, key, _ in assignments
    )
    sizes = np.bincount([row[0] for row in assignments])
    assert [row[1] for row in assignments] == [
        slot for size in sizes for slot in range(size)
    ]
    assert_extras_unchanged(first_df, first_df.first())


def test_writes_and_reshards_by_string_key(spark, tmp_path):
    docs = make_df(spark, [(n, f"key {n}") for n in range(60)])
    sharding.write_shards(docs, str(tmp_path / "shards"), 3, key="text")
    written = dict(
        collect_tuples(spark.read.parquet(str(tmp_path / "shards")), "doc_id", "shard")
    )
    moves = collect_tuples(
        sharding.rows_to_move(docs, 3, 4, key="text"), "doc_id", "old_shard", "shard"
    )
    assert len(written) == 60 and 5 < len(moves) < 30
    assert all((written[doc_id], 3) == (old, new) for doc_id, old, new in moves)


def test_empty_input_returns_no_slots(spark):
    assert (
        sharding.assign_slots(sharding.assign_shards(make_df(spark, []), 3)).count()
        == 0
    )
