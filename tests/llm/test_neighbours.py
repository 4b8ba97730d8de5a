"""Tests for the sharded HNSW index against brute-force nearest neighbour search."""

from __future__ import annotations

import math
import re
from unittest.mock import Mock

import numpy as np
import pytest

from tests.builders import collect_tuples
from tests.llm.corpus import make_df, with_clashing_columns
from threadmill.llm import frames, hnsw
from threadmill.llm.neighbours import build_index, nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(rows):
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_narrow_beam_has_high_recall_on_tight_clusters():
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((40, 24))[np.minimum(rng.integers(0, 60, 3_100), 39)]
    vectors = normalize_rows(centres + 0.2 * rng.standard_normal(centres.shape)).astype(
        np.float32
    )
    queries, vectors = vectors[:100], vectors[100:]
    layers = hnsw.build_layers(vectors, degree=16, beam=48, seed=0)
    actual = hnsw.search(vectors, layers, queries, beam=32)
    expected = np.argsort(-queries @ vectors.T)[:, :5]
    assert (
        len(layers) > 1
        and np.mean([np.isin(e, a) for e, a in zip(expected, actual)]) > 0.95
    )


def test_recall_scores_and_tie_breaking_across_shards_and_blocks(spark, like_a_cluster):
    vectors = np.random.default_rng(0).standard_normal((6_000, 32))
    vectors[::3] = vectors[0]
    df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    query_df = df.where("vec_id % 50 = 0")
    actual = nearest_neighbours(
        build_index(df), query_df, beam=40, block_bytes=30_000
    ).toPandas()
    cosines = normalize_rows(vectors) @ normalize_rows(vectors[::50]).T
    assert np.allclose(
        actual.score, cosines[actual.vec_id, actual.query_id // 50], rtol=0, atol=1e-14
    )

    cosines[::50][np.diag_indices(120)] = -2
    expected = np.argsort(-cosines.round(12), axis=0, kind="stable")[:5].T
    ranked = actual.sort_values(["query_id", "rank"]).vec_id.to_numpy().reshape(120, 5)
    assert np.mean([np.isin(e, r) for e, r in zip(expected, ranked)]) > 0.97
    assert ranked[0].tolist() == [3, 6, 9, 12, 15]


def test_batched_search_avoids_joins_and_shuffles_only_results(spark, monkeypatch):
    df = make_df(
        spark,
        enumerate(np.random.default_rng(0).random((90, 4)).tolist()),
        VECTOR_SCHEMA,
    )
    index = build_index(df, shard_bytes=1_500)
    monkeypatch.setattr(
        frames, "materialize", materialize_spy := Mock(wraps=frames.materialize)
    )
    assert nearest_neighbours(index, df, block_bytes=6_000).count() == 450
    assert index.count() == 11 and materialize_spy.call_count == 2
    for call in materialize_spy.call_args_list:
        plan = call.args[0]._jdf.queryExecution().executedPlan().toString()
        assert (
            re.findall(r"Exchange \w+\((\w+)", plan) == ["query_id"]
            and "Join" not in plan
        )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (1, [1e300, 0]),
        (2, [1e-300, 1e-300]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (4, [1, 2, 3]),
    ]
    invalid = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    df = make_df(spark, [*valid, *enumerate(invalid, 5), (None, [1, 0])], VECTOR_SCHEMA)
    df = with_clashing_columns(df, "shard", "vector", "score")
    actual = sorted(collect_tuples(nearest_neighbours(build_index(df), df)))
    expected = [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)]
    assert [row[:3] for row in actual] == expected and actual[0][3] == pytest.approx(
        0.5**0.5
    )


def test_empty_index_returns_no_neighbours(spark):
    index = build_index(make_df(spark, [], VECTOR_SCHEMA))
    assert nearest_neighbours(
        index, make_df(spark, [(1, [1.0])], VECTOR_SCHEMA)
    ).isEmpty()
