"""Tests for the helpers shared by several corpus operators."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import collect_tuples
from threadmill.llm import frames, text_arrays, totals

TEXTS = st.lists(st.text("ab é\n", max_size=130), max_size=6)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = ["skipped", *texts, "a" * 60, "a" * 59 + "b"]
    hashes, _ = text_arrays.hash_words(
        *text_arrays.to_utf8_buffers(pa.array(texts)[1:])
    )
    words = [word for text in texts[1:] for word in text.split(" ") if word]
    pairs = set(zip(words, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(hashes.tolist()))


@given(TEXTS)
def test_cached_words_concatenate_to_original_text(texts):
    batches = text_arrays.WordCache(lambda words: words).apply(
        pa.array(texts, pa.string())
    )
    reconstructed = [
        "".join(words[start:end].to_pylist())
        for words, offsets in batches
        for start, end in zip(offsets, offsets[1:])
    ]
    assert reconstructed == texts


@pytest.mark.parametrize("limit", [300, 10**6])
def test_words_are_recomputed_only_after_cache_eviction(monkeypatch, limit):
    monkeypatch.setattr(text_arrays, "_CACHE_BYTES", limit)
    monkeypatch.setattr(text_arrays, "_CACHE_PAGE_BYTES", 100)
    compute_counts = Counter()
    cache = text_arrays.WordCache(
        lambda words: compute_counts.update(words.to_pylist()) or words
    )
    for numbers in np.random.default_rng(0).integers(0, 200, (100, 5)):
        text = "".join(f" {word}" for word in ["the", *numbers])
        ((words, _),) = cache.apply(pa.array([text]))
        assert "".join(words.to_pylist()) == text
    assert compute_counts[" the"] == 1 and (max(compute_counts.values()) > 1) == (
        limit == 300
    )


def test_sum_batches_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(totals, "_FAN_IN", 2)

    def count_by_parity(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 2 * 99_999, 1)

    total = totals.sum_batches(
        spark.range(1_001, numPartitions=4), count_by_parity, (100_000,), np.int64
    )
    assert (total[0], total[-1], total.sum()) == (501, 500, 1_001)


def test_sum_batches_task_count_scales_with_input_size(spark, monkeypatch):
    def count_tasks(acc, _batch):
        acc[0] = 1

    df = spark.range(1_200, numPartitions=12)
    assert totals.sum_batches(df, count_tasks, (1,), np.int64) == [4]
    monkeypatch.setattr(totals, "_BYTES_PER_TASK", 1_600)
    assert totals.sum_batches(df, count_tasks, (1,), np.int64) == [6]


def test_lookup_is_broadcast_only_below_size_threshold(
    spark, like_a_cluster, monkeypatch
):
    df = spark.range(9).withColumn("key", F.col("id") % 3)
    lookup_df = spark.range(2).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )
    results = []
    for limit, is_broadcast in ((1_000, True), (10, False)):
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", limit)
        joined_df = frames.skew_safe_join(
            df, lookup_df, "key", spread_by="id", how="left"
        )
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == is_broadcast
        results.append(sorted(collect_tuples(joined_df)))
    assert results[0] == results[1] and len(results[0]) == 9
