"""Tests for Block-Max MaxScore search against brute-force BM25 scoring."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, with_clashing_columns
from threadmill.llm import lexical_search, max_score, postings
from threadmill.scratch import release

ITEM_SCHEMA = "item_id bigint, text string"


def make_zipf_text(rng, size):
    return " ".join(f"w{int(3_000 ** rng.random())}" for _ in range(size))


def brute_force_bm25(rows, queries, top_k, k1=20, b=50):
    def count_terms(text):
        return Counter(
            re.findall(lexical_search.TERM, (text or "").encode().lower().decode())
        )

    docs = [
        (key, tf) for key, text in rows if key is not None and (tf := count_terms(text))
    ]
    total = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(t for _, tf in docs for t in tf)
    ratios = {
        term: (2 * len(docs) + 2) / (2 * freq + 1) for term, freq in doc_freqs.items()
    }
    idf = {term: math.floor(1000 * math.log(ratio)) for term, ratio in ratios.items()}
    norms = [k1 * (100 - b + b * tf.total() * len(docs) // total) for _, tf in docs]
    for item_id, text in set(queries):
        query_terms, scored = count_terms(text).keys(), []
        for (key, tf), norm in zip(docs, norms):
            term_scores = (
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + norm))
                for t in query_terms & tf
            )
            scored.append((-sum(term_scores), key))
        top_hits = enumerate(sorted(scored)[:top_k], 1)
        yield from (
            (item_id, rank, key, -score) for rank, (score, key) in top_hits if score
        )


@given(st.lists(st.integers(0, 2**31 - 1), min_size=1))
def test_varint_encoding_round_trips(values):
    data, widths = postings._encode_varints(np.array(values, np.int32))
    assert postings._decode_varints(data)[0].tolist() == values
    assert widths.tolist() == [max(1, -(-value.bit_length() // 7)) for value in values]


@pytest.mark.parametrize(
    ("count", "shard_bytes", "k1", "b"),
    [(10, 30_000, 20, 50), (1, 2**25, 12, 100)],
    ids=str,
)
def test_search_matches_brute_force_across_shards_windows_pilots_and_blocks(
    spark, like_a_cluster, monkeypatch, count, shard_bytes, k1, b
):
    monkeypatch.setattr(lexical_search, "_TASKS_PER_PILOT", 3)
    monkeypatch.setattr(max_score, "_FIRST_WINDOW", 20)
    monkeypatch.setattr(max_score, "_BOUNDS_AT_ONCE", 500)
    rng = random.Random(count)
    duplicate = make_zipf_text(rng, 12)
    texts = [
        *(make_zipf_text(rng, rng.randrange(1, 90)) for _ in range(2_000)),
        *[duplicate] * 1_000,
    ]
    texts += [*EDGE_CASE_TEXTS, "w7 " * 20_000, make_zipf_text(rng, 50_000)]
    rows = [
        *enumerate(rng.sample(texts, len(texts)), -50),
        (None, duplicate),
        *[(-99, "twice")] * 2,
    ]
    rng.shuffle(rows)
    query_texts = [
        duplicate,
        "Twice? W7, w7!",
        "unknown",
        make_zipf_text(rng, 4_000),
        *EDGE_CASE_TEXTS,
    ]
    queries = [
        *enumerate([*query_texts, *(make_zipf_text(rng, n) for n in range(1, 40))]),
        (0, duplicate),
    ]
    queries += [(0, "w9"), (None, "w8")]

    docs = with_clashing_columns(make_df(spark, rows), "terms", "score")
    index = lexical_search.build_index(docs, k1, b, shard_bytes)
    query_df = with_clashing_columns(
        make_df(spark, queries, ITEM_SCHEMA), "rank", "doc_id"
    )
    actual = lexical_search.search(index, query_df, count, block_bytes=40_000)
    assert index.has_pilots and actual.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(actual.collect(), brute_force_bm25(rows, queries, count, k1, b))


def test_saved_index_is_self_contained_and_can_be_overwritten(spark, tmp_path):
    rng = random.Random(0)
    path = str(tmp_path / "index")
    with pytest.raises(FileNotFoundError):
        lexical_search.open_index(spark, path)
    queries = [(size, make_zipf_text(rng, size)) for size in range(1, 9)]
    for rows in ([], [(key, make_zipf_text(rng, key % 30)) for key in range(300)]):
        index = lexical_search.build_index(make_df(spark, rows), shard_bytes=2_000)
        lexical_search.save_index(index, path)
        release(index.shards)
        loaded_index = lexical_search.open_index(spark, path)
        actual = lexical_search.search(
            loaded_index, make_df(spark, queries, ITEM_SCHEMA), 5
        )
        assert_same_rows(actual.collect(), brute_force_bm25(rows, queries, 5))


def test_block_max_pruning_decodes_fewer_blocks_than_list_level_bounds():
    rng = random.Random(0)
    texts = pa.array(make_zipf_text(rng, rng.randrange(5, 200)) for _ in range(20_000))
    term_counts = postings.TermCounts(pa.array(range(len(texts))), texts)
    row = pa.record_batch(
        postings.build_shard_row([term_counts], lambda lengths: 1_000 + 10 * lengths)
    )
    terms = row["terms"][0].as_py()
    doc_freqs = np.array(row["holders"][0].as_py())
    term_ids = np.array([terms.index(f"w{n}") for n in (1, 3, 9, 20, 40, 90, 400)])
    weights = (1_000 * np.log(len(texts) / doc_freqs[term_ids])).astype(np.int64)

    def search_and_count_blocks(shard):
        shard.decode, hits = Mock(wraps=shard.decode), max_score.TopKHits(10)
        max_score.search_shard(shard, term_ids, weights, hits)
        return (
            sum(len(call.args[0]) for call in shard.decode.call_args_list),
            hits.keys.tolist(),
        )

    baseline = postings.Shard(row, 0)
    block_counts = -(-doc_freqs // postings.BLOCK_POSTINGS)
    baseline._maxima = np.append(np.repeat(baseline.list_maxima, block_counts), 0)
    (decoded, ids), (baseline_decoded, baseline_ids) = search_and_count_blocks(
        postings.Shard(row, 0)
    ), search_and_count_blocks(baseline)
    assert (
        ids == baseline_ids
        and decoded < baseline_decoded < block_counts[term_ids].sum() / 2
    )


@pytest.mark.parametrize(
    ("rows", "queries"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_hits_when_documents_or_queries_have_no_terms(spark, rows, queries):
    index = lexical_search.build_index(make_df(spark, rows))
    assert (
        lexical_search.search(index, make_df(spark, queries, ITEM_SCHEMA)).collect()
        == []
    )
