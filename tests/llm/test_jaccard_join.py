"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import frames, jaccard_join
from threadmill.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from threadmill.llm.shingles import compute_signatures
from threadmill.scratch import materialize


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


@pytest.fixture(scope="module")
def texts():
    """Return texts covering near-duplicate groups, edit chains, a shared passage and edge cases."""
    rng, texts = random.Random(0), []
    passage = prose(rng, 60)
    for size, num_copies in [(8, 10), (30, 10), (120, 60), (400, 10), (3_000, 3)]:
        variants = [prose(rng, size) + passage * (size == 30)]
        for _ in range(num_copies):
            words = list(rng.choice([variants[0], variants[-1]]))
            for _ in range(rng.randint(0, 1 + size // 50)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
            variants.append(words)
        texts += map(" ".join, variants)
    texts += (" ".join(passage + prose(rng, extra)) for extra in range(25))
    base = prose(rng, 23)
    texts += [
        " ".join(base),
        " ".join(base[:20]),
        "Two WORDS",
        "two\x0bwords\n",
        "TWÖ",
        "twö",
    ]
    return rng.sample([*texts, *EDGE_CASE_TEXTS], len(texts) + len(EDGE_CASE_TEXTS))


def find_similar_pairs(shingle_sets):
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * len(left & right) >= 85 * len(left | right):
            yield a, b, len(left & right), len(left | right)


@pytest.mark.parametrize(
    "threshold", [Fraction(percent, 100) for percent in (50, 80, 85, 100)]
)
def test_similar_sets_share_signature_that_bounds_their_overlap(threshold):
    rng = np.random.default_rng(0)
    for _ in range(1_500):
        union_size = int(rng.integers(1, 120))
        tokens = np.sort(rng.integers(0, 2**64, union_size, np.uint64))
        levels = rng.choice(
            [0, 1, 2, 9, 10], union_size, p=rng.dirichlet(np.full(5, 0.4))
        )
        # Worst case: the largest allowed symmetric difference, biased toward the rarest tokens.
        diff = np.argsort(
            levels + rng.random(union_size) * rng.choice([0, 1, 20]), kind="stable"
        )
        diff = diff[: int(union_size * (1 - threshold))]
        mask = rng.random(len(diff)) < rng.choice([0, 0.5])
        sets = [
            np.setdiff1d(np.arange(union_size), missing)
            for missing in (diff[mask], diff[~mask])
        ]
        left, right = (
            dict(zip(*compute_signatures(tokens[s], levels[s], threshold)))
            for s in sets
        )
        overlap_bound = max(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        )
        assert overlap_bound >= union_size - len(diff)


def test_links_copies_and_components_match_brute_force(
    spark, like_a_cluster, monkeypatch, texts
):
    monkeypatch.setattr(jaccard_join, "_TILE_ROWS", 8)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    sets = {key: make_shingles(text, 4) for key, text in enumerate(texts)}
    components = {key: key for key in sets}
    for a, b, *_ in find_similar_pairs(sets):
        low, high = sorted((components[a], components[b]))
        components = {
            key: low if label == high else label for key, label in components.items()
        }
    first_ids = {shingles: key for key, shingles in reversed(sets.items())}

    longest_id = max(sets, key=lambda key: len(sets[key]))
    rows = [
        *enumerate(texts),
        (longest_id, texts[longest_id]),
        (None, texts[longest_id]),
    ]
    join = JaccardJoin(
        with_clashing_columns(make_df(spark, rows)), width=4, threshold=0.85
    )
    expected = [
        (key, len(make_shingles(text, 4)), components.get(key)) for key, text in rows
    ]
    assert_same_rows(join.components().collect(), expected)
    representatives = {
        key: shingles for key, shingles in sets.items() if first_ids[shingles] == key
    }
    assert_same_rows(join.links().collect(), find_similar_pairs(representatives))
    duplicates = [
        (key, first_ids[s]) for key, s in sets.items() if s and first_ids[s] != key
    ]
    assert_same_rows(join.copies().collect(), duplicates)


@pytest.mark.parametrize("hubs", [{}, {0: 4}])
def test_endpoint_join_scans_texts_once(spark, like_a_cluster, hubs):
    texts = materialize(
        spark.range(40).selectExpr("id % 20 AS id", "string(id % 20) AS text")
    )
    pairs = materialize(spark.range(1, 10).selectExpr("0L AS source", "id AS target"))
    joined = jaccard_join._join_endpoint_values(pairs, 9, hubs, texts)
    actual = sorted((row.first.text, row.second.text) for row in joined.collect())
    assert actual == [("0", str(target)) for target in range(1, 10)]
    plan = (
        joined._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        sum("FileScan" in line and "text#" in line for line in plan.splitlines()) == 1
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    base = " ".join(prose(random.Random(0), 100))
    rows = [
        (5, base),
        (2, f"{base} more"),
        (9, base),
        (3, "twice"),
        (3, "twice"),
        (None, base),
    ]
    docs = with_clashing_columns(make_df(spark, [*rows, (7, None), (8, "")]))
    deduplicated = drop_near_duplicates(docs)
    actual = deduplicated.collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 2, 3, 7, 8]
    assert deduplicated.columns == docs.columns
    assert_extras_unchanged(deduplicated, actual[0])


def test_empty_input_returns_no_components(spark):
    assert collect_tuples(JaccardJoin(make_df(spark, [])).components()) == []
