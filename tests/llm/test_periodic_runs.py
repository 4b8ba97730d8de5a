"""Tests for grammar-based longest common extensions and periodic runs against brute force."""

from __future__ import annotations

import math
import random
import re
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import generate_all_strings
from tests.llm import plain_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import periodic_runs
from threadmill.llm.recompression import BACKWARD, FORWARD, Grammar

REPEAT_SPECS = st.lists(
    st.tuples(st.lists(st.integers(2, 4), max_size=4), st.integers(1, 6)), max_size=6
)


def make_nested_repeats(rng, depth):
    parts = [
        make_nested_repeats(rng, depth - 1) if depth else [rng.choice("abc")]
        for _ in range(2)
    ]
    return [
        word
        for part in parts
        for word in (part * rng.randint(1, 5))[rng.randrange(2) :]
    ]


@settings(deadline=None)
@given(REPEAT_SPECS)
def test_extensions_match_common_prefix_and_suffix_lengths(repeat_specs):
    text = [
        0,
        *(symbol for pattern, count in repeat_specs for symbol in pattern * count),
        1,
    ]
    pairs = list(combinations(range(1, len(text)), 2))
    grammar, (first, second) = (
        Grammar(np.array(text)),
        np.array(pairs, int).reshape(-1, 2).T,
    )
    forward = [len(commonprefix([bytes(text[a:]), bytes(text[b:])])) for a, b in pairs]
    backward = [
        len(commonprefix([bytes(text[:a][::-1]), bytes(text[:b][::-1])]))
        for a, b in pairs
    ]
    assert grammar.extensions(first, second, FORWARD).tolist() == forward
    assert grammar.extensions(first, second, BACKWARD).tolist() == backward


def test_fibonacci_word_grammar_has_logarithmic_size_and_height():
    previous, current = [2], [2, 3]
    while len(current) < 300_000:
        previous, current = current, current + previous
    grammar = Grammar(np.array([0, *current, 1]))
    assert grammar.size < 20 * math.log2(len(current)) > grammar.height


@pytest.mark.parametrize("limits", [(6, 4), (1, 2), (11, 3)], ids=str)
def test_runs_and_collapsed_texts_match_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(periodic_runs, "_POINTS_AT_ONCE", 20_000)
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\ta\na\va\fa\ra",
        "a a a a a a",
        "é É é é é é é é",
        "a a a",
        "a a a",
    ]
    texts += map(
        " ".join,
        [
            *generate_all_strings("ab", 10),
            *(make_nested_repeats(rng, 3) for _ in range(60)),
        ],
    )
    docs = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts]), "runs"
    )
    actual = periodic_runs.find_runs(docs, *limits)
    rows = actual.collect()
    for text, row in zip(texts, rows, strict=True):
        words = re.findall(plain_runs.WORD_PATTERN, text or "")
        runs = plain_runs.find_reference_runs(words, *limits)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), runs)
        assert row.collapsed == plain_runs.collapsed(words, runs)
    assert_extras_unchanged(actual, rows[0])


def test_detects_very_long_runs_and_periods_without_truncation(spark):
    pattern = [f"{word}{n}" for n, word in enumerate(prose(random.Random(0), 50_000))]
    texts = ["la " * 500_000, " ".join(["intro", *pattern * 4, *pattern[:7], "outro"])]
    actual = periodic_runs.find_runs(make_df(spark, enumerate(texts))).collect()
    assert [row.runs for row in actual] == [[(0, 500_000, 1)], [(1, 200_007, 50_000)]]
    assert [row.collapsed for row in actual] == [
        "la",
        " ".join(["intro", *pattern, "outro"]),
    ]


def test_empty_input_returns_no_runs_and_min_exponent_of_one_raises(spark):
    assert periodic_runs.find_runs(make_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        periodic_runs.find_runs(make_df(spark, []), min_exponent=1)


def test_keep_spacing_removes_only_repeated_words_and_their_leading_whitespace(spark):
    rng = random.Random(0)
    separators = ["", " ", "  ", "\n\n", "\t", "\r\n", "\v\f"]
    repeats = (
        rng.choices(["a", "é", "b\xa0"], k=rng.randint(1, 3)) * 7 for _ in range(200)
    )
    texts = [
        "".join(word + rng.choice(separators) for word in words) for words in repeats
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " \n",
        "  One line.\n\nAnother.\n",
        "Hi.\n" + "no " * 50_000 + "\nBye",
    ]
    docs = make_df(spark, list(enumerate(texts)))
    rows = periodic_runs.find_runs(docs, keep_spacing=True).orderBy("doc_id").collect()
    for row in rows:
        dropped = {
            n
            for start, size, period in row.runs
            for n in range(start + period, start + size)
        }
        tokens = re.findall(r"\s*\S+|\s+", row.text or "", re.ASCII)
        assert row.collapsed == "".join(
            token for n, token in enumerate(tokens) if n not in dropped
        )
    assert (
        sum(bool(row.runs) for row in rows) > 50
        and rows[-1].collapsed == "Hi.\nno \nBye"
    )
