"""Tests for cross-document line deduplication against an in-memory reference implementation."""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

import pytest

from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    with_clashing_columns,
)
from threadmill.llm import frames
from threadmill.llm.line_dedup import drop_repeated_lines
from threadmill.operators import skew

LINES = [
    "",
    "nine char",
    "ten  chars",
    " TEN  chars\r",
    "\v\ften  chars\t",
    " ten  chars",
]
LINES += [
    "ten chars.",
    "École du soir",
    "école du soir",
    "École DU soir",
    "😀" * 9,
    "😀" * 10,
]


def reference_line_dedup(rows, min_docs=2, keep_first=True):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for key, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalize_line(line)].add(math.inf if key is None else key)
    first_id_by_line = {
        k: min(ids)
        for k, ids in ids_by_line.items()
        if len(k) >= 10 and len(ids) >= min_docs
    }
    for key, text in rows:
        lines, doc_id = (text or "").split("\n"), math.inf if key is None else key
        first_ids = [first_id_by_line.get(normalize_line(line)) for line in lines]
        retained = [
            line
            for line, n in zip(lines, first_ids)
            if n is None or keep_first and n == doc_id
        ]
        yield key, "\n".join(retained), len(lines), len(lines) - len(retained)


def run_line_dedup(docs, **options):
    return collect_tuples(
        drop_repeated_lines(docs, **options), "doc_id", "text", "n_lines", "n_dropped"
    )


@pytest.mark.parametrize("options", [{}, {"min_docs": 3, "keep_first": False}], ids=str)
def test_line_dedup_matches_reference_on_edge_cases(spark, options):
    rng = random.Random(0)
    choices = [*LINES * 9, *(f"a rare line {n}" for n in range(150))]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(90)]
    rows = [
        (rng.choice([None, *range(-9, 60)]), text)
        for text in [*EDGE_CASE_TEXTS, *texts]
    ]
    rows += [(70, "only in a repeated row\n" * 2)] * 3 + [
        (None, "only without a key")
    ] * 2
    docs = with_clashing_columns(
        make_df(spark, rows), "lines", "dropped", "line", "n_lines"
    )
    assert_same_rows(
        run_line_dedup(docs, **options), reference_line_dedup(rows, **options)
    )


def test_shuffle_join_handles_hot_key_and_very_long_text(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1_000)
    long_text = "\n".join(f"line number {n}" for n in range(200_000))
    rows = [(n, f"all rights reserved\nline number {2 * n}") for n in range(1, 9_000)]
    rows += [(0, long_text), (9_000, f"{long_text}\nthe very end")]
    assert sorted(run_line_dedup(make_df(spark, rows))) == sorted(
        reference_line_dedup(rows)
    )


def test_preserves_extra_columns_and_uses_no_python_udfs(spark):
    docs = with_clashing_columns(make_df(spark, enumerate(EDGE_CASE_TEXTS)))
    actual = drop_repeated_lines(docs)
    assert actual.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert_extras_unchanged(actual, actual.first())
    assert not re.search(
        "Python|Arrow", actual._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(make_df(spark, [])) == []
