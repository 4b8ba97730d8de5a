"""Test detection of verbatim and paraphrased benchmark leaks, and the underlying factorisation."""

from __future__ import annotations

import random
from pydoc_data.topics import topics
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import decontamination, queries
from threadmill.llm.latent_space import (
    HashedSegments,
    accumulate_term_vectors,
    get_idf_weights,
    right_singular_vectors,
)
from threadmill.llm.leak_rules import LeakRules, lcs_length, weighted_lcs_score

ITEM_SCHEMA = "item_id bigint, text string, answer string"
WORD_LISTS = st.lists(st.integers(0, 4), max_size=70)


@given(WORD_LISTS, WORD_LISTS)
def test_lcs_length_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[-1])
            )
    assert lcs_length(left, right) == row[-1]


def reference_weighted_lcs(left, weights, right):
    row = [0] * (len(right) + 1)
    for left_word, weight in zip(left, weights):
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    prev_row[j] + weight * (left_word == right_word),
                    prev_row[j + 1],
                    row[-1],
                )
            )
    return row[-1]


@given(WORD_LISTS, WORD_LISTS)
def test_weighted_lcs_matches_dynamic_programming(left, right):
    weights = [3**word for word in left]
    actual = weighted_lcs_score(*map(np.array, (left, weights, right)))
    assert actual == reference_weighted_lcs(left, weights, right)


def test_accumulate_term_vectors_matches_transposed_matrix_product():
    rng = np.random.default_rng(0)
    terms = rng.zipf(1.3, (900, 8)) % 500
    product = np.zeros((500, 3), np.float32)
    vectors = rng.choice([-120, 120, 120], (900, 3)).astype(np.int8)
    accumulate_term_vectors(product, terms, vectors)
    assert (
        product == np.array([np.bincount(row, None, 500) for row in terms]).T @ vectors
    ).all()


def test_single_pass_svd_recovers_leading_singular_vectors():
    rng = np.random.default_rng(0)
    matrix = (rng.standard_normal((500, 4)) * [8, 4, 2, 1]) @ rng.standard_normal(
        (4, 60)
    )
    gaussian = rng.standard_normal((60, 10))
    actual = right_singular_vectors(matrix.T @ matrix @ gaussian, gaussian)
    assert np.allclose(
        np.abs(np.linalg.svd(matrix)[2][:4] @ actual), np.eye(4), atol=1e-6
    )


def test_sample_leaks_match_substring_search(spark, sample_archive):
    docs = collect_tuples(
        queries.read_table(spark, sample_archive, "documents"), "doc_id", "text"
    )
    items = collect_tuples(
        queries.read_table(spark, sample_archive, "benchmark"), "item_id", "text"
    )
    expected = {
        (d, i) for d, text in docs for i, item in items if item.lower() in text.lower()
    }
    leaks_df = queries.benchmark_leaks(spark, sample_archive)
    assert expected == set(collect_tuples(leaks_df, "doc_id", "item_id"))


def test_detects_copies_and_paraphrases_but_not_near_misses(spark):
    rng = random.Random(0)
    passage = prose(rng, 50)
    question = prose(rng, 40)
    short_item = prose(rng, 7)
    cjk_text = "".join(chr(0x4E00 + rng.randrange(900)) for _ in range(20))
    items = [
        (1, passage, None),
        (2, question, "forty two"),
        (3, short_item, None),
        (4, [cjk_text], None),
    ]
    items = [(item_id, " ".join(words), answer) for item_id, words, answer in items]
    items += [items[0], (5, None, None), (6, "", ""), (7, "the same row", None)]

    def pad_text(words, padding=150):
        return " ".join(
            [*prose(rng, padding + rng.randrange(8)), *words, *prose(rng, padding)]
        )

    paraphrase = [word if i % 4 else "other" for i, word in enumerate(passage)]
    partial_match = [word if i % 8 else "other" for i, word in enumerate(question[18:])]
    injected = [
        (1, " ".join(passage)),
        (1, pad_text(passage, 30_000)),
        (1, pad_text([f"“{word.upper()}”!" for word in passage])),
        (1, pad_text(paraphrase)),
        (1, pad_text(passage[10:30])),
        (2, pad_text([*partial_match, "It", "is", "forty-two."])),
        (3, pad_text(short_item)),
        (4, pad_text([f"前文。{cjk_text}，后文"])),
    ]
    clean_texts = [
        pad_text(partial_match),
        pad_text(passage[::-1]),
        pad_text(["forty", "two"]),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate([*(text for _, text in injected), *clean_texts]),
        (0, injected[0][1]),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows), "item_id", "cosine")
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    with pytest.warns(decontamination.SkippedItemsWarning) as caught:
        leaks_df = decontamination.find_leaks(
            docs_df, benchmark_df, answer="answer", block_bytes=700
        )
    assert sorted(
        n for warning in caught for n in getattr(warning.message, "item_ids", ())
    ) == [5, 6, 7]
    expected = [
        (0, 1),
        *((doc_id, item_id) for doc_id, (item_id, _) in enumerate(injected)),
    ]
    assert sorted(collect_tuples(leaks_df, "doc_id", "item_id")) == expected


@pytest.mark.parametrize("answer", [None, "forty two"])
def test_detects_paraphrases_at_threshold_regardless_of_cosine(spark, answer):
    # Synthetic paraphrases replace all of an item's rare words, so only frequent words overlap.
    rng = random.Random(1)
    items = []
    rows = []
    expected = set()
    for item_id in range(4):
        frequent_words = [f"{word}{item_id}" for word in prose(rng, 30)]
        rare_indices = set(rng.sample(range(25), 12))
        words = [
            f"rare{word}" if i in rare_indices else word
            for i, word in enumerate(frequent_words)
        ]
        items.append((item_id, " ".join(words), answer))
        rows += [(None, " ".join(frequent_words[::-1]))] * 50
        indices = [i for i in range(30) if i not in rare_indices]
        answer_suffix = [answer] if answer else []
        cases = [
            (indices, [], True),
            (indices[6:], answer_suffix, True),
            (indices[7:], answer_suffix, False),
        ]
        for overlap, suffix, is_leak in [*cases, (indices[:-1], [], False)]:
            for offset in range(8):
                paraphrase = [
                    word if i in overlap else prose(rng, 1)[0]
                    for i, word in enumerate(words)
                ]
                text = " ".join(
                    [
                        *prose(rng, 9 * offset),
                        *paraphrase,
                        *suffix,
                        *prose(rng, 9 * offset),
                    ]
                )
                expected |= {(len(rows), item_id, len(overlap))} if is_leak else set()
                rows.append((len(rows), text))
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    leaks_df = decontamination.find_leaks(
        make_df(spark, rows), benchmark_df, answer="answer"
    )
    assert (
        set(collect_tuples(leaks_df, "doc_id", "item_id", "common_words")) == expected
    )
    assert (
        -1
        <= min(row.cosine for row in leaks_df.where("found_by = 'clue'").collect())
        < 0.5
    )


@pytest.mark.parametrize("min_weight", [0, 15])
def test_leaks_match_brute_force_window_search(spark, min_weight):
    # Use a small synthetic vocabulary so that many windows fall near a threshold by chance.
    rng = random.Random(2)
    vocabulary = [f"w{i:02}" for i in range(24)]
    items = [rng.choices(vocabulary, k=size) for size in (6, 9, 12, 14, 16, 20, 70)]
    answers = [rng.choices(vocabulary, k=size) for size in (0, 7, 0, 2, 1, 1, 0)]
    docs = [rng.choices(vocabulary, k=rng.randrange(200)) for _ in range(60)]
    docs += [
        [*prose(rng, offset), *items[-1][offset : offset + 13]] for offset in range(16)
    ]

    docs_df = make_df(spark, enumerate(map(" ".join, docs)))
    expected = {}
    space = decontamination.fit_latent_space(docs_df)
    hashes = HashedSegments.of(pa.array(vocabulary)).words
    idf = dict(zip(vocabulary, get_idf_weights(space, hashes).tolist()))

    def meets_min_weight(item_words, window, answer):
        weights = [idf[word] for word in item_words]
        score = reference_weighted_lcs(item_words, weights, window) + sum(
            map(idf.get, answer)
        )
        return score >= min(min_weight, 0.8 * sum(weights))

    for item_id, (item_words, answer) in enumerate(zip(items, answers)):
        width = len(item_words) + len(answer) + 2 * (16 + len(item_words) // 4)
        ngrams = [" ".join(item_words[i : i + 13]) for i in range(len(item_words) - 12)]
        for doc_id, words in enumerate(docs):
            for window in (words[start : start + width] for start in range(len(words))):
                lcs, text = lcs_length(item_words, window), " ".join(window)
                threshold = 0.4 if " ".join(answer or item_words[-5:]) in text else 0.6
                matched_answer = answer if threshold == 0.4 else []
                overlaps = lcs / len(item_words) >= threshold and meets_min_weight(
                    item_words, window, matched_answer
                )
                if overlaps or any(ngram in text for ngram in ngrams):
                    expected[doc_id, item_id] = max(
                        expected.get((doc_id, item_id), 0), lcs
                    )
    benchmark_rows = zip(
        range(len(items)), map(" ".join, items), map(" ".join, answers)
    )
    rules = LeakRules(min_weight=min_weight)
    leaks_df = decontamination.find_leaks(
        docs_df, make_df(spark, benchmark_rows, ITEM_SCHEMA), rules, "answer"
    )
    assert {
        (row.doc_id, row.item_id): row.common_words for row in leaks_df.collect()
    } == expected


def test_latent_search_alone_detects_paraphrases(spark, sample_archive, monkeypatch):
    # Build synthetic paraphrases by replacing a quarter of an item's words with document words.
    rng = random.Random(3)
    benchmark_df = queries.read_table(spark, sample_archive, "benchmark")
    items = collect_tuples(benchmark_df, "item_id", "text")
    rows = []
    injected = set()
    docs_df = queries.read_table(spark, sample_archive, "documents")
    rules = LeakRules(use_clues=False)
    for doc_id, text in collect_tuples(docs_df, "doc_id", "text"):
        if doc_id % 3 == 0:
            words, (item_id, item_text) = text.split(), rng.choice(items)
            paraphrase = item_text.split()
            insert_pos = rng.randrange(len(words))
            for i in rng.sample(range(len(paraphrase)), len(paraphrase) // 4):
                paraphrase[i] = rng.choice(words)
            text = " ".join([*words[:insert_pos], *paraphrase, *words[insert_pos:]])
            injected.add((doc_id, item_id))
        rows.append((doc_id, text))

    def compute_recall():
        leaks_df = decontamination.find_leaks(make_df(spark, rows), benchmark_df, rules)
        detected = set(
            collect_tuples(leaks_df.where("found_by = 'cosine'"), "doc_id", "item_id")
        )
        return len(injected & detected) / len(injected)

    assert compute_recall() >= 0.9
    zero_space = np.zeros_like(decontamination.fit_latent_space(make_df(spark, [])))
    monkeypatch.setattr(decontamination, "fit_latent_space", lambda _texts: zero_space)
    assert compute_recall() == 0


def test_detects_short_questions_without_false_positives(spark):
    items = [
        (0, "What is the capital of France?", "Paris"),
        (1, "What is the name of the largest planet?", None),
        (2, "Which of the following is not a type of rock?", None),
        (3, "How many of the players are in a team?", "11"),
        (4, "Who wrote Hamlet?", "William Shakespeare"),
        (5, "Quixotic zebras juggle velvet marmalade", None),
    ]
    # One synthetic leak per item, followed by near misses.
    leaks = [
        "The capital of France is Paris.",
        "So what is the name of our largest planet, then?",
    ]
    leaks += [text for _, text, _ in items[2:4]]
    leaks += [
        "Q: who wrote Hamlet? A: It was William Shakespeare.",
        f"Say: {items[5][1]}!",
    ]
    clean_texts = [
        "What matters is the size of your garden.",
        "Who wrote Hamlet? Nobody knows.",
    ]
    docs_df = make_df(spark, enumerate([*leaks, *clean_texts, *topics.values()]))
    leaks_df = decontamination.find_leaks(
        docs_df, make_df(spark, items, ITEM_SCHEMA), answer="answer"
    )
    assert sorted(collect_tuples(leaks_df, "doc_id", "item_id")) == [
        (n, n) for n in range(6)
    ]


def test_five_megabyte_benchmark_is_searched_in_one_pass(spark, monkeypatch):
    rng = random.Random(4)
    items = [
        (item_id, rng.randbytes(280).hex(" ", 7), None) for item_id in range(9_000)
    ]
    assert sum(len(text) for _, text, _ in items) > 5 * 2**20
    monkeypatch.setattr(
        decontamination, "map_batches", Mock(wraps=decontamination.map_batches)
    )
    docs_df = make_df(spark, [items[0][:2], items[-1][:2]]).coalesce(1)
    leaks_df = decontamination.find_leaks(docs_df, make_df(spark, items, ITEM_SCHEMA))
    assert sorted(collect_tuples(leaks_df, "item_id", "found_by")) == [
        (0, "cosine"),
        (8_999, "cosine"),
    ]
    assert decontamination.map_batches.call_count == 1


def test_drops_rows_by_text_regardless_of_id(spark):
    item_text = " ".join(prose(random.Random(0), 30))
    rows = [
        (1, item_text),
        (1, "shares a key"),
        (None, item_text),
        (None, "no key"),
        (2, None),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows))
    clean_df = decontamination.decontaminate(
        docs_df, make_df(spark, [(None, item_text, None)], ITEM_SCHEMA)
    )
    assert set(collect_tuples(clean_df, "doc_id", "text")) == {rows[1], *rows[3:]}
    assert clean_df.columns == docs_df.columns
    assert_extras_unchanged(clean_df, clean_df.first())


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d e f g", None)]), ([(1, "a")], [])]
)
def test_empty_input_returns_no_leaks(spark, docs, items):
    assert decontamination.find_leaks(
        make_df(spark, docs), make_df(spark, items, ITEM_SCHEMA)
    ).isEmpty()
