"""Tests for language identification on held-out documents and edge cases."""

from __future__ import annotations

import base64
import math
import random
import zlib
from collections import Counter

import pytest

from tests.builders import collect_tuples
from tests.llm.corpus import (
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import language_id, queries

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def test_identifies_language_of_held_out_documents(spark, sample_archive):
    labelled = queries.read_table(spark, sample_archive, "documents")
    actual = (
        queries.document_languages(spark, sample_archive)
        .join(labelled, "doc_id")
        .toPandas()
    )
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % key) % 3 == 1 for key in actual.doc_id
    ]
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98
    assert actual.score.between(0, 1).all()


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark):
    rng = random.Random(0)
    low, high = (" ".join(prose(rng, 9_000, letters)) for letters in ("abcdé", "wxyzß"))
    examples = [(1, low, "low"), (2, high, "high"), (3, low, None)]
    labelled = make_df(
        spark, [*examples, (4, None, "mute"), (5, "7", "sum")], LABELLED_SCHEMA
    )
    model = language_id.train_language_model(with_clashing_columns(labelled))
    assert model.languages == ["high", "low"]

    texts = [None, "", "12 !?", "ABÉ!! CAD", "ABÉ!! CAD", f"{low} {high} {high}"]
    docs = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts]), "score"
    )
    predictions = language_id.identify_languages(docs, model)
    rows = predictions.collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["low", "low", "high"]
    assert [round(row.score) for row in rows] == [0, 0, 0, 1, 1, 1]
    assert_extras_unchanged(predictions, rows[0])
    filtered = language_id.filter_by_language(docs, model, ["low"])
    assert filtered.columns == docs.columns
    assert collect_tuples(filtered, "text", "score") == [(texts[3], "extra")] * 2


def test_scores_match_reference_naive_bayes(spark):
    def hash_ngrams(text):
        for start in range(len(text) + 1):
            state = 0
            for character in f" {text}   "[start : start + 4]:
                state = ((state ^ state >> 15) + ord(character)) * 0x9E3779B1 % 2**32
                yield state >> 15

    rng = random.Random(0)
    alphabets = {"x": "aab", "y": "abb", "z": "abc"}
    labelled = [
        (0, " ".join(prose(rng, 40, alphabets[lang])), lang) for lang in "xxxyyz"
    ]
    counts_by_lang = {lang: Counter() for lang in alphabets}
    for _, text, lang in labelled:
        counts_by_lang[lang].update(hash_ngrams(text))
    vocab = sum(counts_by_lang.values(), Counter())

    def compute_posteriors(text):
        odds = {}
        for lang, counts in counts_by_lang.items():
            total = counts.total() + 0.1 * 2**17
            log_prob = sum(
                math.log((counts[n] + 0.1) / total)
                for n in hash_ngrams(text)
                if vocab[n]
            )
            odds[lang] = "xxxyyz".count(lang) * math.exp(log_prob / 4)
        return {lang: weight / sum(odds.values()) for lang, weight in odds.items()}

    docs = make_df(
        spark, enumerate(" ".join(prose(rng, 2, "aaaaaabbbbbbcd")) for _ in range(50))
    )
    model = language_id.train_language_model(make_df(spark, labelled, LABELLED_SCHEMA))
    for row in language_id.identify_languages(docs, model).collect():
        language, score = max(
            compute_posteriors(row.text).items(), key=lambda item: item[1]
        )
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_filter_drops_labelled_noise_and_keeps_all_clean_documents(
    spark, sample_archive
):
    rng = random.Random(0)
    # Synthetic texts that match none of the languages in the sample data.
    noise = [
        "今天天气很好，我们去公园散步吧。",
        "هذا نص تجريبي باللغة العربية",
        "Это просто проба пера.",
    ]
    noise += [
        base64.b64encode(rng.randbytes(600)).decode(),
        " ".join(prose(rng, 80)),
        "asdf jkl;",
    ]
    clean = queries.read_table(spark, sample_archive, "documents").select(
        "doc_id", "text", "lang"
    )
    docs = clean.union(
        make_df(spark, [(-1, text, "en") for text in noise], LABELLED_SCHEMA)
    )
    filtered = language_id.filter_by_language(
        docs, language_id.train_language_model(docs)
    )
    assert sorted(collect_tuples(filtered, "doc_id")) == sorted(
        collect_tuples(clean, "doc_id")
    )


def test_ties_are_broken_alphabetically(spark):
    docs = make_df(
        spark, [(1, "same words", "b"), (2, "same words", "a")], LABELLED_SCHEMA
    )
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    )
    assert collect_tuples(predictions, "lang_pred", "score") == [("a", 0.5)] * 2


def test_empty_training_set_predicts_undetermined(spark):
    model = language_id.train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    predictions = language_id.identify_languages(make_df(spark, [(1, "word")]), model)
    assert collect_tuples(predictions) == [(1, "word", "und", 0.0)]


def test_training_rejects_too_many_languages(spark):
    docs = make_df(spark, [(n, "word", str(n)) for n in range(300)], LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="more than 256"):
        language_id.train_language_model(docs)
    with pytest.raises(ValueError, match="more than 2 "):
        language_id.train_language_model(docs.limit(3), max_languages=2)
