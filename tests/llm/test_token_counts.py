"""Tests that compare token counts with the Hugging Face and SentencePiece unigram models."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.builders import generate_all_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm.queries import tokenizer_file
from threadmill.llm.token_counts import UnigramVocabulary, count_tokens

# Appending this protobuf field to a serialized SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


def collect_token_counts(spark, texts, vocabulary):
    docs_df = with_clashing_columns(
        make_df(spark, [(None, text) for text in texts]), "n_tokens"
    )
    counts_df = count_tokens(docs_df, vocabulary)
    rows = counts_df.collect()
    assert_extras_unchanged(counts_df, rows[0])
    return [row.n_tokens for row in rows]


@pytest.mark.parametrize("extra", [" a", "b a"], ids=["within words", "across words"])
def test_counts_match_tokenizer_for_ties_and_consecutive_unknowns(spark, extra):
    # Scores are proportional to length, so segmentations with different token counts tie.
    scores = {
        piece: -float(len(piece))
        for piece in ["a", "b", " ", "ab", "bba", "aaab", extra]
    }
    model = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    texts = [
        *generate_all_strings("ab ?", 6),
        "".join(random.Random(0).choices("aaabb?", k=50_000)),
    ]
    expected = [len(model.tokenize(text)) for text in texts]
    assert collect_token_counts(spark, texts, UnigramVocabulary(scores)) == expected


def test_counts_match_tokenizer_for_real_vocabulary_with_byte_fallback(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    processor = SentencePieceProcessor(
        model_proto=vocabulary.model + UNIGRAM_MODEL_OVERRIDE
    )
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    model = Unigram([("<unk>", 0.0), *byte_pieces, *vocabulary.scores.items()], 0, True)
    short_texts = ["Counting pieces is cheaper than listing them.", "naïve\tcafé\n𐍈"]
    texts = [*short_texts, *EDGE_CASE_TEXTS, " ".join(prose(random.Random(0), 20_000))]

    actual = collect_token_counts(spark, texts, vocabulary)
    assert actual == [
        len(model.tokenize(processor.normalize(text or ""))) for text in texts
    ]
    assert actual[:4] == [*map(len, processor.encode(short_texts)), 0, 0]


def test_audit_counts_match_sentencepiece_encoder(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file("piece_bpe_32k.model")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_all_strings("ab é\n▁", 4),
        " ".join(prose(random.Random(0), 2_000)),
    ]
    rows = count_tokens(
        make_df(spark, enumerate(texts)), vocabulary, audit=True
    ).collect()
    encode = SentencePieceProcessor(model_proto=vocabulary.model).encode
    assert [row.model_tokens for row in rows] == [
        len(encode(text or "")) for text in texts
    ]


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(make_df(spark, []), UnigramVocabulary({"a": 0.0})).collect() == []
    )
