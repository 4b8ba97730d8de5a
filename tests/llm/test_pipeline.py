"""End-to-end tests that each pipeline stage's output propagates to the packed sequences."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_df, prose, with_clashing_columns
from threadmill.llm.queries import tokenizer_file

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, rows, benchmark_text):
    docs = with_clashing_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA), "score", "length", "start"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_df(spark, [(0, benchmark_text)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs.columns


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    first, second, third, benchmark_text, long_text = (
        " ".join(prose(rng, n)) for n in (200, 90, 70, 30, 9_000)
    )
    texts = [
        first,
        second,
        long_text,
        None,
        "",
        "404 !!",
        first,
        f"{first} tail",
        f"{third} {benchmark_text}",
    ]
    rows = [(key, text, "xx") for key, text in enumerate(texts)]
    columns = write_tables(
        spark, tmp_path, [*rows, rows[1], (None, third, None)], benchmark_text
    )

    docs, ids_by_stage = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(
            sorted(-1 if row.doc_id is None else row.doc_id for row in docs.collect())
        )
    assert ids_by_stage[:3] == [
        [-1, 0, 1, 1, 2, 6, 7, 8],
        [-1, 0, 1, 2, 8],
        [-1, 0, 1, 2],
    ]
    assert set(ids_by_stage[3]) == set(ids_by_stage[2]) and ids_by_stage[3].count(2) > 5


def test_sequences_decode_to_documents_in_layout(spark, tmp_path):
    rng = random.Random(1)
    first, second, benchmark_text = (
        " ".join(prose(rng, n, "abcdef")) for n in (300, 200, 30)
    )
    texts = [
        first,
        second,
        first,
        f"leaked: {benchmark_text}",
        "Это просто проба пера.",
    ]
    write_tables(
        spark,
        tmp_path,
        [(key, text, "xx") for key, text in enumerate(texts)],
        benchmark_text,
    )
    layout = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in layout) == [0, 1]

    (sequence,) = corpus_pipeline.build_token_sequences(spark, str(tmp_path)).collect()
    ids = np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens]
    decode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode
    assert {decode(tokens[:-1]) for tokens in np.split(ids, sequence.offsets[1:])} == {
        first,
        second,
    }
    assert sequence.n_tokens == sum(piece.length for piece in layout)


def test_raises_when_no_document_has_language_label(spark, tmp_path):
    write_tables(spark, tmp_path, [(1, "some words", None)], "an item")
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.run(spark, str(tmp_path))


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], "an item that is in no document")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
