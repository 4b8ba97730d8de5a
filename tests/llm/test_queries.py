"""Tests for the corpus queries on sample tables against SQL and Python reference results."""

from __future__ import annotations

import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.builders import collect_tuples
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df
from threadmill.llm import queries
from threadmill.llm.token_counts import UnigramVocabulary


@pytest.fixture(scope="module")
def texts(spark, sample_archive):
    return dict(
        collect_tuples(
            queries.read_table(spark, sample_archive, "documents"), "doc_id", "text"
        )
    )


@pytest.mark.parametrize(
    "name",
    ["similar_documents", "archived_pages", "deduplicated_lines", "ranked_documents"],
)
def test_query_matches_reference_sql(spark, sample_archive, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample_archive}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        actual = getattr(queries, name)(spark, sample_archive)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


def test_packed_layout_covers_all_tokens_with_low_padding(spark, sample_archive, texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    ids = {
        key: np.array([*encoding.ids, 1], "<u4")
        for key, encoding in zip(texts, encodings)
    }
    layout = queries.packed_sequences(spark, sample_archive).toPandas()
    for piece in layout.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    seq_lengths = layout.groupby("sequence_id").length.sum()
    assert seq_lengths.sum() == sum(map(len, ids.values()))
    assert seq_lengths.max() <= 2_048 and seq_lengths.mean() > 0.98 * 2_048


def test_token_counts_match_reference_tokenizers(spark, sample_archive, texts):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(path)
    scores = UnigramVocabulary.from_sentencepiece(path).scores
    fallback = [
        (name, 0.0) for name in ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    ]
    unigram = models.Unigram([*fallback, *scores.items()], unk_id=0, byte_fallback=True)
    expected = [
        (key, len(unigram.tokenize(model.normalize(text))), len(model.encode(text)))
        for key, text in texts.items()
    ]
    actual = queries.document_token_counts(spark, sample_archive)
    assert_same_rows(
        collect_tuples(actual, "doc_id", "n_tokens", "model_tokens"), expected
    )


def test_revisit_records_reference_first_page_with_same_payload(spark, tmp_path):
    rng = random.Random(0)
    first_id_by_payload = {}
    expected = []
    choices = [None, "", *("é" * size for size in (49, 50, 51, 3 * 2**19))]
    pages = [(key, None, rng.choice(choices)) for key in rng.sample(range(-99, 99), 40)]
    for key, _, html in sorted(pages):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, key) if len(payload) >= 100 else key
        )
        record = ("response", None) if original_id == key else ("revisit", original_id)
        expected.append(
            (key, len(payload), hashlib.sha256(payload).hexdigest(), *record)
        )
    pages_df = make_df(spark, pages, "page_id bigint, url string, html string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


def test_shard_manifest_covers_all_documents(spark, sample_archive, texts):
    manifest = queries.document_shards(spark, sample_archive).collect()
    contents = {key: text.encode() for key, text in texts.items()}
    expected = [
        (key, len(data) + 16, zlib.crc32(data)) for key, data in contents.items()
    ]
    assert_same_rows([row[:3] for row in manifest], expected)
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {40}


def test_nearest_embeddings_have_high_recall_against_brute_force(spark, sample_archive):
    table = queries.read_table(spark, sample_archive, "embeddings").toPandas()
    vectors = np.stack(table.embedding)
    ids = table.vec_id.to_numpy()
    cosines = vectors[ids % 50 == 0] @ vectors.T / np.linalg.norm(vectors, axis=1)
    expected = {
        (query_id, vec_id)
        for query_id, *vec_ids in ids[np.argsort(-cosines)[:, :6]]
        for vec_id in vec_ids
    }
    actual = queries.nearest_embeddings(spark, sample_archive)
    assert len(
        expected & set(collect_tuples(actual, "query_id", "vec_id"))
    ) >= 0.98 * len(expected)
