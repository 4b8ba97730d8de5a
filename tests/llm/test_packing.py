"""Tests for packing plans and the round trip between documents and packed sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import generate_all_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extras_unchanged,
    make_df,
    prose,
    with_clashing_columns,
)
from threadmill.llm import byte_bpe, packing, packing_plan
from threadmill.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_cached_encoder_matches_reference_tokenizer(vocabulary, encode):
    tokenizer_json = Path(vocabulary).read_text(encoding="utf-8")
    encoder = byte_bpe.BytePairEncoder(
        tokenizer_json, byte_bpe.merge_ranks(tokenizer_json)
    )
    texts = generate_all_strings("s' é\n\u00a01", 5)
    texts += [f"a{chr(c)}1 {chr(c)}. {chr(c)} " for c in range(0x900)]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [
        *map(encode, texts)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_bpe.merge_ranks(
            Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
        )


def test_solver_satisfies_kkt_conditions():
    combinations = np.array(list(packing_plan._combinations(24, 3, 24)))
    histogram = np.append(0, np.random.default_rng(0).integers(0, 1_000, 24)).astype(
        float
    )
    repeats = packing_plan.solve_repeats(combinations, histogram)
    matrix = np.array([np.bincount(row, minlength=25)[1:] for row in combinations])
    negative_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and negative_gradient.max() < 1e-4
    assert np.allclose(negative_gradient[repeats > 0], 0, atol=1e-4)


def test_plan_outperforms_greedy_packing():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 2_000, 1_000
    assert packing_plan.plan_windows(histogram) == [({4: 1, 3: 2}, 1_000)]


@pytest.mark.parametrize(("window", "scale"), [(1, 5), (300, 1), (2_048, 10**9)])
def test_plan_covers_each_piece_once_with_low_padding(window, scale):
    lengths = (
        np.random.default_rng(0).lognormal(np.log(window / 3), 1, 50_000).astype(int)
        % window
    )
    histogram = np.bincount(lengths + 1, minlength=window + 1) * scale
    layouts = packing_plan.plan_windows(histogram)
    planned = np.zeros_like(histogram)
    for layout, windows in layouts:
        assert (
            windows > 0
            and sum(length * count for length, count in layout.items()) <= window
        )
        planned[list(layout)] += np.array(list(layout.values())) * windows
    assert (planned == histogram).all()
    assert histogram @ np.arange(window + 1) > 0.98 * window * sum(
        n for _, n in layouts
    )


def test_small_plans_are_within_one_window_of_brute_force_optimum():
    def find_min_windows(lengths):
        def count_next_fit_windows(order):
            capacities = [0]
            for length in order:
                capacities[-1:] = (
                    [capacities[-1] - length]
                    if length <= capacities[-1]
                    else [0, 8 - length]
                )
            return len(capacities) - 1

        return min(map(count_next_fit_windows, set(permutations(lengths))))

    for lengths in combinations_with_replacement(range(1, 9), 5):
        layouts = packing_plan.plan_windows(np.bincount(lengths, minlength=9))
        assert (
            0 <= sum(windows for _, windows in layouts) - find_min_windows(lengths) <= 1
        )
        full_layouts, unpacked = packing_plan.unpack_underfilled_windows(
            layouts, 8, min_fill=1
        )
        packed = [
            length
            for layout, windows in full_layouts
            for length in [*layout.elements()] * windows
        ]
        assert sorted([*packed, *unpacked.elements()]) == list(lengths)
        total_windows = sum(windows for _, windows in full_layouts) + math.ceil(
            sum(unpacked.elements()) / 8
        )
        assert total_windows == math.ceil(sum(lengths) / 8)


@pytest.mark.parametrize("length", ["1100", "700", "700 + id % 801"])
def test_splits_poorly_fitting_pieces_to_fill_sequences(spark, length):
    pieces = spark.range(3_000).selectExpr(
        "id doc_id", "0L start", f"bigint({length}) length"
    )
    packed = packing.pack_pieces(pieces).toPandas()
    for key_col, offset_col in (("sequence_id", "offset"), ("doc_id", "start")):
        packed = packed.sort_values([key_col, offset_col])
        assert (
            packed.groupby(key_col).length.cumsum() - packed.length
            == packed[offset_col]
        ).all()
    assert (
        packed.groupby("doc_id").length.sum().tolist()
        == pieces.toPandas().length.tolist()
    )
    seq_lengths = packed.groupby("sequence_id").length.sum()
    assert seq_lengths.index.tolist() == list(range(len(seq_lengths))) and len(
        packed
    ) < 3_000 + len(seq_lengths)
    assert seq_lengths.max() <= 2_048 and seq_lengths.mean() >= 0.99 * 2_048


def test_split_pieces_have_correct_token_ids_and_checksums(spark, vocabulary, encode):
    rng = random.Random(0)
    texts = {key: " ".join(rng.choices("abcdef", k=39)) for key in [None, *range(10)]}
    docs = with_clashing_columns(
        make_df(spark, [*texts.items(), (3, texts[3])]), "owner", "whole"
    )
    packed = packing.pack_pieces(packing.tokenize_pieces(docs, vocabulary, 1, 64), 64)

    def get_expected_ids(piece):
        ids = np.array([*encode(texts[piece.doc_id]), 1], "<u4")
        return ids[piece.start :][: piece.length].tobytes()

    assert all(piece.ids == get_expected_ids(piece) for piece in packed.collect())
    layout = packing.build_checksummed_layout(docs, vocabulary, 1, 64).collect()
    assert all(
        piece.ids_crc32 == zlib.crc32(get_expected_ids(piece)) for piece in layout
    )
    assert sum(piece.length for piece in layout) == 12 * 40 and len(layout) > 12


def test_pads_sequence_unless_length_is_power_of_two(spark):
    rows = [(size, 0, size, bytes(4 * size)) for size in (1, 3, 32, 33, 64)]
    packed = make_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = packing.assemble_sequences(packed, pad_id=7, window=64).orderBy(
        "sequence_id"
    )
    assert [len(row.ids) // 4 for row in sequences.collect()] == [1, 64, 32, 64, 64]


def test_documents_round_trip_through_packed_sequences(
    spark, like_a_cluster, vocabulary, encode
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(prose(rng, rng.randrange(60))) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no key"), (3, texts[3])]
    docs = with_clashing_columns(make_df(spark, rows), "start", "length")
    pieces = packing.tokenize_pieces(docs, vocabulary, end_id=1, window=64)
    packed = packing.pack_pieces(
        with_clashing_columns(pieces, "offset", "slot"), 64, min_fill=0
    )
    assembled = packing.assemble_sequences(packed, pad_id=7, window=64)
    sequences = {row.sequence_id: row for row in assembled.collect()}
    assert sorted(sequences) == list(range(len(sequences)))

    actual, seq_lengths = [], defaultdict(int)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, ids.tolist()))
    encoded = [(key, [*encode(text), 1]) for key, text in rows]
    expected = [
        (k, pos, len(ids), ids[pos:][:64])
        for k, ids in encoded
        for pos in range(0, len(ids), 64)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    for sequence_id, size in seq_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[size:].tolist()
        assert padding == [7] * (64 - size) * (size.bit_count() > 1)
    assert_extras_unchanged(packed, piece)


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark, vocabulary):
    assert packing.pack_pieces(
        packing.tokenize_pieces(make_df(spark, []), vocabulary, 1)
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )
