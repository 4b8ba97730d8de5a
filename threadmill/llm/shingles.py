"""Word shingle sets and prefix-filter signatures for set similarity joins.

Signatures follow partitioned k-wise prefix filtering (Wang et al., 2016). Shingles are ordered
from rare to frequent. Each rare shingle is a signature by itself. Frequent shingles are partitioned
into groups, and their signatures are pairs or triples within a group, which are far more selective.

If a prefix has ``m`` shingles from a group, another set must be missing ``m - k + 1`` of them to
share no ``k``-combination. The prefix is extended until this *coverage* exceeds the number of
shingles that a similar set can be missing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from threadmill.llm.text_arrays import (
    hash_words,
    mix64,
    iter_batch_slices,
    to_utf8_buffers,
)

SKETCH_BITS = 256
# Level 0 shingles are rare. Others are indexed in pairs below this level and in triples otherwise.
_MIN_TRIPLE_LEVEL = 8
_NORMALIZE_BYTE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    for batch_slice in iter_batch_slices(texts):
        data, offsets = to_utf8_buffers(texts[batch_slice])
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZE_BYTE_TABLE), np.uint8
        )
        word_hashes, starts = hash_words(normalized, offsets)
        shingle_hashes = mix64(word_hashes)
        for shift in range(1, width):
            shingle_hashes = mix64(shingle_hashes[:-1] + word_hashes[shift:])
        for start, end in pairwise(np.searchsorted(starts, offsets).tolist()):
            if end - start >= width:
                hashes = np.sort(shingle_hashes[start : end - width + 1])
                yield hashes[np.append(True, hashes[1:] != hashes[:-1])]
            elif end > start:
                yield np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes[start:end])], np.uint64
                )
            else:
                yield word_hashes[:0]


def compute_signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's signatures and their overlap bounds, given each shingle's frequency level.

    The overlap of two sets is at most the bound of the first signature they share. Only signatures
    with a bound of at least ``threshold`` times the set size are needed.
    """
    size = len(shingles)
    min_overlap = math.ceil(threshold * size)
    rare = shingles[levels == 0][: size - min_overlap + 1]
    overlap_bounds = size - np.arange(len(rare), dtype=np.int32)
    if size - len(rare) < max(min_overlap, 1):
        return rare, overlap_bounds

    order = np.argsort(levels, kind="stable")[len(rare) :]
    frequent = list(zip(shingles[order].tolist(), levels[order].tolist()))
    signature_bounds: dict[int, int] = {}
    # Two sets match using the smaller set's group count, so also cover smaller candidates' counts.
    for scale in range(
        _compute_group_scale(min_overlap, threshold),
        _compute_group_scale(size, threshold) + 1,
    ):
        for key, bound in _combine_frequent_shingles(
            frequent, 2**scale // 2, size - len(rare), min_overlap
        ):
            signature_bounds[key] = max(bound, signature_bounds.get(key, 0))
    return (
        np.append(rare, np.fromiter(signature_bounds, np.uint64)),
        np.append(overlap_bounds, np.fromiter(signature_bounds.values(), np.int32)),
    )


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap with at least one bit per two shingles.

    The Hamming distance of two bitmaps is at most the size of their sets' symmetric difference.
    """
    num_bits = max(SKETCH_BITS, 2 ** (len(shingles) // 2).bit_length())
    counts = np.bincount(
        (shingles & (num_bits - 1)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def fold_bitmap(bitmap: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a set's parity bitmap down to ``num_words`` 64-bit words."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, num_words))


def _compute_group_scale(size: int, threshold: Fraction) -> int:
    """Return a scale whose group count, ``2 ** scale // 2``, is low enough to complete the prefix.

    Each group leaves up to three shingles uncovered: one among its pairs and two among its triples.
    """
    return ((math.ceil(threshold * size) - 1) // 3).bit_length()


def _combine_frequent_shingles(
    frequent: list[tuple[int, int]],
    group_count: int,
    overlap_bound: int,
    min_overlap: int,
) -> Iterator[tuple[int, int]]:
    groups = defaultdict(list)
    for shingle, level in frequent:
        num_preceding = 0 if not group_count else 1 if level < _MIN_TRIPLE_LEVEL else 2
        group = groups[num_preceding, shingle % max(group_count, 1)]
        for preceding in combinations(group, num_preceding):
            yield sum(preceding, shingle) % 2**64, overlap_bound
        if (
            overlap_bound := overlap_bound - (len(group) >= num_preceding)
        ) < min_overlap:
            return
        group.append(shingle)
