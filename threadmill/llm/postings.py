"""Per-shard inverted index with block-compressed posting lists and block-max impact scores.

A posting is a shard-local document id and a term frequency. Its *impact* is its contribution to
the score per unit of term weight. Blocks store document id gaps and term frequencies as varints
and can be decoded independently. Everything else is a flat array, so a shard fits in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from threadmill.llm.text_arrays import (
    SPACE,
    group_positions,
    split_words,
    to_utf8_buffers,
)

SHARD_SCHEMA = "terms array<string>, holders array<int>, keys binary, norms binary, blocks binary, data binary"
BLOCK_POSTINGS = 32

_BLOCK_DTYPE = np.dtype(
    [("first", "<i4"), ("last", "<i4"), ("maximum", "<i4"), ("bytes", "<u2")]
)
_TERM_BYTE_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)
).lower()


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return terms (ASCII alphanumeric or non-ASCII runs, A-Z lowercased) and per-text offsets."""
    data, offsets = to_utf8_buffers(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(_TERM_BYTE_TABLE)),
    ]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


class TermCounts:
    """Postings for a batch of documents, sorted by term id and then by document."""

    def __init__(self, keys: pa.Array, texts: pa.Array) -> None:
        words, offsets = split_terms(texts)
        encoded = words.dictionary_encode()
        self.lengths = np.diff(offsets)
        doc_ids = np.repeat(np.arange(len(texts)), self.lengths)
        pairs = encoded.indices.to_numpy().astype(np.int64) << 32 | doc_ids
        pairs, counts = np.unique(pairs, return_counts=True)
        self.keys = keys.to_numpy().copy()
        self.vocabulary = encoded.dictionary
        self.postings = np.stack([pairs >> 32, pairs & 0xFFFFFFFF, counts]).astype(
            np.int32
        )


def build_shard_row(
    parts: Sequence[TermCounts], compute_norms: Callable[[np.ndarray], np.ndarray]
) -> dict[str, pa.Array]:
    """Merge ``parts`` into one ``SHARD_SCHEMA`` row, preserving document order."""
    vocabulary = pa.concat_arrays(
        [part.vocabulary for part in parts]
    ).dictionary_encode()
    id_map = vocabulary.indices.to_numpy()
    doc_offset = 0
    for part in parts:
        part.postings[0], id_map = (
            id_map[part.postings[0]],
            id_map[len(part.vocabulary) :],
        )
        part.postings[1] += doc_offset
        doc_offset += len(part.keys)
    postings = np.hstack([part.postings for part in parts])
    term_ids, doc_ids, term_freqs = postings.take(
        np.argsort(postings[0], kind="stable"), axis=1
    )
    norms = compute_norms(np.concatenate([part.lengths for part in parts]))

    doc_freqs = np.bincount(term_ids)
    block_terms, block_positions = group_positions(-(-doc_freqs // BLOCK_POSTINGS))
    starts = (np.cumsum(doc_freqs) - doc_freqs)[
        block_terms
    ] + block_positions * BLOCK_POSTINGS
    gaps = np.diff(doc_ids, prepend=doc_ids[:1])
    gaps[starts] = 0
    data, widths = _encode_varints(np.stack([gaps, term_freqs], axis=1).ravel())

    blocks = np.empty(len(starts), _BLOCK_DTYPE)
    blocks["first"], blocks["last"] = doc_ids[starts], np.maximum.reduceat(
        doc_ids, starts
    )
    blocks["maximum"] = np.maximum.reduceat(
        _impact_scores(term_freqs, norms[doc_ids]), starts
    )
    blocks["bytes"] = np.add.reduceat(widths, 2 * starts, dtype=np.uint16)
    keys = np.concatenate([part.keys for part in parts])
    list_cols = {
        "terms": vocabulary.dictionary.cast(pa.string()),
        "holders": doc_freqs.astype(np.int32),
    }
    binary_cols = {"keys": keys, "norms": norms, "blocks": blocks, "data": data}
    return {
        **{
            name: pa.ListArray.from_arrays([0, len(col)], col)
            for name, col in list_cols.items()
        },
        **{name: pa.array([col.tobytes()]) for name, col in binary_cols.items()},
    }


class Shard:
    """Reader for one row of the index. Blocks are decoded lazily."""

    def __init__(self, batch: pa.RecordBatch, row: int) -> None:
        def read_array(name: str, dtype: np.dtype | type) -> np.ndarray:
            return np.frombuffer(batch[name][row].as_buffer(), dtype)

        self.terms = batch["terms"][row].values
        self.keys = read_array("keys", np.int64)
        self._norms = read_array("norms", np.int64)
        self._data = read_array("data", np.uint8)
        blocks = read_array("blocks", _BLOCK_DTYPE)
        self.size = len(self.keys)
        counts = -(-batch["holders"][row].values.to_numpy() // BLOCK_POSTINGS)
        self.list_maxima = np.maximum.reduceat(
            blocks["maximum"], np.cumsum(counts) - counts
        )
        # Offset each posting list into a disjoint range so one binary search covers all lists.
        bases = np.repeat(np.arange(len(counts)) * self.size, counts)
        self._firsts = np.append(bases + blocks["first"], len(counts) * self.size)
        self._lasts = bases + blocks["last"]
        self._maxima = np.append(blocks["maximum"], 0)
        self._offsets = np.append(0, np.cumsum(blocks["bytes"], dtype=np.int64))

    def postings_between(
        self, term_ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ``term_ids`` index, doc id and impact of each posting in ``[start, end)``."""
        first_blocks = np.searchsorted(self._lasts, term_ids * self.size + start)
        term_idx, offsets = group_positions(
            np.searchsorted(self._firsts, term_ids * self.size + end) - first_blocks
        )
        block_idx, doc_ids, impacts = self.decode(first_blocks[term_idx] + offsets)
        in_range = np.flatnonzero((doc_ids >= start) & (doc_ids < end))
        return term_idx[block_idx[in_range]], doc_ids[in_range], impacts[in_range]

    def block_maxima(
        self, term_ids: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate block and its maximum impact for each term and document.

        The impact is 0 if the document is outside the block's range.
        """
        targets = term_ids[:, None] * self.size + doc_ids
        blocks = np.searchsorted(self._lasts, targets)
        return blocks, self._maxima[blocks] * (self._firsts[blocks] <= targets)

    def impacts_in(self, blocks: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return each document's impact in the corresponding block, or 0 if it is absent."""
        unique_blocks, inverse = np.unique(blocks, return_inverse=True)
        block_idx, decoded, impacts = self.decode(unique_blocks)
        decoded = block_idx * self.size + decoded
        targets = inverse * self.size + doc_ids
        positions = np.searchsorted(decoded, targets)
        return impacts[positions] * (decoded[positions] == targets)

    def decode(self, blocks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Decode the blocks and return each posting's ``blocks`` index, doc id and impact."""
        byte_blocks, offsets = group_positions(
            self._offsets[blocks + 1] - self._offsets[blocks]
        )
        data = self._data[self._offsets[blocks][byte_blocks] + offsets]
        values, last_bytes = _decode_varints(data)
        block_idx = byte_blocks[last_bytes[::2]]
        gaps = values[::2]
        gap_sums = np.cumsum(gaps)
        doc_ids = (
            gap_sums
            + (self._firsts[blocks] % self.size - gap_sums[gaps == 0])[block_idx]
        )
        return block_idx, doc_ids, _impact_scores(values[1::2], self._norms[doc_ids])


def _impact_scores(term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
    scaled_freqs = 1_000 * term_freqs.astype(np.int64)
    return 1_000_000 * scaled_freqs // (scaled_freqs + norms)


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as big-endian varints and return the bytes and each value's byte width.

    Each byte holds seven data bits, and its high bit is set if more bytes follow.
    """
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, 32, 7):
        widths += values >> shift > 0
    positions = np.cumsum(widths, dtype=np.int64) - 1
    data = np.empty(positions[-1] + 1, np.uint8)
    continuation_bit = 0
    while len(values):
        data[positions] = values & 0x7F | continuation_bit
        pending = np.flatnonzero(values > 0x7F)
        positions = positions[pending] - 1
        values = values[pending] >> 7
        continuation_bit = 0x80
    return data, widths


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last_bytes = np.flatnonzero(data < 0x80)
    values = data[last_bytes].astype(np.int64)
    offset = 1
    pending = np.flatnonzero(data[last_bytes - 1] > 0x7F)
    while len(pending):
        values[pending] |= (
            data[last_bytes[pending] - offset].astype(np.int64) & 0x7F
        ) << 7 * offset
        pending = pending[data[last_bytes[pending] - (offset := offset + 1)] > 0x7F]
    return values, last_bytes
