"""Split Arrow arrays of non-null strings into words without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20
_SLICE_BYTES = 2**19
_CACHE_SLICE_BYTES = 2**21
_CACHE_BYTES = 3 * 2**23
_CACHE_PAGE_BYTES = 2**21
_LONG_WORD_BYTES = 48
_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``size`` bytes each, to keep intermediate arrays small."""
    if len(texts):
        starts = np.flatnonzero(
            np.diff(to_utf8_buffers(texts)[1][:-1] // size, prepend=-1)
        )
        yield from (
            slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)])
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and offsets delimiting each text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = word_lists.value_lengths().fill_null(0).to_numpy()
    return word_lists.flatten(), np.append(0, np.cumsum(counts))


def group_positions(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position in its group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 64-bit hash and byte offset, splitting at spaces and ``boundaries``."""
    in_word = data != SPACE
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[boundaries] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    lengths = np.flatnonzero(is_boundary[1:] & in_word) + 1 - starts

    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] :][: lengths[word_idx]]
        )
    return hashes, starts


class WordCache:
    """Memoize an expensive per-word function in a size-bounded cache.

    Words keep their leading whitespace, so concatenating them reproduces the text. Texts are split
    only before a space that follows a visible character, a boundary that no subword token spans.
    Words and results are stored in pages of Arrow arrays to avoid per-entry Python objects. A full
    cache evicts its newest page, because frequent words tend to be seen first.
    """

    def __init__(self, compute: Callable[[pa.LargeStringArray], pa.Array]) -> None:
        self._compute = compute
        self._pages: list[pa.RecordBatch] = []

    def apply(self, texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield per-word results and the offsets delimiting each text, one batch at a time."""
        for batch_slice in iter_batch_slices(texts, _CACHE_SLICE_BYTES):
            data, offsets = to_utf8_buffers(texts[batch_slice])
            ends_visible_char = (data > SPACE) & (data < 0x7F)
            # Include two-byte characters from U+00C0 upward, none of which is whitespace.
            ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
            is_boundary = np.zeros(len(data) + 1, bool)
            is_boundary[1:-1] = ends_visible_char[:-1] & (data[1:] == SPACE)
            is_boundary[offsets] = True
            boundaries = np.flatnonzero(is_boundary)
            buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
            words = pa.Array.from_buffers(
                pa.large_binary(), len(boundaries) - 1, buffers
            )
            words = words.dictionary_encode()
            results = self._results(words.dictionary)
            yield results.take(words.indices), np.searchsorted(boundaries, offsets)
        pa.default_memory_pool().release_unused()

    def _results(self, unique_words: pa.Array) -> pa.Array:
        cached_words = pa.chunked_array(
            [page["word"] for page in self._pages], unique_words.type
        )
        matches = pc.index_in(cached_words, unique_words).fill_null(-1).to_numpy()
        start = 0
        is_miss = np.ones(len(unique_words), bool)
        positions = []
        results = []
        for page in self._pages:
            page_matches = matches[start : (start := start + len(page))]
            positions.append(page_matches[hits := np.flatnonzero(page_matches >= 0)])
            results.append(page["result"].take(hits))
            is_miss[positions[-1]] = False
        positions.append(np.flatnonzero(is_miss))
        results.append(self._add(unique_words.take(positions[-1])))
        order = np.empty(len(unique_words), np.intp)
        order[np.concatenate(positions)] = np.arange(len(unique_words))
        return pa.concat_arrays(results).take(order)

    def _add(self, words: pa.Array) -> pa.Array:
        results = self._compute(words.cast(pa.large_string()))
        page = pa.record_batch({"word": words, "result": results})
        while sum(cached_page.nbytes for cached_page in self._pages) > _CACHE_BYTES:
            self._pages.pop()
        if self._pages and self._pages[-1].nbytes < _CACHE_PAGE_BYTES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)
        return results
