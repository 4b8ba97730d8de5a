"""Find all candidate text regions that contain enough of an item's words or n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from threadmill.llm.latent_space import HashedSegments
from threadmill.llm.text_arrays import group_positions

_FILTER_BITS = 20
_HIT_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class CandidateFilter:
    """Matches windows of ``width`` words with ``least`` or more hits on ``item``'s ``hashes``."""

    item: int
    hashes: np.ndarray
    least: int
    width: int

    @property
    def variety(self) -> int:
        """The minimum distinct count among any ``least`` of the hashes, which may repeat."""
        counts = np.sort(np.unique(self.hashes, return_counts=True)[1])[::-1]
        return int(np.searchsorted(np.cumsum(counts), self.least)) + 1


def hash_unordered_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return an order-independent hash of each n-gram of ``size`` words."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes))
    return prefix_sums[size:] - prefix_sums[:-size]


class CandidateFilterIndex:
    """An inverted index of candidate filters, keyed by hashes of n-grams of ``size`` words."""

    def __init__(self, size: int, filters: Sequence[CandidateFilter]) -> None:
        self._size = size
        self._items, self._least, self._variety, self._widths = np.array(
            [(f.item, f.least, f.variety, f.width) for f in filters]
        ).T
        hashes = [np.unique(f.hashes) for f in filters]
        self._hashes = np.concatenate(hashes)
        self._owners = np.repeat(np.arange(len(filters)), list(map(len, hashes)))
        self._may_occur = np.zeros(2**_FILTER_BITS, bool)
        self._may_occur[self._hashes >> (64 - _FILTER_BITS)] = True

    def regions(self, docs: HashedSegments) -> Iterator[list[int]]:
        """Yield ``[document, item, start word, end word]`` regions covering all matching windows."""
        hashes = hash_unordered_ngrams(docs.words, self._size)
        for filter_ids, positions in self._hits(hashes):
            last_hits = np.arange(len(filter_ids)) + self._least.take(filter_ids) - 1
            ends = positions.take(last_hits, mode="clip") + self._size
            fits_window = (ends - positions <= self._widths.take(filter_ids)) & (
                last_hits < len(filter_ids)
            )
            first_hits = np.flatnonzero(
                fits_window & (filter_ids.take(last_hits, mode="clip") == filter_ids)
            )
            filter_ids = filter_ids[first_hits]
            starts = positions[first_hits]
            ends = ends[first_hits]

            doc_indices = np.searchsorted(docs.first_words, starts, side="right") - 1
            lower_bounds = np.maximum(
                ends - self._widths[filter_ids] - docs.first_words[doc_indices], 0
            )
            upper_bounds = (
                starts + self._widths[filter_ids] - docs.first_words[doc_indices]
            )
            is_start = np.ones(len(filter_ids), bool)
            is_start[1:] = (
                (np.diff(filter_ids) != 0)
                | (np.diff(doc_indices) != 0)
                | (lower_bounds[1:] >= upper_bounds[:-1])
            )
            is_end = np.roll(is_start, -1)
            merged = (
                doc_indices[is_start],
                self._items[filter_ids[is_start]],
                lower_bounds[is_start],
                upper_bounds[is_end],
            )
            region_ids, offsets = group_positions(
                last_hits[first_hits[is_end]] + 1 - first_hits[is_start]
            )
            distinct_counts = _count_distinct(
                region_ids,
                hashes[positions[first_hits[is_start][region_ids] + offsets]],
            )
            yield from np.stack(merged, axis=1)[
                distinct_counts >= self._variety[filter_ids[is_start]]
            ].tolist()

    def _hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the filter ids and positions of all hash matches, sorted and batched by filter."""
        buckets = (hashes >> (64 - _FILTER_BITS)).view(np.int64)
        positions = np.flatnonzero(self._may_occur.take(buckets))
        positions = positions[np.argsort(hashes[positions])]
        starts = np.searchsorted(hashes[positions], self._hashes)
        counts = np.searchsorted(hashes[positions], self._hashes, side="right") - starts
        batch_ids = (
            np.cumsum(np.bincount(self._owners, counts))[self._owners]
            // _HIT_BATCH_SIZE
        )
        for entries in np.split(
            np.arange(len(counts)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            if (hit_counts := counts[entries]).any():
                offsets = np.repeat(
                    starts[entries] - (np.cumsum(hit_counts) - hit_counts), hit_counts
                )
                hit_positions = positions[offsets + np.arange(len(offsets))]
                sort_keys = (
                    np.repeat(self._owners[entries], hit_counts) * len(hashes)
                    + hit_positions
                )
                yield np.divmod(np.sort(sort_keys), len(hashes))


def _count_distinct(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the distinct ``values`` per group. ``group_ids`` must be sorted and start at 0."""
    values, is_new = values[np.lexsort((values, group_ids))], np.ones(len(values), bool)
    is_new[1:] = (values[1:] != values[:-1]) | (group_ids[1:] != group_ids[:-1])
    return np.bincount(group_ids[is_new])
