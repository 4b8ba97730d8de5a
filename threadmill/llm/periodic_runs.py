"""Detect and collapse periodic runs in text, such as repetition loops in generated output.

A run of period ``q`` matches itself shifted by ``q`` words over many consecutive words, so it must
cross a sampling grid spaced by that match length. The number of grid points over all periods is a
harmonic sum. Each point is extended in both directions using a recompression grammar to find the
run's exact boundaries. Tasks process texts in batches, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import text_or_empty, with_struct_fields
from threadmill.llm.recompression import BACKWARD, FORWARD, Grammar
from threadmill.llm.text_arrays import (
    SPACE,
    group_positions,
    iter_batch_slices,
    split_words,
    to_utf8_buffers,
)
from threadmill.llm.workers import limit_arrow_batch_size

_RUN_FIELDS = ["start", "length", "period"]
_RESULT = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed string"
)
_POINTS_AT_ONCE = 2**19


def find_runs(
    docs: DataFrame,
    min_length: int = 6,
    min_exponent: int = 4,
    text: str = "text",
    keep_spacing: bool = False,
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns, computed over each full text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    at least ``min_length`` words and at least ``min_exponent`` times its smallest ``period``.
    Runs are sorted by zero-based ``start``, then by period. Collapsing removes every word that
    falls in a run after its first period, and joins the remaining words with single spaces. With
    ``keep_spacing``, only those words and their preceding whitespace are removed, so lines and
    paragraphs are preserved and a text without runs is unchanged.

    Null, empty and blank texts have no words and no runs, and collapse to an empty string, or to
    their whitespace with ``keep_spacing``. Memory is linear in the longest text. Duplicate rows are
    processed separately, empty input returns no rows, and existing output columns are overwritten.
    """
    if min_exponent < 2:
        raise ValueError("a run has its period at least twice")

    @F.arrow_udf(_RESULT)
    def detect_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch)
        ):
            words, offsets = split_words(texts)
            starts, ends, periods = find_word_runs(
                words, offsets, min_length, min_exponent
            )
            run_offsets = np.searchsorted(starts, offsets)
            fields = [
                starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
                ends - starts,
                periods,
            ]
            runs = pa.ListArray.from_arrays(
                run_offsets, pa.StructArray.from_arrays(fields, _RUN_FIELDS)
            )
            keep_mask = _outside_ranges_mask(len(words), starts + periods, ends)
            collapsed = (
                _filter_words_preserving_spacing(texts, keep_mask)
                if keep_spacing
                else _join_retained_words(words, offsets, keep_mask)
            )
            columns = [np.diff(offsets), runs, collapsed]
            yield pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, detect_runs(text_or_empty(text)))


def find_word_runs(
    words: pa.Array, offsets: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the starts, ends and periods of all runs in the texts delimited by ``offsets``."""
    encoded = words.dictionary_encode()
    # Unique separators before and after each text stop extensions at text boundaries.
    separators = len(encoded.dictionary) + np.arange(len(offsets))
    symbols = np.insert(encoded.indices.to_numpy(), offsets, separators)
    grammar = Grammar(symbols)
    text_starts = offsets[:-1] + np.arange(1, len(offsets))

    run_batches = [np.zeros((3, 0), np.int64)]
    for points, periods in _iter_grid_batches(
        text_starts, np.diff(offsets), min_length, min_exponent
    ):
        matches = np.flatnonzero(symbols[points] == symbols[points + periods])
        points = points[matches]
        periods = periods[matches]
        starts = points - grammar.extensions(points, points + periods, BACKWARD)
        ends = points + periods + grammar.extensions(points, points + periods, FORWARD)
        is_run = ends - starts >= np.maximum(min_length, min_exponent * periods)
        run_batches.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, is_run])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    runs[:2] -= np.searchsorted(text_starts, runs[0], side="right")
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_grid_batches(
    text_starts: np.ndarray, word_counts: np.ndarray, min_length: int, min_exponent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the grid points for each text and period, with a bounded number of grids per batch."""
    text_indices, periods = group_positions(word_counts // min_exponent)
    periods += 1
    spacings = np.maximum(min_length, min_exponent * periods) - periods
    counts = (word_counts[text_indices] - periods) // spacings
    origins = text_starts[text_indices] + spacings - 1
    batch_boundaries = np.flatnonzero(np.diff(np.cumsum(counts) // _POINTS_AT_ONCE)) + 1
    all_grids = np.stack([counts, origins, spacings, periods])
    for count, origin, spacing, period in np.hsplit(all_grids, batch_boundaries):
        grid_indices, steps = group_positions(count)
        yield origin[grid_indices] + steps * spacing[grid_indices], period[grid_indices]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per span, as each multiple of it can match the span repeatedly."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]


def _outside_ranges_mask(
    count: int, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask over ``count`` words that is true outside all ``[start, end)`` ranges."""
    start_counts, end_counts = (
        np.bincount(bounds, minlength=count + 1) for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _join_retained_words(
    words: pa.Array, offsets: np.ndarray, keep_mask: np.ndarray
) -> pa.Array:
    """Join each text's retained words with single spaces."""
    retained = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(keep_mask))[offsets], words.filter(keep_mask)
    )
    return pc.binary_join(retained, pa.scalar(" ", words.type))


def _filter_words_preserving_spacing(
    texts: pa.Array, keep_mask: np.ndarray
) -> pa.Array:
    """Drop excluded words and their preceding whitespace. Each text's first word must be kept."""
    data, offsets = to_utf8_buffers(texts)
    in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.append(~in_word, True)
    is_boundary[offsets] = True
    word_ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    byte_mask = np.repeat(
        np.append(keep_mask, True), np.diff(word_ends, prepend=0, append=len(data))
    )
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(byte_mask))[offsets]),
        pa.py_buffer(data[byte_mask]),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        texts.type
    )
