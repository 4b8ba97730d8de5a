"""Plan which piece lengths share a window, using only the length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Runtime and output
size depend on the window length, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np

# The piece count per length in one window, and the number of windows that use this layout.
Layout = tuple[Counter[int], int]

_MAX_BINS = 256


def plan_windows(histogram: np.ndarray, depth: int = 3) -> list[Layout]:
    """Return layouts covering every piece in ``histogram``, whose last index is the window length.

    Lengths are grouped into bins. Every combination of at most ``depth`` bins that fills a window
    gets the repeat count that best reproduces the histogram. Counts are rounded, windows are filled
    with the actual lengths available, and the remaining pieces are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    bin_count = min(window, _MAX_BINS)
    bin_by_length = -(-np.arange(window + 1) * bin_count // window)
    lengths_by_bin = [
        np.flatnonzero(bin_by_length == size)[::-1].tolist()
        for size in range(bin_count + 1)
    ]
    combinations = np.array(list(_combinations(bin_count, depth, bin_count)))
    repeats = np.rint(
        solve_repeats(combinations, np.bincount(bin_by_length, remaining))
    ).astype(np.int64)

    layouts = []
    for row in np.flatnonzero(repeats):
        candidate_lengths = [lengths_by_bin[size] for size in combinations[row] if size]
        layouts.extend(_fill_windows(candidate_lengths, int(repeats[row]), remaining))
    return [*layouts, *_pack_greedily(remaining)]


def unpack_underfilled_windows(
    layouts: list[Layout], window: int, min_fill: float
) -> tuple[list[Layout], Counter[int]]:
    """Return the retained layouts, and the pieces to concatenate and split to reach ``min_fill``.

    Unpacks as few windows as possible, starting with those that have the most padding.
    """
    retained = sorted(layouts, key=lambda layout: -_total_tokens(layout[0]))
    token_count = sum(_total_tokens(lengths) * count for lengths, count in retained)
    window_count = sum(count for _, count in retained)
    unpacked = Counter()
    max_windows = (
        max(-(-token_count // window), int(token_count / window / min_fill))
        if min_fill
        else window_count
    )
    excess_padding = (window_count - max_windows) * window
    while excess_padding > 0:
        lengths, count = retained.pop()
        padding = window - _total_tokens(lengths)
        unpack_count = min(count, -(-excess_padding // padding))
        unpacked.update(
            {
                length: unpack_count * piece_count
                for length, piece_count in lengths.items()
            }
        )
        retained += [(lengths, count - unpack_count)] * (unpack_count < count)
        excess_padding -= unpack_count * padding
    return retained, unpacked


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of bin combinations that best fit ``histogram``.

    Bin 0 pads short rows. Lawson and Hanson's active-set method keeps at most one combination
    per bin, so rounding the counts introduces little error.
    """
    active, repeats = np.zeros(0, int), np.zeros(0)
    columns = np.zeros((0, len(histogram) - 1))
    target = histogram[1:]
    for _ in range(10 * len(histogram)):
        residual = np.append(0, target - repeats @ columns)
        gains = residual[combinations].sum(axis=1)
        if gains[best := gains.argmax()] <= 1e-8 * max(1, target.max()):
            break
        column = np.bincount(combinations[best], minlength=len(histogram))[1:]
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        while (
            unconstrained := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _combinations(total: int, depth: int, max_size: int) -> Iterator[tuple[int, ...]]:
    """Yield descending partitions of ``total`` into ``depth`` integers from 0 to ``max_size``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_size), -(-total // depth) - 1, -1):
        yield from (
            (first, *rest) for rest in _combinations(total - first, depth - 1, first)
        )


def _fill_windows(
    candidate_lengths: list[list[int]], window_count: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Fill up to ``window_count`` windows with one length per list, decrementing ``remaining``."""
    while window_count:
        lengths = Counter()
        for candidates in candidate_lengths:
            length = next((n for n in candidates if remaining[n] > lengths[n]), None)
            if length is None:
                return
            lengths[length] += 1
        filled_count = _consume_pieces(lengths, window_count, remaining)
        window_count -= filled_count
        yield lengths, filled_count


def _pack_greedily(remaining: np.ndarray) -> Iterator[Layout]:
    """Fill windows with the longest pieces that fit, repeating each layout while pieces remain."""
    while remaining.any():
        lengths, capacity = Counter(), len(remaining) - 1
        max_length = capacity
        while len(candidates := np.flatnonzero(remaining[: max_length + 1])):
            length = int(candidates[-1])
            lengths[length] = min(int(remaining[length]), capacity // length)
            capacity -= length * lengths[length]
            max_length = min(capacity, length - 1)
        yield lengths, _consume_pieces(lengths, int(remaining.max()), remaining)


def _total_tokens(lengths: Counter[int]) -> int:
    return sum(length * count for length, count in lengths.items())


def _consume_pieces(
    lengths: Counter[int], max_windows: int, remaining: np.ndarray
) -> int:
    window_count = min(
        max_windows,
        *(int(remaining[length]) // count for length, count in lengths.items()),
    )
    for length, count in lengths.items():
        remaining[length] -= window_count * count
    return window_count
