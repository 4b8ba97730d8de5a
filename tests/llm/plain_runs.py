"""Brute-force reference for repeated word runs that checks every period at every position."""

from __future__ import annotations

import numpy as np

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_reference_runs(words, min_length=6, min_exponent=4):
    """Return each run as a (start, length, smallest period) tuple."""
    vocab = {}
    word_ids = np.array([vocab.setdefault(word, len(vocab)) for word in words])
    runs = {}
    for period in range(1, len(word_ids) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.r_[True, word_ids[period:] != word_ids[:-period], True]
        )
        lengths = np.diff(boundaries) - 1 + period
        for i in np.flatnonzero(lengths >= max(min_length, min_exponent * period)):
            runs.setdefault((int(boundaries[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda r: r[::2]
    )


def collapsed(words, runs):
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in drop_indices)
