"""Longest common extension queries on a run-length recompression grammar (Jeż, 2016).

Two steps alternate until one symbol remains. Block compression replaces each run of equal symbols
with a nonterminal. Pair compression partitions the alphabet into left and right symbols and
replaces each left-right pair. Both steps are local, so equal substrings are parsed identically
except near their ends, and a query takes logarithmically many steps in the text length (I, 2017).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadmill.llm.text_arrays import mix64

FORWARD, BACKWARD = 0, 1


class Grammar:
    """Grammar for a text of small non-negative integers whose first and last values are unique.

    A *boundary* is the point just before a position. For each boundary and direction, the grammar
    stores the highest-level symbol starting there and its run length within its parent. For each
    symbol, it stores the expanded length, the first child in each direction, and that child's run
    length.
    """

    def __init__(self, text: np.ndarray) -> None:
        self._terminals = self.size = int(text.max()) + 1
        max_symbols = self.size + len(text)
        self._lengths, self._powers = np.ones((2, max_symbols), np.int32)
        self._children = np.zeros((2, max_symbols), np.int32)
        self._beside = np.zeros((2, len(text)), np.int32)
        self._repeats = np.ones((2, len(text)), np.int32)

        symbols = text.astype(np.int64)
        starts = np.arange(len(text))
        self.height = 0
        while len(symbols) > 1:
            compress = self._name_pairs if self.height % 2 else self._name_blocks
            merged, heads, nonterminals = compress(symbols, starts)
            if len(merged):
                self._beside[FORWARD, starts[merged]] = symbols[merged]
                self._beside[BACKWARD, starts[merged]] = symbols[merged - 1]
                symbols[heads], symbols[merged] = nonterminals, -1
                remaining = np.flatnonzero(symbols >= 0)
                symbols = symbols[remaining]
                starts = starts[remaining]
            self.height += 1

    def extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension length for each pair of distinct interior boundaries.

        All pairs advance in lockstep. Equal symbols are skipped in full, up to the shorter run
        length. On a mismatch, the higher-level symbol is expanded, and the query ends if both are
        terminals.
        """
        symbols_at = self._beside[direction]
        children = self._children[direction]
        repeats_at = self._repeats[direction]
        sign = -1 if direction == BACKWARD else 1
        match_lengths = np.zeros(len(first), np.int64)
        active = np.arange(len(first))
        boundaries = np.stack([first, second])
        symbols = symbols_at[boundaries]
        repeats = repeats_at[boundaries]
        while len(active):
            is_equal = symbols[0] == symbols[1]
            is_higher = symbols > symbols[::-1]
            unfinished = np.flatnonzero(
                is_equal | (symbols.max(axis=0) >= self._terminals)
            )
            skipped = self._lengths[symbols[0]] * repeats.min(axis=0) * is_equal
            match_lengths[active] += skipped
            boundaries = boundaries + sign * skipped
            repeats = np.where(is_higher, self._powers[symbols], repeats)
            symbols = np.where(is_higher, children[symbols], symbols)
            repeats = np.where(is_equal, repeats_at[boundaries], repeats).take(
                unfinished, axis=1
            )
            symbols = np.where(is_equal, symbols_at[boundaries], symbols).take(
                unfinished, axis=1
            )
            active = active[unfinished]
            boundaries = boundaries.take(unfinished, axis=1)
        return match_lengths

    def _name_blocks(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Create rules for runs of equal symbols.

        Return the indices merged into their predecessor, the index of each run's head, and each
        run's nonterminal.
        """
        merged = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        is_new_run = np.diff(merged, prepend=-1) > 1
        heads = merged[is_new_run] - 1
        run_ids = np.cumsum(is_new_run) - 1
        run_lengths = np.bincount(run_ids) + 1
        run_offsets = merged - heads[run_ids]
        self._repeats[BACKWARD, starts[merged]] = run_offsets
        self._repeats[FORWARD, starts[merged]] = run_lengths[run_ids] - run_offsets

        run_symbols = symbols[heads]
        nonterminals = self._new_names(run_symbols, run_lengths)
        self._children[:, nonterminals], self._powers[nonterminals] = (
            run_symbols,
            run_lengths,
        )
        self._lengths[nonterminals] = self._lengths[run_symbols] * run_lengths
        return merged, heads, nonterminals

    def _name_pairs(
        self, symbols: np.ndarray, _starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Create rules for left-right pairs, with the same return format as ``_name_blocks``.

        A random alphabet partition merges a quarter of adjacent pairs on average.
        """
        is_left = (
            mix64((symbols + (self.height << 32)).view(np.uint64)).view(np.int64) < 0
        )
        heads = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left, right = symbols[heads], symbols[heads + 1]
        nonterminals = self._new_names(left, right)
        (
            self._children[FORWARD, nonterminals],
            self._children[BACKWARD, nonterminals],
        ) = (left, right)
        self._lengths[nonterminals] = self._lengths[left] + self._lengths[right]
        return heads + 1, heads, nonterminals

    def _new_names(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Allocate a nonterminal per distinct rule. Ids increase, so they order symbols by level."""
        rules = pa.array(first << 32 | second).dictionary_encode()
        nonterminals = rules.indices.to_numpy().astype(np.int64) + self.size
        self.size += len(rules.dictionary)
        return nonterminals
