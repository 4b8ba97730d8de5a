"""Subsequence and answer checks that detect a leaked benchmark item in a document window."""

from __future__ import annotations

import math
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa

from threadmill.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE,
    HashedSegments,
    get_idf_weights,
)

CLOSING_WORDS = 5


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting candidate windows and flagging them as leaks.

    A window is as long as the item and its answer, plus a margin of one passage and a quarter of
    the item on each side. Candidates are the windows around passages whose similarity reaches
    ``min_cosine`` and, with ``use_clues``, all other windows that could contain the item.

    At least ``min_overlap`` of the item's words must occur in order, or ``min_overlap_with_answer``
    if its answer appears verbatim. Frequent words can meet this by chance, so the IDF weights of
    the matched words, plus those of an explicit answer if found, must also sum to ``min_weight``
    or to ``min_weight_share`` of the item's total weight, whichever is lower.

    A match of ``min_run`` consecutive words is sufficient however long the item is. An item shorter
    than ``min_item_words`` must appear verbatim, together with its answer. If it has no answer, it
    is searched for only when the weight of an exact match reaches ``min_weight``.
    """

    min_cosine: float = 0.5
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_run: int = 13
    min_item_words: int = 6
    min_weight: float = 40.0
    min_weight_share: float = 0.8
    use_clues: bool = True


class BenchmarkBlock:
    """A block of benchmark items, with each item's tokenized text and answer."""

    def __init__(self, table: pa.Table, space: np.ndarray, rules: LeakRules) -> None:
        self.rules, self._space = rules, space
        self.texts = HashedSegments.of(table["text"].combine_chunks())
        self._answers = HashedSegments.of(table["answer"].combine_chunks())
        self.lengths = np.diff(self.texts.first_words)
        idf_cumsum = np.append(
            0, np.cumsum(get_idf_weights(space, self.texts.words), dtype=float)
        )
        # IDF is measured per ``STRIDE`` words, but an exact match fixes each word to one position.
        match_weights = np.diff(
            idf_cumsum[self.texts.first_words]
        ) + self.lengths * math.log(STRIDE)
        is_distinctive = (np.diff(self._answers.first_words) > 0) | (
            match_weights >= rules.min_weight
        )
        is_long = self.lengths >= rules.min_item_words
        self.is_searchable = (self.lengths > 0) & (is_long | is_distinctive)

    def window(self, item: int) -> tuple[int, int]:
        """Return the margin on each side of an item and the total window width, in words."""
        length = int(self.lengths[item])
        margin = PASSAGE_WORDS + length // 4
        return margin, length + len(self._answers.words_of(item)) + 2 * margin

    def answer(self, item: int) -> np.ndarray:
        """Return the words of the item's answer, falling back to the last words of its text."""
        answer = self._answers.words_of(item)
        return answer if len(answer) else self.texts.words_of(item)[-CLOSING_WORDS:]

    def evidence(self, window: np.ndarray, item: int) -> tuple | None:
        """Return (LCS length, longest run, item length, answer found) for a leak, else ``None``.

        The check is monotonic: extending a window never reduces its evidence.
        """
        rules = self.rules
        item_words = self.texts.words_of(item)
        has_answer = self.answer(item).tobytes() in window.tobytes()
        is_long = len(item_words) >= rules.min_item_words
        if (is_long or has_answer) and item_words.tobytes() in window.tobytes():
            return *[len(item_words)] * 3, has_answer
        if not is_long:
            return None
        lcs_len = lcs_length(item_words.tolist(), window.tolist())
        threshold = min(
            rules.min_overlap, rules.min_overlap_with_answer if has_answer else math.inf
        )
        overlaps = lcs_len / len(item_words) >= threshold and self._weighs(
            window, item, lcs_len, has_answer
        )
        if not overlaps and lcs_len < rules.min_run:
            return None
        matcher = SequenceMatcher(
            None, item_words.tolist(), window.tolist(), autojunk=False
        )
        run = matcher.find_longest_match().size
        return (
            (lcs_len, run, len(item_words), has_answer)
            if overlaps or run >= rules.min_run
            else None
        )

    def _weighs(
        self, window: np.ndarray, item: int, lcs_len: int, has_answer: bool
    ) -> bool:
        weights = get_idf_weights(self._space, item_words := self.texts.words_of(item))
        threshold = min(
            self.rules.min_weight, self.rules.min_weight_share * weights.sum()
        )
        threshold -= (
            has_answer
            * get_idf_weights(self._space, self._answers.words_of(item)).sum()
        )
        lower_bound = np.sort(weights)[:lcs_len].sum()
        return (
            lower_bound >= threshold
            or weighted_lcs_score(item_words, weights, window) >= threshold
        )


def lcs_length(first: list[int], second: list[int]) -> int:
    """Return the longest common subsequence (LCS) length, computed bit-parallel over ``first``."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for match_mask in filter(None, map(position_masks.get, second)):
        candidates = unmatched & match_mask
        unmatched = (unmatched + candidates | unmatched - candidates) & full_mask
    return len(first) - unmatched.bit_count()


def weighted_lcs_score(
    first: np.ndarray, weights: np.ndarray, second: np.ndarray
) -> float:
    """Return the maximum weight of a common subsequence, given a weight per word of ``first``."""
    best = np.zeros(len(second) + 1)
    for word, weight in zip(first, weights):
        with_word = best[:-1] + weight * (second == word)
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], with_word))
    return best[-1]
