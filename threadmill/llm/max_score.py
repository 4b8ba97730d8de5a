"""Block-Max MaxScore over one shard (Turtle and Flood, 1995; Chakrabarti et al., 2011).

Posting lists whose upper bounds sum to less than the score threshold are *non-essential*: a
document that appears only in those lists cannot enter the top k. Candidates therefore come from the
essential lists alone, and block-max bounds prune most of them before a non-essential block is
decoded. Documents are processed one window at a time, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

from threadmill.llm.postings import Shard

_FIRST_WINDOW = 1_024
_WINDOW_GROWTH = 3
_BOUNDS_AT_ONCE = 2**20


class TopKHits:
    """The top ``count`` documents so far, ordered by descending score, then ascending key.

    ``threshold`` is the minimum qualifying score. It starts at ``min_score``, a lower bound known
    from other shards.
    """

    def __init__(self, count: int, min_score: int = 1) -> None:
        self._count = count
        self.threshold = min_score
        self.seen = 0
        self.keys = self.scores = np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, scores: np.ndarray) -> None:
        keys = np.append(self.keys, keys)
        scores = np.append(self.scores, scores)
        top_indices = np.lexsort((keys, -scores))[: self._count]
        self.keys, self.scores = keys[top_indices], scores[top_indices]
        if len(top_indices) == self._count:
            self.threshold = int(self.scores[-1])


def search_shard(
    shard: Shard, list_ids: np.ndarray, weights: np.ndarray, hits: TopKHits
) -> None:
    """Update ``hits`` with the shard's top documents for a query's posting lists and weights."""
    bounds = weights * shard.list_maxima[list_ids]
    bound_order = np.argsort(bounds)
    list_ids = list_ids[bound_order]
    weights = weights[bound_order]
    cumulative_bounds = np.append(0, np.cumsum(bounds[bound_order]))
    start = 0
    while start < shard.size and cumulative_bounds[-1] >= hits.threshold:
        # The threshold rises quickly at first, so the windows start small.
        end = min(start + max(_FIRST_WINDOW, _WINDOW_GROWTH * hits.seen), shard.size)
        first_essential = np.searchsorted(cumulative_bounds, hits.threshold) - 1
        list_indices, docs, impacts = shard.postings_between(
            list_ids[first_essential:], start, end
        )
        scores = np.zeros(end - start, np.int64)
        np.add.at(
            scores, docs - start, weights[first_essential:][list_indices] * impacts
        )

        candidates = np.flatnonzero(
            scores + cumulative_bounds[first_essential] >= hits.threshold
        )
        batch_size = max(1, _BOUNDS_AT_ONCE // max(1, first_essential))
        for batch_start in range(0, len(candidates), batch_size):
            batch = candidates[batch_start : batch_start + batch_size]
            _score_non_essential_lists(
                shard,
                list_ids[:first_essential],
                weights[:first_essential],
                batch + start,
                scores[batch],
                hits,
            )
        hits.seen, start = hits.seen + end - start, end


def _score_non_essential_lists(
    shard: Shard,
    list_ids: np.ndarray,
    weights: np.ndarray,
    docs: np.ndarray,
    scores: np.ndarray,
    hits: TopKHits,
) -> None:
    """Score non-essential lists by descending bound, pruning documents that cannot qualify."""
    blocks, maxima = shard.block_maxima(list_ids, docs)
    bounds = maxima * weights[:, None]
    lists_per_step = 2
    while len(
        candidates := np.flatnonzero(scores + bounds.sum(axis=0) >= hits.threshold)
    ):
        docs = docs[candidates]
        scores = scores[candidates]
        if not len(bounds):
            hits.add(shard.keys[docs], scores)
            return
        blocks = blocks.take(candidates, axis=1)
        bounds = bounds.take(candidates, axis=1)
        remaining = max(len(bounds) - lists_per_step, 0)
        rows, columns = np.nonzero(bounds[remaining:])
        impacts = shard.impacts_in(blocks[remaining + rows, columns], docs[columns])
        np.add.at(scores, columns, weights[remaining + rows] * impacts)
        blocks = blocks[:remaining]
        bounds = bounds[:remaining]
        lists_per_step = 2 * lists_per_step
