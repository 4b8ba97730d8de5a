"""Task-local index for finding document windows that may contain a benchmark item."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

from threadmill.llm.clues import (
    CandidateFilter,
    CandidateFilterIndex,
    hash_unordered_ngrams,
)
from threadmill.llm.cosine_screen import CosinePrefilter
from threadmill.llm.latent_space import PASSAGE_WORDS, HashedSegments, get_idf_weights
from threadmill.llm.leak_rules import CLOSING_WORDS, BenchmarkBlock

# Names and types of the columns that follow the document and item in each leak record.
EVIDENCE_COLUMN_TYPES = {
    "found_by": "string",
    "cosine": "double",
    "common_words": "bigint",
    "longest_run": "bigint",
    "item_words": "bigint",
    "answer_found": "boolean",
}

_PASSAGE_BATCH_SIZE = 2_048


class ItemIndex:
    """Index of benchmark items by candidate filter and passage vector in the latent ``space``."""

    def __init__(self, items: BenchmarkBlock, space: np.ndarray) -> None:
        self._items = items
        self._space = space
        rules = items.rules
        empty_batch = (np.zeros(0, int), space[:0])
        rows, self._vectors = map(
            np.concatenate, zip(empty_batch, *items.texts.passages(space))
        )
        self._owners, self._offsets = items.texts.locate(rows)
        # An item shorter than a passage covers only part of it, so lower its cosine threshold.
        lengths = np.maximum(items.lengths[self._owners], rules.min_item_words)
        self._needed = rules.min_cosine * np.sqrt(
            np.minimum(lengths / PASSAGE_WORDS, 1)
        )
        self._needed[~items.is_searchable[self._owners]] = np.inf
        self._screens = {
            batch_start: CosinePrefilter(
                self._vectors[batch_start : batch_start + _PASSAGE_BATCH_SIZE]
            )
            for batch_start in range(0, len(self._vectors), _PASSAGE_BATCH_SIZE)
        }
        filters_by_size = defaultdict(list)
        for item in np.flatnonzero(items.is_searchable & rules.use_clues).tolist():
            for ngram_size, candidate_filter in self._clues_to(item):
                filters_by_size[ngram_size].append(candidate_filter)
        self._clues = [
            CandidateFilterIndex(*size_and_filters)
            for size_and_filters in filters_by_size.items()
        ]

    def leaks_in(self, docs: HashedSegments) -> list[tuple]:
        """Return the document, item and ``EVIDENCE_COLUMN_TYPES`` fields for each leak."""
        items, best_matches = self._items, {}
        for (doc, item, start), cosine in self._close_passages(docs).items():
            margin, width = items.window(item)
            window = docs.words_of(doc)[max(start - margin, 0) : start - margin + width]
            if evidence := items.evidence(window, item):
                best_matches[doc, item] = max(
                    best_matches.get((doc, item), ()), (evidence, cosine)
                )
        cosine_matches = set(best_matches)

        for doc, item, region_start, region_end in (
            region for index in self._clues for region in index.regions(docs)
        ):
            best_evidence, _ = best_matches.get((doc, item), ((), None))
            if better_match := self._best_window(
                docs.words_of(doc)[region_start:region_end], item, best_evidence
            ):
                evidence, start, end = better_match
                window = docs.excerpt(doc, region_start + start, region_start + end)
                best_matches[doc, item] = evidence, self._cosine(window, item)
        return [
            (*pair, "cosine" if pair in cosine_matches else "clue", cosine, *evidence)
            for pair, (evidence, cosine) in best_matches.items()
        ]

    def _close_passages(
        self, docs: HashedSegments
    ) -> dict[tuple[int, int, int], float]:
        """Return the highest cosine similarity per candidate (document, item, item start word)."""
        candidates = {}
        for rows, vectors in docs.passages(self._space):
            for batch_start, prefilter in self._screens.items():
                thresholds = self._needed[
                    batch_start : batch_start + _PASSAGE_BATCH_SIZE
                ]
                candidate_passages = batch_start + np.flatnonzero(
                    prefilter.bounds(vectors) >= thresholds
                )
                scores = self._vectors[candidate_passages] @ vectors.T
                thresholds = self._needed[candidate_passages]
                matched_rows = np.flatnonzero(
                    scores.max(axis=1, initial=0) >= thresholds
                )
                if not len(matched_rows):
                    continue
                hits, columns = np.nonzero(
                    scores[matched_rows] >= thresholds[matched_rows, None]
                )
                passages = candidate_passages[matched_rows[hits]]
                cosines = scores[matched_rows[hits], columns]
                doc_indices, offsets = docs.locate(rows[columns])
                starts = offsets - self._offsets[passages]
                match_keys = np.stack(
                    [doc_indices, self._owners[passages], starts], axis=1
                )
                for key, cosine in zip(
                    map(tuple, match_keys.tolist()), cosines.tolist()
                ):
                    candidates[key] = max(
                        candidates.get(key, 0), min(round(cosine, 4), 1.0)
                    )
        return candidates

    def _clues_to(self, item: int) -> Iterator[tuple[int, CandidateFilter]]:
        """For each rule, yield an n-gram size and a filter that every matching window passes."""
        items = self._items
        rules, item_words, (_, width) = (
            items.rules,
            items.texts.words_of(item),
            items.window(item),
        )
        if len(item_words) < rules.min_item_words:
            yield len(item_words), CandidateFilter(
                item, hash_unordered_ngrams(item_words, len(item_words)), 1, width
            )
            return
        # A matching window lacks at most ``max_missing`` words, so it contains at least
        # ``min_hits`` of any ``max_missing + min_hits`` item words.
        min_common = int(
            np.sum(np.arange(len(item_words)) / len(item_words) < rules.min_overlap)
        )
        max_missing = len(item_words) - min_common
        min_hits = min_common // 3 + 1
        rarest_words = item_words[
            np.argsort(-get_idf_weights(self._space, item_words))[
                : max_missing + min_hits
            ]
        ]
        yield 1, CandidateFilter(item, rarest_words, min_hits, width)
        answer_prefix = items.answer(item)[:CLOSING_WORDS]
        yield len(answer_prefix), CandidateFilter(
            item, hash_unordered_ngrams(answer_prefix, len(answer_prefix)), 1, width
        )
        if len(item_words) >= rules.min_run:
            yield rules.min_run, CandidateFilter(
                item, hash_unordered_ngrams(item_words, rules.min_run), 1, width
            )

    def _best_window(
        self, region: np.ndarray, item: int, best_evidence: tuple
    ) -> tuple | None:
        """Return the best window's (evidence, start, end) if it improves on ``best_evidence``."""
        items = self._items
        if (upper_bound := items.evidence(region, item) or ()) <= best_evidence:
            return None
        (_, width), best_match = items.window(item), None
        # Only try windows starting at an item or answer word; skipping others loses no evidence.
        target_words = np.append(items.texts.words_of(item), items.answer(item))
        for start in np.flatnonzero(np.isin(region, target_words)).tolist():
            window = region[start : start + width]
            if (evidence := items.evidence(window, item) or ()) > best_evidence:
                best_evidence = evidence
                best_match = (evidence, start, start + len(window))
            if best_evidence == upper_bound or start + width >= len(region):
                break
        return best_match

    def _cosine(self, window: HashedSegments, item: int) -> float:
        item_vectors = self._vectors[
            slice(*np.searchsorted(self._owners, [item, item + 1]))
        ]
        score_batches = (
            item_vectors @ vectors.T for _, vectors in window.passages(self._space)
        )
        return min(
            round(max(float(scores.max(initial=-1)) for scores in score_batches), 4),
            1.0,
        )
