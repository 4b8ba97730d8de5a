"""Test candidate filter index regions against a brute-force sliding-window search."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from threadmill.llm.clues import CandidateFilter, CandidateFilterIndex
from threadmill.llm.latent_space import HashedSegments


def make_stretches(texts):
    return HashedSegments.of(
        pa.array([" ".join(letters) for letters in texts], pa.string())
    )


@settings(deadline=None)
@given(
    st.lists(st.text("abcdef", max_size=30), min_size=1, max_size=4),
    st.lists(st.text("abcd", min_size=3, max_size=5), min_size=1, max_size=3),
    st.integers(1, 3),
)
def test_regions_cover_all_windows_meeting_min_overlap(texts, items, min_overlap):
    item_segments, width = make_stretches(items), 5
    filters = [
        CandidateFilter(i, item_segments.words_of(i), min_overlap, width)
        for i in range(len(items))
    ]
    regions = list(CandidateFilterIndex(1, filters).regions(make_stretches(texts)))
    for doc_id, text in enumerate(texts):
        for item_id, item_text in enumerate(items):
            spans = [
                region[2:] for region in regions if region[:2] == [doc_id, item_id]
            ]
            for start in range(len(text)):
                window = text[start : start + width]
                if (Counter(window) & Counter(item_text)).total() >= min_overlap:
                    assert any(
                        low <= start and start + len(window) <= high
                        for low, high in spans
                    )


def test_repeated_words_count_only_up_to_item_frequency():
    item_segments = make_stretches(["abc", "aaab"])
    index = CandidateFilterIndex(
        1, [CandidateFilter(i, item_segments.words_of(i), 3, 5) for i in (0, 1)]
    )
    assert [item_id for _, item_id, *_ in index.regions(make_stretches(["aaaaa"]))] == [
        1
    ]
