"""Count shared posts within a single task, using the post lists of two bounded user groups.

This module imports nothing from the package, so it can be shipped to executors that do not have
the package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MEETINGS_AT_ONCE = 2**19
# Up to this fan-out, enumerating a thread's pairs is cheaper than probing it for every candidate.
_SMALL_CROWD = 32


def count_shared_posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a tile's user pairs whose shared post count meets both users' ``least`` threshold.

    Each row holds a subset of one ``author``'s ``links``. User ``a`` comes from the lower ``group``
    and ``b`` from the higher one; a single-group tile emits each pair once.
    """
    tile = pa.Table.from_batches(batches)
    authors = tile["author"].combine_chunks().dictionary_encode()
    names = authors.dictionary
    row_user_ids = authors.indices.to_numpy()
    num_users = len(authors.dictionary)
    post_counts, min_shared = np.zeros((2, num_users), np.int64)
    post_counts[row_user_ids], min_shared[row_user_ids] = (
        tile["posts"].to_numpy(),
        tile["least"].to_numpy(),
    )

    index, user_ids, thread_ids, start, fanout = _build_tile_sides(
        tile, row_user_ids, num_users
    )
    first = np.searchsorted(user_ids, np.arange(num_users))
    is_deferred = (
        np.arange(len(user_ids)) - first[user_ids] < min_shared[user_ids] - 1
    ) & (fanout > _SMALL_CROWD)
    deferred_counts = np.bincount(user_ids[is_deferred], minlength=num_users)
    fanout[is_deferred] = 0

    for a, b, shared in _count_cooccurrences(
        user_ids, start, fanout, first, index % num_users
    ):
        threshold = np.maximum(min_shared[a], min_shared[b])
        remaining = deferred_counts[a]
        active = np.flatnonzero(remaining)
        while len(
            active := active[
                (remaining[active] > 0)
                & (shared[active] + remaining[active] >= threshold[active])
            ]
        ):
            remaining[active] -= 1
            probe_keys = (
                thread_ids[first[a[active]] + remaining[active]] * num_users + b[active]
            )
            shared[active] += (
                index.take(np.searchsorted(index, probe_keys), mode="clip")
                == probe_keys
            )
        is_match = shared >= threshold
        a, b = a[is_match], b[is_match]
        yield pa.record_batch(
            [
                names.take(a),
                names.take(b),
                shared[is_match],
                post_counts[a],
                post_counts[b],
            ],
            ["author_a", "author_b", "shared_posts", "posts_a", "posts_b"],
        )


def _build_tile_sides(
    tile: pa.Table, row_user_ids: np.ndarray, num_users: int
) -> tuple[np.ndarray, ...]:
    """Build an inverted index for side ``b`` and four parallel arrays for side ``a``.

    The index holds sorted ``thread_id * num_users + user_id`` keys. The arrays hold each entry's
    user and thread, and the offset and length of its matching slice of the index. They are sorted
    by user, then by descending slice length (fan-out).
    """
    lengths = pc.list_value_length(tile["links"]).to_numpy()
    links = pc.list_flatten(tile["links"]).dictionary_encode().combine_chunks()
    user_ids = np.repeat(row_user_ids, lengths)
    thread_ids = links.indices.to_numpy().astype(np.int64)
    group_diff = tile["group"].to_numpy() - tile["other"].to_numpy()
    in_a = np.repeat(group_diff <= 0, lengths)
    in_b = np.repeat(group_diff >= 0, lengths)
    index = np.sort(thread_ids[in_b] * num_users + user_ids[in_b])
    user_ids = user_ids[in_a]
    thread_ids = thread_ids[in_a]
    bounds = np.searchsorted(index, np.arange(len(links.dictionary) + 1) * num_users)
    start = (
        bounds[thread_ids]
        if group_diff.any()
        else np.searchsorted(index, thread_ids * num_users + user_ids, "right")
    )
    fanout = bounds[thread_ids + 1] - start
    order = np.lexsort((-fanout, user_ids))
    return index, user_ids[order], thread_ids[order], start[order], fanout[order]


def _count_cooccurrences(
    user_ids: np.ndarray,
    start: np.ndarray,
    fanout: np.ndarray,
    first: np.ndarray,
    index_user_ids: np.ndarray,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(a, b, count)`` co-occurrence arrays in chunks that never split a user ``a``."""
    offsets = np.append(0, np.cumsum(fanout))
    chunk_starts = first[
        np.unique(offsets[first] // _MEETINGS_AT_ONCE, return_index=True)[1]
    ]
    for low, high in zip(chunk_starts, [*chunk_starts[1:], len(user_ids)]):
        shift = np.repeat(start[low:high] - offsets[low:high], fanout[low:high])
        b_user_ids = index_user_ids[np.arange(offsets[low], offsets[high]) + shift]
        a_base_keys = np.repeat(
            user_ids[low:high].astype(np.int64) * len(first), fanout[low:high]
        )
        pair_keys, counts = np.unique(a_base_keys + b_user_ids, return_counts=True)
        yield *np.divmod(pair_keys, len(first)), counts
