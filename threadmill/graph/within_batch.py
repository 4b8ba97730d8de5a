"""Task-local graph algorithms, each operating on one bounded batch of rows.

They only compress the paths that Spark joins then have to traverse. This module imports nothing
from the package, so it can be shipped to executors that do not have the package installed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def place_in_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each comment's fragment root ``top``, its ``depth`` from it and the root's ``ending``.

    A fragment is a maximal connected part of a reply tree within one batch. A comment whose parent
    chain leads into a cycle within the batch becomes a single-node fragment.
    """
    for batch in batches:
        parents = _find_parent_indices(batch)
        rows = np.arange(len(batch))
        ancestors = np.where(parents < 0, rows, parents)
        depths = (parents >= 0).astype(np.int64)
        for _ in range(len(batch).bit_length()):
            depths = depths + depths[ancestors]
            ancestors = ancestors[ancestors]
        reaches_cycle = parents[ancestors] >= 0
        roots = pa.array(np.where(reaches_cycle, rows, ancestors))
        yield (
            batch.select(["id", "theme", "parent"])
            .append_column("top", batch["id"].take(roots))
            .append_column("depth", pa.array(np.where(reaches_cycle, 0, depths)))
            .append_column("ending", batch["ending"].take(roots))
        )


def add_up_fragments(comments: pa.Table) -> pa.Table:
    """Aggregate ``direct_replies``, ``size`` and ``height`` bottom-up over complete fragments."""
    parents = _find_parent_indices(comments)
    depths = comments["depth"].to_numpy()
    reply_counts, sizes, heights = (
        comments[name].to_numpy().copy()
        for name in ("direct_replies", "size", "height")
    )
    deepest_first = np.argsort(-depths)[: np.count_nonzero(depths)]
    for level in np.split(
        deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1
    ):
        np.add.at(reply_counts, parents[level], 1)
        np.add.at(sizes, parents[level], sizes[level])
        np.maximum.at(heights, parents[level], heights[level] + 1)
    totals = {
        "direct_replies": reply_counts,
        "descendants": sizes - 1,
        "height": heights.astype(np.int32),
    }
    return pa.table({"id": comments["id"], "theme": comments["theme"], **totals})


def walk_threads(comments: pa.Table) -> pa.Table:
    """Traverse complete threads in preorder and return each comment's ``place`` and ``depth``."""
    sort_keys = ("thread", "created_utc", "line_no")
    comments = comments.sort_by([(key, "ascending") for key in sort_keys])
    parents = np.append(_find_parent_indices(comments), -1)
    ancestors = parents
    for _ in range(len(comments).bit_length()):
        ancestors = ancestors[ancestors]
    # Break cycles: only cycle members are still reachable after this many hops.
    parents[ancestors] = -1

    children = [[] for _ in parents]
    for row, parent in reversed(list(enumerate(parents[:-1].tolist()))):
        children[parent].append(row)
    preorder = []
    depths = np.zeros(len(parents), np.int64)
    stack = children[-1]
    while stack:
        preorder.append(row := stack.pop())
        depths[row] = depths[parents[row]] + 1
        stack.extend(children[row])
    thread_starts = pc.index_in(
        comments["thread"], value_set=comments["thread"]
    ).to_numpy()
    positions = np.argsort(preorder) - thread_starts + 1
    return pa.table(
        {"line_no": comments["line_no"], "place": positions, "depth": depths[:-1]}
    )


def first_within_reach(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node with the lowest-order node of its connected component within the batch."""
    for edges in batches:
        endpoints = pa.concat_arrays([edges["source"], edges["target"]])
        orders = np.concatenate([edges["source_order"], edges["target_order"]])
        sort_indices = np.argsort(orders)
        nodes = pc.unique(endpoints.take(sort_indices))
        ranks = pc.index_in(endpoints, value_set=nodes).to_numpy()
        node_orders = np.empty(len(nodes), np.int64)
        node_orders[ranks] = orders

        source, target = np.split(ranks, 2)
        labels = np.arange(len(nodes))
        while ((a := labels[source]) != (b := labels[target])).any():
            np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
            while (labels != labels[labels]).any():
                labels = labels[labels]
        columns = {
            "node": nodes,
            "label": nodes.take(labels),
            "order": node_orders[labels],
        }
        yield pa.RecordBatch.from_pydict(columns)


def _find_parent_indices(comments: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the row index of each comment's parent, or -1 if it is not in ``comments``."""
    indices = pc.index_in(comments["parent"], value_set=comments["id"])
    return indices.fill_null(-1).to_numpy()
