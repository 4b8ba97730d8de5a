"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are numbered from the highest level down, so each layer is a flat adjacency array over the
lowest-numbered nodes, and node 0 is the entry point. Searches and insertions run in batches so
that each step takes only a few vectorized operations.
"""

from __future__ import annotations

import numpy as np

NO_NODE = -1
BATCH_SIZE = 128
_EXPANDED_PER_STEP = 4


def build_layers(
    vectors: np.ndarray, degree: int, beam: int, seed: int
) -> list[np.ndarray]:
    """Build the HNSW layers from unit ``vectors``, which must be in random order.

    Each node is inserted with up to ``degree`` edges per layer. Reverse edges from later nodes
    can increase that to ``2 * degree``.
    """
    levels = np.random.default_rng(seed).geometric(1 - 1 / degree, len(vectors)) - 1
    layer_sizes = [
        np.count_nonzero(levels >= level) for level in range(levels.max() + 1)
    ]
    layers = [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes]
    for start in range(0, len(vectors), BATCH_SIZE):
        batch = vectors[start : start + BATCH_SIZE]
        nearest = np.full((len(batch), 1), 0 if start else NO_NODE)
        for adjacency in reversed(layers):
            new_nodes = np.arange(start, min(start + len(batch), len(adjacency)))
            nearest = _search_layer(
                vectors, adjacency, batch, nearest, beam if len(new_nodes) else 1
            )
            if len(new_nodes):
                _connect_nodes(
                    vectors, adjacency, new_nodes, nearest[: len(new_nodes)], degree
                )
    return layers


def search(
    vectors: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, beam: int
) -> np.ndarray:
    """Return up to ``beam`` approximate neighbours per unit query, padded with ``NO_NODE``."""
    nearest = np.zeros((len(queries), 1), int)
    for level, adjacency in reversed(list(enumerate(layers))):
        nearest = _search_layer(
            vectors, adjacency, queries, nearest, _EXPANDED_PER_STEP if level else beam
        )
    return nearest


def _similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    rows, columns = np.nonzero(nodes != NO_NODE)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    pairs = vectors.take(nodes[rows, columns], axis=0), queries.take(rows, axis=0)
    scores[rows, columns] = np.einsum("ij,ij->i", *pairs)
    return scores


def _search_layer(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Run best-first search from ``entry_points`` until each query's beam is fully expanded."""
    row = np.arange(len(queries))[:, None]
    nodes = entry_points
    scores = _similarities(vectors, queries, entry_points)
    is_open = entry_points != NO_NODE
    is_visited = np.zeros((len(queries), len(adjacency) + 1), bool)
    is_visited[row, nodes] = is_visited[:, NO_NODE] = True
    while is_open.any():
        to_expand = np.argsort(~is_open, axis=1, kind="stable")[:, :_EXPANDED_PER_STEP]
        neighbours = np.where(
            is_open[row, to_expand, None], adjacency[nodes[row, to_expand]], NO_NODE
        )
        is_open[row, to_expand] = False
        neighbours = np.sort(neighbours.reshape(len(queries), -1), axis=1)
        neighbours[
            is_visited[row, neighbours] | (np.diff(neighbours, prepend=NO_NODE) == 0)
        ] = NO_NODE
        is_visited[row, neighbours] = True
        scores = np.hstack([scores, _similarities(vectors, queries, neighbours)])
        top_indices = np.argsort(-scores, axis=1)[:, :beam]
        nodes = np.hstack([nodes, neighbours])[row, top_indices]
        scores = scores[row, top_indices]
        is_open = np.hstack([is_open, neighbours != NO_NODE])[row, top_indices]
    return nodes


def _connect_nodes(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    new_nodes: np.ndarray,
    nearest: np.ndarray,
    degree: int,
) -> None:
    """Connect new nodes to ``nearest`` existing nodes and to each other, then add reverse edges."""
    batch_scores = vectors[new_nodes] @ vectors[new_nodes].T
    batch_neighbours = new_nodes[np.argsort(-batch_scores, axis=1)[:, : degree + 1]]
    selected = _select_diverse_neighbours(
        vectors, new_nodes, np.hstack([nearest, batch_neighbours]), degree
    )
    adjacency[new_nodes, : selected.shape[1]] = selected

    rows, columns = np.nonzero(selected != NO_NODE)
    target_order = np.argsort(selected[rows, columns], kind="stable")
    sources = new_nodes[rows[target_order]]
    targets, offsets, counts = np.unique(
        selected[rows, columns][target_order], True, return_counts=True
    )
    for count in np.unique(counts):
        nodes = targets[counts == count]
        incoming = sources[offsets[counts == count, None] + np.arange(count)]
        candidates = _deduplicate_nodes(np.hstack([adjacency[nodes], incoming]))
        needs_pruning = candidates[:, 2 * degree] != NO_NODE
        adjacency[nodes] = candidates[:, : 2 * degree]
        adjacency[nodes[needs_pruning]] = _select_diverse_neighbours(
            vectors, nodes[needs_pruning], candidates[needs_pruning], 2 * degree
        )


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes, axis=1)
    nodes[np.diff(nodes, prepend=NO_NODE) == 0] = NO_NODE
    return -np.sort(-nodes, axis=1)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select up to ``count`` neighbours per node, nearest first, using the HNSW heuristic.

    Candidates closer to an already selected neighbour than to the node are ranked last. This
    preserves edges that lead out of a dense cluster.
    """
    row = np.arange(len(nodes))[:, None]
    candidates = np.where(candidates == nodes[:, None], NO_NODE, candidates)
    scores = _similarities(vectors, vectors[nodes], candidates)
    nearest_first = np.argsort(-scores, axis=1)
    candidates = candidates[row, nearest_first]
    scores = scores[row, nearest_first]
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :]
    )
    is_dominated = candidates == NO_NODE
    for rank in range(candidates.shape[1] - 1):
        is_dominated[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_dominated[:, [rank]]
        )
    return candidates[row, np.argsort(is_dominated, axis=1, kind="stable")[:, :count]]
