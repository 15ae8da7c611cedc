"""A navigable graph over the unit vectors of one shard, based on Subramanya et al., "DiskANN" (2019).

Nodes are inserted in batches. A greedy search finds candidate neighbours for each node, and robust pruning keeps the
closest ones that lie in different directions. Both search and pruning are vectorised across the batch.

The graph is stored as a matrix with one row of neighbour ids per node. Unused slots are padded with self-loops.
"""

from __future__ import annotations

import numpy as np

from hirelake.llm.arrays import concat_ranges, find_runs

_ENTRY_NODES = 32
_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4

# Each beam entry packs (distance, node, expanded flag) into one integer, so beams can be merged by sorting.
_NO_ENTRY = np.iinfo(np.int64).max


def build(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float, seed: int
) -> np.ndarray:
    """Build a graph with at most ``degree`` pruned edges per node, plus one that links all nodes in a ring.

    The ring keeps every node reachable regardless of pruning and lets searches escape dense clusters.
    """
    num_nodes = len(vectors)
    order = np.random.default_rng(seed).permutation(num_nodes).astype(np.int32)
    graph = np.repeat(np.arange(num_nodes, dtype=np.int32)[:, None], degree, axis=1)
    num_inserted = 1
    while num_inserted < num_nodes:
        nodes = order[num_inserted : num_inserted + min(num_inserted, _BATCH_SIZE)]
        _connect(
            graph,
            vectors,
            nodes,
            order[: min(num_inserted, _ENTRY_NODES)],
            beam_width,
            alpha,
        )
        num_inserted += len(nodes)
    # Second pass: early nodes had few candidates, and nodes in the same batch could not link to each other.
    for start in range(0, num_nodes, _BATCH_SIZE):
        _connect(
            graph,
            vectors,
            order[start : start + _BATCH_SIZE],
            order[:_ENTRY_NODES],
            beam_width,
            alpha,
        )
    ring = np.empty(num_nodes, np.int32)
    ring[order] = np.roll(order, -1)
    return np.column_stack([graph, ring])


def search(
    graph: np.ndarray, vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return each query's ``beam_width`` approximate nearest neighbours, sorted by distance and padded with -1."""
    entry_nodes = np.unique(
        np.linspace(0, len(vectors) - 1, _ENTRY_NODES).astype(np.int32)
    )
    batches = (
        queries[start : start + _BATCH_SIZE]
        for start in range(0, len(queries), _BATCH_SIZE)
    )
    return np.concatenate(
        [
            _beam_search(graph, vectors, batch, entry_nodes, beam_width)
            for batch in batches
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours from its row of candidates, ignoring -1 and the node itself.

    Candidates are visited nearest first, and one is pruned if a selected neighbour is ``alpha`` times closer to it
    than the node is. A strict pass with a factor of 1 runs first, so relaxed edges never displace diverse ones.
    """
    candidates = np.sort(candidates, axis=1)
    is_valid = (candidates >= 0) & (candidates != nodes[:, None])
    is_valid[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
    distances = np.where(
        is_valid,
        _distances(vectors[candidates], vectors[nodes][:, :, None])[:, :, 0],
        np.inf,
    )
    nearest_first = np.argsort(distances, axis=1, kind="stable")[
        :, : max(degree, is_valid.sum(axis=1).max())
    ]
    candidates, distances = (
        np.take_along_axis(values, nearest_first, 1)
        for values in (candidates, distances)
    )
    candidate_vectors = vectors[candidates]
    pairwise_dists = _distances(
        candidate_vectors, np.ascontiguousarray(candidate_vectors.transpose(0, 2, 1))
    )

    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), degree)
    min_dists = np.full(candidates.shape, np.inf, np.float32)
    for factor in (1.0, alpha**2):
        for column in range(candidates.shape[1]):
            is_eligible = factor * min_dists[:, column] > distances[:, column]
            rows = np.flatnonzero(
                is_eligible & (free_slots > 0) & ~is_selected[:, column]
            )
            is_selected[rows, column] = True
            free_slots[rows] -= 1
            min_dists[rows, column:] = np.minimum(
                min_dists[rows, column:], pairwise_dists[rows, column, column:]
            )
    selected_first = np.argsort(~is_selected, axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(
        np.where(is_selected, candidates, nodes[:, None]), selected_first, 1
    )


def _distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute cosine distances, which equal half the squared Euclidean distance for unit vectors."""
    return np.maximum(1 - rows @ columns, 0)


def _encode_entries(distances: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack distances and nodes into sortable integers. Non-negative floats sort in the same order as their bits."""
    return (
        np.abs(distances).view(np.int32).astype(np.int64) << 32
        | nodes.astype(np.int64) << 1
    )


def _decode_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _beam_search(
    graph: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    num_nodes, degree = graph.shape
    unvisited = np.ones((len(queries), num_nodes), bool)
    unvisited[:, entry_nodes] = False
    unvisited = unvisited.ravel()
    pool = np.full(
        (
            len(queries),
            max(len(entry_nodes), beam_width + _EXPANSIONS_PER_STEP * degree),
        ),
        _NO_ENTRY,
    )
    pool[:, : len(entry_nodes)] = _encode_entries(
        _distances(queries, vectors[entry_nodes].T), entry_nodes
    )
    beams = pool[:, :beam_width]
    while True:
        pool.sort(axis=1)
        pool[:, beam_width:] = _NO_ENTRY
        is_unexpanded = beams & 1 == 0
        if not is_unexpanded.any():
            return _decode_nodes(beams)
        for expansion in range(_EXPANSIONS_PER_STEP):
            rows = np.flatnonzero(is_unexpanded.any(axis=1))
            nearest = is_unexpanded[rows].argmax(axis=1)
            is_unexpanded[rows, nearest] = False
            beams[rows, nearest] |= 1
            flat_indices = (
                graph[_decode_nodes(beams[rows, nearest])] + rows[:, None] * num_nodes
            )
            row_indices, edge_indices = np.nonzero(unvisited[flat_indices])
            unvisited[flat_indices] = False
            query_indices = rows[row_indices]
            nodes = flat_indices[row_indices, edge_indices] - query_indices * num_nodes
            distances = 1 - np.einsum(
                "ij,ij->i", vectors.take(nodes, 0), queries.take(query_indices, 0)
            )
            pool[query_indices, beam_width + expansion * degree + edge_indices] = (
                _encode_entries(distances, nodes)
            )


def _connect(
    graph: np.ndarray,
    vectors: np.ndarray,
    nodes: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
    alpha: float,
) -> None:
    """Recompute the neighbours of ``nodes`` in place, then add reverse edges subject to pruning."""
    degree = graph.shape[1]
    candidates = _beam_search(graph, vectors, vectors[nodes], entry_nodes, beam_width)
    graph[nodes] = robust_prune(
        vectors, nodes, np.hstack([candidates, graph[nodes]]), degree, alpha
    )

    sources = np.repeat(nodes, degree)
    targets = graph[nodes].ravel()
    is_new = (sources != targets) & (graph[targets] != sources[:, None]).all(axis=1)
    by_target = np.argsort(targets[is_new], kind="stable")
    sources = sources[is_new][by_target]
    targets = targets[is_new][by_target]
    starts, counts = find_runs(targets)
    # Batch targets with similar incoming edge counts, so that a hub node does not force padding on every row.
    by_count = np.argsort(counts, kind="stable")
    for batch_start in range(0, len(by_count), _BATCH_SIZE):
        batch = by_count[batch_start : batch_start + _BATCH_SIZE]
        incoming = np.full((len(batch), counts[batch].max()), -1, np.int32)
        incoming[np.arange(incoming.shape[1]) < counts[batch, None]] = sources[
            concat_ranges(starts[batch], counts[batch])
        ]
        batch_nodes = targets[starts[batch]]
        graph[batch_nodes] = robust_prune(
            vectors,
            batch_nodes,
            np.hstack([graph[batch_nodes], incoming]),
            degree,
            alpha,
        )
