"""Vectorized union-find, used to cluster near-duplicate fingerprints without listing all pairs."""

from __future__ import annotations

import numpy as np

from tabulant.llm.kernels.arrays import find_runs

# Minimum average bucket size at which sorting by bit blocks saves more than it costs.
_MIN_SORT_SIZE = 128
# Groups of at least this size are flood-filled individually; smaller ones are compared in bulk.
_MIN_FLOOD_FILL_SIZE = 128
_COMPARISONS_PER_BATCH = 2**17


class UnionFind:
    """Disjoint sets over ``0 .. size - 1``, each rooted at its smallest member."""

    def __init__(self, size: int) -> None:
        self._parents = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set."""
        while True:
            parents = self._parents[nodes]
            grandparents = self._parents[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parents[nodes] = grandparents

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of ``left[i]`` and ``right[i]`` for every i."""
        while len(left):
            roots = self.roots(np.stack([left, right]))
            left, right = np.sort(roots[:, roots[0] != roots[1]], axis=0)
            np.minimum.at(self._parents, right, left)


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge list's distinct nodes and the smallest node in each one's component."""
    nodes, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    forest = UnionFind(len(nodes))
    forest.unite(*node_ids.reshape(2, -1))
    return nodes, nodes[forest.roots(np.arange(len(nodes)))]


def spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a forest connecting same-bucket fingerprints within ``max_distance``.

    Rows of the same bucket must be contiguous. In large buckets, fingerprints are compared only if
    they match on one of ``max_distance + 1`` interleaved bit blocks. By the pigeonhole principle,
    this covers every pair within that Hamming distance.
    """
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    forest = UnionFind(len(nodes))
    bits = fingerprints.view(np.uint64)
    _, sizes = find_runs(buckets)
    masks = [0]
    if (sizes**2).sum() >= _MIN_SORT_SIZE * len(buckets):
        step = max_distance + 1
        masks = [
            sum(1 << bit for bit in range(first, 64, step)) for first in range(step)
        ]
    for mask in masks:
        block_keys = bits & np.uint64(mask)
        order = np.lexsort((block_keys, buckets))
        starts, sizes = find_runs(buckets[order], block_keys[order])
        values = bits[order]
        members = node_ids[order]
        ends = (starts + sizes).repeat(sizes)
        is_large = sizes >= _MIN_FLOOD_FILL_SIZE
        for start, size in zip(starts[is_large], sizes[is_large], strict=True):
            group = members[start : start + size]
            forest.unite(
                group, group[_flood_fill(values[start : start + size], max_distance)]
            )
        (rows,) = (~is_large).repeat(sizes).nonzero()
        for offset in range(1, sizes[~is_large].max(initial=0)):
            rows = rows[rows + offset < ends[rows]]
            matches = rows[
                np.bitwise_count(values[rows] ^ values[rows + offset]) <= max_distance
            ]
            forest.unite(members[matches], members[matches + offset])
    roots = nodes[forest.roots(np.arange(len(nodes)))]
    return nodes[nodes != roots], roots[nodes != roots]


def _flood_fill(values: np.ndarray, max_distance: int) -> np.ndarray:
    """Label each value with the first index in its component, never revisiting a value."""
    labels = np.arange(len(values))
    unvisited = labels.copy()
    while len(unvisited):
        root = unvisited[0]
        frontier = values[:1]
        unvisited = unvisited[1:]
        values = values[1:]
        while len(frontier) and len(unvisited):
            sources, frontier = np.split(
                frontier, [_COMPARISONS_PER_BATCH // len(unvisited) + 1]
            )
            is_close = (
                np.bitwise_count(sources[:, None] ^ values) <= max_distance
            ).any(axis=0)
            if is_close.any():
                labels[unvisited[is_close]] = root
                frontier = np.concatenate([frontier, values[is_close]])
                unvisited = unvisited[~is_close]
                values = values[~is_close]
    return labels
