"""A forest of BK-trees over 64-bit fingerprints, built and searched breadth-first.

A node has at most one child for each Hamming distance. By the triangle inequality, if a query is
at distance ``d`` from a node, all descendants within radius ``r`` of the query lie under the edges
``d - r`` to ``d + r`` (Burkhard and Keller, "Some approaches to best-match file searching", 1973).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from cashward.llm.arrays import concat_ranges

# An edge is keyed by ``parent * _EDGES_PER_NODE + distance``.
_EDGES_PER_NODE = 65

# Together with the forest size, this bounds the number of (probe, node) pairs held in memory.
_PROBE_BATCH_SIZE = 512


def hamming(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((one ^ other).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """One BK-tree per shard. Nodes are sorted by shard, and a shard's first node is its root."""

    shards: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray

    @classmethod
    def grow(cls, shards: np.ndarray, fingerprints: np.ndarray) -> BKForest:
        order = np.lexsort((fingerprints, shards))
        shards = shards[order]
        fingerprints = fingerprints[order]
        parent_edges = np.full(len(shards), -1)
        nodes = np.arange(len(shards))
        parents = np.searchsorted(shards, shards)
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _EDGES_PER_NODE + hamming(
                fingerprints[nodes], fingerprints[parents]
            )
            parent_edges[nodes] = edge_keys
            # The first node on each new edge becomes the child; the rest move into its subtree.
            _, first_indices, inverse = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = nodes[first_indices][inverse]
        children = np.argsort(parent_edges)[np.count_nonzero(parent_edges < 0) :]
        return cls(shards, fingerprints, parent_edges[children], children)

    def search(
        self, shards: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, match) fingerprints in the same shard and within ``radius``."""
        roots = np.searchsorted(self.shards, shards).clip(max=len(self.shards) - 1)
        searchable_indices = np.flatnonzero(self.shards[roots] == shards)
        for start in range(0, len(searchable_indices), _PROBE_BATCH_SIZE):
            batch = searchable_indices[start : start + _PROBE_BATCH_SIZE]
            probes, nodes = fingerprints[batch], roots[batch]
            while len(nodes):
                distance = hamming(probes, self.fingerprints[nodes])
                is_match = distance <= radius
                yield probes[is_match], self.fingerprints[nodes[is_match]]
                first, count = self._edges_within(nodes, distance, radius)
                probes = np.repeat(probes, count)
                nodes = self.children[concat_ranges(first, count)]

    def _edges_within(
        self, nodes: np.ndarray, distance: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of each node's edges that may lead to a match."""
        base = nodes * _EDGES_PER_NODE
        first = np.searchsorted(self.edges, base + np.maximum(distance - radius, 0))
        end = np.searchsorted(
            self.edges, base + np.minimum(distance + radius, 64), "right"
        )
        return first, end - first
