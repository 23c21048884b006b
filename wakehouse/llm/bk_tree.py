"""A Burkhard-Keller tree over 64-bit fingerprints, stored in two arrays and traversed breadth-first."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakehouse.llm.arrays import spread

# Edge key = parent index * _NUM_DISTANCES + the child's distance from the parent.
_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """An array-backed BK-tree. Node 0 is the root, `edges` is sorted, and edge i leads to node i + 1."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, values: np.ndarray) -> tuple[BKTree, np.ndarray]:
        """Build a tree from one or more distinct fingerprints, and return it with each node's index in `values`."""
        nodes = np.zeros(1, np.int64)
        edges = np.empty(0, np.int64)
        pending = np.arange(1, len(values))
        parents = np.zeros(len(pending), np.int64)
        while len(pending):
            edge_keys = parents * _NUM_DISTANCES + hamming_distances(
                values[pending], values[nodes[parents]]
            )
            new_edges, first_indices, edge_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, new_edges)
            pending = np.delete(pending, first_indices)
        return cls(values[nodes], edges), nodes

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and node indices of all pairs with a Hamming distance of at most `radius`.

        By the triangle inequality, a subtree can only contain a match if its edge distance is within `radius` of
        the query's distance from the parent.
        """
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = []
        while len(query_ids):
            dists = hamming_distances(queries[query_ids], self.values[nodes])
            matches.append((query_ids[dists <= radius], nodes[dists <= radius]))
            low = np.searchsorted(
                self.edges, nodes * _NUM_DISTANCES + np.maximum(dists - radius, 0)
            )
            high = np.searchsorted(
                self.edges,
                nodes * _NUM_DISTANCES + np.minimum(dists + radius + 1, _NUM_DISTANCES),
            )
            query_ids = np.repeat(query_ids, high - low)
            nodes = spread(low + 1, high - low)
        return tuple(map(np.concatenate, zip(*matches)))


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise Hamming distances between two arrays of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
