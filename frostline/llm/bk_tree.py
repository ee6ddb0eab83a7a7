"""BK-trees over 64-bit fingerprints, stored in flat arrays for vectorized construction and search of a whole shard."""

from collections.abc import Iterator

import numpy as np

_NUM_DISTANCES = 65
_FRONTIER_PAIRS = 1 << 16


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree:
    """A tree of distinct ``values`` in which a node's children are keyed by their Hamming distance to it.

    The first value is the root. ``edges`` holds each other node's incoming edge, encoded as ``parent * 65 + distance``.
    """

    def __init__(self, values: np.ndarray, edges: np.ndarray) -> None:
        self.values, self.edges = values, edges

    @classmethod
    def grow(cls, values: np.ndarray) -> "BKTree":
        """Build the tree level by level. The first value on each edge becomes the child; the rest form its subtree."""
        values = np.unique(values)
        edges = np.full(len(values), -1)
        pending = np.arange(len(values))
        parents = np.zeros(len(values), np.int64)
        while (is_pending := pending != parents).any():
            pending = pending[is_pending]
            parents = parents[is_pending]
            edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
                values[pending], values[parents]
            )
            unique_keys, first_idx, inverse_idx = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            edges[pending[first_idx]] = unique_keys
            parents = pending[first_idx][inverse_idx]
        return cls(values, edges)

    @classmethod
    def from_bytes(cls, data: bytes) -> "BKTree":
        """Deserialize a tree produced by ``to_bytes``."""
        return cls(*np.frombuffer(data, "<i8").reshape(2, -1))

    def to_bytes(self) -> bytes:
        """Serialize the tree using 16 bytes per node."""
        return np.stack((self.values, self.edges)).astype("<i8").tobytes()

    def visit(
        self, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Search for each value, yielding bounded batches of (query, node, distance).

        By the triangle inequality, a match can lie only below edges whose key is within ``radius`` of the query's
        distance to the node, so all other subtrees are pruned.
        """
        children = np.argsort(self.edges)
        edges = self.edges[children]
        frontiers = [(np.arange(len(values)), np.zeros(len(values), np.int64))]
        while frontiers:
            queries, nodes = frontiers.pop()
            distances = _hamming_distance(values[queries], self.values[nodes])
            yield queries, nodes, distances
            lo = np.searchsorted(
                edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            hi = np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            counts = hi - lo
            edge_idx = np.repeat(hi - np.cumsum(counts), counts) + np.arange(
                counts.sum()
            )
            queries = np.repeat(queries, counts)
            nodes = children[edge_idx]
            for start in range(0, len(queries), _FRONTIER_PAIRS):
                frontiers.append(
                    (
                        queries[start : start + _FRONTIER_PAIRS],
                        nodes[start : start + _FRONTIER_PAIRS],
                    )
                )

    def spanning_links(
        self, probes: "BKTree", radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a forest's edges with the same connected components as all matches between ``probes`` and this tree."""
        values = np.union1d(self.values, probes.values)
        node_idx = np.searchsorted(values, self.values)
        query_idx = np.searchsorted(values, probes.values)
        labels = np.arange(len(values))
        for queries, nodes, distances in self.visit(probes.values, radius):
            is_match = distances <= radius
            left = query_idx[queries[is_match]]
            right = node_idx[nodes[is_match]]
            while (needs_merge := labels[left] != labels[right]).any():
                left = labels[left[needs_merge]]
                right = labels[right[needs_merge]]
                np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(compressed_labels := labels[labels], labels):
                    labels = compressed_labels
        has_parent = labels != np.arange(len(values))
        return values[labels[has_parent]], values[has_parent]
