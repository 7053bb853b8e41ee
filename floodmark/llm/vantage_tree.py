"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints under the Hamming distance."""

from collections.abc import Iterator

import numpy as np

_CANDIDATES = 8
_TRIAL_POINTS = 512
_POINTS_PER_LEAF = 128
_PAIRS_AT_ONCE = 2**19


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers."""
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


class VantageTree:
    """A complete binary tree that partitions the space to balance `points` across its leaves.

    Node n routes points within its radius of its vantage point to node 2n, and the rest to 2n + 1.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.depth = depth
        self._vantages = np.zeros(1 << depth, np.int64)
        self._radii = np.full(1 << depth, 64, np.int16)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < 1 << depth and len(node_points) > 1:
                inside = self._split(node, node_points)
                stack += [
                    (2 * node, node_points[inside]),
                    (2 * node + 1, node_points[~inside]),
                ]

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (self._beyond(points, nodes) > 0)
        return nodes - (1 << self.depth)

    def overlaps(
        self, points: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield point indices paired with every leaf that may contain a neighbour within `radius`.

        By the triangle inequality, the distances of a point and its neighbour to a vantage point
        differ by at most `radius`, so one branch is pruned unless the boundary is within `radius`.
        """
        stack = [(0, np.arange(len(points)), np.ones(len(points), np.int64))]
        while stack:
            level, indices, nodes = stack.pop()
            if level == self.depth:
                yield indices, nodes - (1 << self.depth)
                continue
            margins = self._beyond(points[indices], nodes)
            inner = margins <= radius
            outer = margins > -radius
            branches = [
                (indices[inner], 2 * nodes[inner]),
                (indices[outer], 2 * nodes[outer] + 1),
            ]
            if len(indices) < _PAIRS_AT_ONCE:
                branches = [tuple(map(np.concatenate, zip(*branches)))]
            stack += [(level + 1, *branch) for branch in branches]

    def _beyond(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return hamming_distance(points, self._vantages[nodes]) - self._radii[nodes]

    def _split(self, node: int, points: np.ndarray) -> np.ndarray:
        """Choose the vantage point with the highest distance variance, and the median radius."""
        candidates = points[:: -(-len(points) // _CANDIDATES)]
        sample = points[:: -(-len(points) // _TRIAL_POINTS)]
        self._vantages[node] = candidates[
            hamming_distance(candidates[:, None], sample).var(1).argmax()
        ]
        distances = hamming_distance(points, self._vantages[node])
        self._radii[node] = abs(
            np.bincount(distances).cumsum() - len(points) / 2
        ).argmin()
        return distances <= self._radii[node]


class NeighbourIndex:
    """An index for exact fixed-radius neighbour search."""

    def __init__(self, points: np.ndarray):
        self._tree = VantageTree(
            points, (len(points) // (2 * _POINTS_PER_LEAF)).bit_length()
        )
        self._members = dict(_group_by_leaf(points, self._tree.leaves(points)))

    def pairs(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """Yield (query, neighbour) pairs within `radius` as columns, excluding exact matches."""
        for indices, leaves in self._tree.overlaps(queries, radius):
            for leaf, leaf_queries in _group_by_leaf(queries[indices], leaves):
                points = self._members.get(leaf, queries[:0])
                n_batches = len(leaf_queries) * len(points) // _PAIRS_AT_ONCE + 1
                for batch in np.array_split(leaf_queries, n_batches):
                    hits = np.flatnonzero(
                        hamming_distance(batch[:, None], points) <= radius
                    )
                    if len(hits):
                        matches = np.stack(
                            [batch[hits // len(points)], points[hits % len(points)]]
                        )
                        yield matches[:, matches[0] != matches[1]]


def _group_by_leaf(
    points: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(leaves)
    unique_leaves, starts = np.unique(leaves[order], return_index=True)
    return zip(unique_leaves.tolist(), np.split(points[order], starts[1:]))
