"""A forest of random-projection trees for inner-product search (Dasgupta and Freund, 2008).

Vectors are augmented with an extra dimension that gives them all the same norm, and queries are
padded with a zero. Maximizing the inner product then minimizes the angle (Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n+1``.

    Leaves are numbered across the forest, tree by tree, so adjacent leaves have consecutive ids.
    """

    directions: np.ndarray  # Unit vector per (tree, inner node)
    thresholds: (
        np.ndarray
    )  # Split value per (tree, inner node); larger projections go right
    max_norm: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, max_norm: float, num_trees: int, depth: int, seed: int
    ) -> "Forest":
        """Build a forest by splitting ``sample`` at the median of a random projection per node."""
        rng = np.random.default_rng(seed)
        shape = (num_trees, 1 << depth)
        forest = cls(np.zeros((*shape, sample.shape[1] + 1)), np.zeros(shape), max_norm)
        # Deduplicate: no hyperplane separates identical vectors, so they would waste tree depth.
        points = forest._on_sphere(np.unique(sample, axis=0))
        for tree in range(num_trees):
            points_by_node = {1: points}
            for node in range(1, 1 << depth):
                node_points = points_by_node.pop(node)
                direction = _random_direction(node_points, rng)
                projections = node_points @ direction
                threshold = np.median(projections) if len(node_points) else 0.0
                forest.directions[tree, node], forest.thresholds[tree, node] = (
                    direction,
                    threshold,
                )
                points_by_node[2 * node] = node_points[projections <= threshold]
                points_by_node[2 * node + 1] = node_points[projections > threshold]
        return forest

    @property
    def n_leaves(self) -> int:
        return self.thresholds.size

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points, (num_trees, leaves_per_tree) = (
            self._on_sphere(vectors),
            self.thresholds.shape,
        )
        leaf_ids = np.empty((len(points), num_trees), np.int32)
        for tree in range(num_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum(
                    "ij,ij->i", points, self.directions[tree, nodes]
                )
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaf_ids[:, tree] = (tree - 1) * leaves_per_tree + nodes
        return leaf_ids

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf id in the forest in best-first order.

        One priority queue holds the unexplored branches of all trees. A branch's cost is the sum
        of the squared distances to the hyperplanes crossed to reach it.
        """
        num_trees, leaves_per_tree = self.thresholds.shape
        point = np.append(query / np.linalg.norm(query), 0.0)
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            directions = self.directions[tree]
            thresholds = self.thresholds[tree]
            while node < leaves_per_tree:
                margin = float(directions[node].dot(point) - thresholds[node])
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.max_norm
        extra_component = np.sqrt(
            np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0)
        )
        return np.column_stack([scaled, extra_component])


def _random_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a Gaussian direction and bias it towards the principal axis by power iteration."""
    direction = rng.normal(size=points.shape[1])
    centred = points - points.mean(axis=0) if len(points) else points
    for _ in range(3):
        next_direction = centred.T @ (centred @ direction)
        if np.linalg.norm(next_direction) > 1e-12:
            direction = next_direction
        direction /= np.linalg.norm(direction)
    return direction
