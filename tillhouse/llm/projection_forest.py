"""A random projection forest that routes vectors to leaves using splitting hyperplanes."""

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete binary trees over unit vectors, where node n has children 2n and 2n + 1.

    A vector goes right if its projection on `normals[tree, node]` exceeds `offsets[tree, node]`.
    Leaf ids are consecutive across all trees.
    """

    normals: np.ndarray
    offsets: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Build trees by median-splitting each node along the line through two of its vectors."""
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, sample.shape[1]), np.float32)
        offsets = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            indices_by_node = {1: np.arange(len(sample))}
            for node in range(1, 1 << depth):
                vectors = sample[indices_by_node[node]]
                pivot_a, pivot_b = vectors[rng.choice(len(vectors), 2, replace=False)]
                # Add noise so the normal is nonzero even when the two vectors are equal.
                normal = pivot_a - pivot_b + 1e-4 * rng.standard_normal(len(pivot_a))
                normals[tree, node] = normal / np.linalg.norm(normal)
                projections = vectors @ normals[tree, node]
                offsets[tree, node] = np.median(projections)
                halves = np.array_split(
                    indices_by_node.pop(node)[np.argsort(projections)], 2
                )
                indices_by_node[2 * node], indices_by_node[2 * node + 1] = halves
        return cls(normals, offsets)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        n_trees, n_leaves = self.offsets.shape
        leaves = np.empty((len(vectors), n_trees), np.int32)
        for tree in range(n_trees):
            nodes = np.ones(len(vectors), np.int32)
            for _ in range(n_leaves.bit_length() - 1):
                projections = np.einsum("ij,ij->i", vectors, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.offsets[tree, nodes])
            leaves[:, tree] = tree * n_leaves + nodes - n_leaves
        return leaves

    def leaves_by_promise(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue across all trees.

        A branch's cost is the sum of the distances to the hyperplanes the query must cross to reach
        it, so the search prioritizes the tree where the query is closest to a split boundary.
        """
        n_trees, n_leaves = self.offsets.shape
        queue = [(0.0, tree, 1) for tree in range(n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < n_leaves:
                margin = float(
                    self.normals[tree, node] @ query - self.offsets[tree, node]
                )
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield tree * n_leaves + node - n_leaves
