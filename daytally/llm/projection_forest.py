"""Random-projection trees over vectors that fit in a single task's memory (Dasgupta and Freund, 2008)."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Trees with one random direction per level, where each node splits its vectors at their median projection.

    Median splits keep the trees balanced, so they are stored as arrays: node 1 is the root, and node i has children
    2i and 2i + 1. Leaves are numbered consecutively across all trees, with `width` leaves per tree.
    """

    directions: np.ndarray
    splits: list[list[float]]
    width: int

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each vector in the first tree."""
        nodes = np.ones(len(vectors), int)
        splits = np.array(self.splits[0])
        for projections in self.directions[0] @ vectors.T:
            nodes = 2 * nodes + (projections > splits[nodes])
        return nodes - self.width

    def leaves_by_priority(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees best-first, by ascending sum of squared margins of the splits crossed."""
        projections = (self.directions @ query).tolist()
        queue = [(0.0, tree, 1) for tree in range(len(self.splits))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < self.width:
                margin = (
                    projections[tree][node.bit_length() - 1] - self.splits[tree][node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * self.width + node - self.width


class ProjectionForest:
    """An index of `Trees` built from at least one vector, with each leaf's row indices stored in `leaves`."""

    def __init__(self, vectors: np.ndarray, trees: int, leaf_size: int, seed: int):
        count, dimensions = vectors.shape
        depth = max(0, (count // leaf_size).bit_length() - 1)
        width = 2**depth
        directions = np.random.default_rng(seed).normal(size=(trees, depth, dimensions))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)

        boundaries = -(-np.arange(width + 1) * count // width)
        # Leaves that are one vector short are padded by repeating their last vector.
        leaf_positions = np.minimum(
            boundaries[:-1, None] + np.arange(np.diff(boundaries).max()),
            boundaries[1:, None] - 1,
        )
        splits = [[math.nan] for _ in range(trees)]
        leaves = []
        for tree_directions, tree_splits in zip(directions, splits):
            order = np.arange(count)
            for level, projections in enumerate(tree_directions @ vectors.T):
                order = order[
                    np.lexsort(
                        (projections[order], (np.arange(count) << level) // count)
                    )
                ]
                midpoints = boundaries[width >> (level + 1) :: width >> level]
                tree_splits += (
                    (projections[order[midpoints - 1]] + projections[order[midpoints]])
                    / 2
                ).tolist()
            leaves.append(order[leaf_positions])
        self.vectors = vectors
        self.trees = Trees(directions, splits, width)
        self.leaves = np.concatenate(leaves)

    def candidates(self, query: np.ndarray, num_leaves: int) -> np.ndarray:
        """Return the distinct row indices in the query's top `num_leaves` leaves, in ascending order."""
        is_candidate = np.zeros(len(self.vectors), bool)
        is_candidate[
            self.leaves[list(islice(self.trees.leaves_by_priority(query), num_leaves))]
        ] = True
        return np.flatnonzero(is_candidate)

    def rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `k` nearest `rows` by exact distance, with their distances. Ties are broken by input order."""
        deltas = self.vectors[rows]
        deltas -= query
        distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        shortlist = (
            np.flatnonzero(distances <= np.partition(distances, k)[k])
            if len(rows) > k
            else np.arange(len(rows))
        )
        top_k = shortlist[np.argsort(distances[shortlist], kind="stable")[:k]]
        return rows[top_k], distances[top_k]

    def leaves_for_recall(self, recall: float, k: int, probes: int) -> int:
        """Estimate how many leaves to search to reach `recall`, using brute-force results for `probes` indexed vectors."""
        count, leaves_needed = len(self.vectors), []
        for row in np.unique(np.linspace(0, count - 1, probes).astype(int)):
            missing = set(
                self.rerank(self.vectors[row], np.delete(np.arange(count), row), k)[
                    0
                ].tolist()
            )
            for num_visited, leaf in enumerate(
                self.trees.leaves_by_priority(self.vectors[row]), start=1
            ):
                hits = missing.intersection(self.leaves[leaf].tolist())
                leaves_needed += [num_visited] * len(hits)
                missing -= hits
                if not missing:
                    break
        # This minimum ensures that at least one tree contributes enough leaves to contain k other vectors.
        min_leaves = len(self.trees.splits) * math.ceil(
            (k + 1) / (count // self.trees.width)
        )
        return max(min_leaves, math.ceil(np.quantile(leaves_needed or [0], recall)))
