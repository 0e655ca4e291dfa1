"""A forest of random-projection trees, searched best-first with one priority queue shared by all trees.

Each node in the upper levels has its own hyperplane, fitted to a sample. Below the depth that the sample supports,
all nodes in a level share one random direction and split at the median projection of their subtree's sampled rows.
Tree depth can therefore scale with the table, while the size of the forest stays bounded by the sample.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np

from tillwise.llm.arrays import lengths_to_offsets

MIN_SAMPLES_PER_NODE = 8


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of hyperplane splits. Node 1 is the root; node n has children 2n and 2n + 1.

    Leaf ids are unique across the forest.

    Attributes:
        normals: the unit normal of each upper-level hyperplane, indexed by tree and node.
        heights: the split threshold of each upper-level hyperplane along its normal.
        deep_normals: the unit normals of the lower-level hyperplanes, indexed by tree and level.
        deep_heights: the split thresholds of the lower-level hyperplanes, indexed by tree, subtree and level.
        probes: the number of leaves probed per query.
    """

    normals: np.ndarray
    heights: np.ndarray
    deep_normals: np.ndarray
    deep_heights: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, trees: int, depth: int, seed: int
    ) -> "ProjectionForest":
        """Fit trees with ``depth`` levels. A search probes one leaf per tree until the forest is ``calibrated``."""
        rng = np.random.default_rng(seed)
        upper_levels = min(
            depth, max(1, len(sample) // MIN_SAMPLES_PER_NODE).bit_length() - 1
        )
        planes = [
            _grow_tree(sample, upper_levels, depth - upper_levels, rng)
            for _ in range(trees)
        ]
        return cls(*map(np.stack, zip(*planes)), probes=trees)

    def calibrated(
        self, queries: np.ndarray, leaf_sets: Sequence[Sequence[set]], recall: float
    ) -> "ProjectionForest":
        """Return a copy that probes enough leaves to reach the target ``recall`` on the given queries.

        ``leaf_sets[i][j]`` is the set of leaves containing true neighbour ``j`` of query ``i``.
        """
        searches = [
            (self._best_first(query), missing)
            for query, missing in zip(queries, leaf_sets, strict=True)
        ]
        max_misses = (1 - recall) * sum(map(len, leaf_sets))
        probes = 0
        while sum(len(missing) for _, missing in searches) > max_misses:
            probed = [
                (leaves, next(leaves), missing)
                for leaves, missing in searches
                if missing
            ]
            searches = [
                (leaves, [ids for ids in missing if leaf not in ids])
                for leaves, leaf, missing in probed
            ]
            probes += 1
        return replace(self, probes=max(self.probes, probes))

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        num_trees, num_subtrees, deep_levels = self.deep_heights.shape
        leaves = np.empty((len(points), num_trees), np.int64)
        for tree in range(num_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(num_subtrees.bit_length() - 1):
                projections = np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.heights[tree, nodes])
            # Unlike a matrix product, einsum rounds identically regardless of how the points are batched.
            projections = np.einsum("ij,kj->ik", points, self.deep_normals[tree])
            for is_above in (
                projections > self.deep_heights[tree, nodes - num_subtrees]
            ).T:
                nodes = 2 * nodes + is_above
            leaves[:, tree] = nodes + (tree - 1) * (num_subtrees << deep_levels)
        return leaves

    def leaves_to_search(self, queries: np.ndarray) -> np.ndarray:
        """Return the ``probes`` highest-priority leaves for each query."""
        return np.array(
            [
                np.fromiter(islice(self._best_first(query), self.probes), np.int64)
                for query in queries
            ]
        )

    def _best_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves, ordered by total squared distance to the hyperplanes that separate them from the query."""
        num_trees, num_subtrees, deep_levels = self.deep_heights.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        projections = self.deep_normals @ query
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_subtrees << deep_levels:
                if (level := node.bit_length() - num_subtrees.bit_length()) < 0:
                    margin = float(
                        self.normals[tree, node] @ query - self.heights[tree, node]
                    )
                else:
                    margin = float(
                        projections[tree, level]
                        - self.deep_heights[tree, (node >> level) - num_subtrees, level]
                    )
                node = 2 * node + (margin > 0)
                # nextafter raises the cost even at zero margin, so the query's own leaves always come first.
                heapq.heappush(
                    queue,
                    (math.nextafter(cost + margin * margin, math.inf), tree, node ^ 1),
                )
            yield node + (tree - 1) * (num_subtrees << deep_levels)


def _grow_tree(
    sample: np.ndarray, upper_levels: int, deep_levels: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Build a tree, splitting each upper node at the median along the direction between two of its random rows."""
    num_subtrees = 1 << upper_levels
    normals = np.zeros((num_subtrees, sample.shape[1]), np.float32)
    thresholds = np.zeros(num_subtrees)
    nodes = np.ones(len(sample), np.int64)
    for first_node in (1 << level for level in range(upper_levels)):
        starts, counts = _group_starts_and_sizes(nodes - first_node, first_node)
        pair_idx = starts + rng.integers(np.maximum(counts, 1), size=(2, first_node))
        directions = np.subtract(*sample[np.argsort(nodes, kind="stable")[pair_idx]])
        directions = np.where(
            directions.any(axis=1, keepdims=True),
            directions,
            rng.normal(size=directions.shape),
        )
        normals[first_node : 2 * first_node] = directions / np.linalg.norm(
            directions, axis=1, keepdims=True
        )
        projections = np.einsum("ij,ij->i", sample, normals[nodes])
        thresholds[first_node : 2 * first_node] = _group_medians(
            projections, nodes - first_node, first_node
        )
        nodes = 2 * nodes + (projections > thresholds[nodes])
    deep_normals = rng.normal(size=(deep_levels, sample.shape[1]))
    deep_normals /= np.linalg.norm(deep_normals, axis=1, keepdims=True)
    deep_thresholds = [
        _group_medians(sample @ normal, nodes - num_subtrees, num_subtrees)
        for normal in deep_normals
    ]
    return (
        normals,
        thresholds,
        deep_normals,
        np.reshape(deep_thresholds, (deep_levels, num_subtrees)).T,
    )


def _group_starts_and_sizes(
    groups: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's start offset in sorted order and its size. Empty groups point to an adjacent group's row."""
    sizes = np.bincount(groups, minlength=num_groups)
    return np.minimum(lengths_to_offsets(sizes)[:-1], len(groups) - 1), sizes


def _group_medians(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    (starts, sizes), sorted_values = (
        _group_starts_and_sizes(groups, num_groups),
        values[np.lexsort((values, groups))],
    )
    return (
        sorted_values[starts + (sizes - 1) // 2] + sorted_values[starts + sizes // 2]
    ) / 2
