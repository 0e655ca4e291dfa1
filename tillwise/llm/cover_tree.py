"""Cover trees over blocks of unit vectors, and a dual-tree traversal that finds all similar pairs between two trees.

The root covers the whole sphere and the radius halves at each level. A node's points are partitioned among
children whose centres are more than that radius apart, with each point within that radius of its centre. The first
child shares its parent's centre. See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006).
"""

import math

import numpy as np

from tillwise.llm.arrays import (
    index_ranges,
    lengths_to_offsets,
    run_offsets,
    union_components,
)

# Below this level (radius 1/64), every point is a leaf.
LEVELS = 7
TILE_NODES = 512


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


def net(points: np.ndarray, radius: float) -> np.ndarray:
    """Build a greedy epsilon-net: assign each point to an earlier centre within ``radius``, or else to itself."""
    min_cosine = 1 - radius**2 / 2
    assignments = np.arange(len(points))
    centres = np.zeros(1, np.int64)
    for start in range(1, len(points), TILE_NODES):
        tile = np.arange(start, min(len(points), start + TILE_NODES))
        for centre_start in range(0, len(centres), TILE_NODES):
            cosines = (
                points[tile]
                @ points[centres[centre_start : centre_start + TILE_NODES]].T
            )
            covered = cosines.max(axis=1) >= min_cosine
            assignments[tile[covered]] = centres[
                centre_start + cosines[covered].argmax(axis=1)
            ]
            tile = tile[~covered]
        in_radius = np.triu(points[tile] @ points[tile].T >= min_cosine, 1)
        is_centre = np.ones(len(tile), bool)
        for row in np.flatnonzero(in_radius.any(axis=1)):
            if is_centre[row]:
                assignments[tile[in_radius[row] & is_centre]] = tile[row]
                is_centre &= ~in_radius[row]
        centres = np.concatenate([centres, tile[is_centre]])
    return assignments


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the point order and the level at which each position becomes a centre.

    In this order every node is a contiguous range starting at its centre, so the two arrays fully define the tree.
    """
    order = np.arange(len(points))
    levels = np.full(len(points), LEVELS + 1, np.int8)
    levels[0] = 0
    for level in range(1, LEVELS + 1):
        offsets = np.append(np.flatnonzero(levels < level), len(points))
        for node in np.flatnonzero(np.diff(offsets) > 1):
            node_slice = slice(offsets[node], offsets[node + 1])
            assignments = net(points[order[node_slice]], math.ldexp(2, -level))
            by_centre = np.argsort(assignments, kind="stable")
            order[node_slice] = order[node_slice][by_centre]
            levels[node_slice][run_offsets(assignments[by_centre])[1:-1]] = level
    return order, levels


class CoverTree:
    """Array-backed cover tree over points ordered by ``build_tree_layout``. Node 0 is the root.

    A node's points begin at ``start``, the index of its centre. ``radius`` is the exact distance to the farthest one.
    """

    def __init__(self, points: np.ndarray, levels: np.ndarray):
        level_offsets = [
            np.append(np.flatnonzero(levels <= level), len(points))
            for level in range(LEVELS + 2)
        ]
        first_nodes = lengths_to_offsets(
            [len(offsets) - 1 for offsets in level_offsets]
        )
        child_offsets = [
            np.searchsorted(child, parent)
            for parent, child in zip(level_offsets, level_offsets[1:])
        ]
        self.points = points
        self.rough_points = points.astype(np.float32)
        self.start = np.concatenate([offsets[:-1] for offsets in level_offsets])
        self.size = np.concatenate([np.diff(offsets) for offsets in level_offsets])
        self.radius = np.concatenate(
            [self._radii(offsets) for offsets in level_offsets]
        )
        self._first_child = np.concatenate(
            [
                base + offsets[:-1]
                for base, offsets in zip(first_nodes[1:], child_offsets)
            ]
        )
        self._child_count = np.concatenate(
            [np.diff(offsets) for offsets in child_offsets]
        )

    def children(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the child nodes, zero-radius ones first, and the index of each one's parent in ``nodes``."""
        children = index_ranges(self._first_child[nodes], self._child_count[nodes])
        order = np.argsort(self.radius[children] > 0, kind="stable")
        return (
            children[order],
            np.repeat(np.arange(len(nodes)), self._child_count[nodes])[order],
        )

    def radii(self, nodes: np.ndarray) -> np.ndarray:
        """Return the node radii, or a single broadcastable zero if all are zero, to avoid computing per-pair bounds."""
        return self.radius[nodes] if self.radius[nodes].any() else np.zeros(1)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """For each point, sum the values of all nodes that contain it."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.start, values)
        np.add.at(deltas, self.start + self.size, -values)
        return np.cumsum(deltas[:-1])

    def _radii(self, offsets: np.ndarray) -> np.ndarray:
        centres = np.repeat(offsets[:-1], np.diff(offsets))
        distances = np.zeros(len(self.points))
        members = np.flatnonzero(centres != np.arange(len(centres)))
        distances[members] = np.linalg.norm(
            self.points[members] - self.points[centres[members]], axis=1
        )
        return np.maximum.reduceat(distances, offsets[:-1])


class DualTraversal:
    """Match left and right points with cosine similarity of at least ``threshold``, without materializing the pairs.

    A node pair is pruned if its distance bounds rule out any match, and accepted in bulk if they guarantee that all
    points match. Otherwise the node with the larger radius is expanded. Point indices span both trees, left first.

    Attributes:
        links: for each point, the number of matching points in the other tree.
        roots: for each point, the smallest point index in its connected component.
        compared: the number of node pairs compared.
    """

    def __init__(self, left: CoverTree, right: CoverTree, threshold: float):
        self._left = left
        self._right = right
        self._threshold = threshold
        self._left_links = np.zeros_like(left.size)
        self._right_links = np.zeros_like(right.size)
        self.roots = np.arange(len(left.points) + len(right.points))
        self.compared = 0
        self._visit(np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones((1, 1), bool))
        self.links = np.concatenate(
            [left.spread(self._left_links), right.spread(self._right_links)]
        )
        for tree, match_counts, offset in (
            (left, self._left_links, 0),
            (right, self._right_links, len(left.points)),
        ):
            starts = offset + tree.start[match_counts > 0]
            sizes = tree.size[match_counts > 0]
            union_components(
                self.roots, np.repeat(starts, sizes), index_ranges(starts, sizes)
            )

    def _visit(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        """Compare the node pairs selected by ``is_candidate``, one tile at a time."""
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        if not (rows.all() and columns.all()):
            left_nodes = left_nodes[rows]
            right_nodes = right_nodes[columns]
            is_candidate = is_candidate[rows][:, columns]
        for row_start in range(0, len(left_nodes), TILE_NODES):
            for col_start in range(0, len(right_nodes), TILE_NODES):
                row_slice = slice(row_start, row_start + TILE_NODES)
                col_slice = slice(col_start, col_start + TILE_NODES)
                if is_candidate[row_slice, col_slice].any():
                    self._compare(
                        left_nodes[row_slice],
                        right_nodes[col_slice],
                        is_candidate[row_slice, col_slice],
                    )

    def _compare(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, is_candidate: np.ndarray
    ) -> None:
        left, right = self._left, self._right
        self.compared += is_candidate.size
        left_radii = left.radii(left_nodes)[:, None]
        right_radii = right.radii(right_nodes)
        radius_sums = left_radii + right_radii
        all_match, may_match = self._bounds(left_nodes, right_nodes, radius_sums)
        self._link(*_select_pairs(left_nodes, right_nodes, is_candidate & all_match))
        is_candidate = is_candidate & may_match & ~all_match
        if not is_candidate.any():
            return
        # Zero-radius pairs are undecided only because of rounding error, so recheck them in double precision.
        left_ids, right_ids = _select_pairs(
            left_nodes, right_nodes, is_candidate & (radius_sums == 0)
        )
        cosines = np.einsum(
            "ij,ij->i",
            left.points[left.start[left_ids]],
            right.points[right.start[right_ids]],
        )
        self._link(
            left_ids[cosines >= self._threshold], right_ids[cosines >= self._threshold]
        )
        is_candidate &= radius_sums > 0
        expand_left = is_candidate & (left_radii >= right_radii)
        if len(rows := np.flatnonzero(expand_left.any(axis=1))):
            children, parents = left.children(left_nodes[rows])
            self._visit(children, right_nodes, expand_left[rows[parents]])
        expand_right = is_candidate & ~expand_left
        if len(columns := np.flatnonzero(expand_right.any(axis=0))):
            children, parents = right.children(right_nodes[columns])
            self._visit(
                left_nodes, children, expand_right.take(columns[parents], axis=1)
            )

    def _bounds(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, radius_sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the node pairs where all points match and where some may, using centres and summed radii.

        The bounds allow for worst-case rounding error, so they can use single precision, which is twice as fast.
        """
        left = self._left
        right = self._right
        max_distance = cosine_to_distance(self._threshold)
        cosines = (
            left.rough_points[left.start[left_nodes]]
            @ right.rough_points[right.start[right_nodes]].T
        )
        rounding_error = (left.points.shape[1] + 4) * np.finfo(np.float32).eps
        accept_threshold = (
            1
            - np.square(np.maximum(max_distance - radius_sums, 0)) / 2
            + rounding_error
        )
        prune_threshold = 1 - np.square(max_distance + radius_sums) / 2 - rounding_error
        return cosines > accept_threshold.astype(
            np.float32
        ), cosines >= prune_threshold.astype(np.float32)

    def _link(self, left_nodes: np.ndarray, right_nodes: np.ndarray) -> None:
        np.add.at(self._left_links, left_nodes, self._right.size[right_nodes])
        np.add.at(self._right_links, right_nodes, self._left.size[left_nodes])
        union_components(
            self.roots,
            self._left.start[left_nodes],
            len(self._left.points) + self._right.start[right_nodes],
        )


def _select_pairs(
    left_nodes: np.ndarray, right_nodes: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.divmod(np.flatnonzero(mask), len(right_nodes))
    return left_nodes[rows], right_nodes[columns]
