"""Cover tree construction for one cell of vectors, and dual-tree range search.

Vectors are normalized to the unit sphere, where a cosine threshold maps to a Euclidean distance. A
node is a contiguous range of points whose first point is its centre. Its children cover it at half
the radius, with centres more than that distance apart. The first child shares its parent's centre,
so the levels are nested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tailback.llm.arrays import ranges
from tailback.llm.components import roots
from tailback.llm.vectors import rescale_rows, normalize_rows

# Well above the rounding error of a distance. Pairs within this margin are compared directly.
DISTANCE_TOLERANCE = 1e-6
# A node at or below this point count or radius is split directly into single-point leaves.
_FEW_POINTS, _TINY_RADIUS = 4, 1e-6
_TILE_SIZE = 384


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity threshold to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


class CoverTree(NamedTuple):
    """``ids`` and ``vectors`` are in tree order; other arrays are per node. Node 0 is the root."""

    ids: np.ndarray
    vectors: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def _assign_centres(unit_vectors: np.ndarray, radius: float) -> np.ndarray:
    """Greedily assign each point a centre within ``radius``; uncovered points become centres."""
    assignments = np.arange(len(unit_vectors))
    min_cosine = 1 - radius**2 / 2
    unassigned = np.arange(len(unit_vectors))
    while len(unassigned):
        batch = unassigned[:_TILE_SIZE]
        covers = np.triu(unit_vectors[batch] @ unit_vectors[batch].T >= min_cosine, 1)
        is_centre = np.ones(len(batch), bool)
        for row in np.flatnonzero(covers.any(axis=1)):
            if is_centre[row]:
                is_centre &= ~covers[row]
        centres = batch[is_centre]
        unassigned = np.append(batch[~is_centre], unassigned[_TILE_SIZE:])
        cosines = unit_vectors[unassigned] @ unit_vectors[centres].T
        is_covered = cosines.max(axis=1) >= min_cosine
        assignments[unassigned[is_covered]] = centres[
            cosines[is_covered].argmax(axis=1)
        ]
        unassigned = unassigned[~is_covered]
    return assignments


def build_cover_tree(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """Build a cover tree breadth-first. A node's radius is the distance to its farthest point."""
    unit_vectors = normalize_rows(vectors)
    order = np.arange(len(ids))
    node_ranges, nodes = [(0, len(ids))], []
    while len(nodes) < len(node_ranges):
        start, size = node_ranges[len(nodes)]
        if size == 1:
            nodes.append((start, size, 0.0, 0, 0))
            continue
        members = order[start : start + size]
        radius = np.linalg.norm(
            unit_vectors[members] - unit_vectors[members[0]], axis=1
        ).max()
        assignments = np.arange(size)
        if size > _FEW_POINTS and radius > _TINY_RADIUS:
            level = math.ceil(math.log2(radius - DISTANCE_TOLERANCE / 2))
            assignments = _assign_centres(unit_vectors[members], 2.0 ** (level - 1))
        members[:] = members[np.lexsort((assignments != np.arange(size), assignments))]
        child_sizes = np.unique(assignments, return_counts=True)[1]
        nodes.append((start, size, radius, len(node_ranges), len(child_sizes)))
        node_ranges += zip(
            (start + np.cumsum(child_sizes) - child_sizes).tolist(),
            child_sizes.tolist(),
        )
    return CoverTree(
        ids[order], rescale_rows(vectors[order]), *map(np.array, zip(*nodes))
    )


class _TraversalState:
    """Traversal state for one tree, including a running match count per node."""

    def __init__(self, tree: CoverTree, point_offset: int):
        self.tree = tree
        self.base = point_offset
        self.units = normalize_rows(tree.vectors)
        self.links = np.zeros(len(tree.first), np.int64)

    def children_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the children of ``nodes`` and the index of each child's parent in ``nodes``."""
        counts = self.tree.children[nodes]
        return ranges(self.tree.first_child[nodes], counts), np.repeat(
            range(len(nodes)), counts
        )

    def linked_points(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the points of every matched node, each with its node's centre and match count."""
        nodes = np.flatnonzero(self.links)
        starts = self.base + self.tree.first[nodes]
        sizes = self.tree.size[nodes]
        return (
            ranges(starts, sizes),
            np.repeat(starts, sizes),
            np.repeat(self.links[nodes], sizes),
        )


def _rowwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity, bit-identical for any argument order or batching."""
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _candidate_pair_mask(
    left: _TraversalState,
    rows: np.ndarray,
    right: _TraversalState,
    columns: np.ndarray,
    max_distance: float,
) -> np.ndarray:
    """Return a mask of node pairs whose centres are within ``max_distance`` plus both radii.

    The bound is squared and expanded so that a single matrix multiplication tests all pairs.
    """
    left_bound = left.tree.radius[rows] + max_distance
    right_bound = right.tree.radius[columns]
    left_terms = [
        left.units[left.tree.first[rows]],
        left_bound,
        left_bound**2 / 2,
        np.ones(len(rows)),
    ]
    right_terms = [
        right.units[right.tree.first[columns]],
        right_bound,
        np.ones(len(columns)),
        right_bound**2 / 2,
    ]
    return np.column_stack(left_terms) @ np.column_stack(right_terms).T >= 1


def _traverse_node_pairs(
    left: _TraversalState,
    rows: np.ndarray,
    right: _TraversalState,
    columns: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Resolve candidate pairs of the nodes in ``rows`` and ``columns``; yield matched centres."""
    max_distance = cosine_to_distance(threshold)
    candidates = candidates & _candidate_pair_mask(
        left, rows, right, columns, max_distance + 2 * DISTANCE_TOLERANCE
    )
    active_rows = candidates.any(axis=1)
    active_columns = candidates.any(axis=0)
    rows = rows[active_rows]
    columns = columns[active_columns]
    candidates = candidates[active_rows][:, active_columns]

    left_centres = left.tree.first[rows]
    right_centres = right.tree.first[columns]
    distances = np.sqrt(
        np.maximum(2 - 2 * (left.units[left_centres] @ right.units[right_centres].T), 0)
    )
    left_radius = left.tree.radius[rows, None]
    right_radius = right.tree.radius[columns]
    margin = left_radius + right_radius + DISTANCE_TOLERANCE
    candidates = candidates & (distances <= max_distance + margin)
    matched = candidates & (distances <= max_distance - margin)
    candidates &= ~matched

    left_is_leaf = left.tree.size[rows, None] == 1
    right_is_leaf = right.tree.size[columns] == 1
    borderline = candidates & left_is_leaf & right_is_leaf
    for row in np.flatnonzero(borderline.any(axis=1)):
        vectors = right.tree.vectors[right_centres[borderline[row]]]
        matched[row, borderline[row]] = (
            _rowwise_cosines(left.tree.vectors[left_centres[[row]]], vectors)
            >= threshold
        )
    if matched.any():
        left.links[rows] += matched @ right.tree.size[columns]
        right.links[columns] += left.tree.size[rows] @ matched
        row, column = np.nonzero(matched)
        yield left.base + left_centres[row], right.base + right_centres[column]

    # For each unresolved pair, expand the node with the larger radius.
    candidates &= ~borderline
    expand_left = ~left_is_leaf & (right_is_leaf | (left_radius >= right_radius))
    yield from _expand_row_nodes(
        left, rows, right, columns, candidates & expand_left, threshold
    )
    yield from _expand_row_nodes(
        right, columns, left, rows, (candidates & ~expand_left).T, threshold
    )


def _expand_row_nodes(
    left: _TraversalState,
    rows: np.ndarray,
    right: _TraversalState,
    columns: np.ndarray,
    candidates: np.ndarray,
    threshold: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    active_rows = np.flatnonzero(candidates.any(axis=1))
    children, parents = left.children_of(rows[active_rows])
    # Sort by radius before tiling: one large node stops most of a tile's columns from being pruned.
    radius_order = np.argsort(left.tree.radius[children], kind="stable")
    children = children[radius_order]
    parents = parents[radius_order]
    for start in range(0, len(children), _TILE_SIZE):
        tile = candidates[active_rows[parents[start : start + _TILE_SIZE]]]
        active_columns = tile.any(axis=0)
        nodes = children[start : start + _TILE_SIZE]
        yield from _traverse_node_pairs(
            left,
            nodes,
            right,
            columns[active_columns],
            tile.compress(active_columns, axis=1),
            threshold,
        )


def traverse(
    left: CoverTree, right: CoverTree, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Match all point pairs across two trees whose cosine similarity is at least ``threshold``.

    Return each point's match count and the lowest point index in its connected component, with the
    points of ``left`` followed by those of ``right``. A node pair is pruned if its radii rule out
    any match, and matched in bulk if they guarantee that all points match, so a cluster of
    near-duplicates is never expanded into individual pairs.
    """
    states = _TraversalState(left, 0), _TraversalState(right, len(left.ids))
    num_points = len(left.ids) + len(right.ids)
    labels = np.arange(num_points)
    root_node = np.zeros(1, np.int64)
    candidates = np.ones((1, 1), bool)
    for centres, matched_centres in _traverse_node_pairs(
        states[0], root_node, states[1], root_node, candidates, threshold
    ):
        labels = roots(num_points, labels[centres], labels[matched_centres])[labels]
    points, centres, match_counts = map(
        np.concatenate, zip(*(state.linked_points() for state in states))
    )
    labels = roots(num_points, labels[points], labels[centres])[labels]
    return np.bincount(points, match_counts, num_points).astype(np.int64), labels
