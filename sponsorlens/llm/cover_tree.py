"""Cover trees and dual-tree traversal for cosine similarity search.

Each level covers all points with balls of half the radius of the level above, and every centre
remains a centre on the levels below. See Beygelzimer, Kakade and Langford, "Cover trees for nearest
neighbor" (2006). The metric is the Euclidean (chord) distance between normalised vectors, which
decreases as cosine similarity increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sponsorlens.llm.arrays import find_run_boundaries, expand_spans

# Much larger than the rounding error of a distance, so that pruning never drops a matching pair.
DISTANCE_TOLERANCE = 1e-6

# Below this radius, all points in a ball become leaves, regardless of how close they are.
_MIN_RADIUS = 1 / 64
# Smaller balls cost more to test than their individual points, so they are traversed as leaves.
_MIN_BALL_SIZE = 8
_MATMUL_BATCH_ROWS = 128


class TreeLevel(NamedTuple):
    """The nodes of one level. Each has ``child_counts`` children, starting at ``first_child``."""

    centres: np.ndarray
    radii: np.ndarray
    is_leaf: np.ndarray
    first_child: np.ndarray
    child_counts: np.ndarray


class VectorSet:
    """Finite, non-zero vectors of the same dimension, stored in double precision."""

    def __init__(self, vectors: np.ndarray):
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))

    def __len__(self) -> int:
        return len(self.vectors)

    def cosines(
        self, rows: np.ndarray, other: VectorSet, columns: np.ndarray
    ) -> np.ndarray:
        """Return pairwise cosine similarities between ``rows`` and ``columns`` of ``other``."""
        products = self.vectors[rows] @ other.vectors[columns].T
        products /= np.outer(self.norms[rows], other.norms[columns])
        return products

    def nearest(
        self, rows: np.ndarray, other: VectorSet, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest neighbour among ``columns`` and its distance, for each of ``rows``."""
        neighbours, distances = [], []
        for batch in _iter_row_batches(rows):
            cosines = self.cosines(batch, other, columns)
            neighbours.append(columns[cosines.argmax(axis=1)])
            distances.append(cosine_to_distance(cosines.max(axis=1)))
        return np.concatenate(neighbours), np.concatenate(distances)


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_ancestor_matrix(points: VectorSet) -> np.ndarray:
    """Build a cover tree and return the covering centre of each point (row) per level (column)."""
    point_indices = np.arange(len(points))
    levels = [np.zeros(len(points), np.int64)]
    radius = 1.0
    while radius >= _MIN_RADIUS and (levels[-1] != point_indices).any():
        owners = levels[-1].copy()
        order = np.argsort(levels[-1], kind="stable")
        for start, stop in pairwise(find_run_boundaries(owners[order])):
            if stop - start > 1:
                ball = order[start:stop]
                centres = _build_epsilon_net(points, ball, owners[ball[0]], radius)
                owners[ball], _ = points.nearest(ball, points, centres)
        levels.append(owners)
        radius /= 2
    return np.column_stack([*levels, point_indices])


class CoverTree:
    """A traversable cover tree. Pass precomputed ``ancestors`` to avoid rebuilding it."""

    def __init__(self, points: VectorSet, ancestors: np.ndarray | None = None):
        self.points = points
        raw_ancestors = (
            build_ancestor_matrix(points) if ancestors is None else ancestors
        )
        ancestors = np.column_stack(
            [raw_ancestors[:, 0], *map(_split_small_balls, raw_ancestors.T[1:])]
        )
        order = np.lexsort(ancestors.T[::-1])
        bounds = [find_run_boundaries(owners) for owners in ancestors[order].T]
        self.units = unit_vectors = points.vectors / points.norms[:, None]

        self.levels = []
        for owners, offsets, child_offsets in zip(
            ancestors[order].T, bounds, [*bounds[1:], bounds[-1]]
        ):
            non_centres = np.flatnonzero(owners != order)
            distances = np.zeros(len(order))
            distances[non_centres] = np.linalg.norm(
                unit_vectors[order[non_centres]] - unit_vectors[owners[non_centres]],
                axis=1,
            )
            radii = np.maximum.reduceat(distances, offsets[:-1])
            children = np.searchsorted(child_offsets, offsets)
            self.levels.append(
                TreeLevel(
                    owners[offsets[:-1]],
                    radii,
                    np.diff(offsets) == 1,
                    children[:-1],
                    np.diff(children),
                )
            )

    def level(self, depth: int) -> TreeLevel:
        """Return the level at ``depth``, clamped to the last, where each leaf is its own child."""
        return self.levels[min(depth, len(self.levels) - 1)]

    def children(self, depth: int, nodes: np.ndarray) -> np.ndarray:
        """Return the next-level indices of the children of ``nodes`` at ``depth``."""
        level = self.level(depth)
        return expand_spans(level.first_child[nodes], level.child_counts[nodes])


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``left`` points with their ``right`` matches at ``min_cosine`` or above, each pair once.

    Both trees are traversed together. A pair of nodes is pruned if the distance between their
    centres exceeds the sum of both covering radii and the maximum allowed distance.
    """
    max_distance = cosine_to_distance(min_cosine) + DISTANCE_TOLERANCE
    stack = [(0, 0, np.zeros(1, np.int64))]
    while stack:
        depth, left_node, right_nodes = stack.pop()
        left_level = left.level(depth + 1)
        right_level = right.level(depth + 1)
        right_children = right.children(depth, right_nodes)
        left_children = left.children(depth, np.array([left_node]))
        left_balls = (
            left.units[left_level.centres[left_children]],
            left_level.radii[left_children] + max_distance,
        )
        right_balls = (
            right.units[right_level.centres[right_children]],
            right_level.radii[right_children],
        )
        for idx, overlap_mask in _find_overlapping_balls(*left_balls, *right_balls):
            left_child = left_children[idx]
            candidates = right_children[overlap_mask]
            is_leaf_pair = (
                right_level.is_leaf[candidates] & left_level.is_leaf[left_child]
            )
            right_points = right_level.centres[candidates[is_leaf_pair]]
            [cosines] = left.points.cosines(
                left_level.centres[[left_child]], right.points, right_points
            )
            if len(matches := right_points[cosines >= min_cosine]):
                yield left_level.centres[left_child], matches
            if not is_leaf_pair.all():
                stack.append((depth + 1, left_child, candidates[~is_leaf_pair]))


def _find_overlapping_balls(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each ball that may overlap any of the others, with a mask of those balls.

    For unit centres, ``|u - v| <= a + b`` is equivalent to ``u.v + ab + b^2/2 + (a^2/2 - 1) >= 0``,
    which is a single dot product of vectors augmented with three components. It is computed in
    single precision, with a tolerance for rounding error.
    """
    a, b = radii, other_radii
    left = np.column_stack([centres, a, np.ones_like(a), a * a / 2 - 1]).astype(
        np.float32
    )
    right = (
        np.column_stack([other_centres, b, b * b / 2, np.ones_like(b)])
        .astype(np.float32)
        .T
    )
    tolerance = 20 * len(right) * np.finfo(np.float32).eps
    for batch in _iter_row_batches(np.arange(len(left))):
        overlaps = left[batch] @ right
        for idx in np.flatnonzero(overlaps.max(axis=1) >= -tolerance):
            yield batch[idx], overlaps[idx] >= -tolerance


def _split_small_balls(owners: np.ndarray) -> np.ndarray:
    return np.where(
        np.bincount(owners)[owners] < _MIN_BALL_SIZE, np.arange(len(owners)), owners
    )


def _build_epsilon_net(
    points: VectorSet, ball: np.ndarray, centre: int, radius: float
) -> np.ndarray:
    """Select points more than ``radius`` apart that cover ``ball``, starting with its centre."""
    covering_cosine = 1 - radius * radius / 2
    centres = np.array([centre])
    for batch in _iter_row_batches(ball):
        uncovered = batch[
            points.cosines(batch, points, centres).max(axis=1) < covering_cosine
        ]
        covers_later = np.triu(
            points.cosines(uncovered, points, uncovered) >= covering_cosine, 1
        )
        is_centre = np.ones(len(uncovered), bool)
        for idx in np.flatnonzero(covers_later.any(axis=1)):
            if is_centre[idx]:
                is_centre &= ~covers_later[idx]
        centres = np.concatenate([centres, uncovered[is_centre]])
    return centres


def _iter_row_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(rows), _MATMUL_BATCH_ROWS):
        yield rows[start : start + _MATMUL_BATCH_ROWS]
