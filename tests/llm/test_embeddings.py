"""Tests for cover tree invariants, exact similarity search and embedding clustering."""

from __future__ import annotations

import numpy as np
import pytest

from sponsorlens.llm.cover_tree import (
    CoverTree,
    VectorSet,
    build_ancestor_matrix,
    cosine_to_distance,
    find_similar_pairs,
)
from sponsorlens.llm.embeddings import cluster_embeddings
from sponsorlens.operators.tables import create_summary_df
from tests.builders import collect_sorted
from tests.llm import corpora


def generate_clustered_vectors(seed: int, width: int, count: int = 300) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(width).normal(size=(12, width))[
        rng.integers(12, size=count)
    ]
    noise_scale = rng.choice([0, 1e-9, 0.05, 0.25, 2], size=(count, 1))
    return (centers + noise_scale * rng.normal(size=(count, width))) * rng.choice(
        [1, 3], (count, 1)
    )


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


@pytest.mark.parametrize("width", [2, 5, 64])
def test_levels_satisfy_nesting_covering_and_separation(width):
    vectors = generate_clustered_vectors(0, width)
    distances = cosine_to_distance(cosines(vectors, vectors))
    indices = np.arange(len(vectors))
    levels = build_ancestor_matrix(VectorSet(vectors)).T

    for depth, (parents, children) in enumerate(zip(levels, levels[1:-1])):
        assert (children[parents] == parents).all() and (
            parents[children] == parents
        ).all()
        assert distances[indices, children].max() <= 0.5**depth + 1e-6
        sibling_mask = (parents[:, None] == parents) & (children[:, None] != children)
        assert (
            distances[np.ix_(children, children)][sibling_mask] > 0.5**depth - 1e-6
        ).all()


@pytest.mark.parametrize("min_cosine", [-0.5, 0.6, 0.95, 0.99999])
@pytest.mark.parametrize("width", [1, 3, 64])
def test_dual_tree_traversal_matches_brute_force(width, min_cosine):
    left = generate_clustered_vectors(1, width)
    right = generate_clustered_vectors(2, width, 150)
    trees = CoverTree(VectorSet(left)), CoverTree(VectorSet(right))

    actual = [
        [i, j]
        for i, neighbors in find_similar_pairs(*trees, min_cosine)
        for j in neighbors
    ]

    assert sorted(actual) == np.argwhere(cosines(left, right) >= min_cosine).tolist()


def test_traversal_prunes_most_pairs_in_low_dimensions(monkeypatch):
    tree = CoverTree(VectorSet(np.random.default_rng(0).normal(size=(3000, 3))))
    pair_counts = []
    original_cosines = VectorSet.cosines

    def cosines_spy(self, rows, other, columns):
        pair_counts.append(len(rows) * len(columns))
        return original_cosines(self, rows, other, columns)

    monkeypatch.setattr(VectorSet, "cosines", cosines_spy)
    list(find_similar_pairs(tree, tree, 0.999))

    assert sum(pair_counts) < 0.05 * 3000**2


@pytest.mark.parametrize(
    ("session", "width", "block_size"), [("spark", 64, 8192), ("spark_at_scale", 6, 16)]
)
def test_clusters_match_brute_force(request, session, width, block_size):
    vectors = generate_clustered_vectors(3, width).astype(np.float32).astype(float)
    edges = np.argwhere(np.triu(cosines(vectors, vectors) >= 0.95, 1)).tolist()
    expected = corpora.reference_clusters(range(len(vectors)), edges)
    df = create_summary_df(
        request.getfixturevalue(session),
        enumerate(vectors.tolist()),
        "vec_id bigint, embedding array<float>",
    )

    result_df = cluster_embeddings(df, block_size=block_size)

    assert collect_sorted(result_df) == [
        (i, *expected[i], expected[i][1] == i) for i in expected
    ]


def test_clustering_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors))
    rows += [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    rows += [
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_summary_df(spark, rows, "vec_id bigint, embedding array<double>")

    actual = collect_sorted(cluster_embeddings(corpora.with_colliding_columns(df)))

    assert actual[:12] == [(i, 0, i, True) for i in range(12)]
    assert actual[12:] == [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
        (24, 0, 24, True),
    ]
