"""Tests for cover trees and embedding deduplication, checked against the full cosine similarity matrix."""

import numpy as np
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    reference_components,
    with_conflicting_columns,
)
from tests.measure import work_done
from tillwise.llm.cover_tree import LEVELS, CoverTree, DualTraversal, build_tree_layout
from tillwise.llm.embedding_dedup import with_duplicate_groups
from tillwise.llm.vectors import normalize_rows
from tillwise.session import create_small_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(seed, num_rows, dimension):
    """Generate clustered unit vectors with varying noise. One cluster holds about a third of the rows."""
    rng = np.random.default_rng(seed)
    centres = normalize_rows(rng.normal(size=(num_rows // 10, dimension)))
    cluster_ids = np.where(
        rng.random(num_rows) < 1 / 3, 0, rng.integers(len(centres), size=num_rows)
    )
    noise = rng.choice([0, 0.01, 0.1, 0.3, 0.5], size=(num_rows, 1)) * normalize_rows(
        rng.normal(size=(num_rows, dimension))
    )
    return normalize_rows(centres[cluster_ids] + noise)


def build_cover_tree(points):
    order, levels = build_tree_layout(points)
    return CoverTree(points[order], levels)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_vectors(0, 700, 5)
    order, levels = build_tree_layout(points)
    points, indices = points[order], np.arange(len(points))
    assert sorted(order) == list(indices)
    for level in range(1, LEVELS + 1):
        radius = 2 * 0.5**level
        centre, parent = (
            np.maximum.accumulate(np.where(levels <= depth, indices, 0))
            for depth in (level, level - 1)
        )
        assert np.linalg.norm(points - points[centre], axis=1).max() <= radius + 1e-9
        nodes = np.unique(centre)
        siblings = (parent[nodes, None] == parent[nodes]) & (nodes[:, None] != nodes)
        assert (
            np.linalg.norm(points[nodes, None] - points[nodes], axis=2)[siblings]
            > radius - 1e-9
        ).all()


@pytest.mark.parametrize(
    ("dimension", "threshold"), [(2, 0.9), (3, 0.999), (8, 0.5), (64, 0.9), (16, -0.2)]
)
def test_traversal_matches_brute_force(dimension, threshold):
    points = make_clustered_vectors(dimension, 1300, dimension)
    left = build_cover_tree(points[:700])
    right = build_cover_tree(points[700:])
    adjacency = left.points @ right.points.T >= threshold
    traversal = DualTraversal(left, right, threshold)
    assert traversal.links.tolist() == [*adjacency.sum(axis=1), *adjacency.sum(axis=0)]
    assert dict(enumerate(traversal.roots)) == reference_components(
        range(1300), (np.argwhere(adjacency) + [0, 700]).tolist()
    )


def test_traversal_prunes_most_pairs_in_low_dimensions():
    tree = build_cover_tree(
        normalize_rows(np.random.default_rng(0).normal(size=(8000, 2)))
    )
    assert DualTraversal(tree, tree, 0.9).compared < 8000**2 / 3


@pytest.mark.parametrize(("dimension", "max_centres"), [(3, 64), (32, 64), (32, 2)])
def test_groups_and_counts_are_exact_across_cells_and_blocks(
    spread_spark, dimension, max_centres
):
    unit_vectors = make_clustered_vectors(1, 900, dimension)
    df = create_small_dataframe(
        spread_spark,
        enumerate((unit_vectors * np.arange(1, 901)[:, None]).tolist()),
        SCHEMA,
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_components(range(900), np.argwhere(adjacency).tolist())
    result = with_duplicate_groups(
        df, block_values=64 * dimension, max_centres=max_centres
    ).drop("embedding")
    assert sorted(result.collect()) == [
        (i, adjacency[i].sum() - 1, root, i == root) for i, root in roots.items()
    ]


def test_large_near_duplicate_cluster_is_linked_without_quadratic_shuffle(spark):
    points = np.random.default_rng(2).normal(size=(30_000, 32))
    points[300:] = points[300] + 0.01 * points[300:]
    df = create_small_dataframe(spark, enumerate(points.tolist()), SCHEMA)
    with work_done(spark) as metrics:
        link_counts = (
            with_duplicate_groups(df, block_values=100 * 32)
            .groupBy("n_links")
            .count()
            .collect()
        )
    assert dict(link_counts) == {0: 300, 29_699: 29_700}
    assert metrics.rows_shuffled < 6 * len(points)


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-300, 0.0]),
        (4, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [1.0, 0.0, 0.0],
    ]
    df = with_conflicting_columns(
        create_small_dataframe(
            spark,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])],
            SCHEMA,
        )
    )
    result = with_duplicate_groups(df)
    expected = [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (None, 0, None, True),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 17))]
    assert result.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "n_links",
        "component_id",
        "kept",
    ]
    assert sorted(((row[0], *row[-3:]) for row in result.collect()), key=str) == sorted(
        expected, key=str
    )
    assert with_duplicate_groups(df.limit(0)).count() == 0


def test_similarity_threshold_is_inclusive():
    left = build_cover_tree(np.array([[1.0, 0, 0, 0]]))
    right = build_cover_tree(np.array([[0.5] * 4, [0.5] * 4]))
    assert DualTraversal(left, right, 0.5).links.tolist() == [2, 1, 1]
    assert DualTraversal(left, right, np.nextafter(0.5, 1)).links.tolist() == [0, 0, 0]


def test_threshold_comparison_resolves_differences_below_float32_precision():
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    cosines = 0.9 + rng.choice([-1e-12, 1e-12], size=(200, 1))
    left = build_cover_tree(basis[:200])
    right = build_cover_tree(
        cosines * basis[:200] + np.sqrt(1 - cosines**2) * basis[200:]
    )
    assert (
        DualTraversal(left, right, 0.9).links[:200].tolist()
        == (cosines[:, 0] > 0.9).tolist()
    )
