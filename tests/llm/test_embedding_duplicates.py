"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from starloom.llm.binary_codes import fit_coder, fit_itq_rotation
from starloom.llm.embedding_duplicates import (
    EmbeddingDedupConfig,
    split_buckets_into_blocks,
    find_embedding_components,
)
from starloom.llm.vector_cliques import find_cliques
from starloom.sources.tables import create_small_df
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import CLUSTER_LIKE_SETTINGS, assert_same_rows, to_tuples, settings


def make_embeddings_df(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_small_df(
            spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
        )
    )


def make_clustered_vectors(shift: float) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors of varying norm, clustered near the threshold, with one large cluster and exact duplicates."""
    rng = np.random.default_rng(1)
    cluster_ids = np.concatenate([np.zeros(200, int), rng.integers(1, 150, 400)])
    vectors = rng.normal(size=(150, 32))[cluster_ids] + rng.normal(
        size=(600, 32)
    ) * rng.uniform(0.02, 0.2, (600, 1))
    vectors = ((vectors + shift) * rng.uniform(0.1, 9, (600, 1))).astype(np.float32)
    vectors[:40] = vectors[0]
    return vectors, rng.integers(0, 2, 600)


@pytest.mark.parametrize(
    "shift, block_vectors, changes",
    [(0, 512, {}), (0, 16, CLUSTER_LIKE_SETTINGS), (2, 512, {})],
)
def test_high_recall_against_brute_force_with_no_edges_below_threshold(
    spark, shift, block_vectors, changes
):
    vectors, labels = make_clustered_vectors(shift)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    with settings(spark, changes):
        embeddings = make_embeddings_df(
            spark, list(zip(range(600), vectors.tolist(), labels.tolist()))
        )
        actual = np.array(
            sorted(
                to_tuples(
                    find_embedding_components(
                        embeddings, EmbeddingDedupConfig(block_vectors=block_vectors)
                    )
                )
            )
        )
    assert (actual[:, 1] <= adjacency.sum(axis=1)).all() and actual[
        :, 1
    ].sum() >= 0.995 * adjacency.sum()
    assert np.mean(actual[:, 2] == list(components.values())) >= 0.995
    assert (actual[:, 3] == (actual[:, 0] == actual[:, 2])).all()


def test_dense_clusters_with_outliers_match_brute_force(spark):
    rng = np.random.default_rng(4)
    cluster_ids = np.concatenate(
        [np.zeros(200, int), np.ones(100, int), np.arange(2, 302)]
    )
    noise = np.where(rng.random((600, 1)) < 0.8, 0.03, rng.uniform(0.08, 0.2, (600, 1)))
    vectors = (
        rng.normal(size=(302, 32))[cluster_ids] + rng.normal(size=(600, 32)) * noise
    )
    vectors[:20], labels = vectors[0], (np.arange(600) % 3 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    components = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        embeddings = make_embeddings_df(
            spark, list(zip(range(600), vectors.tolist(), labels.tolist())), "double"
        )
        actual = find_embedding_components(
            embeddings,
            EmbeddingDedupConfig(recall=1, block_vectors=16, crowd_vectors=24),
        )
        expected = zip(range(600), adjacency.sum(axis=1).tolist(), components.values())
        assert_same_rows(actual.drop("kept"), list(expected))


def test_clique_contains_only_vectors_within_half_threshold_angle_of_centre(spark):
    angles = np.arccos(0.98) * np.array([0, 0.49, -0.49, 0.51, -0.51])
    rows = [
        (vec_id, 1, [np.cos(angle), np.sin(angle)], 7)
        for vec_id, angle in enumerate(angles)
    ]
    rows += [(8, 1, [1.0, 0.0, 0.0], 9), (9, 1, [-1.0, 0.0, 0.0], 9)]
    clusters = create_small_df(
        spark,
        rows,
        "vec_id bigint, copies bigint, embedding array<double>, crowd bigint",
    )
    assert_same_rows(find_cliques(clusters, 0.98), [(0, 1, 7), (1, 1, 7), (2, 1, 7)])


def test_clique_members_are_compared_only_with_non_member_blocks(spark):
    members = spark.range(2000).selectExpr(
        "id AS vec_id", "id div 1000 AS bucket", "if(id < 5, NULL, 7L) AS clique"
    )
    comparison_counts = (
        split_buckets_into_blocks(members, 10)
        .groupBy("bucket", "clique", "faced")
        .count()
    )
    assert_same_rows(comparison_counts, [(0, 7, 1, 995), (0, None, 101, 5)])


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)
    initial, fitted = (
        points @ fit_itq_rotation(points, np.random.default_rng(3), iterations)
        for iterations in (0, 25)
    )
    assert np.linalg.norm(np.sign(fitted) - fitted) < np.linalg.norm(
        np.sign(initial) - initial
    )

    unit_vectors = (points + 1) / np.linalg.norm(points + 1, axis=1, keepdims=True)
    coder = fit_coder(unit_vectors, 12, threshold=0.98, recall=0.99)
    bits = coder.keys(unit_vectors)[:, :, None] >> np.arange(12) & 1
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06


def test_edge_case_vectors_produce_documented_results(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(100 + index, vector, 1) for index, vector in enumerate(invalid_vectors)]
    rows += [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [3e300, 4e300], 1),
        (3, [3e-300, 4e-300], 1),
        (3, None, 1),
    ]
    rows += [
        (4, [3.0, 4.0], None),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], 2),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(7, [3.0, 4.0, 0.0], 1), (8, [3.0, 4.0, 1e-9], 1), (9, [-3.0, -4.0], 1)]
    expected = [(1, 2, 1), (2, 2, 1), (3, 2, 1), (7, 1, 7), (8, 1, 7)]
    expected += [
        (singleton_id, 0, singleton_id)
        for singleton_id in (4, 5, 6, 9, *range(100, 100 + len(invalid_vectors)))
    ]
    assert_same_rows(
        find_embedding_components(make_embeddings_df(spark, rows, "double")).drop(
            "kept"
        ),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [2.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert_same_rows(
        find_embedding_components(make_embeddings_df(spark, rows)),
        [(1, 0, 1, True)] * len(rows),
    )
