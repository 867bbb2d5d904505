"""Tests that LSH finds the same near-duplicate pairs as brute-force comparison and counts each pair once."""

import math

import numpy as np
import pytest

from finclose.llm import queries
from finclose.llm.cross_polytope import (
    CrossPolytopeLSH,
    from_sketches,
    l2_normalise,
    to_sketches,
)
from finclose.llm.embedding_dedup import find_near_duplicate_vectors
from tests.llm.corpus import reference_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def embeddings(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return [
        (vec_id, degree, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    ]


@pytest.mark.parametrize(("dimensions", "tile"), [(64, 1024), (100, 16)])
def test_matches_brute_force_near_threshold_with_skew_and_exact_duplicates(
    spark, without_broadcasts, dimensions, tile
):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(80, dimensions))[
        np.append(rng.integers(80, size=700), [0] * 200)
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.05, 0.25, 0.3], (900, 1)
    )
    vectors = (vectors * rng.choice([1, 1, 1e-30, 1e30], (900, 1))).astype(np.float32)
    rows = list(
        zip(
            rng.permutation(900).tolist(),
            vectors.tolist(),
            rng.integers(2, size=900).tolist(),
            strict=True,
        )
    )
    result = find_near_duplicate_vectors(
        embeddings(spark, rows), recall=1 - 1e-7, tile=tile
    )
    assert_same_rows(collect_tuples(result), brute_force_dedup(rows))


@pytest.mark.parametrize("rotations", [1, 2, 3])
def test_lsh_reaches_target_recall_on_sparse_pairs_at_threshold(rotations):
    rng = np.random.default_rng(5)
    sparse, orthogonal = np.zeros((2, 3000, 64))
    sparse[:, :4], orthogonal[:, 4:] = rng.normal(size=(3000, 4)), rng.normal(
        size=(3000, 60)
    )
    neighbours = 0.93 * l2_normalise(sparse) + math.sqrt(1 - 0.93**2) * l2_normalise(
        orthogonal
    )
    lsh = CrossPolytopeLSH(rotations, probes=2)
    collided = np.zeros(3000, bool)
    for table in range(lsh.tables_for(0.99, 0.93, 64)):
        left = lsh.buckets(l2_normalise(sparse), table)
        right = lsh.buckets(neighbours, table)
        collided |= ((left == right[:, :1]) | (right == left[:, :1])).any(axis=1)
    assert collided.mean() >= 0.98
    unrelated_buckets = lsh.buckets(l2_normalise(rng.normal(size=(3000, 64))), 0)[:, 0]
    assert (unrelated_buckets[1:] == unrelated_buckets[:-1]).mean() < 0.02


@pytest.mark.parametrize("dimensions", [1, 3, 64, 300])
def test_sketch_angles_are_within_error_bounds(dimensions):
    unit_vectors = l2_normalise(
        np.random.default_rng(dimensions).standard_cauchy((300, dimensions))
    )
    reconstructed, errors = from_sketches(to_sketches(unit_vectors))
    exact_angles, approx_angles = (
        np.arccos((vectors @ vectors.T).clip(-1, 1))
        for vectors in (unit_vectors, reconstructed)
    )
    assert (
        np.abs(exact_angles - approx_angles) <= errors[:, None] + errors
    ).all() and errors.max() <= math.radians(12)


def test_handles_invalid_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [-1.0, -2.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (None, 0, None, True)
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [2.0, 4.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, rows))
    )
    assert_same_rows(
        collect_tuples(result), [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    )
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_books):
    expected = brute_force_dedup(
        collect_tuples(queries.read_corpus_table(spark, sample_books, "embeddings"))
    )
    assert_same_rows(
        collect_tuples(queries.near_duplicate_embeddings(spark, sample_books)), expected
    )
