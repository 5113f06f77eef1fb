"""Tests for near-duplicate detection on embedding vectors."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import sort_rows, values
from timbrel.llm.embedding_dedup import (
    HashFamily,
    collision_probability,
    find_near_vectors,
)
from timbrel.runtime import create_local_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def rotate_to_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def get_actual_and_expected(spark, vectors: list, **settings) -> tuple[dict, dict]:
    vectors_by_id = dict(
        enumerate(
            np.random.default_rng(0).permutation(np.array(vectors, np.float32)).tolist()
        )
    )
    result = find_near_vectors(
        create_local_dataframe(spark, vectors_by_id.items(), SCHEMA), **settings
    ).collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    return {
        row.vec_id: (row.n_links, row.component_id) for row in result
    }, brute_force.near_vectors(vectors_by_id, 0.95)


def test_duplicates_tiled_dense_cluster_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(200, 32)))
    vectors += [vectors[0]] * 100 + [
        rotate_to_cosine(vectors[0], 0.975, rng) * 7 for _ in range(100)
    ]
    for _ in range(30):
        vectors.append(rotate_to_cosine(vectors[-1], 0.96, rng))
    actual, expected = get_actual_and_expected(
        spark, vectors, miss_probability=1e-8, block_rows=24
    )
    assert actual == expected


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = list(rng.normal(size=(1000, 64)))
    rotated_vectors = [
        rotate_to_cosine(base, 0.9501 if i % 2 else 0.9499, rng)
        for i, base in enumerate(base_vectors)
    ]
    actual, expected = get_actual_and_expected(spark, base_vectors + rotated_vectors)
    assert all(actual[vec_id][0] <= expected[vec_id][0] for vec_id in expected)
    assert sum(n_links for n_links, _ in actual.values()) >= 0.99 * 1000


def test_hash_table_batch_size_does_not_affect_results_even_with_missed_pairs(spark):
    rng = np.random.default_rng(3)
    base_vectors = list(rng.normal(size=(200, 16)))
    vectors = base_vectors + [
        rotate_to_cosine(base, 0.951, rng) for base in base_vectors
    ]
    multi_batch_result, expected = get_actual_and_expected(
        spark, vectors, miss_probability=0.1, tables_at_once=2
    )
    single_batch_result, _ = get_actual_and_expected(
        spark, vectors, miss_probability=0.1, tables_at_once=100
    )
    assert multi_batch_result == single_batch_result != expected


@pytest.mark.parametrize("vectors", [0, 1000, 10**6, 10**10])
def test_miss_probability_meets_target_at_any_dataset_size(vectors):
    family = HashFamily.design(vectors, 0.95, 1e-3, seed=0)
    table_collision_probability = (
        collision_probability(math.sqrt(0.1), family.width) ** family.projections
    )
    assert 3e-4 < (1 - table_collision_probability) ** family.tables <= 1e-3


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [1e-40, -0.0]),
        (12, [3e38, 1e37]),
        (13, [1.0, 0.0, 0.0]),
    ]
    input_df = create_local_dataframe(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])], SCHEMA
    )
    result_df = find_near_vectors(
        input_df.selectExpr("*", "1 AS vector", "2 AS node", "3 AS kept")
    )
    assert values(result_df, "*") == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in [*range(8), 13, None]]
        + [(10, 3, 10, True), (10, 3, 10, True), (11, 3, 10, False), (12, 3, 10, False)]
    )


def test_empty_input(spark):
    assert find_near_vectors(create_local_dataframe(spark, [], SCHEMA)).collect() == []
