"""Tests that quantised dot products prune most candidate pairs with no false negatives."""

import math

import numpy as np
import pytest

from modelyard.llm import embedding_dedup
from modelyard.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_candidate_pairs,
    quantise,
)
from tests.llm import brute_force

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def _collect_groups(groups_df):
    rows = groups_df.collect()
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)
    return {row.vec_id: (row.n_links, row.component_id) for row in rows}


@pytest.mark.parametrize("width", [3, 64, 1100])
def test_error_bound_retains_all_pairs_at_or_above_threshold(width):
    rng = np.random.default_rng(width)
    vectors = rng.standard_cauchy(size=(300, width))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = quantise(vectors)
    assert quantised.codes.dtype == np.int8
    for threshold in np.quantile(cosines, [0.9, 0.99], method="lower"):
        is_candidate = np.zeros(cosines.shape, bool)
        for pairs in find_candidate_pairs(quantised, quantised, threshold):
            is_candidate[pairs] = True
        assert is_candidate[cosines >= threshold].all()
        assert not is_candidate[cosines < threshold - 0.25].any()


@pytest.mark.parametrize("tile_rows", [9, 8192])
def test_groups_and_link_counts_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 16))[rng.integers(12, size=240)] + rng.normal(
        0, 0.3, (240, 16)
    )
    points[::3] = points[0]
    rows = [(n - 5, point.tolist(), n % 5 // 4) for n, point in enumerate(points)]
    groups_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, VECTOR_SCHEMA), tile_rows=tile_rows
    )
    assert _collect_groups(groups_df) == brute_force.cosine_groups(rows)


def test_only_candidates_are_shuffled_across_tiles_at_full_precision(spark):
    points = np.random.default_rng(1).normal(size=(90, 64))
    points[7] = points[3] + 0.05
    rows = [(0, 4, n % 3, n, 1, point.tolist()) for n, point in enumerate(points)]
    tiled_df = spark.createDataFrame(
        rows, ["family", "n_tiles", "tile", "id", "copies", "embedding"]
    )
    candidates_df = embedding_dedup._find_cross_tile_candidates(tiled_df, 0.93).select(
        "low", "high", "tile", "id"
    )
    assert sorted(map(tuple, candidates_df.collect())) == [(0, 1, 0, 3), (0, 1, 1, 7)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [3.0, 4.0], 1)] * 2 + [
        (2, [0.0, 2.0**999], 1),
        (3, [0.0, 2.0**-999], 1),
    ]
    rows += [(4, [3.0, 4.0], None), (5, [3.0, 4.0], None), (None, [3.0, 4.0], 1)]
    rows += [(6, [3.0, 4.0, 0.0], 1), (7, [1.0] * 50_000, 1), (8, [2.0] * 50_000, 1)]
    conflicting_columns = ("0 AS id", "0 AS kept", "0 AS tile")
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", *conflicting_columns
    )
    duplicates = {1: (2, 1), 2: (2, 1), 3: (2, 1), 7: (1, 7), 8: (1, 7)}
    singletons = {vec_id: (0, vec_id) for vec_id, _, _ in rows if vec_id}
    assert (
        _collect_groups(find_near_duplicate_vectors(vectors_df, threshold=0.8))
        == singletons | duplicates
    )
    assert find_near_duplicate_vectors(vectors_df.limit(0)).isEmpty()
