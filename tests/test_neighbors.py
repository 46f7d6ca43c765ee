"""Tests for the k-nearest-neighbour join, checked against a brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from modelyard.arrays import matrix_to_list_array
from modelyard.operators import neighbors
from modelyard.plans import explanations, explanations_sql
from modelyard.runtime import create_local_df
from tests import odd_tables as odd
from tests.support import (
    read_added_rows,
    assert_table_equal,
    get_data_dir,
    write_source_table,
    measure_peak_memory,
    run,
    run_duckdb_query,
    values,
)


def _make_vectors_df(spark, id_col, vectors):
    rows = (
        {id_col: row_id, "features": vector} for row_id, vector in enumerate(vectors)
    )
    return create_local_df(spark, rows, f"{id_col} bigint, features array<double>")


def _brute_force_knn(queries, index, k):
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(index - query, axis=1).round(6)
        for rank, neighbor_id in enumerate(np.argsort(distances, kind="stable")[:k], 1):
            yield query_id, rank, neighbor_id, distances[neighbor_id]


def _make_clustered_points(rng):
    points = rng.normal(0, 8, (9, 12))[rng.integers(9, size=700)] + rng.normal(
        size=(700, 12)
    )
    points[::3] = points[0]
    return points[:100], points[100:]


def _make_ties_far_from_origin(rng):
    grid = 1e4 + rng.integers(6, size=(400, 2)) + rng.normal(0, 1e-8, (400, 2))
    return grid[:60] + 0.5, grid


def _make_fewer_than_k_points(rng):
    return rng.normal(size=(5, 3)), rng.normal(size=(2, 3))


@pytest.mark.parametrize(
    "make",
    [_make_clustered_points, _make_ties_far_from_origin, _make_fewer_than_k_points],
)
def test_knn_join_matches_brute_force(spark, monkeypatch, make):
    monkeypatch.setattr(neighbors, "TILE_ROWS", 16)
    queries, index = make(np.random.default_rng(3))
    knn_df = neighbors.nearest_neighbors(
        _make_vectors_df(spark, "query_id", queries),
        _make_vectors_df(spark, "neighbor_id", index),
        k=3,
    )
    actual = values(knn_df, "query_id", "place", "neighbor_id", "distance")
    assert actual == list(_brute_force_knn(queries, index, 3))


@pytest.mark.parametrize("broadcast_digests", [0, 1000])
def test_knn_join_is_exact_across_regions_with_duplicate_ids(
    spark, monkeypatch, broadcast_digests
):
    """Duplicate index rows count as separate neighbours; duplicate queries each get results."""
    monkeypatch.setattr(neighbors, "TILE_ROWS", 200)
    monkeypatch.setattr(neighbors, "BROADCAST_DIGESTS", broadcast_digests)
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(500, 6))
    index = rng.normal(size=(400, 6))
    queries[::7] = index[::5] = index[0]
    knn_df = neighbors.nearest_neighbors(
        _make_vectors_df(spark, "query_id", queries).union(
            _make_vectors_df(spark, "query_id", queries[:40])
        ),
        _make_vectors_df(spark, "neighbor_id", index).union(
            _make_vectors_df(spark, "neighbor_id", index[:40])
        ),
        k=3,
    )
    ids = sorted([*range(400), *range(40)])
    expected = [
        (q, rank, ids[row], d)
        for q, rank, row, d in _brute_force_knn(queries, index[ids], 3)
    ]
    actual = values(knn_df, "query_id", "place", "neighbor_id", "distance")
    assert actual == sorted(expected + expected[: 40 * 3])


def test_vectors_are_shuffled_once_per_region_and_only_duplicates_are_ranked(
    spark, monkeypatch
):
    shuffled_rows = {"apply_to_tiles": 0, "top_k": 0, "first_per_key": 0}

    def make_spy(name, shuffle_fn):
        def spy(df, *args):
            shuffled_rows[name] += df.count() if "features" in df.columns else 0
            return shuffle_fn(df, *args)

        return spy

    for name in shuffled_rows:
        monkeypatch.setattr(neighbors, name, make_spy(name, getattr(neighbors, name)))
    rng = np.random.default_rng(5)
    queries = rng.normal(size=(50, 12))
    index = rng.normal(size=(400, 12))
    queries[:2], index[:10] = queries[0], index[0]
    knn_df = neighbors.nearest_neighbors(
        _make_vectors_df(spark, "query_id", queries),
        _make_vectors_df(spark, "neighbor_id", index),
        k=3,
    )
    assert knn_df.count() == 150
    assert shuffled_rows == {"apply_to_tiles": 2 * 49, "top_k": 10, "first_per_key": 2}


def test_search_region_filters_by_cell_and_distance_bound():
    queries = pa.table(
        {"query_id": [7], "features": [[0.0]], "bound": [2.0], "cells": [[0, 2]]}
    )
    features = [[1.0], [0.5], [2.0], [3.0]]
    members = pa.table(
        {"neighbor_id": range(4), "features": features, "cell": [0, 1, 2, 2]}
    )
    assert neighbors._search_region(queries, members, 3)["neighbor_id"].to_pylist() == [
        0,
        2,
    ]
    assert len(neighbors._search_region(queries[:0], members, 3)) == 0
    assert len(neighbors._search_region(queries, members[:0], 3)) == 0


def test_search_tile_memory_is_bounded_when_all_distances_tie():
    queries = pa.table(
        {"query_id": range(100), "features": matrix_to_list_array(np.zeros((100, 74)))}
    )
    members = pa.table(
        {
            "neighbor_id": range(4000),
            "features": matrix_to_list_array(np.ones((4000, 74))),
        }
    )
    assert (
        neighbors._search_tile(queries, members, 3)["neighbor_id"].to_pylist()
        == [0, 1, 2] * 100
    )
    assert (
        measure_peak_memory(lambda: neighbors._search_tile(queries, members, 3))
        < 40 << 20
    )


def test_empty_index_returns_no_neighbors(spark):
    queries_df = _make_vectors_df(spark, "query_id", [[1.0]])
    index_df = _make_vectors_df(spark, "neighbor_id", [])
    assert neighbors.nearest_neighbors(queries_df, index_df, k=3).isEmpty()


def test_select_exemplars_picks_lowest_neighbor_id(spark):
    knn_df = spark.createDataFrame(
        [(1, 9, 1), (1, 4, 2), (1, 7, 3)], "query_id int, neighbor_id int, place int"
    )
    assert values(neighbors.select_exemplars(knn_df), "nearest_id", "exemplar_id") == [
        (9, 4)
    ]


def test_approximate_knn_join_has_high_recall(spark, odd_dir):
    for data_dir in (odd_dir, get_data_dir("sf0.01")):
        exact = run_duckdb_query(data_dir, explanations_sql.KNN_JOIN).to_pandas()
        approx = explanations.knn_join_approx(spark, data_dir).toPandas()
        kth_distance = approx.query_id.map(exact.groupby("query_id").distance.max())
        assert len(approx.drop_duplicates(["query_id", "neighbor_id"])) == len(exact)
        assert (approx.distance <= kth_distance).mean() >= 0.95


def test_index_is_served_only_after_build_completes(
    warehouse, odd_dir, stopping_at, monkeypatch
):
    tables = warehouse(odd_dir)
    with stopping_at("neighbor_index"):
        run(explanations.rebuild_neighbor_index, tables)
    assert read_added_rows(tables, "best_model_data", "model_name").isEmpty()

    index_size = run(explanations.rebuild_neighbor_index, tables).count()
    run(explanations.rebuild_neighbor_index, tables)
    (index_run,) = read_added_rows(tables, "experiment_runs", "run_id").collect()
    best_model_df = read_added_rows(tables, "best_model_data", "model_name")
    assert values(best_model_df, "model_name", "run_id", "metric_score") == [
        ("digits_knn", index_run.run_id, 9999.0)
    ]
    assert float(index_run.params["time"]) > 0
    assert tables.read("neighbor_index").count() == index_size

    monkeypatch.delattr(neighbors, "build_index")
    actual = run(explanations.classify_and_explain, tables).toArrow()
    assert_table_equal(
        actual, run_duckdb_query(odd_dir, explanations_sql.CLASSIFY_AND_EXPLAIN)
    )


def test_rebuild_indexes_newly_cataloged_training_file(warehouse):
    source_tables = odd.make_striped_digit_tables(previous_loss=0.0)
    tables = warehouse(
        **source_tables, model_versions=odd.make_edge_case_tables()["model_versions"]
    )
    assert run(explanations.rebuild_neighbor_index, tables).count() == 135
    write_source_table(
        tables,
        "data_info",
        [entry | {"split": "train"} for entry in source_tables["data_info"]],
    )
    assert run(explanations.rebuild_neighbor_index, tables).count() == 180
