"""Tests for lookup joins, tiled joins, upserts and tree aggregation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from modelyard.operators import joins, partials
from modelyard.operators.merge import upsert
from tests.support import assert_table_equal, get_physical_plan, settings, values


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(0, 3000, 1, 4).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("limit", [100, joins.BROADCAST_BYTES])
def test_lookup_join_matches_plain_join_at_any_broadcast_threshold(
    spark, skewed, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    lookup_df = spark.range(1000).selectExpr(
        "id AS key", "string(id) AS name", "array(id) AS more"
    )
    joined_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert_table_equal(
        joined_df.toArrow(), skewed.join(lookup_df, "key", how).toArrow()
    )


def test_skewed_and_null_keys_are_spread_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    joined_df = joins.join_lookup(
        skewed, spark.range(1000).selectExpr("id AS key", "1 AS one"), ["key"]
    )
    assert get_physical_plan(joined_df).count("Range (0, 3000") == 1
    hot_keys_df = joined_df.withColumn("task", F.spark_partition_id()).where(
        "key = 7 OR key IS NULL"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "61"}):
        assert max(values(hot_keys_df.groupBy("key", "task").count(), "count")) == 250


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    left_df = spark.range(500).selectExpr("id", "if(id < 490, 0, id % 2 + 1) AS key")
    right_df = spark.range(300).selectExpr("id AS other", "if(id < 297, 0L, 1L) AS key")

    def count_tile_rows(left, right):
        return pa.table({"a": [len(left)], "b": [len(right)]})

    tiled_df = joins.apply_to_tiles(
        left_df,
        right_df,
        "key",
        ("id", "other"),
        100,
        count_tile_rows,
        "a long, b long",
    )
    tile_sizes = values(tiled_df, "a", "b")
    assert sum(n_left * n_right for n_left, n_right in tile_sizes) == 490 * 297 + 5 * 3
    assert max(map(max, tile_sizes)) < 150


def test_upsert_updates_only_selected_columns_when_condition_holds(spark):
    schema = "key string, score int, note string"
    target_df = spark.createDataFrame(
        [("a", 2, "old"), ("b", 2, "old"), ("c", None, None)], schema
    )
    source_df = spark.createDataFrame(
        [("a", 1, "new"), ("b", 3, "new"), ("d", 9, "new")], schema
    )
    merged_df = upsert(
        target_df,
        source_df,
        ["key"],
        update=["score"],
        when=lambda old, new: new.score < old.score,
    )
    assert values(merged_df, *merged_df.columns) == [
        ("a", 1, "old", "updated"),
        ("b", 2, "old", "kept"),
        ("c", None, None, "kept"),
        ("d", 9, "new", "inserted"),
    ]


def test_tree_aggregation_handles_multiple_levels_and_task_retries(spark, monkeypatch):
    monkeypatch.setattr(partials, "FAN_IN", 2)

    def summarize_partition(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        if TaskContext.get().attemptNumber() == 0 and ids[0] == 0:
            raise RuntimeError("this task is lost on purpose")
        return {1: np.array([len(ids), ids.sum()]), 2: np.ones(1)}

    totals = partials.sum_over_partitions(
        spark.range(0, 100, 1, 7), summarize_partition
    )
    assert {key: total.tolist() for key, total in totals.items()} == {
        1: [100, 4950],
        2: [7],
    }
