"""Tests for block-wise scans and time series windows against Python loops, including skewed keys."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from modelyard.operators import ordering, series
from modelyard.operators.ranking import top_k
from modelyard.operators.series import WindowSize
from modelyard.plans import forecasting
from tests.support import get_physical_plan, settings, count_shuffled_rows, values


def test_scans_match_per_group_reference(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 4 + ["a", "z"]
    rows = [
        (rng.choice(keys), t, rng.choice([None] * 30 + [1, 5, -2])) for t in range(900)
    ]
    scans = {
        "position": ordering.ordinal(),
        "sum_so_far": ordering.running_sum("t"),
        "sum_of_all": ordering.group_sum("t"),
        "lowest": ordering.running_min("v"),
        "lowest_before": ordering.running_min("v", inclusive=False),
        "latest": ordering.last_non_null("v", "t"),
    }
    df = spark.createDataFrame(rows, "key string, t int, v int")
    scanned_rows = ordering.scan(df, ["key"], ["t"], scans).collect()

    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        group = [(t, v) for key, t, v in rows if key == row.key]
        inclusive_values = [v for t, v in group if t <= row.t and v is not None]
        preceding_values = [v for t, v in group if t < row.t and v is not None]
        assert row[3:] == (
            sum(t < row.t for t, _ in group),
            sum(t for t, _ in group if t <= row.t),
            sum(t for t, _ in group),
            min(inclusive_values, default=None),
            min(preceding_values, default=None),
            inclusive_values[-1] if inclusive_values else None,
        )


def test_single_key_is_spread_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", F.lit(1))
    numbered_df = ordering.with_ordinal(df, ["key"], ["id"], "position")
    counts_df = (
        numbered_df.where("position = id").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = values(counts_df, "count")
    assert sum(partition_sizes) == 30_000
    assert len(partition_sizes) > 1


def test_forward_fill_shuffles_rows_once(spark):
    df = spark.range(3000).selectExpr("id % 2 AS k", "id div 4 AS t", "double(id) AS v")
    filled_df = series.forward_fill(df, "k", "t", ["v"])
    assert len(filled_df.collect()) == 1500
    plan = (
        filled_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("Range (0, 3000"), plan.count("ReusedExchange")) == (1, 1)


def test_top_k_is_applied_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_k(df, ["key"], ["id"], 2)
    assert values(top_df, "id") == [0, 1, 2, 3]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def _make_points_df(spark, *series_values):
    rows = [
        (k, t, v)
        for k, readings in enumerate(series_values)
        for t, v in enumerate(readings)
    ]
    return series.points(
        spark.createDataFrame(rows, "k int, t int, v double"), "k", "t", "v"
    )


def test_gaps_are_forward_filled_within_each_series(spark):
    filled_df = _make_points_df(
        spark, [None, 1.0, math.nan, None, 4.0], [math.inf]
    ).orderBy("k", "time")
    assert [row.value for row in filled_df.collect()] == [
        None,
        1.0,
        1.0,
        1.0,
        4.0,
        None,
    ]


@pytest.mark.parametrize("include_last", [False, True])
def test_windows_span_segment_boundaries(spark, monkeypatch, include_last):
    monkeypatch.setattr(series, "SEGMENT_WINDOWS", 3)
    series_values = [[float(n) for n in range(length)] for length in (6, 7, 8, 40)]
    window_size = WindowSize(5, 2, include_last)
    windows_df = series.windows(
        series.build_segments(_make_points_df(spark, *series_values), "k", window_size),
        window_size,
    )
    assert values(windows_df, "k", "window_no", "x", "y") == [
        (k, i, readings[i : i + 5], readings[i + 5 : i + 7])
        for k, readings in enumerate(series_values)
        for i in range(len(readings) - 7 + include_last)
    ]


def test_multivariate_windows_shuffle_points_once(spark, monkeypatch):
    monkeypatch.setattr(series, "SEGMENT_WINDOWS", 2)
    columns = (
        "if(id < 2400, 0, id div 60) AS k",
        "id AS t",
        "double(id) AS v",
        "-double(id) AS w",
    )
    points_df = series.points(
        spark.range(6000).selectExpr(*columns), "k", "t", "v", ["w", "v"]
    )
    window_size = WindowSize(3, 2)
    rows_written, rows_read = count_shuffled_rows(
        series.windows(series.build_segments(points_df, "k", window_size), window_size)
    )
    assert 6000 <= rows_written < 6100
    assert rows_read < 12_000


def test_long_single_station_series_is_shuffled_once(spark, warehouse, monkeypatch):
    monkeypatch.setattr(series, "SEGMENT_WINDOWS", 2)
    # Synthetic readings: every third value is null, and every row is duplicated.
    times = [datetime(2021, 6, 1) + timedelta(hours=hour) for hour in range(1500)]
    rows = [
        {"station_id": 1, "obs_time": time, "tmp": float(i) if i % 3 else None}
        for i, time in enumerate(times)
    ]
    data_dir = warehouse(weather_obs=rows * 2).data_dir
    windows_df = forecasting.multi_step_windows(spark, data_dir, inputs=3, targets=2)
    rows_written, _ = count_shuffled_rows(windows_df)
    assert 3000 <= rows_written < 3100

    filled = [None] + [float(i if i % 3 else i - 1) for i in range(1, 1500)]
    assert values(windows_df, "window_no", "start_time", "x", "y") == [
        (i, times[i], filled[i : i + 3], filled[i + 3 : i + 5]) for i in range(1495)
    ]
    assert (
        max(values(windows_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000
    )


@pytest.mark.parametrize(("n_rows", "inputs"), [(0, 3), (600, 3), (600, 70)])
def test_windows_span_block_boundaries(spark, monkeypatch, n_rows, inputs):
    """Blocks hold about 40 rows, so the long windows cross several block boundaries."""
    monkeypatch.setattr(series, "SEGMENT_WINDOWS", 4)
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 40)
    rng = random.Random(2)
    keys = ["hot"] * 10 + [None] * 6 + ["a", "b", "z"]

    def sample_reading():
        return rng.choice([None] * 6 + [math.nan, math.inf, rng.random()])

    rows = [
        (rng.choice(keys), rng.randrange(400), sample_reading(), sample_reading())
        for _ in range(n_rows)
    ]
    df = spark.createDataFrame(rows + rows[:50], "k string, t int, v double, w double")
    window_size = WindowSize(inputs, 2)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        points_df = series.points(df, "k", "t", "v", ["w", "v"])
        window_rows = series.windows(
            series.build_segments(points_df, "k", window_size), window_size
        ).collect()

    def get_max_finite(key, time, col_index, default):
        readings = [
            row[col_index]
            for row in rows
            if row[:2] == (key, time) and row[col_index] is not None
        ]
        return max(filter(math.isfinite, readings), default=default)

    expected = {}
    for key in set(keys):
        times, filled, v, w = (
            sorted({row[1] for row in rows if row[0] == key}),
            [],
            None,
            None,
        )
        for time in times:
            v, w = get_max_finite(key, time, 2, v), get_max_finite(key, time, 3, w)
            filled.append([w, v])
        for i in range(len(times) - window_size.span):
            targets = [v for _, v in filled[i + inputs : i + window_size.span]]
            expected[key, i] = (times[i], filled[i : i + inputs], targets)
    assert len(window_rows) == len(expected)
    assert {
        (row.k, row.window_no): (row.start_time, row.x, row.y) for row in window_rows
    } == expected


def test_training_segments_contain_null_free_windows_of_each_split(spark, monkeypatch):
    monkeypatch.setattr(series, "SEGMENT_WINDOWS", 4)
    points_df = _make_points_df(spark, [None] * 9 + [1.0] * 40, [2.0] * 6)
    window_size = WindowSize(3, 2)
    windows_df = series.windows(
        series.build_training_segments(points_df, "k", window_size), window_size
    )
    expected_df = series.split_windows(points_df, "k", window_size).where(
        "NOT has_null"
    )
    assert values(windows_df, "k", "window_no", "split") == values(
        expected_df, "k", "window_no", "split"
    )


@pytest.mark.parametrize(
    ("count", "ratio", "cuts"),
    [(20, (1, 2, 3), (3, 10, 20)), (15, (6, 3, 1), (9, 13, 15))],
)
def test_split_ranges_round_cumulative_fractions(spark, count, ratio, cuts):
    ranges = series.split_ranges(F.lit(count), dict(zip("abc", ratio, strict=True)))
    assert (
        tuple(spark.range(1).select(*(stop for _, stop in ranges.values())).first())
        == cuts
    )
