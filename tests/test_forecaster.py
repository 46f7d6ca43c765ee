"""Tests for forecast accuracy against a last-value baseline and for forecast job idempotency."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.models.format import from_model_file
from modelyard.models.scoring import ModelSet
from modelyard.operators.metrics import forecast_metrics
from modelyard.plans import forecasting, serving
from tests import odd_tables as odd
from tests.support import read_added_rows, get_data_dir, run, values


def _make_daily_cycle(station_id, num_hours):
    rng = np.random.default_rng(station_id)
    return [
        odd.make_observation(
            station_id,
            odd.hours_after_start(-hour),
            10 + 5 * math.sin(hour * math.pi / 12) + rng.normal(0, 0.3),
        )
        for hour in range(1, num_hours + 1)
    ]


def test_station_forecasters_outperform_last_value_baseline(warehouse):
    tables = warehouse(get_data_dir("sf0.001"))
    forecasts_df = run(forecasting.fit_station_forecasters, tables, after="2000-01-01")
    join_keys = ["station_id", "window_no"]
    pdf = forecasts_df.join(
        run(forecasting.multi_step_windows, tables), join_keys
    ).toPandas()
    actual, forecast, inputs = (
        np.stack(pdf[name]) for name in ("actual", "forecast", "x")
    )

    assert len(pdf) >= 200
    np.testing.assert_array_equal(actual, np.stack(pdf.y))
    assert (
        np.abs(forecast - actual).mean() <= 0.8 * np.abs(inputs[:, -1:] - actual).mean()
    )
    mae_by_station = (
        pdf.assign(mae=np.abs(forecast - actual).mean(axis=1)).groupby("station_id").mae
    )
    recorded_mae = dict(values(tables.read("station_scores"), "station_id", "mae"))
    assert recorded_mae == pytest.approx(mae_by_station.mean().to_dict())
    assert set(values(tables.read("station_forecasters"), "signature")) == {(72, 24)}


def test_fits_only_stations_with_training_windows(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    non_null_df = run(forecasting.chronological_split, tables).where("NOT has_null")
    train_df = non_null_df.where("split = 'train'")
    expected_df = non_null_df.where("split = 'test'").join(
        train_df, "station_id", "left_semi"
    )
    forecasts_df = run(forecasting.fit_station_forecasters, tables)
    keys = ["station_id", "window_no"]
    assert values(forecasts_df, *keys) == values(expected_df, *keys)
    assert np.isfinite(values(forecasts_df, "forecast")).all()


def test_weather_job_trains_once_per_load(warehouse, stopping_at):
    next_day_temps = (10 - 5 * math.sin(hour * math.pi / 12) for hour in range(24))
    items = [
        odd.item(odd.hours_after_start(hour), f"{temp:.1f}")
        for hour, temp in enumerate(next_day_temps)
    ]
    request = {"request_id": 1, "endpoint": "atmos_tmp", "body": str([10.0] * 72)}
    tables = warehouse(
        weather_obs=_make_daily_cycle(1, 1072),
        weather_pages=[
            odd.page(1, 1, odd.START_TIME.date(), odd.make_page_body(items))
        ],
        predict_requests=[request],
    )
    assert run(forecasting.weather_forecast_job, tables, threshold=0.0).isEmpty()
    with stopping_at("best_model_data"):
        run(forecasting.weather_forecast_job, tables)
    report_pdf = run(forecasting.weather_forecast_job, tables).toPandas()
    assert run(forecasting.weather_forecast_job, tables).isEmpty()

    (best,) = report_pdf[report_pdf.is_best].itertuples()
    assert report_pdf.params.nunique() == tables.read("experiment_runs").count() == 10
    assert (best.n_train, best.n_valid, best.n_test, best.action) == (
        600,
        300,
        100,
        "inserted",
    )
    assert best.mae == report_pdf.mae.min() < 0.2 * best.baseline_mae
    assert tables.read("weather_obs").count() == 1072 + 24
    scored_df = run(serving.score_forecast_requests, tables)
    assert values(scored_df, "run_id") == values(
        tables.read("best_model_data"), "run_id"
    )


def test_saved_best_model_reproduces_reported_metrics(warehouse):
    tables = warehouse(
        weather_obs=_make_daily_cycle(1, 596) + _make_daily_cycle(2, 296)
    )
    for _ in range(2):
        (best,) = (
            run(forecasting.forecast_search_job, tables).where("is_best").collect()
        )
    assert best.action == "inserted"
    assert read_added_rows(tables, "staged_trials", "staged_id").count() == 2
    assert values(tables.read("saved_models"), "val_mae", "val_mse") == [
        (best.mae, best.mse)
    ]

    model_set = ModelSet(
        from_model_file(tables.read("saved_models")).withColumn("run_id", F.lit("a"))
    )
    test_df = run(forecasting.chronological_split, tables).where("split = 'test'")
    windows_df = run(forecasting.multi_step_windows, tables).join(
        test_df, ["station_id", "window_no"]
    )
    scored_df = model_set.score(model_set.each(windows_df), "x")
    scored_df = scored_df.selectExpr("*", "array_repeat(x[71], 24) AS last")
    model_metrics, baseline_metrics = (
        forecast_metrics(scored_df, [], "y", col).first() for col in ("output", "last")
    )
    assert (model_metrics.n_windows, round(model_metrics.mae, 3)) == (
        best.n_test,
        best.mae,
    )
    assert baseline_metrics.mae == pytest.approx(best.baseline_mae)
