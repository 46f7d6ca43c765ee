"""Build training windows, run backtests and train temperature forecasters on weather history."""

import json
import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.functions.vectors import has_null
from modelyard.models import forecaster, registry
from modelyard.models.forecaster import FittedForecaster, ForecasterSettings
from modelyard.models.format import models_to_dataframe, signature, to_model_file
from modelyard.models.scoring import ModelSet
from modelyard.models.tracking import (
    HyperparameterSearch,
    Trial,
    select_best_trial,
    stable_id,
)
from modelyard.operators import series
from modelyard.operators.metrics import forecast_metrics
from modelyard.operators.search_space import (
    SearchSpace,
    override_space,
    sample_trial_settings,
)
from modelyard.operators.series import WindowSize
from modelyard.plans.ingest import DRIFT_GATE_THRESHOLD, TRAINING_START, load_pages
from modelyard.runtime import create_local_df, materialize
from modelyard.schemas import (
    FORECAST_INPUT_LENGTH,
    FORECAST_HORIZON,
    MEASURE_COLUMNS,
    STATION_COLUMN,
    TABLE_SCHEMAS,
)
from modelyard.sources import files
from modelyard.sources.requests import FORECAST_ENDPOINT
from modelyard.sources.warehouse import Warehouse

DAY_AHEAD = WindowSize(FORECAST_INPUT_LENGTH, FORECAST_HORIZON)

FORECASTER_SPACE = {
    "lookback": ("integers", FORECAST_INPUT_LENGTH // 2, FORECAST_INPUT_LENGTH),
    "penalty": ("log_uniform", 1e-4, 1.0),
}

_SEARCH_REPORT_SCHEMA = """trial int, params string, n_train bigint, n_valid bigint, n_test bigint,
    mae double, mse double, baseline_mae double, is_best boolean, action string"""


def _read_temperatures(warehouse: Warehouse, after: str | None = None) -> DataFrame:
    history = warehouse.read("weather_obs")
    if after is not None:
        history = history.where(F.col("obs_time") > timestamp_ntz_literal(after))
    return series.points(history, STATION_COLUMN, "obs_time", "tmp")


def _load_segments(
    warehouse: Warehouse, after: str | None, splits: Sequence[str] = forecaster.SPLITS
) -> DataFrame:
    return series.build_training_segments(
        _read_temperatures(warehouse, after), STATION_COLUMN, DAY_AHEAD, splits
    )


def _load_test_windows(warehouse: Warehouse, after: str) -> DataFrame:
    return series.windows(_load_segments(warehouse, after, ["test"]), DAY_AHEAD)


def forward_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per station and timestamp, with each measure forward-filled."""
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    return series.forward_fill(history, STATION_COLUMN, "obs_time", MEASURE_COLUMNS)


def multi_step_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inputs: int = FORECAST_INPUT_LENGTH,
    targets: int = FORECAST_HORIZON,
    include_last: bool = False,
) -> DataFrame:
    """Build sliding windows of forward-filled temperatures per station: inputs ``x``, targets ``y``."""
    window_size = WindowSize(inputs, targets, include_last)
    points = _read_temperatures(Warehouse(spark, data_dir, output_dir))
    windows = series.windows(
        series.build_segments(points, STATION_COLUMN, window_size), window_size
    )
    return windows.select(STATION_COLUMN, "window_no", "start_time", "x", "y")


def multi_measure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measures: Sequence[str] = ("ws", "mslp", "rh"),
    label: str = "tmp",
    inputs: int = FORECAST_INPUT_LENGTH,
    targets: int = FORECAST_HORIZON,
) -> DataFrame:
    """Build sliding windows per station, with ``measures`` as inputs and ``label`` as the target.

    Each measure is forward-filled independently. Any remaining nulls are kept in position.
    """
    if not measures or not {*measures, label} <= set(MEASURE_COLUMNS):
        raise ValueError(f"inputs and label must be among {', '.join(MEASURE_COLUMNS)}")
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    points = series.points(history, STATION_COLUMN, "obs_time", label, measures)
    window_size = WindowSize(inputs, targets)
    windows = series.windows(
        series.build_segments(points, STATION_COLUMN, window_size), window_size
    )
    return windows.select(STATION_COLUMN, "window_no", "start_time", "x", "y")


def one_step_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inputs: int = FORECAST_INPUT_LENGTH,
) -> DataFrame:
    """Build sliding windows of forward-filled temperatures per station, with the next value as ``y``."""
    window_size = WindowSize(inputs, 1, include_last=True)
    points = _read_temperatures(Warehouse(spark, data_dir, output_dir))
    windows = series.windows(
        series.build_segments(points, STATION_COLUMN, window_size), window_size
    )
    return windows.select(
        STATION_COLUMN, "window_no", "target_time", "x", F.get("y", 0).alias("y")
    )


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after: str = TRAINING_START,
) -> DataFrame:
    """Split each station's day-ahead windows chronologically into train, valid and test (6:3:1)."""
    points = _read_temperatures(Warehouse(spark, data_dir, output_dir), after)
    return series.split_windows(points, STATION_COLUMN, DAY_AHEAD)


def repeat_day_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after: str = TRAINING_START,
) -> DataFrame:
    """Compute per-station test metrics for the seasonal naive baseline, which repeats the last day."""
    windows = _load_test_windows(Warehouse(spark, data_dir, output_dir), after)
    naive_forecasts = windows.withColumn(
        "forecast", F.slice("x", -FORECAST_HORIZON, FORECAST_HORIZON)
    )
    return forecast_metrics(naive_forecasts, [STATION_COLUMN])


def forecast_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = FORECAST_ENDPOINT,
    after: str = TRAINING_START,
) -> DataFrame:
    """Compute error metrics by horizon for each model version, over all stations' test windows."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    models = ModelSet(
        registry.get_model_versions(warehouse.read("model_versions"), model_name)
    )
    forecasts = models.score(
        models.each(_load_test_windows(warehouse, after).select("x", "y")), "x"
    )
    metrics = forecast_metrics(forecasts, ["run_id", "horizon"], forecast="output")
    return models.describe(metrics, "model_version").select(
        "model_version", "horizon", "n_windows", "mae", "mse"
    )


def fit_station_forecasters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after: str = TRAINING_START,
) -> DataFrame:
    """Train and save a forecaster per station, then score its test windows with the reloaded model.

    Models are written to ``station_forecasters`` and their test metrics to ``station_scores``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    segments = materialize(_load_segments(warehouse, after))
    model_table = warehouse.table("station_forecasters")
    fitted = forecaster.fit_per_station(segments, DAY_AHEAD)
    model_table.replace(fitted.withColumn("signature", signature()))
    test_segments = segments.where(F.col("split") == "test")
    forecasts = materialize(
        forecaster.forecast_per_station(test_segments, model_table.read(), DAY_AHEAD)
    )
    warehouse.table("station_scores").replace(
        forecast_metrics(forecasts, [STATION_COLUMN], actual="actual")
    )
    return forecasts


class _ForecasterSearch:
    """Hyperparameter trials for the pooled forecaster, evaluated on the test windows."""

    def __init__(
        self,
        search: HyperparameterSearch,
        draws: Mapping[int, Mapping[str, Any]],
        after: str | None = None,
        decimals: int | None = None,
    ):
        self._spark = search.tables.spark
        settings = {
            trial_number: ForecasterSettings(**params)
            for trial_number, params in draws.items()
        }
        segments = materialize(_load_segments(search.tables, after))
        self._baseline, self._fits = forecaster.fit_pooled(
            segments, DAY_AHEAD, settings
        )
        self.trials = [
            Trial(
                trial_number,
                draws[trial_number],
                _compute_test_scores(fitted, decimals),
                fitted.model,
            )
            for trial_number, fitted in self._fits.items()
        ]

    def finished(self) -> DataFrame:
        """Return the trials with their model files, using test errors as the validation metrics."""
        rows = [
            {
                "trial": trial.number,
                "train_mae": self._fits[trial.number].errors["train"].mae,
                "train_mse": self._fits[trial.number].errors["train"].mse,
                "val_mae": trial.metrics["mae"],
                "val_mse": trial.metrics["mse"],
            }
            for trial in self.trials
        ]
        scores = create_local_df(
            self._spark, rows, TABLE_SCHEMAS["finished_trials"]
        ).drop("model_file")
        models = models_to_dataframe(
            self._spark, {str(t.number): t.model for t in self.trials}
        )
        model_files = models.select(
            F.col("run_id").cast("int").alias("trial"),
            to_model_file().alias("model_file"),
        )
        return scores.fillna(math.nan).join(model_files, "trial")

    def report(self, best_trial: Trial, action: str | None) -> DataFrame:
        """Build the search report, with one row per trial."""
        common_fields: dict[str, Any] = {
            f"n_{split}": errors.windows
            for split, errors in self._baseline.errors.items()
        }
        common_fields |= {
            "baseline_mae": self._baseline.errors["test"].mae,
            "action": action,
        }
        rows = [
            {
                "trial": t.number,
                "params": json.dumps(t.params),
                "is_best": t is best_trial,
            }
            | dict(t.metrics)
            | common_fields
            for t in self.trials
        ]
        return create_local_df(self._spark, rows, _SEARCH_REPORT_SCHEMA)


def _compute_test_scores(
    fitted: FittedForecaster, decimals: int | None
) -> dict[str, float | None]:
    test_errors = fitted.errors["test"]
    scores = {"mae": test_errors.mae, "mse": test_errors.mse}
    if decimals is None or not test_errors.windows:
        return scores
    return {name: round(score, decimals) for name, score in scores.items()}


def weather_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = FORECAST_ENDPOINT,
    metric: str = "mae",
    trials: int = 10,
    threshold: float = DRIFT_GATE_THRESHOLD,
    pages_table: str = "weather_pages",
    incremental: bool = True,
    space: SearchSpace | None = None,
    seed: int = 42,
) -> DataFrame:
    """Run the scheduled weather job: ingest, retrain the forecaster, log the trials and promote.

    If this job ingests no new rows, it skips training and returns an empty report. If a run is
    interrupted between ingestion and promotion, the next run skips ingestion and finishes that search.
    """
    if metric not in ("mae", "mse"):
        raise ValueError(f"forecasters are judged by mae or mse, not {metric}")
    warehouse = Warehouse(spark, data_dir, output_dir)
    marker_dir = warehouse.path("forecast_searches", stable_id(experiment))
    search_number = len(files.list_names(spark, marker_dir)) + 1
    history_table = warehouse.table("weather_obs")
    load_tag = f"forecast {experiment} {search_number}"
    if not history_table.has(load_tag):
        load_pages(warehouse, threshold, pages_table, incremental, load_tag)
    if not history_table.has(load_tag):
        return create_local_df(spark, [], _SEARCH_REPORT_SCHEMA)

    trial_params = sample_trial_settings(
        spark, experiment, override_space(FORECASTER_SPACE, space), trials, seed
    )
    search = HyperparameterSearch(warehouse, experiment, metric, "weather_obs")
    results = _ForecasterSearch(search, trial_params, after=TRAINING_START)
    action = search.record(results.trials)
    files.create_marker(spark, f"{marker_dir}/{search_number}")
    return results.report(select_best_trial(results.trials, metric), action)


def station_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = FORECAST_ENDPOINT,
) -> DataFrame:
    """Forecast each station's next 24 temperatures from its last 72, using the champion model.

    Each forecast, or the error that prevented it, is appended to ``station_forecasts`` once per
    station, high-water mark and model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    versions = registry.get_model_versions(warehouse.read("model_versions"), model_name)
    champion = ModelSet(
        registry.get_champion_models(versions, warehouse.read("best_model_data"))
    )
    history = warehouse.read("weather_obs")
    latest_points = series.last_points(
        history, STATION_COLUMN, "obs_time", "tmp", FORECAST_INPUT_LENGTH
    )
    error = (
        F.when(F.size("values") < FORECAST_INPUT_LENGTH, "short_history")
        .when(has_null(F.col("values")), "missing_value")
        .when(champion.only_run_id().isNull(), "unknown_model")
    )
    routing_columns = {
        "error": error,
        "run_id": F.when(error.isNull(), champion.only_run_id()),
    }
    scored = champion.score(latest_points.withColumns(routing_columns), "values")
    output_columns = (STATION_COLUMN, "mark", "run_id", "output AS forecast", "error")
    forecasts = materialize(scored.selectExpr(*output_columns))

    forecast_table = warehouse.table("station_forecasts")
    dedup_key = F.struct(STATION_COLUMN, "mark", "run_id", "error").alias("identity")
    existing_keys = forecast_table.read().select(dedup_key)
    forecast_table.append(
        forecasts.select("*", dedup_key).join(existing_keys, "identity", "left_anti")
    )
    return forecasts


def forecast_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = FORECAST_ENDPOINT,
    experimenter: str = "modelyard",
    version: float = 1.0,
    trials: int = 2,
    space: SearchSpace | None = None,
    seed: int = 42,
) -> DataFrame:
    """Tune the forecaster on the full history, stage the trials and save the best model.

    The best trial replaces the saved model only if it is strictly better.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    trial_params = sample_trial_settings(
        spark, experiment, override_space(FORECASTER_SPACE, space), trials, seed
    )
    search = HyperparameterSearch(
        warehouse,
        experiment,
        "val_mae",
        "weather_obs",
        version=version,
        draws=trial_params,
    )
    results = _ForecasterSearch(search, trial_params, decimals=3)
    best_trial = select_best_trial(results.trials, "mae", "mse")

    new_trials = materialize(
        search.as_staged(results.finished(), experiment, experimenter, version)
    )
    search.stage(search.staged().unionByName(new_trials, allowMissingColumns=True))
    return results.report(
        best_trial,
        search.save_winner(new_trials.where(F.col("trial") == best_trial.number)),
    )
