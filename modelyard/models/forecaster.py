"""Linear multi-step forecasters, fitted from sufficient statistics of time series segments.

A forecaster predicts each target's change from the last input, so all-zero weights give the naive
last-value forecast. Weights are fitted by ridge regression, whose normal equations are sums over
windows, the *moments*. Tasks build sliding windows from segments in memory and return only those
sums, from which any number of trials can be solved. Each epoch downweights windows by their error
in the previous epoch (iteratively reweighted least squares), making the fit robust to sensor spikes.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.arrays import matrix_to_list_array, table_to_struct_array
from modelyard.models.format import MODEL_ROW_SCHEMA, Layer, Model
from modelyard.operators.joins import apply_to_tiles
from modelyard.operators.partials import sum_over_partitions
from modelyard.operators.series import SEGMENT_WINDOWS, SPLIT_RATIO, WindowSize
from modelyard.runtime import arrow_schema
from modelyard.schemas import STATION_COLUMN

SPLITS = tuple(SPLIT_RATIO)
EPOCHS = 2

# A task processes this many of a station's segments at a time. A long series is pre-aggregated in
# at most STATION_SHARDS shards, which keeps the final per-station aggregation cheap.
TILE_SEGMENTS = 32
STATION_SHARDS = 1024

_ERROR_FLOOR = 0.5
_POOLED_PENALTY = 1e-2
_STATION_PENALTIES = (1e5, 1e4, 1e3, 1e2, 1e1)
_STATION_MODEL_SCHEMA = f"{STATION_COLUMN} bigint, {MODEL_ROW_SCHEMA}"
_FORECAST_SCHEMA = f"{STATION_COLUMN} bigint, window_no bigint, actual array<double>, forecast array<double>"


@dataclass(frozen=True)
class ForecasterSettings:
    """Use the last ``lookback`` inputs, with a ridge ``penalty`` per unit of window weight."""

    lookback: int
    penalty: float

    def solve(self, moments: np.ndarray) -> np.ndarray:
        """Solve for the weights, with one row per input and one column per target."""
        n_inputs, span = moments.shape
        total_weight = max(1.0, moments[-1, n_inputs - 1])
        zero_prior = np.zeros((n_inputs, span - n_inputs))
        return _solve_ridge(
            moments, self.lookback, self.penalty * total_weight, zero_prior
        )


class ErrorMetrics(NamedTuple):
    """The number of windows in a split, and the mean errors over all their forecast steps."""

    windows: int
    mae: float | None
    mse: float | None


class FittedForecaster(NamedTuple):
    """A forecaster with its error metrics by split."""

    model: Model
    errors: Mapping[str, ErrorMetrics]


def _weights_to_model(weights: np.ndarray) -> Model:
    """Convert forecaster weights to a model with a single dense layer over raw inputs."""
    input_weights = np.vstack([weights[:-1], 1 - weights[:-1].sum(axis=0)])
    layer = Layer(input_weights, weights[-1], relu=False)
    return Model(np.zeros(len(weights)), np.ones(len(weights)), layers=[layer])


def _iter_windows(
    batches: Iterable[pa.RecordBatch], shape: WindowSize
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each segment's index in ``SPLITS`` and its windows relative to their last input.

    The last input's column would be all zeros, so it holds the intercept term instead.
    """
    for batch in batches:
        for split, values in zip(
            batch["split"].to_pylist(), batch["values"], strict=True
        ):
            raw = sliding_window_view(np.asarray(values.values), shape.span)
            relative = raw - raw[:, [shape.inputs - 1]]
            relative[:, shape.inputs - 1] = 1
            yield SPLITS.index(split), relative


def _residuals(windows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return windows[:, : len(weights)] @ weights - windows[:, len(weights) :]


def _compute_moments(
    batches: Iterable[pa.RecordBatch], shape: WindowSize, prev_weights: np.ndarray
) -> np.ndarray:
    """Compute training and validation moments, weighted by inverse error under ``prev_weights``."""
    moments = np.zeros((2, shape.inputs, shape.span))
    for split, windows in _iter_windows(batches, shape):
        error = np.maximum(
            np.abs(_residuals(windows, prev_weights)).mean(axis=1), _ERROR_FLOOR
        )
        moments[split] += (windows[:, : shape.inputs] / error[:, None]).T @ windows
    return moments


def _solve_ridge(
    moments: np.ndarray, lookback: int, penalty: float, prior: np.ndarray
) -> np.ndarray:
    """Solve for the weights of the last ``lookback`` inputs, regularized toward ``prior``."""
    n_inputs = len(moments)
    lags = slice(n_inputs - lookback, n_inputs)
    weights = np.zeros_like(prior)
    weights[lags] = np.linalg.solve(
        moments[lags, lags] + penalty * np.eye(lookback),
        moments[lags, n_inputs:] + penalty * prior[lags],
    )
    return weights


def _compute_pooled_moments(
    train_df: DataFrame, shape: WindowSize, prev_weights: np.ndarray
) -> np.ndarray:
    sums = sum_over_partitions(
        train_df, lambda batches: {0: _compute_moments(batches, shape, prev_weights)[0]}
    )
    return sums.get(0, np.zeros(shape.inputs * shape.span)).reshape(
        shape.inputs, shape.span
    )


def _run_epochs(
    segments: DataFrame, shape: WindowSize
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each epoch's training moments over all series, and the final epoch's weights."""
    train_df = segments.where(F.col("split") == "train")
    epoch_moments = []
    weights = np.zeros((shape.inputs, shape.targets))
    for _ in range(EPOCHS):
        epoch_moments.append(_compute_pooled_moments(train_df, shape, weights))
        weights = ForecasterSettings(shape.inputs, _POOLED_PENALTY).solve(
            epoch_moments[-1]
        )
    return epoch_moments, weights


def _evaluate_candidates(
    segments: DataFrame, shape: WindowSize, candidates: Sequence[np.ndarray]
) -> list[FittedForecaster]:
    """Evaluate every candidate on every split in a single pass."""

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        sums = np.zeros((len(candidates), len(SPLITS), 3))
        for split, windows in _iter_windows(batches, shape):
            for candidate_sums, weights in zip(sums, candidates, strict=True):
                errors = np.abs(_residuals(windows, weights)).ravel()
                candidate_sums[split] += len(windows), errors.sum(), errors @ errors
        return dict(enumerate(sums))

    def to_metrics(count: float, *totals: float) -> ErrorMetrics:
        return ErrorMetrics(
            int(count),
            *(t / (count * shape.targets) if count else None for t in totals),
        )

    sums = sum_over_partitions(segments, sum_errors) or sum_errors(iter(()))
    fits = []
    for i, weights in enumerate(candidates):
        by_split = zip(SPLITS, sums[i].reshape(-1, 3).tolist(), strict=True)
        fits.append(
            FittedForecaster(
                _weights_to_model(weights),
                {split: to_metrics(*stats) for split, stats in by_split},
            )
        )
    return fits


def fit_pooled(
    segments: DataFrame, shape: WindowSize, trials: Mapping[int, ForecasterSettings]
) -> tuple[FittedForecaster, dict[int, FittedForecaster]]:
    """Fit one model on all series for each trial. All trials share the passes over the segments.

    Returns the naive last-value baseline and, for each trial, the model from the epoch with the
    lowest validation MAE. The segments should be materialized.
    """
    epoch_moments, final_weights = _run_epochs(segments, shape)
    candidates = [
        settings.solve(moments)
        for settings in trials.values()
        for moments in epoch_moments
    ]
    baseline, *fits = _evaluate_candidates(
        segments, shape, [np.zeros_like(final_weights), *candidates]
    )
    best_fits = (
        min(reversed(epoch_fits), key=lambda fitted: fitted.errors["valid"].mae or 0)
        for epoch_fits in itertools.batched(fits, EPOCHS)
    )
    return baseline, dict(zip(trials, best_fits, strict=True))


def fit_per_station(segments: DataFrame, shape: WindowSize) -> DataFrame:
    """Return a model table with one forecaster for each station that has training windows.

    Each is regularized toward the pooled model, with the penalty selected on the station's
    validation windows, so short series benefit from other stations' data. Test windows are not used.
    """
    _, pooled_weights = _run_epochs(segments, shape)
    schema = arrow_schema(_STATION_MODEL_SCHEMA)

    def compute_shard_moments(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = _compute_moments(batches, shape, pooled_weights).tobytes()
        yield pa.record_batch(
            {STATION_COLUMN: [group_key[0].as_py()], "moments": [moments]}
        )

    def fit_station(shards: pa.Table) -> pa.Table:
        moments = sum(map(np.frombuffer, sorted(shards["moments"].to_pylist())))
        train, valid = moments.reshape(2, shape.inputs, shape.span)
        if not train.any():
            return schema.empty_table()
        valid_xtx, valid_xty = np.hsplit(valid, [shape.inputs])
        candidates = (
            _solve_ridge(train, shape.inputs, penalty, pooled_weights)
            for penalty in _STATION_PENALTIES
        )
        best_weights = min(
            candidates, key=lambda w: np.sum(w * (valid_xtx @ w - 2 * valid_xty))
        )
        station = shards[STATION_COLUMN][0].as_py()
        row = {
            STATION_COLUMN: station,
            **_weights_to_model(best_weights).to_row(f"station-{station}"),
        }
        return pa.Table.from_pylist([row], schema)

    shard_id = (
        F.floor(F.col("first_no") / (TILE_SEGMENTS * SEGMENT_WINDOWS)) % STATION_SHARDS
    )
    return (
        segments.where(F.col("split") != "test")
        .withColumn("shard", shard_id)
        .groupBy(STATION_COLUMN, "shard")
        .applyInArrow(compute_shard_moments, f"{STATION_COLUMN} bigint, moments binary")
        .groupBy(STATION_COLUMN)
        .applyInArrow(fit_station, _STATION_MODEL_SCHEMA)
    )


def forecast_per_station(
    segments: DataFrame, models: DataFrame, shape: WindowSize
) -> DataFrame:
    """Return the ``actual`` targets and the ``forecast`` for every window whose station has a model.

    There is one model per station, so models are joined to segments by shuffle, not broadcast.
    """
    schema = arrow_schema(_FORECAST_SCHEMA)

    def forecast_tile(tile: pa.Table, model_table: pa.Table) -> pa.Table:
        model = Model.from_row(table_to_struct_array(model_table)[0])
        batches = []
        for segment in table_to_struct_array(tile):
            windows = sliding_window_view(
                np.asarray(segment["values"].values), shape.span
            )
            inputs, actual = np.hsplit(windows, [shape.inputs])
            stations = pa.repeat(segment[STATION_COLUMN], len(windows))
            window_numbers = segment["first_no"].as_py() + np.arange(len(windows))
            forecast, _ = model.apply(inputs)
            columns = [
                stations,
                window_numbers,
                matrix_to_list_array(actual),
                matrix_to_list_array(forecast),
            ]
            batches.append(pa.record_batch(columns, schema=schema))
        return pa.Table.from_batches(batches, schema)

    id_columns = ("first_no", "run_id")
    return apply_to_tiles(
        segments,
        models,
        STATION_COLUMN,
        id_columns,
        TILE_SEGMENTS,
        forecast_tile,
        _FORECAST_SCHEMA,
    )
