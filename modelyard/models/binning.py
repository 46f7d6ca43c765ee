"""Feature preprocessing for tree training: category encoding, scaling and split points."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.models.format import Model, Tree

# Numeric values are rounded down to this many significant bits to form candidate split points.
_SIGNIFICANT_BITS = 12


class Binning(NamedTuple):
    """Preprocessing parameters fitted on one training set.

    Each vocabulary lists every category in the training set, ordered by mean label, so that a
    split on the category code gives the best partition of the categories into two sets.
    """

    features: Sequence[str]
    vocabulary: Mapping[str, Sequence[str]]
    cuts: Sequence[np.ndarray]
    moments: Sequence[tuple[float, float]]
    n_rows: int
    mean_label: float
    label_scale: float

    def widths(self) -> np.ndarray:
        """Return the number of bins for each feature."""
        return np.array([len(feature_cuts) + 1 for feature_cuts in self.cuts])

    def bins(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return bin indices (features by rows) and a mask of rows with no unseen categories."""
        bins, is_known = [], np.ones(len(batch), bool)
        for name, cuts in zip(self.features, self.cuts, strict=True):
            values = batch[name]
            if name in self.vocabulary:
                categories = pa.array(self.vocabulary[name], values.type)
                values = pc.index_in(values, categories).fill_null(-1)
                is_known &= np.asarray(values) >= 0
            bins.append(np.searchsorted(cuts, np.asarray(values), "right"))
        return np.array(bins, np.uint8), is_known

    def model(self, trees: Sequence[Tree]) -> Model:
        """Build a model from the mean label plus trees with thresholds given in unscaled units."""
        mean, std = np.array(self.moments).T
        scaled_trees = [
            tree._replace(
                threshold=(tree.threshold - mean[tree.feature]) / std[tree.feature]
            )
            for tree in trees
        ]
        return Model(
            mean,
            std,
            (),
            [Tree.constant(self.mean_label), *scaled_trees],
            self.vocabulary,
        )


def _reduce_precision(value: Column) -> Column:
    step = F.pow(2.0, F.floor(F.log2(F.abs(value))) - (_SIGNIFICANT_BITS - 1))
    return F.coalesce(F.floor(F.try_divide(value, step)) * step, F.lit(0.0))


def _compute_bin_starts(counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the indices where a new bin starts, given the counts of the sorted values.

    Each value gets its own bin if ``max_bins`` allows; otherwise equal-frequency bins are used.
    A frequent value's weight is capped at that of one bin, leaving more bins for the others.
    """
    if len(counts) <= max_bins:
        return np.arange(1, len(counts))
    weights = counts
    for _ in range(16):
        weights = np.minimum(counts, weights.sum() / max_bins)
    midpoints = (np.cumsum(weights) - weights / 2) / weights.sum()
    return np.flatnonzero(np.diff((midpoints * max_bins).astype(int))) + 1


def _round_to_float32(value: float) -> float:
    """Round to single precision to mask differences caused by summation order."""
    return float(np.float32(value))


def _binning_from_counts(
    counts: pd.DataFrame,
    features: Sequence[str],
    categorical_features: Sequence[str],
    max_bins: int,
) -> Binning:
    first_feature_counts = counts[counts.feature == 0]
    n_rows = int(first_feature_counts.n.sum())
    mean_label = _round_to_float32(first_feature_counts.label.sum() / max(1, n_rows))
    vocabulary, cuts, moments = {}, [], []
    for feature_index, name in enumerate(features):
        stats = counts[counts.feature == feature_index]
        if name in categorical_features:
            category_stats = stats.groupby("category")[["n", "label"]].sum()
            # Smooth with one pseudo-observation at the mean label to avoid extremes for rare categories.
            category_stats["level"] = (
                (category_stats.label + mean_label) / (category_stats.n + 1)
            ).astype(np.float32)
            category_stats = category_stats.sort_values("level", kind="stable")
            vocabulary[name] = category_stats.index.tolist()
            cuts.append(
                _compute_bin_starts(category_stats.n.to_numpy(), max_bins) - 0.5
            )
            moments.append((0.0, 1.0))
        else:
            value_counts = stats.groupby("value").n.sum()
            cuts.append(
                value_counts.index.to_numpy()[
                    _compute_bin_starts(value_counts.to_numpy(), max_bins)
                ]
            )
            mean = stats.n @ stats.average / max(1, n_rows)
            variance = (
                stats.n
                @ (stats.variance + (stats.average - mean) ** 2)
                / max(1, n_rows)
            )
            moments.append(
                (
                    _round_to_float32(mean),
                    (
                        _round_to_float32(np.sqrt(variance))
                        if len(value_counts) > 1
                        else 1.0
                    ),
                )
            )
    label_scale = (
        2.0 ** np.frexp(first_feature_counts.largest.to_numpy().max(initial=0))[1]
    )
    return Binning(features, vocabulary, cuts, moments, n_rows, mean_label, label_scale)


def fit_binnings(
    df: DataFrame,
    features: Sequence[str],
    categorical_features: Sequence[str],
    folds: Collection[int | None],
    max_bins: int,
) -> dict[int | None, Binning]:
    """Fit a binning for each fold on the rows outside that fold, or on all rows for ``None``.

    All folds share a single aggregation. The collected result is as large as the models'
    vocabularies, plus a few thousand rows per power of two that a numeric feature spans.
    """
    if not 2 <= max_bins <= 256:
        raise ValueError(f"a feature takes 2 to 256 bins, not {max_bins}")
    feature_structs = [
        F.struct(
            (F.col(name) if name in categorical_features else F.lit(None))
            .cast("string")
            .alias("category"),
            (F.lit(None) if name in categorical_features else F.col(name))
            .cast("double")
            .alias("number"),
        )
        for name in features
    ]
    numeric_value = F.col("cell.number")
    counts = (
        df.select(
            "fold",
            "label",
            F.posexplode(F.array(*feature_structs)).alias("feature", "cell"),
        )
        .groupBy(
            "fold",
            "feature",
            "cell.category",
            _reduce_precision(numeric_value).alias("value"),
        )
        .agg(
            F.count("*").alias("n"),
            F.sum("label").alias("label"),
            F.max(F.abs("label")).alias("largest"),
            F.avg(numeric_value).alias("average"),
            F.var_pop(numeric_value).alias("variance"),
        )
        .toArrow()
        .to_pandas()
    )
    return {
        fold: _binning_from_counts(
            counts[counts.fold != fold], features, categorical_features, max_bins
        )
        for fold in folds
    }
