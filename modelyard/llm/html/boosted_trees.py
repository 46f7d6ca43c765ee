"""Gradient-boosted symmetric (oblivious) trees for binary classification on a bounded sample.

All nodes at one level of a tree share the same split, so scoring a batch with a tree takes one
vectorised comparison per level and one table lookup.
"""

from typing import NamedTuple

import numpy as np

_N_BINS = 32
_ROWS_PER_TREE = 5000
_L2_PENALTY = 3.0


class BoostedTrees(NamedTuple):
    """A tree ensemble, storing each tree's per-level features and thresholds and leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the positive-class log odds for each sample (column) of a feature matrix."""
        logits = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(*self):
            logits += leaf_values.take(
                _compute_leaf_indices(feature_matrix, features, thresholds)
            )
        return logits


def _compute_leaf_indices(
    feature_matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices


def _find_best_splits(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> tuple[list[int], list[int]]:
    """Greedily choose the feature (row of ``bins``) and bin with the highest gain at each level."""
    leaf_indices = np.zeros(bins.shape[1], np.int64)
    split_features = []
    split_bins = []
    flat_bins = bins + _N_BINS * np.arange(len(bins))[:, None]
    weights = [np.tile(values, len(bins)) for values in (gradient, hessian)]
    for level in range(depth):
        shape = (1 << level, len(bins), _N_BINS)
        histogram_indices = (flat_bins + leaf_indices * len(bins) * _N_BINS).ravel()
        g, h = (
            np.bincount(histogram_indices, w, np.prod(shape)).reshape(shape).cumsum(2)
            for w in weights
        )
        gain = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
            h[..., -1:] - h + _L2_PENALTY
        )
        best_feature, best_bin = divmod(int(gain.sum(axis=0).argmax()), _N_BINS)
        leaf_indices = 2 * leaf_indices + (bins[best_feature] > best_bin)
        split_features.append(best_feature)
        split_bins.append(best_bin)
    return split_features, split_bins


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss. Deterministic; ``depth`` is at most 8.

    Each tree chooses its splits using half of the features and a sample of examples weighted by
    their current error. Leaf values are computed from all examples.
    """
    rng = np.random.default_rng(0)
    n_features = len(feature_matrix)
    bin_edges = np.quantile(
        feature_matrix, np.linspace(0, 1, _N_BINS), axis=1, method="lower"
    ).T
    bin_edges[:, 1] = [
        row.max(initial=row.min(), where=row < row.max()) for row in feature_matrix
    ]
    bin_edges.sort(axis=1)
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix)], np.uint8
    )
    logits, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-logits))
        gradient, hessian = probs - labels, probs * (1 - probs)
        error = np.abs(gradient) + 1e-9
        sampling_probs = np.minimum(
            1, (error / error.mean() + 0.25) * _ROWS_PER_TREE / len(labels)
        )
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        feature_subset = rng.permutation(n_features)[: (n_features + 1) // 2]
        reweighted = (
            values[sample_indices] / sampling_probs[sample_indices]
            for values in (gradient, hessian)
        )
        split_features, split_bins = _find_best_splits(
            bins[np.ix_(feature_subset, sample_indices)], *reweighted, depth
        )
        features = feature_subset[split_features]
        thresholds = bin_edges[feature_subset[split_features], split_bins]
        leaf_indices = _compute_leaf_indices(feature_matrix, features, thresholds)
        g, h = (
            np.bincount(leaf_indices, values, 1 << depth)
            for values in (gradient, hessian)
        )
        leaf_values = -learning_rate * g / (h + _L2_PENALTY)
        logits += leaf_values[leaf_indices]
        trees.append((features, thresholds, leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees)))
