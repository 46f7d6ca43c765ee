"""Histogram-based regression trees with squared-error loss, trained on Spark.

Trees hold no training data. Each task routes its rows to the leaves and builds histograms by
feature bin. The histograms are summed across tasks, and the totals determine the next splits.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from modelyard.models.format import LEAF, Tree

_L2_REGULARIZATION = 1.0
_EPSILON = 1e-12
_LAST_BIN = 255
# Near the root, testing all rows against every node is cheaper than looking up each row's node.
_SCANNED_LEVELS = 4
# Small trees share a joint histogram while the product of their leaf counts is within this limit.
_MAX_JOINT_LEAVES = 64


@dataclass(frozen=True)
class BoostSettings:
    """Gradient boosting hyperparameters.

    ``patience`` enables early stopping after that many trees without improvement.

    With ``overlap``, a new tree starts on every pass while earlier trees are still growing, so
    training takes ``n_estimators + max_depth - 1`` passes instead of ``n_estimators * max_depth``.
    A tree's upper splits then use slightly stale residuals; its final splits and leaf values always
    use current ones.
    """

    n_estimators: int
    max_depth: int
    learning_rate: float
    min_child_weight: int = 1
    subsample: float = 1.0
    colsample: float = 1.0
    patience: int | None = None
    seed: int = 0
    overlap: bool = True


def _scatter_add(
    histogram: np.ndarray,
    row_offsets: np.ndarray,
    bins: np.ndarray,
    row_stats: np.ndarray,
    n_bins: np.ndarray,
) -> None:
    """Add each row's statistics to its bin for every feature, relative to the row's offset."""
    for feature_bins, feature_offset in zip(
        bins, np.cumsum(n_bins) - n_bins, strict=True
    ):
        np.add.at(histogram[feature_offset:], row_offsets + feature_bins, row_stats)


class BinnedTree(NamedTuple):
    """A regression tree that splits on binned features.

    ``below`` is a node's left child, or the node itself for a leaf. Rows whose bin exceeds
    ``last_bin`` go to the right child, ``below + 1``. ``columns`` lists the candidate split features.
    """

    number: int
    columns: np.ndarray
    depth: int
    feature: np.ndarray
    last_bin: np.ndarray
    below: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, number: int, columns: np.ndarray) -> Self:
        """Create a tree with only a root node."""
        node_arrays = (
            np.zeros(1, np.int16),
            np.full(1, _LAST_BIN, np.uint8),
            np.zeros(1, np.int32),
        )
        return cls(number, columns, 0, *node_arrays, np.zeros(1))

    def _is_leaf(self) -> np.ndarray:
        return self.below == np.arange(len(self.below))

    def n_leaves(self) -> int:
        """Return the number of leaves."""
        return int(np.count_nonzero(self._is_leaf()))

    def _route_top(self, node_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Route rows through up to ``_SCANNED_LEVELS`` levels and look up their ``node_values``."""
        level_nodes = [0]
        positions = np.zeros(bins.shape[1], np.uint8)
        for _ in range(min(self.depth, _SCANNED_LEVELS)):
            goes_right = np.zeros(len(positions), bool)
            children = []
            for position, node in enumerate(level_nodes):
                goes_right |= (positions == position) & (
                    bins[self.feature[node]] > self.last_bin[node]
                )
                left_child = int(self.below[node])
                children += [left_child, left_child + (left_child != node)]
            level_nodes = children
            positions = positions + positions + goes_right.view(np.uint8)
        # Positions are always in range, and a bounds check would cost more than the lookup.
        return node_values[level_nodes].take(positions, mode="clip")

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf node index, given ``bins`` of shape ``(n_features, n_rows)``."""
        nodes = self._route_top(np.arange(len(self.below)), bins)
        n_rows = bins.shape[1]
        if self.depth > _SCANNED_LEVELS:
            row_indices = np.arange(n_rows)
            feature_offsets = self.feature.astype(np.intp) * n_rows
            left_child = self.below.astype(np.intp)
            for _ in range(_SCANNED_LEVELS, self.depth):
                goes_right = bins.take(
                    feature_offsets.take(nodes) + row_indices
                ) > self.last_bin.take(nodes)
                nodes = left_child.take(nodes) + goes_right
        return nodes

    def at_leaves(self, node_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Look up ``node_values`` at each row's leaf. Shallow trees skip computing node indices."""
        if self.depth > _SCANNED_LEVELS:
            return node_values[self.route(bins)]
        return self._route_top(node_values, bins)

    def histogram_size(self, n_bins: np.ndarray) -> int:
        """Return the histogram length: one count and one residual sum per leaf, column and bin."""
        return 2 * self.n_leaves() * n_bins[self.columns].sum()

    def leaf_starts(self, bins: np.ndarray, stride: int) -> np.ndarray:
        """Return the histogram offset of each row's leaf, with leaves ``stride`` entries apart."""
        return self.at_leaves((np.cumsum(self._is_leaf()) - 1) * stride, bins)

    def tally(
        self,
        histogram: np.ndarray,
        bins: np.ndarray,
        row_stats: np.ndarray,
        n_bins: np.ndarray,
    ) -> None:
        """Accumulate rows into ``histogram`` in place, given the number of bins per feature.

        ``row_stats`` packs a count and a residual sum into the real and imaginary parts of a
        complex number, so a single scatter-add updates both.
        """
        column_n_bins = n_bins[self.columns]
        row_offsets = self.leaf_starts(bins, column_n_bins.sum())
        _scatter_add(
            histogram.view(complex),
            row_offsets,
            bins[self.columns],
            row_stats,
            column_n_bins,
        )

    def deepened(
        self, histogram: np.ndarray, n_bins: np.ndarray, settings: BoostSettings
    ) -> Self:
        """Return the tree grown by one level, using the histogram aggregated over all rows.

        Every leaf with positive gain is split, and all leaf values are recomputed.
        """
        leaves = np.flatnonzero(self._is_leaf())
        column_n_bins = n_bins[self.columns]
        bin_to_column = np.repeat(np.arange(len(column_n_bins)), column_n_bins)
        cumulative = np.stack([histogram[::2], histogram[1::2]]).reshape(
            2, len(leaves), -1
        )
        cumulative = cumulative.cumsum(axis=2)
        parent = cumulative[..., [column_n_bins[0] - 1]]
        left = cumulative - parent * bin_to_column
        right = parent - left

        def leaf_value(stats: np.ndarray) -> np.ndarray:
            return stats[1] / (stats[0] + _L2_REGULARIZATION)

        gain = (
            leaf_value(left) * left[1]
            + leaf_value(right) * right[1]
            - leaf_value(parent) * parent[1]
        )
        gain *= np.minimum(left[0], right[0]) >= max(1, settings.min_child_weight)
        splittable = np.flatnonzero(gain.max(axis=1) > _EPSILON)
        best_bin = gain[splittable].argmax(axis=1)

        n_old = len(self.below)
        n_new = 2 * len(splittable)
        split_nodes = leaves[splittable]
        feature = np.append(self.feature, np.zeros(n_new, np.int16))
        last_bin = np.append(self.last_bin, np.full(n_new, _LAST_BIN, np.uint8))
        left_child = np.append(
            self.below, np.arange(n_old, n_old + n_new, dtype=np.int32)
        )
        feature[split_nodes] = self.columns[bin_to_column[best_bin]]
        last_bin[split_nodes] = (
            best_bin
            - (np.cumsum(column_n_bins) - column_n_bins)[bin_to_column[best_bin]]
        )
        left_child[split_nodes] = left_child[n_old::2]
        value = np.zeros(n_old + n_new)
        value[leaves] = leaf_value(parent)[:, 0]
        value[n_old::2], value[n_old + 1 :: 2] = (
            leaf_value(s[:, splittable, best_bin]) for s in (left, right)
        )
        node_arrays = (feature, last_bin, left_child, settings.learning_rate * value)
        return self._make((self.number, self.columns, self.depth + 1, *node_arrays))

    def with_thresholds(self, bin_edges: Sequence[np.ndarray]) -> Tree:
        """Convert to a tree that splits on raw feature values.

        ``bin_edges[feature][b]`` is the exclusive upper bound of bin ``b``.
        """
        is_internal = ~self._is_leaf()
        threshold = np.zeros(len(self.below))
        edge_offsets = np.cumsum([0, *map(len, bin_edges)])[self.feature[is_internal]]
        threshold[is_internal] = np.concatenate(bin_edges)[
            edge_offsets + self.last_bin[is_internal]
        ]
        feature = np.where(is_internal, self.feature, LEAF)
        return Tree(feature, threshold, self.below, self.below + 1, self.value)


def accumulate_histograms(
    tree_histograms: Sequence[tuple[BinnedTree, np.ndarray]],
    bins: np.ndarray,
    row_stats: np.ndarray,
    n_bins: np.ndarray,
) -> None:
    """Accumulate the same rows into several trees' histograms, like :meth:`BinnedTree.tally`.

    The smallest trees share a joint histogram indexed by leaf combination, so the rows are added
    only once. Each of those trees gets its own histogram by marginalizing over the others.
    """
    joint_trees = sorted(tree_histograms, key=lambda pair: pair[0].n_leaves())
    leaf_counts = [tree.n_leaves() for tree, _ in joint_trees]
    while len(joint_trees) == 1 or math.prod(leaf_counts) > _MAX_JOINT_LEAVES:
        leaf_counts.pop()
        tree, histogram = joint_trees.pop()
        tree.tally(histogram, bins, row_stats, n_bins)
    if not joint_trees:
        return
    feature_mask = np.zeros((len(joint_trees), len(n_bins)), bool)
    for i, (tree, _) in enumerate(joint_trees):
        feature_mask[i, tree.columns] = True
    columns = np.flatnonzero(feature_mask.any(axis=0))
    joint_histogram = np.zeros((*leaf_counts, n_bins[columns].sum()), complex)
    strides = np.array(joint_histogram.strides) // joint_histogram.itemsize
    row_offsets = sum(
        tree.leaf_starts(bins, strides[i]) for i, (tree, _) in enumerate(joint_trees)
    )
    _scatter_add(
        joint_histogram.ravel(), row_offsets, bins[columns], row_stats, n_bins[columns]
    )
    for (_, histogram), bin_mask in zip(
        joint_trees, feature_mask[:, columns.repeat(n_bins[columns])], strict=True
    ):
        leaf_histograms = joint_histogram.reshape(
            len(joint_histogram), -1, len(bin_mask)
        ).sum(axis=1)
        histogram += leaf_histograms.compress(bin_mask, axis=1).ravel().view(float)
        joint_histogram = joint_histogram.sum(axis=0)
