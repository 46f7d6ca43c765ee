"""Distributed training of gradient-boosted regression trees, with many fits sharing each pass.

Rows are binned once per fold and stored in shards together with each fit's residuals. In each pass,
every task computes its shard's split histograms for all trees in progress, Spark sums the
histograms, and each tree grows by one level. All trials and folds of a search share the pass.
Residuals are quantised to a fixed step so that sums are exact, which makes the trees independent
of the partitioning.

Rows with identical bins always reach the same leaf. In a large table they are aggregated into one
weighted *point* with their count and mean residual, which gives the same histograms up to
quantisation. The cost of a pass then scales with the number of distinct bin combinations rather
than the number of rows.
"""

import logging
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from modelyard.arrays import pack_bytes, unpack_bytes
from modelyard.models.binning import Binning, fit_binnings
from modelyard.models.format import MODEL_ROW_SCHEMA
from modelyard.models.scoring import ModelSet
from modelyard.models.trees import BinnedTree, BoostSettings, accumulate_histograms
from modelyard.operators.partials import (
    sum_partials_by_key,
    partial_sums,
    sum_over_partitions,
)
from modelyard.runtime import arrow_schema, create_local_df, releasing_shuffles
from modelyard.schemas import TRIAL_METRICS
from modelyard.sources.scratch import PACKED_PARQUET_OPTIONS, ScratchTable

logger = logging.getLogger(__name__)

MAX_BINS = 64
# Each task processes its shard in blocks. Neither size affects the fitted trees.
BLOCK_ROWS = 1 << 14
SHARD_ROWS = 1 << 22
# Finished trees are reapplied in every pass until this many trigger a rewrite of the residuals.
TREES_PER_REFRESH = 8
# Aggregating rows costs a shuffle and a final evaluation pass, which only pays off from this size.
POOLED_FROM_ROWS = 1 << 17
# Above this total histogram size, executors find the splits and only the trees are collected.
COLLECTED_BYTES = 1 << 19

_POINTS = (
    "coding int, train boolean, bins binary, key long, weight double, residual double"
)
_POOLS = "coding int, train boolean, bins binary, weight double, total double"
_BLOCKS = (
    "coding int, n_train int, key binary, bins binary, weight binary, residuals binary"
)
_NODE_FIELDS = ("feature", "last_bin", "below", "value")
_OUTCOMES = "position int, errors array<double>, trees array<array<binary>>"
_FITTED = ", ".join(
    ["trial int, fold int", MODEL_ROW_SCHEMA, *(f"{n} double" for n in TRIAL_METRICS)]
)
_GRID_BITS = 26
# Count, absolute error and squared error, for both the training and the validation rows.
_ERROR_SUMS = 6
_GATHERED_ROWS = 1 << 18
# Range boundaries are estimated from a sample, so leave headroom for oversized partitions.
_RANGE_ROWS = _GATHERED_ROWS * 4 // 5


class FitSpec(NamedTuple):
    """One fit of a trial, trained on all folds except ``fold``, or on all rows if that is None."""

    trial: int
    settings: BoostSettings
    fold: int | None = None


class BoostingResult(NamedTuple):
    """Fitted models, whose table also includes ``trial``, ``fold`` and ``TRIAL_METRICS``.

    Validation metrics exclude held-out rows with categories that were not seen in training.
    """

    models: ModelSet
    n_rows: int


def _quantisation_step(binning: Binning) -> float:
    return binning.label_scale / 2**_GRID_BITS


def _compute_error_sums(
    residuals: np.ndarray, weights: np.ndarray, n_train: int
) -> np.ndarray:
    """Return the error sums of the first ``n_train`` points (training) and the rest (validation)."""
    abs_errors = np.abs(residuals) * weights
    terms = (weights, abs_errors, abs_errors * np.abs(residuals))
    subsets = (slice(n_train), slice(n_train, None))
    return np.array([term[subset].sum() for subset in subsets for term in terms])


def _compute_metrics(errors: np.ndarray) -> dict[str, float]:
    metrics = {}
    for subset, (n, abs_sum, squared_sum) in zip(
        ("train", "val"), errors.reshape(2, 3).tolist()
    ):
        if n:
            metrics |= {f"{subset}_mae": abs_sum / n, f"{subset}_mse": squared_sum / n}
    return metrics


class _PassResult(NamedTuple):
    """The error sums of a fit's finished trees, and its in-progress trees grown by one level."""

    errors: np.ndarray
    grown: list[BinnedTree]


class _PassSpec(NamedTuple):
    """The state that a task needs to process one fit in one pass.

    ``coding`` identifies the binning shared by all fits of a fold. ``slot`` is the index of this
    fit's residuals within the blocks of that binning.
    """

    fit: FitSpec
    coding: int
    slot: int
    widths: np.ndarray
    grid: float
    unapplied: list[BinnedTree]
    growing: list[BinnedTree]

    def ends(self) -> np.ndarray:
        """Return the end offsets of the error sums and of each histogram in the fit's totals."""
        sizes = (tree.histogram_size(self.widths) for tree in self.growing)
        return np.cumsum([_ERROR_SUMS, *sizes])

    def outcome(self, totals: np.ndarray) -> _PassResult:
        """Choose the next splits from the totals of all shards."""
        errors, *histograms, _ = np.split(totals, self.ends())
        tree_histograms = zip(self.growing, histograms, strict=True)
        grown = [
            tree.deepened(hist, self.widths, self.fit.settings)
            for tree, hist in tree_histograms
        ]
        return _PassResult(errors, grown)


class _PointBlock:
    """A block of stored points for one binning, training points first, with residuals per fit."""

    def __init__(self, row: Mapping):
        self.coding = row["coding"]
        self.n_train = row["n_train"]
        self.keys = np.frombuffer(row["key"], np.uint64)
        self.weights = np.frombuffer(row["weight"])
        self.bins = np.frombuffer(row["bins"], np.uint8).reshape(-1, len(self.keys))
        self.residuals = (
            np.frombuffer(row["residuals"]).reshape(-1, len(self.keys)).copy()
        )

    def catch_up(self, work: _PassSpec) -> np.ndarray:
        """Update and return a fit's residuals, applying trees finished since the block was stored."""
        for tree in work.unapplied:
            self.residuals[work.slot] -= tree.at_leaves(tree.value, self.bins)
        return self.residuals[work.slot]

    def tally(self, totals: np.ndarray, work: _PassSpec) -> None:
        """Add the points to one fit's error sums and to the histograms of its in-progress trees."""
        errors, *histograms, _ = np.split(totals, work.ends())
        residuals = self.catch_up(work)
        train = slice(self.n_train)
        settings = work.fit.settings
        errors += _compute_error_sums(residuals, self.weights, self.n_train)
        bins = self.bins[:, train].copy()
        addends = self.weights[train].astype(complex)
        addends.imag = (
            np.rint(self.weights[train] * residuals[train] / work.grid) * work.grid
        )
        tree_histograms = list(zip(work.growing, histograms, strict=True))
        if settings.subsample < 1:
            for tree, histogram in tree_histograms:
                salt = np.random.default_rng([settings.seed, tree.number]).integers(
                    2**63
                )
                hashes = self.keys[train] * np.uint64(2 * int(salt) + 1)
                sampled = hashes < settings.subsample * 2.0**64
                tree.tally(
                    histogram,
                    bins.compress(sampled, axis=1),
                    addends[sampled],
                    work.widths,
                )
        else:
            accumulate_histograms(tree_histograms, bins, addends, work.widths)


class _Booster:
    """The trees and early-stopping state of one fit."""

    def __init__(self, fit: FitSpec, binning: Binning, coding: int, slot: int):
        self.fit = fit
        self.binning = binning
        self._place = (coding, slot)
        self.trees: list[BinnedTree] = []
        self.n_applied, self.running = 0, True
        self._growing: list[BinnedTree] = []
        self._random = np.random.default_rng(fit.settings.seed)
        self._best_size, self.best_scores = 0, {}
        self._plant()

    def _plant(self) -> None:
        settings = self.fit.settings
        tree_index = len(self.trees) + len(self._growing)
        if tree_index < settings.n_estimators and (
            settings.overlap or not self._growing
        ):
            n_features = len(self.binning.features)
            n_columns = max(1, round(settings.colsample * n_features))
            columns = np.sort(self._random.choice(n_features, n_columns, replace=False))
            self._growing.append(BinnedTree.root(tree_index, columns))

    def work(self) -> _PassSpec:
        trees = (self.trees[self.n_applied :], self._growing)
        return _PassSpec(
            self.fit,
            *self._place,
            self.binning.widths(),
            _quantisation_step(self.binning),
            *trees,
        )

    def advance(self, pass_result: _PassResult) -> None:
        """Record the finished trees' metrics, then stop the fit or continue with the grown trees."""
        settings = self.fit.settings
        self._judge(_compute_metrics(pass_result.errors))
        stop_early = len(self.trees) - self._best_size >= (
            settings.patience or math.inf
        )
        self.running = bool(self._growing) and not stop_early
        if self.running:
            self._growing = pass_result.grown
            if self._growing[0].depth >= settings.max_depth:
                self.trees.append(self._growing.pop(0))
            self._plant()

    def _judge(self, metrics: dict[str, float]) -> None:
        # Aggregating rows lowers the squared error by a constant, so the best tree count is unchanged.
        compare_to_best = (
            self.fit.settings.patience and "val_mse" in metrics and self._best_size
        )
        if not compare_to_best or metrics["val_mse"] < self.best_scores["val_mse"]:
            self._best_size, self.best_scores = len(self.trees), metrics

    def best_trees(self) -> list[BinnedTree]:
        return self.trees[: self._best_size]

    def result(self, run_id: str) -> dict:
        """Return the model at its best iteration as a row, including its metrics."""
        trees = [tree.with_thresholds(self.binning.cuts) for tree in self.best_trees()]
        fit_keys = {"trial": self.fit.trial, "fold": self.fit.fold}
        return self.binning.model(trees).to_row(run_id) | fit_keys | self.best_scores


def _bin_fold_rows(
    batch: pa.RecordBatch | pa.Table, fold: int | None, binning: Binning
) -> tuple[np.ndarray, int, np.ndarray]:
    """Return the row indices (training, then validation), the training count and the rows' bins."""
    bins, is_known = binning.bins(batch)
    is_train = np.asarray(batch["fold"]) != fold
    indices = np.concatenate(
        [np.flatnonzero(is_train), np.flatnonzero(~is_train & is_known)]
    )
    return indices, np.count_nonzero(is_train), bins.take(indices, axis=1)


def _build_points(df: DataFrame, binnings: Mapping[int | None, Binning]) -> DataFrame:
    """Build one point per binning and row, with its residual from the mean label."""
    schema = arrow_schema(_POINTS)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for coding, (fold, binning) in enumerate(binnings.items()):
                indices, n_train, bins = _bin_fold_rows(batch, fold, binning)
                columns = {
                    "coding": np.full(len(indices), coding, np.int32),
                    "train": np.arange(len(indices)) < n_train,
                    "bins": pack_bytes(bins.T),
                    "key": batch["key"].take(indices),
                    "weight": np.ones(len(indices)),
                    "residual": np.asarray(batch["label"])[indices]
                    - binning.mean_label,
                }
                yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(bin_batches, _POINTS)


def _repartition_by_feature_range(
    df: DataFrame, n_rows: int, features: Sequence[str]
) -> tuple[DataFrame, int]:
    """Range-partition the rows by their features and return them with the partition count.

    Each partition is sized to fit in one coalesced batch, which then has few distinct bin
    combinations.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_rows / _RANGE_ROWS))
    return df.repartitionByRange(n_partitions, *features, "key"), n_partitions


def _preaggregate_points(
    df: DataFrame, binnings: Mapping[int | None, Binning]
) -> DataFrame:
    """Count rows and sum residuals within each batch by binning, train flag and bin combination."""
    schema = arrow_schema(_POOLS)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            for coding, (fold, binning) in enumerate(binnings.items()):
                indices, n_train, bins = _bin_fold_rows(batch, fold, binning)
                centred = np.asarray(batch["label"])[indices] - binning.mean_label
                residuals = np.rint(
                    centred / _quantisation_step(binning)
                ) * _quantisation_step(binning)
                for is_train, subset in (
                    (True, slice(n_train)),
                    (False, slice(n_train, None)),
                ):
                    encoded = pack_bytes(bins[:, subset].T).dictionary_encode()
                    columns = {
                        "coding": np.full(len(encoded.dictionary), coding, np.int32),
                        "train": np.full(len(encoded.dictionary), is_train),
                        "bins": encoded.dictionary,
                        "weight": np.bincount(encoded.indices).astype(float),
                        "total": np.bincount(encoded.indices, residuals[subset]),
                    }
                    yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(aggregate_batches, _POOLS)


def _aggregate_points(
    df: DataFrame, binnings: Mapping[int | None, Binning]
) -> DataFrame:
    """Aggregate the rows into one point per binning, train flag and bin combination."""
    grouped = _preaggregate_points(df, binnings).groupBy("coding", "train", "bins")
    return grouped.agg(
        F.xxhash64("bins").alias("key"),
        F.sum("weight").alias("weight"),
        (F.sum("total") / F.sum("weight")).alias("residual"),
    )


def _blocks(points: DataFrame, n_rows: int, n_slots: Sequence[int]) -> DataFrame:
    """Pack the points into blocks across at least two shards, each covering few binnings.

    ``n_slots`` gives the number of residual slots, one per fit, for each binning.
    """
    sc = points.sparkSession.sparkContext
    schema = arrow_schema(_BLOCKS)
    # The more fits share a pass, the fewer rows a task needs to amortise its startup cost.
    max_useful_tasks = math.ceil(n_rows * math.sqrt(sum(n_slots)) / BLOCK_ROWS)
    n_tasks = min(sc.defaultParallelism, max_useful_tasks)
    n_shards = max(2, n_tasks, math.ceil(n_rows / SHARD_ROWS))
    block_rows = BLOCK_ROWS

    def build_block(chunk: pa.RecordBatch, coding: int) -> pa.RecordBatch:
        chunk = chunk.sort_by([("train", "descending")])
        residuals = np.tile(chunk["residual"], n_slots[coding])
        arrays = (
            chunk["key"],
            unpack_bytes(chunk["bins"]).T,
            chunk["weight"],
            residuals,
        )
        packed = ([np.asarray(array).tobytes()] for array in arrays)
        return pa.record_batch(
            [[coding], [chunk["train"].true_count], *packed], schema=schema
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            for coding in batch["coding"].unique().to_pylist():
                group = batch.filter(pc.equal(batch["coding"], coding))
                for start in range(0, len(group), block_rows):
                    yield build_block(group.slice(start, block_rows), coding)

    shard_id = F.expr(
        f"int((coding * {n_shards} + pmod(key, {n_shards})) div {len(n_slots)})"
    )
    return points.repartitionById(n_shards, shard_id).mapInArrow(pack_blocks, _BLOCKS)


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into larger ones."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= _GATHERED_ROWS:
            combined = pa.concat_batches(buffer)
            buffer = []
            n_buffered = 0
            yield combined
    if n_buffered:
        yield pa.concat_batches(buffer)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _outcomes(
    blocks: DataFrame, work: Mapping[int, _PassSpec]
) -> dict[int, _PassResult]:
    """Run one pass over the points and return the result for each fit."""

    def accumulate_totals(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        totals = {}
        for block in map(_PointBlock, _iter_rows(batches)):
            for fit_index, spec in work.items():
                if spec.coding == block.coding:
                    if fit_index not in totals:
                        totals[fit_index] = np.zeros(spec.ends()[-1])
                    block.tally(totals[fit_index], spec)
        return totals

    if 8 * sum(spec.ends()[-1] for spec in work.values()) > COLLECTED_BYTES:
        results = _find_splits_distributed(
            partial_sums(blocks, accumulate_totals), work
        )
    else:
        totals_by_fit = sum_over_partitions(blocks, accumulate_totals)
        results = {i: work[i].outcome(totals) for i, totals in totals_by_fit.items()}
    return {
        i: results.get(i) or spec.outcome(np.zeros(spec.ends()[-1]))
        for i, spec in work.items()
    }


def _find_splits_distributed(
    partials: DataFrame, work: Mapping[int, _PassSpec]
) -> dict[int, _PassResult]:
    schema = arrow_schema(_OUTCOMES)
    work = {fit_index: spec._replace(unapplied=[]) for fit_index, spec in work.items()}

    def find_splits(fit_partials: pa.Table) -> pa.Table:
        ((fit_index, totals),) = sum_partials_by_key(fit_partials, np.float64).items()
        errors, grown = work[fit_index].outcome(totals)
        trees = [
            [getattr(tree, name).tobytes() for name in _NODE_FIELDS] for tree in grown
        ]
        return pa.table([[fit_index], [errors], [trees]], schema=schema)

    def deserialise_tree(tree: BinnedTree, buffers: Sequence[bytes]) -> BinnedTree:
        packed = zip(_NODE_FIELDS, buffers, strict=True)
        fields = {
            name: np.frombuffer(data, getattr(tree, name).dtype)
            for name, data in packed
        }
        return tree._replace(depth=tree.depth + 1, **fields)

    results = {}
    for row in (
        partials.groupBy("key")
        .applyInArrow(find_splits, _OUTCOMES)
        .toArrow()
        .to_pylist()
    ):
        grown = map(deserialise_tree, work[row["position"]].growing, row["trees"])
        results[row["position"]] = _PassResult(np.array(row["errors"]), list(grown))
    return results


def _update_residuals(blocks: DataFrame, work: Mapping[int, _PassSpec]) -> DataFrame:
    schema = arrow_schema(_BLOCKS)

    def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            block = _PointBlock(row)
            for spec in work.values():
                if spec.coding == block.coding:
                    block.catch_up(spec)
            updated = row | {"residuals": block.residuals.tobytes()}
            yield pa.RecordBatch.from_pylist([updated], schema)

    return blocks.mapInArrow(update_blocks, _BLOCKS)


def _run_boosting(boosters: Sequence[_Booster], blocks: DataFrame) -> None:
    """Run passes until all fits have finished. Only the latest residuals are kept on disk."""
    spark = blocks.sparkSession
    with ScratchTable(spark, PACKED_PARQUET_OPTIONS) as scratch, releasing_shuffles(
        spark
    ):
        blocks = scratch.replace(blocks)
        while work := {
            i: booster.work() for i, booster in enumerate(boosters) if booster.running
        }:
            if any(len(spec.unapplied) >= TREES_PER_REFRESH for spec in work.values()):
                logger.info(
                    "%d of %d fits are still boosting", len(work), len(boosters)
                )
                blocks = scratch.replace(_update_residuals(blocks, work))
                for booster in boosters:
                    booster.n_applied = len(booster.trees)
            else:
                for fit_index, pass_result in _outcomes(blocks, work).items():
                    boosters[fit_index].advance(pass_result)


def _predict_binned(trees: Sequence[BinnedTree], bins: np.ndarray) -> np.ndarray:
    """Sum the trees' predictions for each row of ``bins``, which has one column per feature."""
    predictions = np.zeros(len(bins))
    for start in range(0, len(bins), BLOCK_ROWS):
        block_bins = bins[start : start + BLOCK_ROWS].T.copy()
        for tree in trees:
            predictions[start : start + BLOCK_ROWS] += tree.at_leaves(
                tree.value, block_bins
            )
    return predictions


def _evaluate_on_rows(
    boosters: Sequence[_Booster],
    df: DataFrame,
    parts: int,
    binnings: Mapping[int | None, Binning],
) -> None:
    """Evaluate the final models on the original rows, since aggregation loses per-row errors."""
    models_by_fold = {fold: {} for fold in binnings}
    for fit_index, booster in enumerate(boosters):
        models_by_fold[booster.fit.fold][fit_index] = booster.best_trees()

    def sum_errors(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        totals = {}
        for batch in _coalesce_batches(batches):
            for fold, binning in binnings.items():
                indices, n_train, bins = _bin_fold_rows(batch, fold, binning)
                if not len(indices):
                    continue
                encoded = pack_bytes(bins.T).dictionary_encode()
                unique_bins = unpack_bytes(encoded.dictionary)
                inverse = np.asarray(encoded.indices)
                centred = np.asarray(batch["label"])[indices] - binning.mean_label
                for fit_index, trees in models_by_fold[fold].items():
                    residuals = centred - _predict_binned(trees, unique_bins).take(
                        inverse
                    )
                    errors = _compute_error_sums(
                        residuals, np.ones(len(indices)), n_train
                    )
                    totals[fit_index] = totals.get(fit_index, 0) + errors
        return totals

    for fit_index, errors in sum_over_partitions(df, sum_errors, parts=parts).items():
        boosters[fit_index].best_scores = _compute_metrics(errors)


def fit_boosted(
    df: DataFrame,
    row_id: str,
    features: Sequence[str],
    categorical_features: Sequence[str],
    label: str,
    fits: Sequence[FitSpec],
    max_bins: int = MAX_BINS,
) -> BoostingResult:
    """Fit a model for each of ``fits``, learning its preprocessing from its own training rows.

    ``df`` must have no missing values, and needs an integer ``fold`` column if any fit holds out a
    fold. A feature with more than ``max_bins`` distinct values is divided into about that many
    quantile bins.
    """
    columns = {
        "key": F.xxhash64(row_id),
        "fold": (F.col("fold") if "fold" in df.columns else F.lit(0)).cast("int"),
        "label": F.col(label).cast("double"),
    }
    projected_df = df.withColumns(columns).select(*columns, *features)
    spark = df.sparkSession
    observation = Observation()
    with ScratchTable(spark, {"parquet.block.size": str(8 << 20)}) as scratch:
        df = scratch.replace(
            projected_df.observe(observation, F.count("*").alias("n_rows"))
        )
        if not (n_rows := observation.get["n_rows"]):
            return BoostingResult(ModelSet(create_local_df(spark, [], _FITTED)), 0)

        fit_folds = [fit.fold for fit in fits]
        folds = list(dict.fromkeys(fit_folds))
        binnings = fit_binnings(df, features, categorical_features, folds, max_bins)
        boosters = [
            _Booster(
                fit,
                binnings[fit.fold],
                folds.index(fit.fold),
                fit_folds[:i].count(fit.fold),
            )
            for i, fit in enumerate(fits)
        ]
        # Subsampling selects individual rows, so it rules out aggregating them.
        aggregate = n_rows >= POOLED_FROM_ROWS and all(
            fit.settings.subsample >= 1 for fit in fits
        )
        partitioned_df, n_partitions = _repartition_by_feature_range(
            df, n_rows, features
        )
        points = (
            _aggregate_points(partitioned_df, binnings)
            if aggregate
            else _build_points(df, binnings)
        )
        _run_boosting(
            boosters, _blocks(points, n_rows, [fit_folds.count(fold) for fold in folds])
        )
        if aggregate:
            _evaluate_on_rows(boosters, partitioned_df, n_partitions, binnings)
    results = (
        booster.result(str(fit_index)) for fit_index, booster in enumerate(boosters)
    )
    return BoostingResult(ModelSet(create_local_df(spark, results, _FITTED)), n_rows)
