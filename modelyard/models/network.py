"""Data-parallel training of dense digit classifiers.

Images are hash-partitioned into shards by id. In each round (a ``leg``), every shard runs
mini-batch Adam from the same state for a set number of images, and the resulting states are
averaged (local SGD; McMahan et al., 2017). The shard count and round size are configurable, so the
model does not depend on the cluster that trains it. All active trials share each pass over the
data. Within an epoch, shards exchange states through a shuffle. State is collected and checkpointed
only at the end of each epoch, and training resumes from the latest checkpoint.
"""

import contextlib
import functools
import itertools
import logging
import math
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from modelyard.arrays import list_array_to_matrix, pack_bytes, unpack_bytes
from modelyard.functions.vectors import PIXEL_MAX, PIXEL_MEAN, PIXEL_STD
from modelyard.models.format import Layer, Model
from modelyard.models.tracking import nulls_last_key
from modelyard.operators.partials import (
    PARTIAL,
    sum_partials_by_key,
    to_partials_table,
    merge_partials,
    sum_over_partitions,
)
from modelyard.runtime import create_local_df, releasing_shuffles, new_scratch_path
from modelyard.schemas import NUM_DIGIT_CLASSES, IMAGE_PIXELS
from modelyard.sources import files
from modelyard.sources.datasets import SPLITS
from modelyard.sources.images import filter_valid_images
from modelyard.sources.scratch import PACKED_PARQUET_OPTIONS, ScratchTable
from modelyard.sources.tables import AppendTable

logger = logging.getLogger(__name__)

LAST_HIDDEN_WIDTH = 64
# Write the states out after this many rounds to truncate the lineage and free its shuffle files.
LEGS_PER_PLAN = 4

_MOMENTUM = 0.9
_VARIANCE_MEMORY = 0.999
_EPSILON = 1e-8
# The moments of inactive units decay to subnormal floats and stay there, which slows every step.
# Periodically flush moments that are too small to affect a weight to zero before that happens.
_VANISHED, _STEPS_PER_SWEEP = 1e-33, 32
_CHECKPOINT_SCHEMA = """trial int, epoch int, loss double, n_images array<bigint>,
    n_correct array<bigint>, state binary"""
_PACKED_IMAGES_SCHEMA = "line_id bigint, label int, shard int, leg int, pixels binary"
# Up to this many shards exchange states directly. With more, the states are pre-aggregated.
_DIRECT_SHARDS = 4


class Averaging(NamedTuple):
    """Local SGD settings: the shard count and the approximate images per shard per round."""

    shards: int = 4
    images: int = 4096


@dataclass(frozen=True)
class NetworkSettings:
    """Hyperparameters of a network with hidden layers of ``l1`` and 64 units.

    ``lr`` is the Adam learning rate for a layer with 64 inputs; ``n`` inputs use ``lr * 64 / n``.
    The training *state* is a flat vector: the parameters, Adam's two moments and the step count.
    """

    l1: int
    lr: float
    batch_size: int
    seed: int = 0

    def _shapes(self) -> list[tuple[int, int]]:
        return list(
            itertools.pairwise(
                (IMAGE_PIXELS, self.l1, LAST_HIDDEN_WIDTH, NUM_DIGIT_CLASSES)
            )
        )

    def layers(self, vector: np.ndarray) -> list[Layer]:
        """Return the layers as views into a flat vector that starts with the parameters."""
        layers, shapes = [], self._shapes()
        for layer_number, (fan_in, fan_out) in enumerate(shapes, 1):
            block, vector = np.split(vector, [(fan_in + 1) * fan_out])
            block = block.reshape(fan_in + 1, fan_out)
            layers.append(Layer(block[:-1], block[-1], relu=layer_number < len(shapes)))
        return layers

    def initial_state(self) -> np.ndarray:
        """Return a state with small random weights and all other values set to zero."""
        n_params = sum((fan_in + 1) * fan_out for fan_in, fan_out in self._shapes())
        state = np.zeros(3 * n_params + 1, np.float32)
        rng = np.random.default_rng(self.seed)
        for weights, _, _ in self.layers(state):
            weights[:] = rng.uniform(-1, 1, weights.shape) / math.sqrt(len(weights))
        return state

    def model(self, state: np.ndarray) -> Model:
        """Convert a training state to a portable model that takes raw pixels."""
        mean, std = (
            np.full(IMAGE_PIXELS, PIXEL_MAX * stat) for stat in (PIXEL_MEAN, PIXEL_STD)
        )
        return Model(mean, std, layers=self.layers(state))


class EpochReport(NamedTuple):
    """A trial's validation results after an epoch, with counts by true class."""

    trial: int
    epoch: int
    loss: float | None
    n_images: Sequence[int]
    n_correct: Sequence[int]

    @property
    def accuracy(self) -> float | None:
        """The fraction of images classified correctly."""
        return sum(self.n_correct) / sum(self.n_images) if any(self.n_images) else None

    def class_percentage(self, label: int) -> float | None:
        """Return the accuracy for one class as a percentage, rounded to two decimals."""
        total = self.n_images[label]
        return round(10_000 * self.n_correct[label] / total) / 100 if total else None

    def metrics(self) -> dict[str, float | None]:
        """Return the metrics, keyed by the names used in the run log."""
        per_class = {
            f"{c}_acc_percentage": self.class_percentage(c)
            for c in range(NUM_DIGIT_CLASSES)
        }
        return {"loss": self.loss, "accuracy": self.accuracy, **per_class}


def rank_reports(reports: Sequence[EpochReport], epoch: int) -> list[EpochReport]:
    """Return the reports for one epoch, sorted by ascending loss."""
    epoch_reports = (report for report in reports if report.epoch == epoch)
    return sorted(
        epoch_reports, key=lambda report: (nulls_last_key(report.loss), report.trial)
    )


def select_top_half(ranked_reports: Sequence[EpochReport]) -> Sequence[EpochReport]:
    """Return the top half of the reports (rounded up), which pass a successive halving rung."""
    return ranked_reports[: math.ceil(len(ranked_reports) / 2)]


def _normalize_pixels(pixels: np.ndarray) -> np.ndarray:
    return (pixels.astype(np.float32) / PIXEL_MAX - PIXEL_MEAN) / PIXEL_STD


def _forward_pass(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    """Return the input to each layer, followed by the class log probabilities."""
    *activations, logits = itertools.accumulate(
        layers, lambda x, f: f.apply(x), initial=inputs
    )
    shifted = logits - logits.max(axis=1, keepdims=True)
    return [*activations, shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))]


def compute_loss_gradient(
    settings: NetworkSettings,
    parameters: np.ndarray,
    inputs: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the mean cross-entropy with respect to the parameters."""
    gradient = np.empty_like(parameters)
    layers = settings.layers(parameters)
    *activations, log_probabilities = _forward_pass(layers, inputs)
    delta = np.exp(log_probabilities)
    delta[np.arange(len(labels)), labels] -= 1
    delta /= len(labels)
    for depth, layer_grad in reversed(list(enumerate(settings.layers(gradient)))):
        layer_grad.weights[:], layer_grad.bias[:] = activations[
            depth
        ].T @ delta, delta.sum(axis=0)
        if depth:
            delta = delta @ layers[depth].weights.T * (activations[depth] > 0)
    return gradient


def _adam_step(
    settings: NetworkSettings, state: np.ndarray, inputs: np.ndarray, labels: np.ndarray
) -> None:
    parameters, momentum, variance = state[:-1].reshape(3, -1)
    gradient = compute_loss_gradient(settings, parameters, inputs, labels)
    momentum += (1 - _MOMENTUM) * (gradient - momentum)
    variance += (1 - _VARIANCE_MEMORY) * (gradient * gradient - variance)
    state[-1] = steps = float(state[-1]) + 1
    step_size = (
        settings.lr * math.sqrt(1 - _VARIANCE_MEMORY**steps) / (1 - _MOMENTUM**steps)
    )
    update = step_size * momentum / (np.sqrt(variance) + _EPSILON)
    # Adam updates all weights by a similar magnitude, so scale by fan-in to keep layers with many
    # inputs stable at high learning rates.
    for weights, _, _ in settings.layers(update):
        weights *= LAST_HIDDEN_WIDTH / len(weights)
    parameters -= update
    if not int(steps) % _STEPS_PER_SWEEP:
        for moment in (momentum, variance):
            moment[np.abs(moment) < _VANISHED] = 0


def _average_shard_states(partials: pa.Table) -> dict[int, np.ndarray]:
    """Average each trial's state across shards, weighted by image count."""
    return {
        trial: sums[:-1] / sums[-1]
        for trial, sums in sum_partials_by_key(partials, np.float32).items()
    }


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    trials: Mapping[int, NetworkSettings],
    initial: Broadcast | None,
    seed: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield each trial's state times the image count, followed by the count.

    If ``initial`` is ``None``, the previous round's states are read from the rows with null pixels.
    """
    batches = list(batches)
    if all(batch["pixels"].null_count == len(batch) for batch in batches):
        return
    rows = pa.Table.from_batches(batches)
    if initial is None:
        states = _average_shard_states(rows.filter(rows["pixels"].is_null()))
    else:
        states = {trial: state.copy() for trial, state in initial.value.items()}
    shard = rows["shard"][0].as_py()
    images = rows.filter(rows["pixels"].is_valid()).sort_by("line_id")
    inputs = _normalize_pixels(unpack_bytes(images["pixels"]))
    labels = np.asarray(images["label"])
    order = np.random.default_rng([*seed, shard]).permutation(len(labels))
    for trial, state in states.items():
        for minibatch in np.array_split(
            order, math.ceil(len(order) / trials[trial].batch_size)
        ):
            _adam_step(trials[trial], state, inputs[minibatch], labels[minibatch])
    sums = {
        trial: np.append(state, np.float32(1)) * len(labels)
        for trial, state in states.items()
    }
    yield from to_partials_table(sums, shard, np.float32).to_batches()


def _validate_shard(
    batches: Iterator[pa.RecordBatch],
    trials: Mapping[int, NetworkSettings],
    shared: Broadcast,
) -> dict[int, np.ndarray]:
    """Return the total loss, image count and correct prediction count per trial and true class."""
    totals = {trial: np.zeros(3 * NUM_DIGIT_CLASSES) for trial in shared.value}
    for batch in batches:
        inputs, labels = _normalize_pixels(unpack_bytes(batch["pixels"])), np.asarray(
            batch["label"]
        )
        for trial, state in shared.value.items():
            log_probabilities = _forward_pass(trials[trial].layers(state), inputs)[-1]
            losses = -log_probabilities[np.arange(len(labels)), labels]
            weights = (losses, None, log_probabilities.argmax(axis=1) == labels)
            totals[trial] += np.ravel(
                [np.bincount(labels, w, NUM_DIGIT_CLASSES) for w in weights]
            )
    return totals


def _write_packed_images(images: DataFrame, *partition_by: str) -> str:
    """Write images with one byte per pixel, which is cheap to re-read, and return the path."""

    @F.arrow_udf("binary")
    def pack_pixels(pixels: pa.Array) -> pa.Array:
        return pack_bytes(list_array_to_matrix(pixels))

    path = new_scratch_path(images.sparkSession)
    files.make_temp_dir(images.sparkSession, path)
    images.withColumn("pixels", pack_pixels("pixels")).write.parquet(
        path, "append", partition_by
    )
    return path


class TrainingSet:
    """The parsed lines of a data version, written once, partitioned by split and sorted by draw.

    ``draw`` is a pseudo-random sort key. A ``leg`` is one local SGD round: the range of draws that
    the shards process between two averaging steps. The ``band`` partition column only serves to
    keep each round's images in a small number of files.
    """

    def __init__(self, parsed: DataFrame, averaging: Averaging):
        spark = parsed.sparkSession
        self.averaging = averaging
        self._n_bands = spark.sparkContext.defaultParallelism
        path = new_scratch_path(spark)
        split_sizes = Observation()
        is_valid = F.col("error").isNull()
        shuffled = (
            parsed.withColumn(
                "draw", F.shiftrightunsigned(F.xxhash64("line_id"), 11) / 2.0**53
            )
            .withColumn("band", F.floor(F.col("draw") * self._n_bands).cast("int"))
            .repartitionById(self._n_bands, "band")
            .sortWithinPartitions("split", "band", "draw")
        )
        counts = (
            F.count_if(is_valid & (F.col("split") == split)).alias(split)
            for split in SPLITS
        )
        files.make_temp_dir(spark, path)
        shuffled.observe(split_sizes, *counts).write.parquet(
            path, "append", ["split", "band"]
        )
        self.lines = spark.read.schema(shuffled.schema).parquet(path)
        self.images = filter_valid_images(self.lines).select(
            "line_id", "split", "label", "pixels"
        )
        self.n_train = split_sizes.get["train"]
        self.n_valid = split_sizes.get["valid"]
        self.n_legs = math.ceil(self.n_train / math.prod(averaging))

    def valid(self) -> DataFrame:
        """Return the labels and pixels of the validation images."""
        return self.images.where("split = 'valid'").select("label", "pixels")

    @functools.cached_property
    def packed_valid(self) -> DataFrame:
        """The validation images, written once with one byte per pixel and reused across epochs."""
        path = _write_packed_images(
            self.valid().withColumn("label", F.col("label").cast("int"))
        )
        return self.lines.sparkSession.read.schema("label int, pixels binary").parquet(
            path
        )

    @functools.cached_property
    def _packed(self) -> tuple[DataFrame, list[int]]:
        """The byte-packed training images, partitioned by ``leg``, and the non-empty round ids."""
        spark = self.lines.sparkSession
        train_df = self.lines.where("split = 'train' AND error IS NULL").select(
            F.col("line_id").cast("bigint"),
            F.col("label").cast("int"),
            F.pmod(F.hash("line_id"), F.lit(self.averaging.shards)).alias("shard"),
            F.floor(F.col("draw") * self.n_legs).cast("int").alias("leg"),
            "pixels",
        )
        path = _write_packed_images(train_df, "leg")
        name_parts = (name.partition("=") for name in files.list_names(spark, path))
        round_ids = sorted(
            int(value) for column, _, value in name_parts if column == "leg"
        )
        return spark.read.schema(_PACKED_IMAGES_SCHEMA).parquet(path), round_ids

    def legs(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield the id and training images (with their ``shard``) of each non-empty round."""
        images, round_ids = self._packed
        return (
            (round_id, images.where(F.col("leg") == round_id).drop("leg"))
            for round_id in round_ids
        )


class Training:
    """Trains a set of trials, resuming from the latest checkpoint in ``checkpoint_dir``, if any."""

    def __init__(
        self,
        data: TrainingSet,
        trials: Mapping[int, NetworkSettings],
        checkpoint_dir: str,
    ):
        self._data, self._trials = data, dict(trials)
        self._spark = data.images.sparkSession
        self._checkpoints = AppendTable(self._spark, checkpoint_dir, _CHECKPOINT_SCHEMA)
        report_rows = self._checkpoints.read().drop("state").collect()
        self.reports = sorted(EpochReport(*row) for row in report_rows)
        self.epoch = max((report.epoch for report in self.reports), default=0)
        if self.epoch:
            self._states = self._restore(self.epoch)
        else:
            self._states = {
                trial: settings.initial_state() for trial, settings in trials.items()
            }

    def run(self, epochs: int, rungs: Collection[int] = ()) -> None:
        """Train through epoch ``epochs``, pruning the worse half of the trials after each rung."""
        while self.epoch < epochs:
            if self.epoch in rungs:
                top_reports = select_top_half(rank_reports(self.reports, self.epoch))
                self._states = {
                    report.trial: self._states[report.trial] for report in top_reports
                }
            self.epoch += 1
            if self._data.n_train:
                self._states = self._after_epoch()
            reports = self.validate()
            rows = [
                r._asdict() | {"state": self._states[r.trial].tobytes()}
                for r in reports
            ]
            self._checkpoints.append(
                create_local_df(self._spark, rows, _CHECKPOINT_SCHEMA), str(self.epoch)
            )
            self.reports += reports
            logger.info(
                "epoch %d: losses %s", self.epoch, {r.trial: r.loss for r in reports}
            )

    def validate(self, epoch: int | None = None) -> list[EpochReport]:
        """Evaluate the active trials, or the checkpoint of ``epoch``, on the validation set."""
        states = self._restore(epoch) if epoch else self._states
        totals = {trial: np.zeros(3 * NUM_DIGIT_CLASSES) for trial in states}
        with self._shared(states) as broadcast_states:
            validate_fn = functools.partial(
                _validate_shard, trials=self._trials, shared=broadcast_states
            )
            totals |= sum_over_partitions(self._data.packed_valid, validate_fn)
        reports = []
        for trial, trial_totals in sorted(totals.items()):
            losses, n_images, n_correct = trial_totals.reshape(3, NUM_DIGIT_CLASSES)
            loss = float(losses.sum() / n_images.sum()) if n_images.any() else None
            counts = (n_images.astype(int).tolist(), n_correct.astype(int).tolist())
            reports.append(EpochReport(trial, epoch or self.epoch, loss, *counts))
        return reports

    def last_reports(self) -> dict[int, EpochReport]:
        """Return the latest report for each trial."""
        return {report.trial: report for report in sorted(self.reports)}

    def model(self, report: EpochReport) -> Model:
        """Load the checkpointed model for a report's trial and epoch."""
        return self._trials[report.trial].model(
            self._restore(report.epoch)[report.trial]
        )

    def _restore(self, epoch: int) -> dict[int, np.ndarray]:
        rows = (
            self._checkpoints.read()
            .where(F.col("epoch") == epoch)
            .toArrow()
            .to_pylist()
        )
        return {row["trial"]: np.frombuffer(row["state"], np.float32) for row in rows}

    def _after_epoch(self) -> dict[int, np.ndarray]:
        """Train one epoch and return the new states. Intermediate states stay on the executors."""
        n_shards = self._data.averaging.shards
        partials = None
        all_shard_ids = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        with (
            self._shared(self._states) as broadcast_states,
            ScratchTable(self._spark, PACKED_PARQUET_OPTIONS) as scratch,
            releasing_shuffles(self._spark),
        ):
            for n_completed, (round_id, df) in enumerate(self._data.legs()):
                if n_completed:
                    partials = (
                        partials
                        if n_completed % LEGS_PER_PLAN
                        else scratch.replace(partials)
                    )
                    replicated = partials.withColumn("shard", all_shard_ids)
                    df = df.unionByName(replicated, allowMissingColumns=True)
                round_kwargs = {
                    "initial": None if n_completed else broadcast_states,
                    "seed": (self.epoch, round_id),
                }
                train_fn = functools.partial(
                    _train_shard, trials=self._trials, **round_kwargs
                )
                shard_states = df.repartitionById(n_shards, "shard").mapInArrow(
                    train_fn, PARTIAL
                )
                partials = merge_partials(
                    shard_states, n_shards, _DIRECT_SHARDS, np.float32
                )
            return _average_shard_states(partials.toArrow())

    @contextlib.contextmanager
    def _shared(self, states: Mapping[int, np.ndarray]) -> Iterator[Broadcast]:
        broadcast_states = self._spark.sparkContext.broadcast(states)
        try:
            yield broadcast_states
        finally:
            broadcast_states.destroy()
