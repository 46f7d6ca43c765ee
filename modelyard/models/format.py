"""The portable model format: plain numbers in a table row, readable without any ML framework."""

import functools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.runtime import create_local_df
from modelyard.schemas import MODEL_SCHEMA, POLICY_CATEGORICAL_FEATURES

MODEL_COLUMNS = ("flavor", "vocabulary", "input_mean", "input_std", "layers", "trees")
MODEL_ROW_SCHEMA = f"run_id string, {MODEL_SCHEMA}"

LEAF = -1

# Floating-point rounding in a matrix product depends on the number of rows. Multiplying in
# fixed-size batches gives identical outputs for identical inputs, regardless of partitioning.
_STACK_ROWS = 96
_TRAVERSAL_BATCH_SIZE = 1 << 14
# Four levels lead to 16 exit nodes, one for each bit of a mask.
_TABLE_LEVELS, _ALL_ENDS = 4, np.uint16(0xFFFF)
# A lookup table has one entry per tree and threshold, so its size is quadratic in the tree count.
_TREES_PER_TABLE = 128


class Layer(NamedTuple):
    """A dense layer with weights of shape ``(inputs, outputs)``."""

    weights: np.ndarray
    bias: np.ndarray
    relu: bool

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Compute the layer's outputs for each row of ``values``."""
        outputs = values @ self.weights + self.bias
        return np.maximum(outputs, 0) if self.relu else outputs


class Tree(NamedTuple):
    """A regression tree as parallel node arrays. Node 0 is the root; leaves have no feature."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    leaf: np.ndarray

    @classmethod
    def constant(cls, value: float) -> Self:
        """Create a tree with a single leaf."""
        return cls(
            *(np.array([entry]) for entry in (LEAF, 0.0, LEAF, LEAF, float(value)))
        )

    def nodes(self) -> list[dict[str, Any]]:
        """Return the nodes as records, each with only the fields that apply to it."""
        return [
            (
                {"leaf": leaf}
                if feature == LEAF
                else {
                    "feature": feature,
                    "threshold": threshold,
                    "below": below,
                    "above": above,
                }
            )
            for feature, threshold, below, above, leaf in zip(
                *(column.tolist() for column in self), strict=True
            )
        ]


class _QuickScorerTables:
    """Per-feature lookup tables for the top levels of trees (QuickScorer; Lucchese et al., 2015).

    All values between two consecutive thresholds of a feature take the ``above`` branch at the same
    splits. Each such split masks out the *exit nodes* (the nodes just past these levels) in its
    ``below`` subtree. A row reaches the first exit node whose bit is still set.
    """

    def __init__(self, roots: np.ndarray, nodes: Tree, children: np.ndarray):
        level = roots[:, None]
        splits = []
        split_masks = []
        for depth in range(_TABLE_LEVELS):
            half = 2 ** (_TABLE_LEVELS - depth - 1)
            splits.append(level)
            split_masks += [
                _ALL_ENDS ^ ((2**half - 1) << 2 * half * i) for i in range(2**depth)
            ]
            level = children[2 * level[..., None] + [1, 0]].reshape(len(roots), -1)
        self._ends, self._tables = level, {}
        features = nodes.feature[np.hstack(splits)]
        thresholds = nodes.threshold[np.hstack(splits)]
        # Replace NaN with -inf: no value compares less than either, but NaN would sort last.
        thresholds = np.where(np.isnan(thresholds), -np.inf, thresholds)
        for feature in np.unique(features[features != LEAF]):
            tree_idx, split_idx = np.nonzero(features == feature)
            cuts, cut_idx = np.unique(
                thresholds[tree_idx, split_idx], return_inverse=True
            )
            masks = np.full((len(cuts) + 1, len(roots)), _ALL_ENDS)
            np.bitwise_and.at(
                masks, (cut_idx + 1, tree_idx), np.take(split_masks, split_idx)
            )
            self._tables[feature] = (cuts, np.bitwise_and.accumulate(masks))

    def ends(self, values: np.ndarray) -> np.ndarray:
        """Return the exit node that each row of ``values`` reaches in each tree."""
        reachable = np.full((len(values), len(self._ends)), _ALL_ENDS)
        for feature, (cuts, masks) in self._tables.items():
            reachable &= masks.take(
                cuts.searchsorted(values[:, feature], "right"), axis=0
            )
        tree_offsets = np.arange(0, self._ends.size, self._ends.shape[1])
        return self._ends.ravel()[
            tree_offsets + np.bitwise_count(~reachable & (reachable - 1))
        ]


class _TreeEnsemble:
    """Trees in one node array, evaluated by table lookup for the top levels and traversal below."""

    def __init__(self, trees: Sequence[Tree]):
        sizes = [len(tree.feature) for tree in trees]
        self._roots = np.cumsum([0, *sizes[:-1]])
        self._nodes = Tree(*map(np.concatenate, zip(*trees, strict=True)))
        self._is_leaf = self._nodes.feature == LEAF
        children = np.array([self._nodes.above, self._nodes.below]) + np.repeat(
            self._roots, sizes
        )
        self._children = np.where(
            self._is_leaf, np.arange(sum(sizes)), children
        ).T.ravel()
        self._longest_path = max(sizes)
        groups = np.array_split(self._roots, math.ceil(len(trees) / _TREES_PER_TABLE))
        self._tops = [
            _QuickScorerTables(roots, self._nodes, self._children) for roots in groups
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the cumulative sum of leaf values over the trees for each row of ``values``."""
        totals = np.empty((len(values), len(self._roots)), self._nodes.leaf.dtype)
        batch_size = math.ceil(_TRAVERSAL_BATCH_SIZE / len(self._roots))
        for start in range(0, len(values), batch_size):
            rows = slice(start, start + batch_size)
            self._descend(values[rows]).cumsum(axis=1, out=totals[rows])
        return totals

    def _descend(self, values: np.ndarray) -> np.ndarray:
        flat = values.ravel()
        row_offsets = np.arange(0, values.size, values.shape[1])[:, None]
        node = np.hstack([tables.ends(values) for tables in self._tops])
        for _ in range(self._longest_path):
            if self._is_leaf[node].all():
                return self._nodes.leaf[node]
            is_below = (
                flat[row_offsets + self._nodes.feature[node]]
                < self._nodes.threshold[node]
            )
            node = self._children[2 * node + is_below]
        raise ValueError("a tree has a cycle")


@dataclass(frozen=True)
class Model:
    """Input scaling followed by dense layers or by an additive tree ensemble."""

    input_mean: np.ndarray
    input_std: np.ndarray
    layers: Sequence[Layer] = ()
    trees: Sequence[Tree] = ()
    vocabulary: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def flavor(self) -> str:
        """The model type: ``dense`` or ``trees``."""
        return "dense" if self.layers else "trees"

    def apply(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output and the *trace* (intermediate values) for each row of raw inputs.

        For a dense model, the trace is the hidden activations that feed the last layer. For a tree
        model, it is the cumulative prediction after each tree.
        """
        scaled = (inputs - self.input_mean) / self.input_std
        if self.layers:
            return self._through_layers(scaled)
        totals = self._forest.totals(scaled)
        return totals[:, -1:], totals

    def _through_layers(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n_rows, n_inputs = values.shape
        padded = np.pad(values, [(0, -n_rows % _STACK_ROWS), (0, 0)])
        hidden = padded.reshape(-1, _STACK_ROWS, n_inputs)
        for layer in self.layers[:-1]:
            hidden = layer.apply(hidden)
        return (
            np.vstack(self.layers[-1].apply(hidden))[:n_rows],
            np.vstack(hidden)[:n_rows],
        )

    @functools.cached_property
    def _forest(self) -> _TreeEnsemble:
        return _TreeEnsemble(self.trees or [Tree.constant(0)])

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Self:
        """Read a model from a row of a model table."""

        def parse_layer(record: pa.StructScalar) -> Layer:
            weights = np.asarray(record["weights"].values)
            bias = np.asarray(record["bias"].values)
            return Layer(
                weights.reshape(-1, len(bias)), bias, bool(record["relu"].as_py())
            )

        def parse_tree(nodes: pa.ListScalar) -> Tree:
            columns = (
                nodes.values.field(name).fill_null(LEAF) for name in Tree._fields
            )
            feature, threshold, below, above, leaf = map(np.asarray, columns)
            return Tree(feature.astype(np.intp), threshold, below, above, leaf)

        is_dense = row["flavor"].as_py() == "dense"
        return cls(
            np.asarray(row["input_mean"].values),
            np.asarray(row["input_std"].values),
            layers=(
                [parse_layer(record) for record in row["layers"]] if is_dense else ()
            ),
            trees=() if is_dense else [parse_tree(nodes) for nodes in row["trees"]],
            vocabulary=row["vocabulary"].as_py(),
        )

    def to_row(self, run_id: str) -> dict[str, Any]:
        """Convert the model to a row of a model table."""
        return {
            "run_id": run_id,
            "flavor": self.flavor,
            "vocabulary": {
                name: list(self.vocabulary.get(name, ()))
                for name in POLICY_CATEGORICAL_FEATURES
            },
            "input_mean": np.asarray(self.input_mean, float),
            "input_std": np.asarray(self.input_std, float),
            "layers": [
                {
                    "weights": weights.astype(float).ravel(),
                    "bias": bias.astype(float),
                    "relu": relu,
                }
                for weights, bias, relu in self.layers
            ],
            "trees": [tree.nodes() for tree in self.trees],
        }


def models_to_dataframe(spark: SparkSession, models: Mapping[str, Model]) -> DataFrame:
    """Create a model table from models keyed by run id."""
    return create_local_df(
        spark,
        (model.to_row(run_id) for run_id, model in models.items()),
        MODEL_ROW_SCHEMA,
    )


def signature() -> Column:
    """Return a struct column with the ``n_inputs`` and ``n_outputs`` of each row's model."""
    last_layer = F.try_element_at("layers", F.lit(-1))
    n_outputs = F.when(
        F.col("flavor") == "dense", F.size(last_layer["bias"])
    ).otherwise(1)
    return F.struct(
        F.size("input_mean").alias("n_inputs"), n_outputs.alias("n_outputs")
    )


def to_model_file() -> Column:
    """Return a binary column with each row's model serialized as JSON."""
    return F.to_json(F.struct(*MODEL_COLUMNS)).cast("binary")


def _is_valid_model(row: pa.StructScalar) -> bool:
    """Check that a parsed model file deserializes, has well-formed trees, and can run inference."""
    if not row.is_valid or row["flavor"].as_py() not in ("dense", "trees"):
        return False
    try:
        model = Model.from_row(row)
        n_inputs = len(model.input_mean)
        for tree in model.trees:
            is_split = tree.feature != LEAF
            children = np.concatenate([[0], tree.below[is_split], tree.above[is_split]])
            if np.bincount(children).max() > 1 or children.max() >= len(is_split):
                return False
            if tree.feature.min() < LEAF or tree.feature.max() >= n_inputs:
                return False
        with np.errstate(all="ignore"):
            return model.apply(np.zeros((1, n_inputs)))[0].size > 0
    except (AttributeError, IndexError, TypeError, ValueError):
        return False


def from_model_file(files_df: DataFrame) -> DataFrame:
    """Replace the ``model_file`` column, written by :func:`to_model_file`, with the model columns.

    The added ``loadable`` column indicates whether the file contains a valid model.
    """

    @F.arrow_udf("boolean")
    def is_loadable(models: pa.Array) -> pa.Array:
        return pa.array(map(_is_valid_model, models), pa.bool_())

    other_columns = [name for name in files_df.columns if name != "model_file"]
    parsed_df = files_df.withColumn(
        "_model", F.from_json(F.col("model_file").cast("string"), MODEL_SCHEMA)
    )
    return parsed_df.select(
        *other_columns, "_model.*", is_loadable("_model").alias("loadable")
    )
