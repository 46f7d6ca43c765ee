"""Batch scoring of DataFrames with stored models of any flavour."""

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.arrays import (
    matrix_to_list_array,
    list_array_to_matrix,
    table_to_struct_array,
)
from modelyard.functions.expressions import any_of, named, with_struct_fields
from modelyard.functions.vectors import has_null
from modelyard.models.format import MODEL_COLUMNS, Model
from modelyard.operators.features import assemble_features
from modelyard.operators.joins import LookupTable, apply_to_tiles, join_lookup
from modelyard.runtime import materialize, materialize_with_metrics

BROADCAST_BYTES = 128 << 20
TILE_ROWS = 16_384
# Models make several copies of their inputs, so score about this many values at a time.
SLICE_VALUES = 1 << 19

PredictFn = Callable[[np.ndarray], np.ndarray]

_NUMBERS = pa.list_(pa.float64())
_SCORED = "struct<output: array<double>, trace: array<double>>"
_MODEL_BYTES = """
    64 + 16L * size(input_mean) + octet_length(to_json(vocabulary))
    + aggregate(layers, 0L, (n, layer) -> n + 8L * (size(layer.weights) + size(layer.bias)))
    + aggregate(trees, 0L, (n, tree) -> n + 32L * size(tree))"""


def _make_cached_loader(models: pa.Table) -> Callable[[str], Model]:
    """Return a loader that deserializes a model by run id on first use and caches it."""
    row_indices = {
        run_id: index for index, run_id in enumerate(models["run_id"].to_pylist())
    }
    rows = table_to_struct_array(models)
    return functools.cache(lambda run_id: Model.from_row(rows[row_indices[run_id]]))


def _score_batch(
    load_model: Callable[[str], Model], run_ids: pa.Array, inputs: pa.Array, trace: bool
) -> pa.StructArray:
    """Score a batch one model at a time and return the results in the original row order."""
    encoded = pc.if_else(inputs.is_valid(), run_ids, None).dictionary_encode()
    order = pc.array_sort_indices(encoded.indices)
    counts = np.bincount(encoded.indices.drop_null())
    outputs, traces, offset = [], [], 0
    for run_id, count in zip(encoded.dictionary.to_pylist(), counts, strict=True):
        model = load_model(run_id)
        row_indices = order[offset : offset + count]
        slice_size = math.ceil(SLICE_VALUES / max(1, len(model.input_mean)))
        for start in range(0, count, slice_size):
            rows = inputs.take(row_indices[start : start + slice_size])
            if np.any(np.asarray(rows.value_lengths()) != len(model.input_mean)):
                raise ValueError(
                    f"model {run_id} takes exactly {len(model.input_mean)} inputs"
                )
            with np.errstate(all="ignore"):
                output, intermediate = model.apply(list_array_to_matrix(rows))
            outputs.append(matrix_to_list_array(output))
            traces.append(
                matrix_to_list_array(intermediate)
                if trace
                else pa.nulls(len(rows), _NUMBERS)
            )
        offset += count
    null_padding = pa.nulls(len(inputs) - offset, _NUMBERS)
    inverse_order = pc.array_sort_indices(order)
    columns = [
        pa.concat_arrays([*chunks, null_padding]).take(inverse_order)
        for chunks in (outputs, traces)
    ]
    return pa.StructArray.from_arrays(columns, ["output", "trace"])


class ModelSet:
    """A table of models keyed by ``run_id``, materialized once for scoring.

    Models totalling up to ``BROADCAST_BYTES`` are broadcast, so rows are scored without a shuffle.
    Above that size, rows are shuffled to their models in bounded chunks (tiles).
    """

    def __init__(self, models: DataFrame):
        self.table, metrics = materialize_with_metrics(
            models,
            count=F.count("*"),
            size=F.sum(F.expr(_MODEL_BYTES)),
            first=F.min("run_id"),
        )
        self._count = metrics["count"]
        self._first_run = metrics["first"]
        self._small = (metrics["size"] or 0) <= BROADCAST_BYTES
        self._weights = self.table.select("run_id", *MODEL_COLUMNS)

    @functools.cached_property
    def _shared(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(self._weights.toArrow())

    @functools.cached_property
    def codes(self) -> LookupTable:
        """A lookup table from ``run_id``, ``column_name`` and ``category`` to vocabulary ``code``."""
        vocabularies = self.table.select("run_id", "vocabulary.*")
        unpivoted = vocabularies.unpivot(
            "run_id", vocabularies.columns[1:], "column_name", "words"
        )
        keys = ["run_id", "column_name", "category"]
        categories = unpivoted.select(
            *keys[:2], F.posexplode("words").alias("code", "category")
        )
        return LookupTable(
            categories.groupBy(*keys).agg(F.min("code").alias("code")), keys
        )

    def only_run(self) -> str | None:
        """Return the only model's run id, or ``None`` if empty. Raises if there are several."""
        if self._count > 1:
            raise ValueError(f"expected one model, not {self._count}")
        return self._first_run

    def only_run_id(self) -> Column:
        """Return :meth:`only_run` as a literal column."""
        return F.lit(self.only_run()).cast("string")

    def each(self, df: DataFrame, **join_keys: Column) -> DataFrame:
        """Cross join the rows with the models, adding each model's ``run_id``.

        ``join_keys`` maps columns of ``df`` to expressions on the model table. If given, a row is
        paired only with the models for which they are equal.
        """
        if self._count == 1 and not join_keys:
            return df.withColumn("run_id", self.only_run_id())
        n_salts = max(1, math.isqrt(self._count))
        keys = {"_slot": F.pmod(F.hash("run_id"), F.lit(n_salts)), **join_keys}
        models = self.table.select("run_id", *named(keys))
        salted = df.withColumn(
            "_slot", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        if self._small:
            return salted.join(F.broadcast(models), list(keys)).drop("_slot")
        return join_lookup(salted, models, list(keys), "inner").drop("_slot")

    def route(
        self, df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
    ) -> DataFrame:
        """Left join ``columns`` from the model table on ``keys``; unmatched rows get nulls."""
        lookup_df = self.table.select(*keys, *columns)
        if self._small:
            return df.join(F.broadcast(lookup_df), list(keys), "left")
        return join_lookup(df, lookup_df, keys)

    def describe(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        """Left join ``columns`` from the model table on ``run_id``."""
        return self.route(df, ["run_id"], columns)

    def score(
        self, df: DataFrame, inputs: str = "input", trace: bool = False
    ) -> DataFrame:
        """Apply each row's model to its ``inputs``, adding ``output`` and optionally ``trace``.

        Both are null if the row's ``run_id`` or input is null. The job fails if an input's length
        differs from what the model expects.
        """
        scored = (self._in_place if self._small else self._in_tiles)(df, inputs, trace)
        return scored if trace else scored.drop("trace")

    def _in_place(self, df: DataFrame, inputs: str, trace: bool) -> DataFrame:
        broadcast_models = self._shared

        @F.arrow_udf(_SCORED)
        def score_udf(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            load_model = _make_cached_loader(broadcast_models.value)
            for run_ids, values in batches:
                yield _score_batch(load_model, run_ids, values, trace)

        scored = df.withColumn("_scored", score_udf("run_id", inputs))
        return with_struct_fields(scored, F.col("_scored")).drop("_scored")

    def _in_tiles(self, df: DataFrame, inputs: str, trace: bool) -> DataFrame:
        def score_tile(tile: pa.Table, model: pa.Table) -> pa.Table:
            run_ids, values = (
                tile[name].combine_chunks() for name in ("run_id", inputs)
            )
            return tile.append_column(
                "_scored",
                _score_batch(_make_cached_loader(model), run_ids, values, trace),
            )

        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        unassigned = indexed.where("run_id IS NULL").withColumn(
            "_scored", F.lit(None).cast(_SCORED)
        )
        id_columns = ("_row", "run_id")
        scored = apply_to_tiles(
            indexed,
            self._weights,
            "run_id",
            id_columns,
            TILE_ROWS,
            score_tile,
            unassigned.schema,
        )
        return scored.unionByName(unassigned).select(*df.columns, "_scored.*")


def with_encoded_input(
    models: ModelSet,
    df: DataFrame,
    features: Sequence[str],
    categorical_features: Sequence[str],
) -> DataFrame:
    """Assemble ``features`` into ``input``, encoding categories with the row's model vocabulary.

    An out-of-vocabulary category is encoded as -1 and sets ``unseen`` to true.
    """
    code_columns = {name: f"_{name}_code" for name in categorical_features}
    for name, code_column in code_columns.items():
        keyed = df.withColumns({"column_name": F.lit(name), "category": F.col(name)})
        code = F.coalesce("code", F.lit(-1)).alias(code_column)
        df = models.codes.join(keyed).select(*df.columns, code)
    inputs = assemble_features([code_columns.get(name, name) for name in features])
    unseen = any_of(F.col(code_column) < 0 for code_column in code_columns.values())
    return df.withColumns({"input": inputs, "unseen": unseen}).drop(
        *code_columns.values()
    )


def score_with_external_model(
    df: DataFrame,
    load_model: Callable[[], PredictFn],
    n_inputs: int,
    inputs: str = "input",
) -> DataFrame:
    """Add ``output`` or ``error`` using a model from another framework, such as ONNX.

    ``load_model`` runs once per task and returns a function from an input to an output matrix.
    If the model raises on a row, the exception becomes that row's error; other rows are unaffected.
    """
    values = F.col(inputs)
    valid_input = F.when((F.size(values) == n_inputs) & ~has_null(values), values)

    @F.arrow_udf("struct<output: array<double>, error: string>")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict = load_model()
        invalid_result = {"error": "invalid_input"}
        for batch in batches:
            predictions = _isolate_failures(
                predict, list_array_to_matrix(batch.drop_null())
            )
            results = [
                next(predictions) if row.is_valid else invalid_result for row in batch
            ]
            yield pa.array(
                results, pa.struct({"output": _NUMBERS, "error": pa.string()})
            )

    scored = df.withColumn("_scored", score_udf(valid_input))
    return with_struct_fields(scored, F.col("_scored")).drop("_scored")


def _isolate_failures(
    predict: PredictFn, inputs: np.ndarray
) -> Iterator[dict[str, Any]]:
    """Predict a batch, recursively bisecting it on failure to isolate the failing rows."""
    try:
        outputs = np.asarray(predict(inputs), float).reshape(len(inputs), -1)
    except Exception as exc:
        if len(inputs) == 1:
            yield {"error": f"{type(exc).__name__}: {exc}"}
        else:
            for half in np.array_split(inputs, 2):
                yield from _isolate_failures(predict, half)
    else:
        yield from ({"output": output} for output in outputs)
