"""Tree aggregation of model-sized vectors computed per partition."""

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 16

# Histograms are mostly zeros, so vectors are serialized as a bit mask plus the nonzero values.
PARTIAL = "key int, part int, length long, mask binary, nonzero binary"

SummarizeFn = Callable[[Iterator[pa.RecordBatch]], Mapping[int, np.ndarray]]


def _encode_sparse(vector: np.ndarray) -> dict:
    mask = vector != 0
    nonzero = vector.compress(mask).tobytes()
    return {
        "length": len(vector),
        "mask": np.packbits(mask).tobytes(),
        "nonzero": nonzero,
    }


def to_partials_table(
    vectors: Mapping[int, np.ndarray], part: int, dtype: type
) -> pa.Table:
    """Encode one partition's vectors as an Arrow table with the ``PARTIAL`` schema."""
    rows = [
        {"key": key, "part": part, **_encode_sparse(np.asarray(vector, dtype).ravel())}
        for key, vector in vectors.items()
    ]
    int_fields = {"key": pa.int32(), "part": pa.int32(), "length": pa.int64()}
    schema = pa.schema(int_fields | {"mask": pa.binary(), "nonzero": pa.binary()})
    return pa.Table.from_pylist(rows, schema)


def sum_partials_by_key(partials: pa.Table, dtype: type) -> dict[int, np.ndarray]:
    """Decode ``PARTIAL`` rows and sum them by key, in partition order."""
    totals = {}
    for row in sorted(partials.to_pylist(), key=lambda row: row["part"]):
        if row["key"] not in totals:
            totals[row["key"]] = np.zeros(row["length"], dtype)
        indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(row["mask"], np.uint8)).view(bool)
        )
        np.add.at(totals[row["key"]], indices, np.frombuffer(row["nonzero"], dtype))
    return totals


def merge_partials(
    partials: DataFrame, parts: int, max_parts: int, dtype: type
) -> DataFrame:
    """Sum adjacent partials, ``FAN_IN`` at a time, until at most ``max_parts`` remain per key."""
    fan_in = FAN_IN

    def merge(siblings: pa.Table) -> pa.Table:
        return to_partials_table(
            sum_partials_by_key(siblings, dtype),
            siblings["part"][0].as_py() // fan_in,
            dtype,
        )

    while parts > max_parts:
        parent = F.floor(F.col("part") / fan_in).alias("parent")
        partials = partials.groupBy("key", parent).applyInArrow(merge, PARTIAL)
        parts = math.ceil(parts / fan_in)
    return partials


def partial_sums(
    df: DataFrame,
    summarize: SummarizeFn,
    dtype: type = np.float64,
    parts: int | None = None,
) -> DataFrame:
    """Return at most ``FAN_IN`` partial sums per key, adding up to :func:`sum_over_partitions`."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        yield from to_partials_table(summarize(batches), part, dtype).to_batches()

    parts = parts or df.rdd.getNumPartitions()
    return merge_partials(
        df.mapInArrow(summarize_partition, PARTIAL), parts, FAN_IN, dtype
    )


def sum_over_partitions(
    df: DataFrame,
    summarize: SummarizeFn,
    dtype: type = np.float64,
    parts: int | None = None,
) -> dict[int, np.ndarray]:
    """Run ``summarize`` on each partition of a materialized DataFrame and sum the vectors by key.

    Partial sums are tree-reduced in a deterministic order. Neither a task nor the driver receives
    more than ``FAN_IN`` vectors per key, regardless of the partition count. If that count is
    passed as ``parts``, the DataFrame does not need to be materialized.
    """
    return sum_partials_by_key(
        partial_sums(df, summarize, dtype, parts).toArrow(), dtype
    )
