"""Helpers for shared storage, checkpointing and parallelism."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="modelyard-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = _get_local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/modelyard-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each enclosed write finishes instead of waiting for GC."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few partitions so expensive per-row work uses every core.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), arrow_schema(schema)), schema
    )
