"""File streams over landing directories, and incremental processing of source tables."""

import math
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import TimestampNTZType

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.schemas import SOURCE_SCHEMAS
from modelyard.sources import files
from modelyard.sources.tables import hash_row
from modelyard.sources.warehouse import Warehouse

MAX_BYTES_PER_BATCH = 256 << 30

StreamJob = Callable[[Warehouse, DataFrame], DataStreamWriter]
BatchHandler = Callable[[DataFrame, int], None]


def read_landing_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` recursively, using a source table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
        folder, recursiveFileLookup=True
    )


def for_each_batch(
    tables: Warehouse, name: str, stream_df: DataFrame, handler: BatchHandler
) -> DataStreamWriter:
    """Create a checkpointed writer that passes new or updated rows to ``handler``.

    The last micro-batch can be replayed after a restart, so ``handler`` must be idempotent.
    """
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", tables.path("stream_checkpoints", name))
        .foreachBatch(handler)
    )


class ArrivalSchedule(NamedTuple):
    """A split of a table into ``count`` batches; ``number`` is each row's 0-based batch index."""

    count: int
    number: Column


def arrival_waves(df: DataFrame, arrival_col: str, count: int) -> ArrivalSchedule:
    """Bucket rows into ``count`` equal-width ranges of an arrival timestamp or increasing ID."""
    position = F.col(arrival_col)
    if isinstance(df.schema[arrival_col].dataType, TimestampNTZType):
        position = F.timestamp_diff(
            "SECOND", timestamp_ntz_literal("1970-01-01"), position
        )
    min_pos, max_pos = df.agg(F.min(position), F.max(position)).first()
    if min_pos == max_pos:
        return ArrivalSchedule(count, F.lit(0))
    fraction = (position.cast("double") - float(min_pos)) / float(max_pos - min_pos)
    return ArrivalSchedule(count, F.least(F.floor(fraction * count), F.lit(count - 1)))


def catch_up(
    tables: Warehouse,
    name: str,
    table: str,
    batches: int,
    schedule_fn: Callable[[DataFrame], ArrivalSchedule],
    job: StreamJob,
) -> None:
    """Run a streaming job on the rows added to a source table since its last run, then stop.

    A directory is streamed in place, in roughly ``batches`` micro-batches of whole files. The file
    source cannot monitor or split a single file, so in that case the new rows are copied to a
    landing directory under the output directory, in the batches defined by ``schedule_fn``.
    """
    spark = tables.spark
    source_path = tables.source_path(table)
    if not files.is_directory(spark, source_path):
        _land_file(tables, name, table, schedule_fn, job)
        return
    total_bytes = sum(size for _, size, _ in files.list_files(spark, source_path))
    bytes_per_batch = min(max(1, math.ceil(total_bytes / batches)), MAX_BYTES_PER_BATCH)
    writer = job(
        tables, read_landing_stream(spark, table, source_path, bytes_per_batch)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def _exclude_landed_rows(df: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Return the multiset difference ``df - landed_df``, counting each duplicate separately."""

    def add_join_keys(input_df: DataFrame) -> DataFrame:
        occurrence = F.row_number().over(
            Window.partitionBy("_digest").orderBy("_digest")
        )
        return input_df.withColumn("_digest", hash_row(input_df)).withColumn(
            "_copy", occurrence
        )

    return (
        add_join_keys(df)
        .join(add_join_keys(landed_df), ["_digest", "_copy"], "anti")
        .select(df.columns)
    )


def _land_file(
    tables: Warehouse,
    name: str,
    table: str,
    schedule_fn: Callable[[DataFrame], ArrivalSchedule],
    job: StreamJob,
) -> None:
    spark = tables.spark
    landing_dir = tables.path("landing", name)
    files.make_dir(spark, landing_dir)
    df = tables.source(table)
    num_batches, batch_index_col = schedule_fn(df)
    if files.list_names(spark, landing_dir):
        reader = spark.read.schema(df.schema)
        df = _exclude_landed_rows(
            df, reader.parquet(landing_dir, recursiveFileLookup=True)
        )
    load_id = uuid.uuid4().hex
    staging_dir = f"{landing_dir}-staging-{load_id}"
    df.withColumn("wave", batch_index_col).write.parquet(
        staging_dir, partitionBy="wave"
    )

    query = job(tables, read_landing_stream(spark, table, landing_dir)).start()
    try:
        query.processAllAvailable()
        for index in range(num_batches):
            files.make_dir(spark, f"{staging_dir}/wave={index}")
            files.move(
                spark, f"{staging_dir}/wave={index}", f"{landing_dir}/{load_id}-{index}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
