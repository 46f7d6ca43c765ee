"""DataFrame utilities shared by the corpus operators."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.segments import iter_bounded_slices
from modelyard.operators.ranking import top_k
from modelyard.runtime import arrow_schema, releasing_shuffles, new_scratch_path
from modelyard.sources import files

SLICE_BYTES = 4 << 20


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and flatten it into columns, overwriting any with the same names."""
    temp_col = temp_column_name()
    with_struct_df = df.withColumn(temp_col, struct)
    fields = with_struct_df.schema[temp_col].dataType.names
    return with_struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def replace_text(df: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, updating ``n_chars`` if it exists."""
    columns = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in df.columns:
        length = F.length(new_text).cast(df.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(length, "n_chars")
    return df.withColumns(columns)


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each within ``max_bytes`` unless a single text exceeds it."""
    return iter_bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )


def with_text_annotations(
    df: DataFrame,
    text_col: str,
    annotate: Callable[..., Mapping[str, Any]],
    schema: str,
    *,
    along: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``annotate`` computes from slices of a text column, without a shuffle.

    Only ``text_col`` and the columns in ``along`` are sent to the Python workers. Null texts are
    passed as empty strings.
    """
    output_schema = arrow_schema(schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0), slice_bytes):
                texts, *extra_columns = batch[row_slice].flatten()
                columns = annotate(texts.fill_null(""), *extra_columns)
                yield pa.RecordBatch.from_pydict(
                    columns, output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    annotate_udf = F.arrow_udf(annotate_batches, schema).asNondeterministic()
    return with_struct_fields(
        df, annotate_udf(F.struct(F.col(text_col).cast("string"), *along))
    )


def create_session_dir(spark: SparkSession) -> str:
    """Create a temporary directory in shared storage that lasts for the application's lifetime."""
    path = new_scratch_path(spark)
    files.make_temp_dir(spark, path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage and read it back, so that it survives executor loss.

    Unlike a checkpoint, the Parquet output is compact and supports column pruning.
    """
    spark = df.sparkSession
    path = f"{create_session_dir(spark)}/rows"
    with releasing_shuffles(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id by descending ``order_cols``."""
    non_null_df = df.where(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().where("count > 1").isEmpty():
        return non_null_df
    rank_col = temp_column_name()
    return top_k(
        non_null_df, [id_col], [F.desc(name) for name in order_cols], 1, rank_col
    ).drop(rank_col)


def bounded_sample(
    df: DataFrame, n_rows: int, condition: Column | str = "true"
) -> DataFrame:
    """Sample at most ``n_rows`` distinct rows by row hash, independently of partitioning."""
    row_hash = F.xxhash64(*df.columns)
    fraction = 2 * n_rows / max(1, df.count())
    sampled_df = df.where(condition).where(row_hash / 2.0**64 + 0.5 <= fraction)
    return sampled_df.distinct().orderBy(row_hash).limit(n_rows)


def compute_shard_count(
    spark: SparkSession, total_size: float, max_shard_size: int
) -> int:
    """Return enough shards to stay within ``max_shard_size``, or more if cores would be idle."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(16 * total_size / max_shard_size),
    )
    return max(1, parallelism, math.ceil(total_size / max_shard_size))


def group_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> GroupedData:
    """Group by a shard id from 0 to ``n_shards - 1``, with one shard per partition."""
    return df.repartitionById(n_shards, shard_col).groupBy(shard_col)
