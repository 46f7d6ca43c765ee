"""Joins that handle skewed keys."""

import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from modelyard.functions.expressions import quoted
from modelyard.runtime import materialize_with_metrics

BROADCAST_BYTES = 64 << 20
SALTS = 4


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, erring on the high side."""
    sizes = [f"{16 * len(df.columns)}L"]
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            sizes.append(f"octet_length({name})")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            sizes.append(f"8L * array_size({name})")
        elif isinstance(data_type, ArrayType | MapType | StructType):
            sizes.append(f"4L * octet_length(to_json({name}))")
    return F.expr(" + ".join(f"coalesce({size}, 0)" for size in sizes))


class LookupTable:
    """A table with one row per join key, materialized and sized once for reuse across joins.

    A table of up to ``BROADCAST_BYTES`` is broadcast. A larger one uses a single salted shuffle
    join, which reads the input once. Salting spreads each key over a few tasks, and because no
    downstream step can rely on that partitioning, adaptive query execution is free to split skewed
    partitions further.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, metrics = materialize_with_metrics(
            table, total=F.sum(_estimate_row_bytes(table))
        )
        self._bytes = metrics["total"] or 0

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the table's non-key columns onto ``df``; ``how`` is ``left`` or ``inner``."""
        if self._bytes <= BROADCAST_BYTES:
            return df.join(F.broadcast(self.table), self.keys, how)
        salt_col = f"_salt_{uuid.uuid4().hex}"
        replicated = self.table.withColumn(
            salt_col, F.explode(F.lit(list(range(SALTS))))
        )
        salted = df.withColumn(salt_col, F.spark_partition_id() % SALTS)
        return salted.join(replicated.hint("merge"), [*self.keys, salt_col], how).drop(
            salt_col
        )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a table with one row per key; see :class:`LookupTable`."""
    return LookupTable(table, keys).join(df, how)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    ids: tuple[str, str],
    tile_rows: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup two tables by ``key``, splitting large groups across tasks.

    Each side of a key is hash-partitioned by its column in ``ids`` into shards of about
    ``tile_rows`` rows. ``func`` is called once per tile, i.e. per pair of a left and a right shard
    of the key. Keys present on only one side are dropped. Both inputs are read twice, so they
    should be materialized.
    """
    sides = {"_left": left, "_right": right}
    tagged = [df.select(key, F.lit(side).alias("_side")) for side, df in sides.items()]
    shard_counts = [
        F.ceil(F.count_if(F.col("_side") == side) / tile_rows).alias(f"{side}_shards")
        for side in sides
    ]
    shard_lookup = LookupTable(
        tagged[0]
        .unionByName(tagged[1])
        .groupBy(key)
        .agg(*shard_counts)
        .where("_left_shards > 0 AND _right_shards > 0"),
        [key],
    )

    def group_by_tile(side: str, other_side: str, id_col: str):
        shard_ids = {
            side: F.pmod(F.xxhash64(id_col), F.col(f"{side}_shards")),
            other_side: F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)
            ),
        }
        sharded = shard_lookup.join(sides[side], "inner").withColumns(shard_ids)
        columns = [*sides[side].columns, *sides]
        return sharded.select(*columns).toDF(*columns).groupBy(key, *sides)

    shard_cols = list(sides)

    def process_tile(left_shard: pa.Table, right_shard: pa.Table) -> pa.Table:
        return func(
            left_shard.drop_columns(shard_cols), right_shard.drop_columns(shard_cols)
        )

    cogrouped = group_by_tile("_left", "_right", ids[0]).cogroup(
        group_by_tile("_right", "_left", ids[1])
    )
    return cogrouped.applyInArrow(process_tile, schema)
