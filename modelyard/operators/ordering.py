"""Skew-resistant cumulative aggregations (prefix scans) within groups of any size.

A window partitioned by a key sends all of that key's rows to one task. This module instead uses a
sample to range-partition the rows into evenly sized blocks, so a large key spans many blocks, and
shuffles the rows once, by block. Each block is partially aggregated, the partial aggregates are
carried across the key's blocks, and a window within each block computes the final values. The
sample only affects load balancing; results do not depend on the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from modelyard.functions.expressions import ColumnOrName, all_of, as_column, named
from modelyard.runtime import materialize_with_metrics

BLOCK_ROWS = 1 << 20

_BLOCK = "_block"
_SAMPLES_PER_BLOCK = 64


class Scan(NamedTuple):
    """A cumulative aggregation, computed in three phases.

    ``summary`` aggregates a block's rows. ``carry`` combines the summaries, in a window over the
    key's blocks, into a carry value for each block. ``finish`` combines the carry (null for a key
    that fits in one block) with a window over the block's own rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def ordinal() -> Scan:
    """Return a scan for the row's 0-based position in its group."""
    return Scan(
        F.count("*"),
        lambda counts, carry_window: F.sum(counts).over(_preceding_frame(carry_window)),
        lambda carry, row_window: F.coalesce(carry, F.lit(0))
        + F.row_number().over(row_window)
        - 1,
    )


def running_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the cumulative sum of a non-null value, including the current row."""
    return Scan(
        F.sum(value),
        lambda sums, carry_window: F.sum(sums).over(_preceding_frame(carry_window)),
        lambda carry, row_window: F.coalesce(carry, F.lit(0))
        + F.sum(value).over(_cumulative_frame(row_window)),
    )


def group_sum(value: ColumnOrName) -> Scan:
    """Return a scan for the sum over the row's entire group."""
    return Scan(
        F.sum(value),
        lambda sums, carry_window: F.sum(sums).over(_unbounded_frame(carry_window)),
        lambda carry, row_window: F.coalesce(
            carry, F.sum(value).over(_unbounded_frame(row_window))
        ),
    )


def running_min(value: ColumnOrName, *, inclusive: bool = True) -> Scan:
    """Return a scan for the cumulative non-null minimum, optionally including the current row."""
    frame = _cumulative_frame if inclusive else _preceding_frame
    return Scan(
        F.min(value),
        lambda minima, carry_window: F.min(minima).over(_preceding_frame(carry_window)),
        lambda carry, row_window: F.least(carry, F.min(value).over(frame(row_window))),
    )


def last_non_null(value: ColumnOrName, time: ColumnOrName) -> Scan:
    """Return a scan that forward-fills nulls in ``value``. It must be ordered by ``time``."""
    return Scan(
        F.max_by(value, F.when(as_column(value).isNotNull(), as_column(time))),
        lambda latest, carry_window: F.last(latest, ignorenulls=True).over(
            _preceding_frame(carry_window)
        ),
        lambda carry, row_window: F.coalesce(
            F.last(value, ignorenulls=True).over(_cumulative_frame(row_window)), carry
        ),
    )


def within_block(step: Scan) -> Scan:
    """Restrict ``step`` to the group's rows in the current block, ignoring the carry."""
    return step._replace(
        finish=lambda carry, row_window: step.finish(F.lit(None), row_window)
    )


def _compute_block_boundaries(
    df: DataFrame, place: Column, n_rows: int
) -> tuple[Column, int]:
    """Return a sorted literal array of the sort keys at which blocks start, and the block count."""
    spark = df.sparkSession
    target_blocks = max(spark.sparkContext.defaultParallelism, n_rows // BLOCK_ROWS)
    n_blocks = min(target_blocks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sort_keys = df.select(place.alias("place"))
    sample = sort_keys.sample(
        min(1.0, _SAMPLES_PER_BLOCK * n_blocks / max(1, n_rows)), seed=0
    )
    quantiles_sql = f"""transform(sequence(0, {n_blocks - 1}),
        block -> get(places, int(block * bigint(size(places)) div {n_blocks})))"""
    sorted_sample = sample.agg(F.sort_array(F.collect_list("place")).alias("places"))
    (boundaries_json,) = sorted_sample.select(F.to_json(F.expr(quantiles_sql))).first()
    return (
        F.sort_array(
            F.from_json(F.lit(boundaries_json), ArrayType(sort_keys.schema[0].dataType))
        ),
        n_blocks,
    )


def _with_blocks(
    df: DataFrame, columns: Sequence[str], n_rows: int
) -> tuple[DataFrame, Column, int]:
    """Assign block ids by binary search. Return the rows, block boundaries and block count."""
    sort_key = F.struct(*columns)
    starts, n_blocks = _compute_block_boundaries(df, sort_key, n_rows)
    df = df.withColumn(_BLOCK, F.lit(0))
    for bit in reversed(range((n_blocks - 1).bit_length())):
        candidate_block = F.col(_BLOCK) + (1 << bit)
        should_advance = F.get(starts, candidate_block) <= sort_key
        df = df.withColumn(
            _BLOCK, F.when(should_advance, candidate_block).otherwise(F.col(_BLOCK))
        )
    return df, starts, n_blocks


def _spans_blocks(spark: SparkSession, keys: Sequence[str], starts: Column) -> Column:
    """Return a predicate that is true for the rows of every key containing a block boundary.

    Keys are compared by hash, which is null-safe. A hash collision only causes extra work.
    """
    boundaries = spark.range(1, numPartitions=1).select(
        F.inline(F.slice(starts, 2, F.size(starts)))
    )
    key_hash = F.xxhash64(*keys)
    return key_hash.isin([row[0] for row in boundaries.select(key_hash).collect()])


def _block_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)


def _finalize_scans(
    partitioned: DataFrame,
    summary_input: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    summaries = summary_input.groupBy(*keys, _BLOCK).agg(
        *named({_carry_column_name(name): step.summary for name, step in scans.items()})
    )
    with_carries = _join_carries(partitioned, summaries, keys, scans)
    row_window = _block_window(keys, order_by)
    results = {
        name: step.finish(F.col(_carry_column_name(name)), row_window)
        for name, step in scans.items()
    }
    return with_carries.withColumns(results).drop(*map(_carry_column_name, scans))


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Add or replace one column per scan, partitioned by ``keys`` and ordered by ``order_by``.

    ``order_by`` must be unique within a group. Null keys are grouped like any other value.
    """
    materialized, metrics = materialize_with_metrics(df, n_rows=F.count("*"))
    blocks, _, n_blocks = _with_blocks(
        materialized, [*keys, *order_by], metrics["n_rows"]
    )
    # Use one partition per block; hash partitioning could colocate several blocks of a skewed key.
    partitioned = blocks.repartitionById(n_blocks, _BLOCK)
    return _finalize_scans(partitioned, blocks, keys, order_by, scans).drop(_BLOCK)


def aggregate_and_scan(
    table: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, Column],
    scans: Mapping[str, Scan],
    *,
    keep_blocks: bool = False,
) -> DataFrame:
    """Group by ``keys`` and ``order_by``, apply ``aggregations``, then :func:`scan` the result.

    Both steps share one shuffle. The input is not materialized here, so it should be a table.

    ``keep_blocks`` adds each row's ``block`` and a ``divided`` flag for keys that may span several
    blocks. Divided keys are read and shuffled separately from the rest, so either subset can be
    used without computing the other, and grouped by key and block without another shuffle.
    """
    blocks, starts, n_blocks = _with_blocks(table, [*keys, *order_by], table.count())

    def aggregate(df: DataFrame) -> DataFrame:
        partitioned = df.repartitionById(n_blocks, _BLOCK)
        return partitioned.groupBy(*keys, *order_by, _BLOCK).agg(*named(aggregations))

    def scan_across_blocks(df: DataFrame) -> DataFrame:
        aggregated = aggregate(df)
        return _finalize_scans(aggregated, aggregated, keys, order_by, scans)

    if not keep_blocks:
        return scan_across_blocks(blocks).drop(_BLOCK)
    is_divided = _spans_blocks(table.sparkSession, keys, starts)
    row_window = _block_window(keys, order_by)
    local_scans = {
        name: step.finish(F.lit(None), row_window) for name, step in scans.items()
    }
    single_block_df = aggregate(blocks.where(~is_divided)).withColumns(
        local_scans | {"divided": F.lit(False)}
    )
    multi_block_df = scan_across_blocks(blocks.where(is_divided)).withColumn(
        "divided", F.lit(True)
    )
    return single_block_df.unionByName(multi_block_df).withColumnRenamed(
        _BLOCK, "block"
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _join_carries(
    blocks: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Join each block's carry values onto the rows of keys that span multiple blocks.

    Only a block's first and last key can extend into other blocks, so at most two rows per shuffle
    partition are broadcast.
    """
    carry_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carries = summaries.select(
        F.struct(*keys, _BLOCK).alias("_of"),
        F.count("*").over(_unbounded_frame(carry_window)).alias("_blocks"),
        *(
            step.carry(F.col(_carry_column_name(name)), carry_window).alias(
                _carry_column_name(name)
            )
            for name, step in scans.items()
        ),
    ).where(F.col("_blocks") > 1)
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col("_of")[name]) for name in (*keys, _BLOCK)
    )
    return blocks.join(F.broadcast(carries), join_condition, "left").drop(
        "_of", "_blocks"
    )


def with_ordinal(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a consecutive 0-based row number within each group."""
    return scan(df, keys, order_by, {name: ordinal()})


def with_batches(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], batch_size: int
) -> DataFrame:
    """Add ``row_no`` and ``batch_no`` within each group. Only the last batch may be partial."""
    numbered = with_ordinal(df, keys, order_by, "row_no")
    return numbered.withColumn("batch_no", F.floor(F.col("row_no") / batch_size))
