"""Time series operators: forward fill, sliding windows and chronological splits.

Windows multiply the data size by their length, so they are never shuffled. Points are packed into
*segments*, overlapping chunks of bounded length, and exploded into windows only where consumed.
"""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import named, with_struct_fields
from modelyard.functions.numbers import finite
from modelyard.operators import ordering
from modelyard.operators.joins import LookupTable

SEGMENT_WINDOWS = 1024
SPLIT_RATIO = {"train": 6, "valid": 3, "test": 1}


@dataclass(frozen=True)
class WindowSize:
    """Size of a sliding window: ``inputs`` consecutive points followed by ``targets`` more.

    The last complete window of a series is excluded unless ``include_last`` is set.
    """

    inputs: int
    targets: int
    include_last: bool = False

    @property
    def span(self) -> int:
        """The number of points in one window."""
        return self.inputs + self.targets

    def count(self, n_points: Column) -> Column:
        """Return the number of windows in a series of ``n_points`` points."""
        return F.greatest(n_points - (self.span - self.include_last), F.lit(0))


def _max_finite_aggregates(columns: Sequence[str]) -> dict[str, Column]:
    return {name: F.max(finite(name)) for name in columns}


def forward_fill(
    df: DataFrame, key: str, time: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill each column with its last finite value, returning one row per key and time.

    Duplicate timestamps resolve to the maximum value. Leading gaps stay null.
    """
    scans = {name: ordering.last_non_null(name, time) for name in columns}
    return ordering.aggregate_and_scan(
        df, [key], [time], _max_finite_aggregates(columns), scans
    )


def points(
    df: DataFrame, key: str, time: str, value: str, inputs: Sequence[str] = ()
) -> DataFrame:
    """Forward-fill one column and return it as ``(key, time, value, point_no, n_points)``.

    Any ``inputs`` are filled independently and returned in the array column ``inputs``. The columns
    ``block``, ``divided``, ``no_in_block`` and ``n_in_block`` tell :func:`build_segments` which
    points are already co-located.
    """
    columns = list(dict.fromkeys([value, *inputs]))
    scans = {name: ordering.last_non_null(name, time) for name in columns}
    scans |= {"point_no": ordering.ordinal(), "n_points": ordering.group_sum(F.lit(1))}
    block_scans = {
        "no_in_block": ordering.within_block(scans["point_no"]),
        "n_in_block": ordering.within_block(scans["n_points"]),
    }
    filled = ordering.aggregate_and_scan(
        df,
        [key],
        [time],
        _max_finite_aggregates(columns),
        scans | block_scans,
        keep_blocks=True,
    )
    renamed = {"time": F.col(time), "value": F.col(value)}
    input_columns = {"inputs": F.array(*inputs)} if inputs else {}
    block_columns = ["block", "divided", *block_scans]
    return filled.select(
        key,
        *named(renamed),
        "point_no",
        "n_points",
        *named(input_columns),
        *block_columns
    )


def last_points(
    df: DataFrame, key: str, time: str, value: str, count: int
) -> DataFrame:
    """Return each key's latest time as ``mark`` and last ``count`` :func:`points` as ``values``.

    Avoids sorting or shuffling the full series: each task emits only its latest rows, and a second
    scan finds the last non-null value before them to seed the forward fill.
    """
    series = df.select(key, F.col(time).alias("time"), finite(value).alias("value"))
    recency_rank = F.dense_rank().over(Window.partitionBy(key).orderBy(F.desc("time")))
    latest = (
        series.withColumn("age", recency_rank)
        .where(F.col("age") <= count)
        .groupBy(key, "time")
        .agg(F.max("value").alias("value"))
        .groupBy(key)
        .agg(
            F.min("time").alias("since"),
            F.max("time").alias("mark"),
            F.sort_array(F.collect_list(F.struct("time", "value")))["value"].alias(
                "raw"
            ),
        )
    )
    latest_lookup = LookupTable(latest, [key])
    prior_values = (
        latest_lookup.join(series.where("value IS NOT NULL"), "inner")
        .where("time < since")
        .groupBy(key)
        .agg(F.max(F.struct("time", "value"))["value"].alias("known"))
    )
    filled = F.aggregate(
        "raw",
        F.array("known"),
        lambda acc, x: F.array_append(acc, F.coalesce(x, F.element_at(acc, -1))),
    )
    values = F.slice(filled, 2, count).alias("values")
    return latest_lookup.table.join(prior_values, key, "left").select(
        key, "mark", values
    )


def split_ranges(
    count: Column, ratio: Mapping[str, float]
) -> dict[str, tuple[Column, Column]]:
    """Divide ``count`` positions into one half-open range per split.

    Boundaries come from the cumulative fractions, summed as doubles, and are rounded half to even.
    """
    total = sum(ratio.values())
    cumulative_fractions = list(
        itertools.accumulate(weight / total for weight in ratio.values())
    )
    split_points = [
        F.rint(count * fraction).cast("bigint")
        for fraction in cumulative_fractions[:-1]
    ]
    bounds = [F.lit(0).cast("bigint"), *split_points, count]
    return dict(zip(ratio, itertools.pairwise(bounds), strict=True))


def split_windows(
    series: DataFrame,
    key: str,
    window_size: WindowSize,
    ratio: Mapping[str, float] = SPLIT_RATIO,
) -> DataFrame:
    """Return ``(key, window_no, start_time, split, has_null)`` for each window of :func:`points`.

    After forward filling only leading points are null, so a window's first point determines
    ``has_null`` and the windows do not need to be built.
    """
    position = F.col("point_no")
    count = window_size.count(F.col("n_points"))
    ranges = split_ranges(count, ratio)
    split = F.coalesce(
        *(F.when(position < stop, name) for name, (_, stop) in ranges.items())
    )
    return series.where(position < count).select(
        key,
        position.alias("window_no"),
        F.col("time").alias("start_time"),
        split.alias("split"),
        F.col("value").isNull().alias("has_null"),
    )


def build_segments(series: DataFrame, key: str, window_size: WindowSize) -> DataFrame:
    """Pack :func:`points` into rows ``(key, first_no, values, times)`` that cover every window.

    Segments contained in a single block are packed locally. Only segments that cross a block
    boundary are shuffled, regardless of series length.
    """
    bounded = series.withColumns(
        {"start": F.lit(0), "stop": window_size.count(F.col("n_points"))}
    )
    input_columns = {"inputs": "inputs"} if "inputs" in series.columns else {}
    array_columns = {"value": "values", "time": "times", **input_columns}

    block_start = F.col("point_no") - F.col("no_in_block")
    start = F.col("segment") * SEGMENT_WINDOWS
    stop = F.least(start + SEGMENT_WINDOWS, "stop") + (window_size.span - 1)
    in_block = (start >= block_start) & (stop <= block_start + F.col("n_in_block"))

    undivided_df = _pack_segments(
        bounded.where("NOT divided"), [key, "block"], window_size, array_columns
    )
    in_block_df = _pack_segments(
        bounded.where("divided"), [key, "block"], window_size, array_columns, in_block
    )
    cross_block_df = _pack_segments(
        bounded.where("divided"), [key], window_size, array_columns, ~in_block
    )
    return (
        undivided_df.unionByName(in_block_df).drop("block").unionByName(cross_block_df)
    )


def build_training_segments(
    series: DataFrame,
    key: str,
    window_size: WindowSize,
    splits: Sequence[str] = tuple(SPLIT_RATIO),
    ratio: Mapping[str, float] = SPLIT_RATIO,
) -> DataFrame:
    """Build segments ``(key, split, first_no, values)`` for the null-free windows of ``splits``.

    Windows containing a null count toward the split sizes and are dropped afterwards.
    """
    ranges = split_ranges(window_size.count(F.col("n_points")), ratio)
    selected_ranges = [
        F.struct(F.lit(name).alias("split"), start.alias("start"), stop.alias("stop"))
        for name, (start, stop) in ranges.items()
        if name in splits
    ]
    non_null_df = series.where(F.col("value").isNotNull()).select(
        "*", F.inline(F.array(*selected_ranges))
    )
    return _pack_segments(non_null_df, [key, "split"], window_size, {"value": "values"})


def _pack_segments(
    series: DataFrame,
    keys: Sequence[str],
    window_size: WindowSize,
    array_columns: Mapping[str, str],
    segment_filter: Column | bool = True,
) -> DataFrame:
    """Collect each point into every segment that has a window in ``[start, stop)`` containing it.

    Only segments matching ``segment_filter`` are built.
    """
    first_window = F.greatest("start", F.col("point_no") - (window_size.span - 1))
    last_window = F.least("point_no", F.col("stop") - 1)
    segment_ids = F.sequence(
        F.floor(first_window / SEGMENT_WINDOWS), F.floor(last_window / SEGMENT_WINDOWS)
    )
    segments = (
        series.where(first_window <= last_window)
        .withColumn("segment", F.explode(segment_ids))
        .where(F.lit(segment_filter))
        .groupBy(*keys, "segment")
        .agg(
            F.min("point_no").alias("first_no"),
            F.sort_array(F.collect_list(F.struct("point_no", *array_columns))).alias(
                "run"
            ),
        )
    )
    field_arrays = (
        F.col("run")[field].alias(name) for field, name in array_columns.items()
    )
    return segments.where(F.size("run") >= window_size.span).select(
        *keys, "first_no", *field_arrays
    )


def windows(segments: DataFrame, window_size: WindowSize) -> DataFrame:
    """Explode segments into one row per window with ``window_no``, inputs ``x`` and targets ``y``.

    If the segments have a ``times`` column, also add ``start_time`` and the first target's
    ``target_time``. If they have an ``inputs`` column, slice ``x`` from it instead of ``values``.
    """
    offset = F.col("offset")
    input_column = "inputs" if "inputs" in segments.columns else "values"
    columns = {
        "window_no": F.col("first_no") + offset,
        "x": F.slice(input_column, offset + 1, window_size.inputs),
        "y": F.slice("values", offset + (window_size.inputs + 1), window_size.targets),
    }
    if "times" in segments.columns:
        columns["start_time"] = F.get("times", offset)
        columns["target_time"] = F.get("times", offset + window_size.inputs)
    offsets = F.explode(F.sequence(F.lit(0), F.size("values") - window_size.span))
    windows_df = with_struct_fields(
        segments.withColumn("offset", offsets), F.struct(*named(columns))
    )
    return windows_df.drop("first_no", "values", "times", "inputs", "offset")
