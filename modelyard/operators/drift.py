"""Histograms and distribution drift detection between a baseline and a batch."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import named
from modelyard.functions.numbers import bucket, finite
from modelyard.operators.joins import LookupTable, join_lookup
from modelyard.runtime import materialize

DEFAULT_BUCKETS = 10


def value_ranges(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], **shared: Column
) -> DataFrame:
    """Return each measure's finite min and max per group, as ``<measure>_lo`` and ``_hi``."""
    bounds = {}
    for measure in measures:
        value = finite(measure)
        bounds |= {f"{measure}_lo": F.min(value), f"{measure}_hi": F.max(value)}
    return df.groupBy(*keys).agg(*named(bounds), *named(shared))


def with_default_weight(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column (the number of rows each row represents) set to 1, if it is absent."""
    return (
        df
        if "weight" in df.columns
        else df.withColumn("weight", F.lit(1).cast("bigint"))
    )


def to_weighted_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], **shared: Column
) -> DataFrame:
    """Aggregate to one weighted row per group and distinct measure value, with other measures null.

    As the history for :func:`numeric_drift`, the output gives the same results as ``df``, but its
    size is bounded by each sensor's number of distinct values. It can be re-aggregated with new rows.

    Each measure is scanned and aggregated separately, so a task holds only one measure's values.
    """
    agg_exprs = (F.sum("weight").alias("weight"), *named(shared))
    measure_dfs = (
        with_default_weight(df).groupBy(*keys, measure).agg(*agg_exprs)
        for measure in measures
    )
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    return functools.reduce(union_by_name, measure_dfs).select(
        *keys, *measures, "weight", *shared
    )


def _explode_buckets(measures: Sequence[str], n_buckets: int) -> Column:
    """Explode a row into one ``(position, bucket)`` per measure. Requires the range columns."""
    bucket_cols = (
        bucket(name, f"{name}_lo", f"{name}_hi", n_buckets) for name in measures
    )
    return F.posexplode(F.array(*bucket_cols)).alias("position", "bucket")


def histograms(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Compute equal-width histograms over each group's value range, including empty buckets."""
    ranges = LookupTable(value_ranges(df, keys, measures), keys)
    counts = F.array(*(F.count_if(F.col("bucket") == i) for i in range(n_buckets)))
    bucket_counts = (
        ranges.join(df, "inner")
        .select(*keys, _explode_buckets(measures, n_buckets))
        .where(F.col("bucket").isNotNull())
        .groupBy(*keys, "position")
        .agg(counts.alias("counts"), F.count("*").alias("total"))
    )

    def get_bound(suffix: str) -> Column:
        return F.get(
            F.array(*(f"{measure}_{suffix}" for measure in measures)), "position"
        ).alias(suffix)

    return (
        ranges.join(bucket_counts, "inner")
        .select("*", F.posexplode("counts").alias("bucket", "n"))
        .select(
            *keys,
            F.get(F.lit(list(measures)), "position").alias("measure"),
            "bucket",
            get_bound("lo"),
            get_bound("hi"),
            "n",
            (F.col("n") / F.col("total")).alias("share"),
        )
    )


def _exceeds_threshold(threshold: float) -> Column:
    return F.coalesce(F.col("distance") > threshold, F.lit(False))


def numeric_drift(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    threshold: float,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Compute the L-infinity distance between history and batch bucket proportions.

    Returns one row per batch group and measure. Buckets span the history's range, plus an underflow
    and an overflow bucket. If either side has no values, ``distance`` is null and ``drifted`` is
    false. Pass the history's :func:`value_ranges` as ``ranges`` if already computed. The batch is
    scanned twice.
    """
    ranges = value_ranges(history, keys, measures) if ranges is None else ranges
    batch_key_ranges = batch.select(*keys).distinct().join(ranges, list(keys), "left")
    history, batch = (
        with_default_weight(df).select(
            *keys, *measures, "weight", F.lit(is_new).alias("is_new")
        )
        for df, is_new in ((history, False), (batch, True))
    )
    counts = (
        join_lookup(history.unionByName(batch), batch_key_ranges, keys, "inner")
        .select(*keys, "is_new", "weight", _explode_buckets(measures, DEFAULT_BUCKETS))
        .groupBy(*keys, "position", "bucket")
        .agg(
            F.expr("sum(if(bucket IS NULL OR is_new, 0, weight))").alias("stored"),
            F.expr("sum(if(bucket IS NULL OR NOT is_new, 0, weight))").alias("new"),
        )
    )
    histogram_window = Window.partitionBy(*keys, "position")
    history_share, batch_share = (
        F.try_divide(count_col, F.sum(count_col).over(histogram_window))
        for count_col in ("stored", "new")
    )
    return (
        counts.withColumn("gap", F.abs(history_share - batch_share))
        .groupBy(*keys, "position")
        .agg(
            F.get(F.lit(list(measures)), "position").alias("measure"),
            F.sum("stored").alias("n_history"),
            F.sum("new").alias("n_batch"),
            F.max("gap").alias("distance"),
        )
        .withColumn("drifted", _exceeds_threshold(threshold))
        .drop("position")
    )


def categorical_drift(
    baseline: DataFrame, batches: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the L-infinity distance from the baseline's code proportions, per batch and feature.

    ``baseline`` holds ``(feature, code, n)`` counts, so its size is bounded by the model's
    vocabulary. ``batches`` holds the same counts per group of ``keys``, with unbounded cardinality.
    """
    group_keys = [*keys, "feature"]
    batches = materialize(batches)
    baseline_by_feature = baseline.groupBy("feature").agg(
        F.sum("n").alias("n_baseline"),
        F.collect_list(F.struct("code", "n")).alias("codes"),
    )
    totals = batches.groupBy(*group_keys).agg(F.sum("n").alias("n_batch"))
    totals_lookup = LookupTable(totals, group_keys)
    observed_shares = totals_lookup.join(batches, "inner").select(
        *group_keys, "code", "n", (F.col("n") / F.col("n_batch")).alias("share")
    )
    expected_shares = (
        totals_lookup.table.join(baseline_by_feature, "feature")
        .select(*group_keys, "n_baseline", F.inline("codes"))
        .select(
            *group_keys, "code", (F.col("n") / F.col("n_baseline")).alias("expected")
        )
    )
    shares_by_code = (
        observed_shares.unionByName(expected_shares, allowMissingColumns=True)
        .groupBy(*group_keys, "code")
        .agg(*(F.max(name).alias(name) for name in ("n", "share", "expected")))
    )
    share_diff = F.abs(
        F.coalesce("share", F.lit(0.0)) - F.coalesce("expected", F.lit(0.0))
    )
    return (
        shares_by_code.groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_batch"),
            F.when(F.count("expected") > 0, F.max(share_diff)).alias("distance"),
        )
        .withColumn("drifted", _exceeds_threshold(threshold))
    )
