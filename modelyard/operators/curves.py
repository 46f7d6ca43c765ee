"""Learning-curve analysis of per-step tuning trial metrics. Lower values are always better."""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite
from modelyard.operators import ordering
from modelyard.operators.ranking import first_per_key, top_k
from modelyard.schemas import TRIAL_METRICS

TRIAL_KEYS = ("experiment", "trial_id")
CURVE_KEYS = (*TRIAL_KEYS, "fold", "metric")


def deduplicate_reports(
    reports: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Keep the latest finite report per curve and step, breaking ties by lowest value."""
    return first_per_key(
        _filter_valid_reports(reports, metrics),
        [*CURVE_KEYS, "step"],
        [F.desc("logged_at"), "metric_value"],
    )


def get_final_reports(
    reports: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the deduplicated finite report with the highest step for each curve."""
    order_by = [F.desc("step"), F.desc("logged_at"), "metric_value"]
    return first_per_key(_filter_valid_reports(reports, metrics), CURVE_KEYS, order_by)


def _filter_valid_reports(
    reports: DataFrame, metrics: Sequence[str] | None
) -> DataFrame:
    valid_reports = reports.where(finite("metric_value").isNotNull())
    return (
        valid_reports
        if metrics is None
        else valid_reports.where(F.col("metric").isin(*metrics))
    )


def _value_for_metric(metric: str, value: Column) -> Column:
    return F.when(F.col("metric") == metric, value)


def progress(deduplicated_reports: DataFrame) -> DataFrame:
    """Return each curve's step count, last value and best value from deduplicated reports."""
    best = F.min(F.struct("metric_value", "step"))
    return deduplicated_reports.groupBy(*CURVE_KEYS).agg(
        F.count("*").alias("n_steps"),
        F.max("step").alias("last_step"),
        F.max_by("metric_value", "step").alias("last_value"),
        best["step"].alias("best_step"),
        best["metric_value"].alias("best_value"),
    )


def curve_minimum(reports: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each metric's minimum per trial, and the first step reaching it as ``<metric>_step``."""
    point = F.struct("metric_value", "step")
    agg_exprs = []
    for metric in metrics:
        best = F.min(_value_for_metric(metric, point))
        agg_exprs += [
            best["metric_value"].alias(metric),
            best["step"].alias(f"{metric}_step"),
        ]
    return deduplicate_reports(reports, metrics).groupBy(*TRIAL_KEYS).agg(*agg_exprs)


def best_trial(reports: DataFrame, metric: str, secondary_metric: str) -> DataFrame:
    """Return the trial with the lowest final ``metric`` per experiment.

    The result includes the trial's ``secondary_metric`` at the same step.
    """
    best_trials = first_per_key(
        get_final_reports(reports, [metric]),
        ["experiment"],
        ["metric_value", "trial_id"],
    )
    value = F.col("metric_value")
    secondary_values = deduplicate_reports(reports, [secondary_metric]).select(
        *TRIAL_KEYS, "step", value.alias(secondary_metric)
    )
    return (
        best_trials.select(*TRIAL_KEYS, "step", value.alias(metric))
        .join(secondary_values, [*TRIAL_KEYS, "step"], "left")
        .withColumnRenamed("step", "last_step")
    )


def early_stop(reports: DataFrame, patience: Mapping[str, int]) -> DataFrame:
    """Return each curve's early-stopping step and its best step up to that point.

    Reports with the same running best form a plateau that starts at that best point. A curve stops
    in the first plateau with ``patience[metric]`` reports without improvement. Otherwise it runs
    to the end of its last plateau.
    """
    deduplicated = deduplicate_reports(reports, list(patience)).drop("logged_at")
    running_best = ordering.running_min(F.struct("metric_value", "step"))
    with_running_best = ordering.scan(
        deduplicated, CURVE_KEYS, ["step"], {"best": running_best}
    )

    stop_rank = F.coalesce(
        *(_value_for_metric(metric, F.lit(n + 1)) for metric, n in patience.items())
    )
    plateau_reports = top_k(
        with_running_best, [*CURVE_KEYS, "best"], ["step"], max(patience.values()) + 1
    )
    point = F.struct("step", "best")
    stop_point = F.min(F.when(F.col("place") == stop_rank, point))
    end_point = F.coalesce(stop_point, F.max(point))
    return plateau_reports.groupBy(*CURVE_KEYS).agg(
        stop_point.isNotNull().alias("stopped"),
        end_point["step"].alias("stop_step"),
        end_point["best"]["step"].alias("best_step"),
        end_point["best"]["metric_value"].alias("best_value"),
    )


def halving_survivors(
    reports: DataFrame, metric: str, rungs: Sequence[int], reduction_factor: int = 2
) -> DataFrame:
    """Apply successive halving, ranking each experiment's remaining trials at every rung.

    The best ``ceil(n / reduction_factor)`` trials advance. A trial with no report at a rung's step
    is pruned from that rung onward.
    """
    rung_reports = deduplicate_reports(
        reports.where(F.col("step").isin(*rungs)), [metric]
    )
    active_trials = rung_reports.groupBy(*TRIAL_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("step", "metric_value"))).alias(
            "scores"
        )
    )
    scans = {"position": ordering.ordinal(), "field_size": ordering.group_sum(F.lit(1))}
    rung_rankings = []
    for rung in rungs:
        candidates = active_trials.withColumn(metric, F.col("scores")[rung]).dropna(
            subset=[metric]
        )
        ranked = ordering.scan(
            candidates, ["experiment"], [metric, "trial_id"], scans
        ).select(
            "experiment",
            F.lit(rung).alias("rung"),
            "trial_id",
            metric,
            (F.col("position") + 1).cast("int").alias("place"),
            (F.col("position") * reduction_factor < F.col("field_size")).alias(
                "survives"
            ),
            "scores",
        )
        rung_rankings.append(ranked.drop("scores"))
        active_trials = ranked.where("survives").select(*TRIAL_KEYS, "scores")
    return functools.reduce(DataFrame.unionByName, rung_rankings)


def fold_scores(reports: DataFrame) -> DataFrame:
    """Return one row per fold that has reported all four train and validation scores."""
    value = F.col("metric_value")
    score_cols = (
        F.max(_value_for_metric(metric, value)).alias(metric)
        for metric in TRIAL_METRICS
    )
    final_reports = get_final_reports(
        reports.where(F.col("fold").isNotNull()), TRIAL_METRICS
    )
    return (
        final_reports.groupBy(*TRIAL_KEYS, "fold")
        .agg(*score_cols)
        .dropna(subset=list(TRIAL_METRICS))
    )


def summarize_folds(folds: DataFrame, keys: Sequence[str] = TRIAL_KEYS) -> DataFrame:
    """Return unweighted mean scores across folds, and the fold with the lowest validation MAE."""
    return folds.groupBy(*keys).agg(
        F.count("*").cast("int").alias("n_folds"),
        *(F.avg(metric).alias(metric) for metric in TRIAL_METRICS),
        F.min_by("fold", F.struct("val_mae", "fold")).alias("best_fold"),
    )


def trials_as_runs(reports: DataFrame, target_metrics: Sequence[str]) -> DataFrame:
    """Convert each trial to a run log row with the final value of each metric.

    A run's target metric is the first of ``target_metrics`` that it reported, falling back to its
    alphabetically first metric.
    """
    final_metrics = (
        deduplicate_reports(reports)
        .groupBy(*TRIAL_KEYS, "metric")
        .agg(
            F.max_by("metric_value", "step").alias("value"),
            F.max("step").alias("steps"),
            F.min("logged_at").alias("started_at"),
        )
    )
    runs = final_metrics.groupBy(*TRIAL_KEYS).agg(
        F.min("started_at").alias("started_at"),
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias(
            "metrics"
        ),
        F.create_map(F.lit("steps"), F.max("steps").cast("string")).alias("params"),
    )
    reported_metrics = F.map_keys("metrics")
    preferred_metric = F.get(
        F.array_intersect(F.lit(list(target_metrics)), reported_metrics), 0
    )
    return runs.select(
        F.concat_ws("-", F.lit("trial"), "trial_id", "experiment").alias("run_id"),
        "experiment",
        F.lit("trial").alias("model_type"),
        F.coalesce(preferred_metric, F.array_min(reported_metrics)).alias(
            "target_metric"
        ),
        "started_at",
        "metrics",
        "params",
    )
