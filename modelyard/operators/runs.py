"""Run log queries and promotion of the best runs to the registry. Lower scores are better."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.numbers import finite
from modelyard.operators import ordering
from modelyard.operators.merge import upsert
from modelyard.operators.ranking import first_per_key

# A nearest-neighbour index is registered under its experiment's name plus this suffix. It has no
# score of its own, so it gets a constant one, which lets a newer index always replace the older.
INDEX_SUFFIX = "_knn"
INDEX_SCORE = 9999.0

_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def score(metric: str | None = None) -> Column:
    """Return a run's ``metric`` (by default its target metric), or null if it is not finite."""
    return finite(
        F.col("metrics")[F.col("target_metric") if metric is None else metric]
    )


def search_runs(
    runs: DataFrame, metrics: Sequence[str], params: Sequence[str]
) -> DataFrame:
    """Flatten the requested metrics and params into ``metric_<name>`` and ``param_<name>``."""
    return runs.select(
        "run_id",
        "experiment",
        "started_at",
        *(score(name).alias(f"metric_{name}") for name in metrics),
        *(F.col("params")[name].alias(f"param_{name}") for name in params),
    )


def best_runs(runs: DataFrame, metric: str | None = None) -> DataFrame:
    """Return each experiment's lowest-scoring run, breaking ties by lowest run id.

    Supports streaming input.
    """
    scored_runs = runs.select(
        "experiment",
        "run_id",
        "model_type",
        (F.col("target_metric") if metric is None else F.lit(metric)).alias("metric"),
        score(metric).alias("score"),
    ).where(F.col("score").isNotNull())
    best_run = F.min(F.struct("score", "run_id", "model_type", "metric"))
    return (
        scored_runs.groupBy("experiment")
        .agg(best_run.alias("best"), F.count("*").alias("n_scored"))
        .select("experiment", "best.*", "n_scored")
    )


def flag_improving_runs(runs: DataFrame, metric: str | None = None) -> DataFrame:
    """Return each run with its experiment's previous best score and a strict improvement flag."""
    scored_runs = runs.select(
        "run_id", "experiment", "started_at", score(metric).alias("score")
    )
    scans = {"previous_best": ordering.running_min("score", inclusive=False)}
    current_score = F.col("score")
    improved = F.coalesce(
        current_score < F.col("previous_best"), current_score.isNotNull()
    )
    return (
        ordering.scan(scored_runs, ["experiment"], ["started_at", "run_id"], scans)
        .withColumn("improved", improved)
        .drop("started_at")
    )


def latest_index_runs(runs: DataFrame) -> DataFrame:
    """Return each experiment's run with the numerically greatest ``time`` parameter."""
    time_param = F.col("params")["time"]
    index_runs = runs.select(
        "experiment",
        F.concat("experiment", F.lit(INDEX_SUFFIX)).alias("model_name"),
        "run_id",
        F.when(
            time_param.rlike(_NUMBER_PATTERN), finite(time_param.try_cast("double"))
        ).alias("index_time"),
    ).where(F.col("index_time").isNotNull())
    return first_per_key(index_runs, ["experiment"], [F.desc("index_time"), "run_id"])


def promote(champions: DataFrame, best_runs_df: DataFrame) -> DataFrame:
    """Upsert :func:`best_runs` into the registry, replacing champions on equal or better scores."""
    challengers = best_runs_df.withColumnsRenamed(
        {"experiment": "model_name", "score": "metric_score"}
    )
    return upsert(
        champions,
        challengers,
        ["model_name"],
        when=lambda champion, challenger: champion["metric_score"]
        >= challenger["metric_score"],
    )
