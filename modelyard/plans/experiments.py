"""Experiment tracking plans: run log, learning curves, staged trials and champion registry."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import curves, runs, search_space, staging
from modelyard.plans.digit_training import CLASSIFIER_SPACE, RUNGS
from modelyard.plans.insurance_training import HOLDOUT_SPACE, RETAINED_TRIALS
from modelyard.runtime import materialize
from modelyard.schemas import TRIAL_METRICS
from modelyard.sources.warehouse import Warehouse

LOSS_METRICS = ("mae", "rmse", "loss", "val_loss", "val_rmse")
PATIENCE = {"val_loss": 5, "val_rmse": 10}
SAMPLED_SPACE = {
    "objective": ("constant", "squared_error"),
    **HOLDOUT_SPACE,
    "l1": CLASSIFIER_SPACE["l1"],
}

_SAVED_MODEL_COLUMNS = (
    staging.EXPERIMENT_KEY,
    "action",
    "model_name",
    "model_file",
    "experimenter",
    "exp_version",
    *TRIAL_METRICS,
)


def _read_runs(spark: SparkSession, data_dir: str, output_dir: str | None) -> DataFrame:
    return Warehouse(spark, data_dir, output_dir).read("experiment_runs")


def _read_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return Warehouse(spark, data_dir, output_dir).read("trial_history")


def _read_non_cv_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return _read_reports(spark, data_dir, output_dir).where(F.col("fold").isNull())


def search_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metrics: Sequence[str] = ("mae", "rmse", "mse", "loss", "accuracy"),
    params: Sequence[str] = ("max_depth", "eta", "cell", "l1", "lr", "data_version"),
) -> DataFrame:
    """Return the run log as a wide table, with one column per requested metric and parameter."""
    return runs.search_runs(_read_runs(spark, data_dir, output_dir), metrics, params)


def best_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str | None = None,
) -> DataFrame:
    """Return each experiment's run with the lowest ``metric`` (default: its target metric)."""
    best_runs_df = runs.best_runs(_read_runs(spark, data_dir, output_dir), metric)
    return best_runs_df.select("experiment", "run_id", "metric", "score", "n_scored")


def improving_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str | None = None,
) -> DataFrame:
    """Flag runs that improve on all earlier runs of their experiment and so have a saved model."""
    return runs.flag_improving_runs(_read_runs(spark, data_dir, output_dir), metric)


def latest_index_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each experiment's latest neighbour index run, ordered by the ``time`` parameter."""
    return runs.latest_index_runs(_read_runs(spark, data_dir, output_dir))


def promote_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each experiment's best run into the registry unless the current champion is better."""
    tables = Warehouse(spark, data_dir, output_dir)
    champions_table = tables.table("best_model_data")
    challengers_df = runs.best_runs(tables.read("experiment_runs"))
    merged_df = materialize(runs.promote(champions_table.read(), challengers_df))
    champions_table.replace(merged_df)
    return merged_df


def sample_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    space: search_space.SearchSpace = SAMPLED_SPACE,
    trials: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Sample reproducible hyperparameters from ``space`` for every experiment in the run log."""
    experiments_df = (
        _read_runs(spark, data_dir, output_dir).select("experiment").distinct()
    )
    return search_space.sample_trials(experiments_df, space, trials, seed)


def log_trial_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently log each trial as a run with its final metrics, and return those metrics."""
    tables = Warehouse(spark, data_dir, output_dir)
    runs_table = tables.table("experiment_runs")
    reports_df = _read_non_cv_reports(spark, data_dir, output_dir)
    trial_runs_df = materialize(curves.trials_as_runs(reports_df, LOSS_METRICS))
    runs_table.append_absent(trial_runs_df, ["run_id"])
    return (
        runs_table.appended(0, runs_table.version())
        .join(trial_runs_df, "run_id", "left_semi")
        .select(
            "experiment",
            "run_id",
            F.explode("metrics").alias("metric", "metric_value"),
            F.col("params")["steps"].alias("steps"),
            "started_at",
        )
    )


def best_trial(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the classifier trial with the lowest final loss for each experiment."""
    return curves.best_trial(
        _read_non_cv_reports(spark, data_dir, output_dir), "loss", "accuracy"
    )


def curve_minimum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each boosting trial's minimum MAE and RMSE across all steps."""
    return curves.curve_minimum(
        _read_non_cv_reports(spark, data_dir, output_dir), ["mae", "rmse"]
    )


def early_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    patience: Mapping[str, int] = PATIENCE,
) -> DataFrame:
    """Return the early stopping step and best checkpoint step for each validation curve."""
    return curves.early_stop(_read_reports(spark, data_dir, output_dir), patience)


def halving_survivors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rungs: Sequence[int] = RUNGS,
) -> DataFrame:
    """Prune each experiment's classifier trials by successive halving on their reported loss."""
    return curves.halving_survivors(
        _read_non_cv_reports(spark, data_dir, output_dir), "loss", rungs
    )


def fold_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average each cross-validated trial's metrics across folds and identify its best fold."""
    return curves.summarize_folds(
        curves.fold_scores(_read_reports(spark, data_dir, output_dir))
    )


def retain_top_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = RETAINED_TRIALS,
    metric: str = "val_mae",
) -> DataFrame:
    """Prune the staging table to the top ``k`` trials per experiment."""
    staging_table = Warehouse(spark, data_dir, output_dir).table("staged_trials")
    top_k_df = materialize(staging.top_k_staged_trials(staging_table.read(), k, metric))
    staging_table.replace(top_k_df)
    return top_k_df.select(
        "staged_id", staging.EXPERIMENT_KEY, "place", "model_name", metric
    )


def upsert_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    update: Sequence[str] = ("model_file", "val_mae", "val_mse"),
) -> DataFrame:
    """Upsert each experiment's latest staged model into ``saved_models``, regardless of score."""
    tables = Warehouse(spark, data_dir, output_dir)
    models_table = tables.table("saved_models")
    merged_df = materialize(
        staging.upsert_latest_trials(
            models_table.read(), tables.read("staged_trials"), update
        )
    )
    models_table.replace(merged_df)
    return merged_df.select(*_SAVED_MODEL_COLUMNS)


def finalize_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    metric: str = "val_mae",
) -> DataFrame:
    """Save each experiment's best trial if it is a strict improvement, then truncate staging.

    The staging table is truncated last, so a failure between the two writes cannot lose a model.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    models_table = tables.table("saved_models")
    staging_table = tables.table("staged_trials")
    staged_df = staging_table.read()
    merged_df = materialize(
        staging.save_winners(models_table.read(), staged_df, metric)
    )
    models_table.replace(merged_df)
    staging_table.replace(staged_df.where(F.lit(False)))
    purged_counts_df = staged_df.groupBy(staging.EXPERIMENT_KEY).agg(
        F.count("*").alias("purged")
    )
    saved_models_df = merged_df.select(*_SAVED_MODEL_COLUMNS)
    return saved_models_df.join(
        purged_counts_df, staging.EXPERIMENT_KEY, "left"
    ).fillna(0, ["purged"])
