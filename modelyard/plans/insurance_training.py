"""Train and tune the gradient-boosted trees that predict insurance charges."""

import itertools
import math
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.arrays import table_to_struct_array
from modelyard.functions.numbers import finite
from modelyard.models import registry, regressor
from modelyard.models.boosting import BoostingResult, FitSpec
from modelyard.models.format import MODEL_COLUMNS, Model, to_model_file
from modelyard.models.tracking import HyperparameterSearch, Trial, select_best_trial
from modelyard.models.trees import BoostSettings
from modelyard.operators import curves, splits, staging
from modelyard.operators.search_space import (
    SearchSpace,
    override_space,
    sample_trial_settings,
)
from modelyard.plans.policies import ALL_POLICIES_QUERY, extract_policies
from modelyard.runtime import create_local_df, materialize, ensure_min_partitions
from modelyard.schemas import POLICY_LABEL, TRIAL_METRICS
from modelyard.sources.requests import INSURANCE_ENDPOINT
from modelyard.sources.warehouse import Warehouse

POLICIES_TABLE = "insurance_policies"

HOLDOUT_SPACE = {
    "max_depth": ("integers", 1, 8),
    "min_child_weight": ("choice", 1, 2, 3),
    "subsample": ("uniform", 0.5, 1.0),
    "eta": ("log_uniform", 1e-4, 1e-1),
}
CROSS_VALIDATED_SPACE = {
    "max_depth": ("integers", 2, 9),
    "colsample": ("uniform", 0.3, 1.0),
    "learning_rate": ("uniform", 0.001, 0.1),
    "n_estimators": ("integers", 100, 199),
}

HOLDOUT_TREES = 10
EARLY_STOPPING_ROUNDS = 10
FOLDS = 5
RETAINED_TRIALS = 3

# Cross-validation trials in the same batch share passes over the data and are saved together.
TRIALS_PER_BATCH = 10

_HOLDOUT_REPORT_SCHEMA = """trial int, max_depth int, min_child_weight int, subsample double, eta double,
    n_train bigint, n_holdout bigint, mae double, rmse double, baseline_mae double,
    is_best boolean, action string"""
_CV_PARAMS_SCHEMA = """trial int, max_depth int, colsample double, learning_rate double,
    n_estimators int"""


def _fit_with_holdout(
    search: HyperparameterSearch,
    policies: DataFrame,
    trials: Mapping[int, BoostSettings],
) -> tuple[BoostingResult, DataFrame]:
    """Fit the trials on the train split, and log their holdout metrics for each boosting round."""
    fit_specs = [FitSpec(trial, settings) for trial, settings in trials.items()]
    fit_result = regressor.fit(policies.where("split = 'train'"), fit_specs)
    learning_curves = regressor.compute_learning_curves(
        fit_result.models, policies.where("split = 'holdout'")
    )
    step_metrics = materialize(
        fit_result.models.describe(learning_curves, "trial", "fold")
    )
    search.log_steps(step_metrics.where("step > 0"), ["mae", "rmse"])
    return fit_result, step_metrics


def fit_boosted_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = INSURANCE_ENDPOINT,
    n_estimators: int = HOLDOUT_TREES,
    max_depth: int = 6,
    learning_rate: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Fit boosted trees on 80% of the policies, save the model, then reload it and predict.

    Holdout metrics for each boosting round are logged to the trial history.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    settings = BoostSettings(n_estimators, max_depth, learning_rate, seed=seed)
    search = HyperparameterSearch(
        warehouse, experiment, "mae", POLICIES_TABLE, settings=settings
    )
    complete_policies = regressor.filter_complete(warehouse.read(POLICIES_TABLE))
    policies = splits.with_holdout(complete_policies, "policy_id", seed=seed)
    fit_result, _ = _fit_with_holdout(search, policies, {1: settings})
    run_id = search.run_id(1)
    registry.save_models(
        warehouse, fit_result.models.table.withColumn("run_id", F.lit(run_id))
    )
    loaded_models = registry.load_models(warehouse, run_id)
    predictions = regressor.predict(
        loaded_models, loaded_models.each(ensure_min_partitions(policies))
    )
    return predictions.select("policy_id", "split", POLICY_LABEL, "prediction")


def cross_validate_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = INSURANCE_ENDPOINT,
    n_estimators: int = 100,
    max_depth: int = 4,
    learning_rate: float = 0.1,
    folds: int = FOLDS,
    seed: int = 42,
) -> DataFrame:
    """Run k-fold cross-validation and return an out-of-fold prediction for each complete policy.

    Per-fold metrics are logged to the trial history and their means to the run log. The best fold's
    model is saved.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    settings = BoostSettings(
        n_estimators,
        max_depth,
        learning_rate,
        patience=EARLY_STOPPING_ROUNDS,
        seed=seed,
    )
    search = HyperparameterSearch(
        warehouse, experiment, "val_mae", POLICIES_TABLE, settings=settings, folds=folds
    )
    complete_policies = regressor.filter_complete(warehouse.read(POLICIES_TABLE))
    policies = splits.with_folds(complete_policies, "policy_id", folds, seed)
    cv_result = regressor.cross_validate(policies, {1: settings}, folds)

    search.log_steps(
        cv_result.models.table.withColumn("step", F.size("trees") - 1), TRIAL_METRICS
    )
    for summary in curves.summarize_folds(cv_result.fold_scores(), ["trial"]).collect():
        best_model = cv_result.models.table.where(F.col("fold") == summary["best_fold"])
        registry.save_models(
            warehouse, best_model.withColumn("run_id", F.lit(search.run_id(1)))
        )
        mean_metrics = {name: summary[name] for name in TRIAL_METRICS}
        search.log([Trial(1, vars(settings), mean_metrics)], "trees")
    return cv_result.out_of_fold(1).select(
        "policy_id", "fold", POLICY_LABEL, "prediction", "error"
    )


def insurance_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    query: str = ALL_POLICIES_QUERY,
    experiment: str = INSURANCE_ENDPOINT,
    metric: str = "mae",
    trials: int = 10,
    space: SearchSpace | None = None,
    seed: int = 42,
) -> DataFrame:
    """Run the insurance job: extract, tune boosted trees on a holdout, log the trials and promote.

    A trial's score is its lowest holdout error across all boosting rounds. Incomplete policies are
    quarantined.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    options = {
        "query": query,
        "metric": metric,
        "trials": trials,
        "space": space,
        "seed": seed,
    }
    return tune(warehouse, experiment, **options).report


class TuningResult(NamedTuple):
    """A completed holdout search, its report, and the split expression for complete policies."""

    search: HyperparameterSearch
    report: DataFrame
    split: Column


def tune(
    warehouse: Warehouse,
    experiment: str,
    *,
    query: str = ALL_POLICIES_QUERY,
    metric: str = "mae",
    trials: int = 10,
    space: SearchSpace | None = None,
    seed: int = 42,
    only_best: bool = False,
) -> TuningResult:
    """Implement :func:`insurance_training_job`. ``only_best`` registers at most one model version."""
    if metric not in ("mae", "rmse"):
        raise ValueError(f"regressors are judged by mae or rmse, not {metric}")
    spark = warehouse.spark
    trial_params = sample_trial_settings(
        spark, experiment, override_space(HOLDOUT_SPACE, space), trials, seed
    )
    search = HyperparameterSearch(
        warehouse,
        experiment,
        metric,
        POLICIES_TABLE,
        query=query,
        draws=trial_params,
        seed=seed,
    )
    extracted = extract_policies(
        spark, warehouse.data_dir, warehouse.path(), statement=query
    )
    if query != ALL_POLICIES_QUERY:
        # Training scans the rows several times, and a custom query may be expensive or non-deterministic.
        extracted = materialize(extracted)
    incomplete_policies = regressor.filter_incomplete(extracted)
    warehouse.table("quarantined_policies").append_absent(
        incomplete_policies, ["policy_id"]
    )
    split = splits.holdout_split_label(
        regressor.filter_complete(extracted), "policy_id", seed=seed
    )
    policies = regressor.filter_complete(extracted).withColumn("split", split)

    settings = {
        trial: _build_holdout_settings(seed + trial, **params)
        for trial, params in trial_params.items()
    }
    fit_result, step_metrics = _fit_with_holdout(search, policies, settings)
    finished_trials = _build_holdout_trials(trial_params, fit_result, step_metrics)
    if not finished_trials:
        return TuningResult(
            search, create_local_df(spark, [], _HOLDOUT_REPORT_SCHEMA), split
        )

    best_trial = select_best_trial(finished_trials, metric)
    baseline = step_metrics.where("step = 0").first()
    common_fields = {
        "n_train": fit_result.n_rows,
        "n_holdout": baseline["n_holdout"],
        "baseline_mae": baseline["mae"],
        "action": search.record(finished_trials, only_best),
    }
    rows = [
        {"trial": t.number, "is_best": t is best_trial, **t.params, **t.metrics}
        for t in finished_trials
    ]
    report = create_local_df(
        spark, (row | common_fields for row in rows), _HOLDOUT_REPORT_SCHEMA
    )
    return TuningResult(search, report, split)


def _build_holdout_settings(seed: int, eta: float, **params: Any) -> BoostSettings:
    return BoostSettings(HOLDOUT_TREES, learning_rate=eta, seed=seed, **params)


def _build_holdout_trials(
    trial_params: Mapping[int, Mapping[str, Any]],
    fit_result: BoostingResult,
    step_metrics: DataFrame,
) -> list[Trial]:
    min_errors = F.struct(F.min("mae").alias("mae"), F.min("rmse").alias("rmse"))
    scores = (
        step_metrics.where("step > 0").groupBy("trial").agg(min_errors.alias("metrics"))
    )
    scored_models = fit_result.models.table.select("trial", *MODEL_COLUMNS).join(
        scores, "trial"
    )
    trials = []
    for row in table_to_struct_array(scored_models.toArrow().sort_by("trial")):
        trial_number = row["trial"].as_py()
        trials.append(
            Trial(
                trial_number,
                trial_params[trial_number],
                row["metrics"].as_py(),
                Model.from_row(row),
            )
        )
    return trials


def _run_cv_trials(
    search: HyperparameterSearch,
    policies: DataFrame,
    trials: Mapping[int, BoostSettings],
) -> DataFrame:
    """Return each trial's mean metrics and best-fold model. Completed batches are skipped on restart."""
    trials_table = search.tables.table("finished_trials")
    for batch in itertools.batched(trials, TRIALS_PER_BATCH):
        tag = f"{search.id}-{batch[0]}"
        if trials_table.has(tag):
            continue
        cv_result = regressor.cross_validate(
            policies, {n: trials[n] for n in batch}, FOLDS
        )
        summary = curves.summarize_folds(cv_result.fold_scores(), ["trial"])
        best_models = summary.withColumnRenamed("best_fold", "fold").join(
            cv_result.models.table.drop(*TRIAL_METRICS), ["trial", "fold"]
        )
        extra_columns = {"search_id": F.lit(search.id), "model_file": to_model_file()}
        trials_table.append(
            best_models.fillna(math.nan, list(TRIAL_METRICS)).withColumns(
                extra_columns
            ),
            tag,
        )
    return trials_table.read().where(F.col("search_id") == search.id)


def insurance_cv_search_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = INSURANCE_ENDPOINT,
    experimenter: str = "modelyard",
    model_name: str = "insurance_model",
    version: float = 1.0,
    trials: int = 10,
    space: SearchSpace | None = None,
    seed: int = 42,
) -> DataFrame:
    """Tune with five-fold cross-validation, stage the trials and save the best model.

    Every trial is staged, and the experiment's staged trials are then pruned to the top three. The
    best replaces the saved model if it is strictly better. The staged trials are purged only after
    that step.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    trial_params = sample_trial_settings(
        spark, experiment, override_space(CROSS_VALIDATED_SPACE, space), trials, seed
    )
    search = HyperparameterSearch(
        warehouse,
        experiment,
        "val_mae",
        POLICIES_TABLE,
        version=version,
        draws=trial_params,
        seed=seed,
    )
    complete_policies = regressor.filter_complete(warehouse.read(POLICIES_TABLE))
    policies = splits.with_folds(complete_policies, "policy_id", FOLDS, seed)
    settings = {
        trial: BoostSettings(
            **params, patience=EARLY_STOPPING_ROUNDS, seed=seed + trial
        )
        for trial, params in trial_params.items()
    }
    finished_trials = _run_cv_trials(search, policies, settings)

    new_trials = search.as_staged(finished_trials, model_name, experimenter, version)
    all_trials = search.staged().unionByName(new_trials, allowMissingColumns=True)
    search.stage(all_trials)
    valid_trials = all_trials.where(finite("val_mae").isNotNull())
    top_trials = materialize(
        staging.top_k_staged_trials(valid_trials, RETAINED_TRIALS).drop("place")
    )
    search.stage(top_trials, "pruned")
    action = search.save_winner(top_trials)
    search.stage(top_trials.limit(0), "purged")

    rows = ({"trial": trial, **params} for trial, params in trial_params.items())
    return (
        create_local_df(spark, rows, _CV_PARAMS_SCHEMA)
        .withColumn("n_rows", complete_policies.agg(F.count("*")).scalar())
        .join(finished_trials.select("trial", *TRIAL_METRICS), "trial", "left")
        .join(
            top_trials.select("trial", F.lit(True).alias("retained")), "trial", "left"
        )
        .fillna(False, ["retained"])
        .withColumn("action", F.lit(action).cast("string"))
    )
