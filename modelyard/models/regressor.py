"""Training, holdout evaluation and cross-validation of the insurance regressor."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.models.boosting import BoostingResult, FitSpec, fit_boosted
from modelyard.models.scoring import ModelSet, with_encoded_input
from modelyard.models.trees import BoostSettings
from modelyard.operators.features import first_missing_column
from modelyard.operators.metrics import error_metrics
from modelyard.runtime import ensure_min_partitions
from modelyard.schemas import (
    POLICY_CATEGORICAL_FEATURES,
    POLICY_FEATURES,
    POLICY_LABEL,
    TRIAL_METRICS,
)

_REQUIRED_COLUMNS = (*POLICY_FEATURES, POLICY_LABEL)


def is_complete(policies: DataFrame) -> Column:
    """Return a condition that is true when a policy has every feature and the label."""
    return first_missing_column(policies, _REQUIRED_COLUMNS).isNull()


def filter_complete(policies: DataFrame) -> DataFrame:
    """Return the policies that have every feature and the label."""
    return policies.where(is_complete(policies))


def filter_incomplete(policies: DataFrame) -> DataFrame:
    """Return the incomplete policies, with a ``reason`` naming the first missing column."""
    reason = F.concat(
        F.lit("missing:"), first_missing_column(policies, _REQUIRED_COLUMNS)
    )
    return policies.withColumn("reason", reason).where(F.col("reason").isNotNull())


def fit(policies: DataFrame, fit_specs: Sequence[FitSpec]) -> BoostingResult:
    """Fit boosted trees that predict charges from the features of complete policies."""
    columns = ("policy_id", POLICY_FEATURES, POLICY_CATEGORICAL_FEATURES, POLICY_LABEL)
    return fit_boosted(policies, *columns, fit_specs)


def predict(models: ModelSet, policies: DataFrame, trace: bool = False) -> DataFrame:
    """Add the ``prediction`` of each policy's model and an ``unseen`` category flag."""
    encoded = with_encoded_input(
        models, policies, POLICY_FEATURES, POLICY_CATEGORICAL_FEATURES
    )
    scored = models.score(encoded, trace=trace)
    return scored.withColumn("prediction", F.get("output", 0)).drop("input", "output")


def predict_with_validation(models: ModelSet, policies: DataFrame) -> DataFrame:
    """Add each policy's ``prediction``, or an ``error`` for a missing value or unseen category."""
    has_missing = first_missing_column(policies, POLICY_FEATURES).isNotNull()
    error = F.when(has_missing, "missing_value").when(
        F.col("unseen"), "unseen_category"
    )
    result_columns = {
        "prediction": F.when(error.isNull(), F.col("prediction")),
        "error": error,
    }
    return predict(models, policies).withColumns(result_columns)


def compute_learning_curves(models: ModelSet, holdout: DataFrame) -> DataFrame:
    """Compute each model's holdout error metrics after every boosting ``step``.

    Step 0 is the model before its first boosted tree, which predicts the training mean.
    """
    traced = predict(models, models.each(ensure_min_partitions(holdout)), trace=True)
    steps = traced.select(
        "run_id", POLICY_LABEL, F.posexplode("trace").alias("step", "so_far")
    )
    return steps.groupBy("run_id", "step").agg(
        F.count("*").alias("n_holdout"),
        *error_metrics(F.col("so_far") - F.col(POLICY_LABEL))
    )


class CrossValidation(NamedTuple):
    """Cross-validation result: a model per trial and fold, and the policies with their ``fold``."""

    models: ModelSet
    policies: DataFrame

    def fold_scores(self) -> DataFrame:
        """Return the training and validation MAE and MSE per trial and fold.

        A policy with a category that occurs in no other fold is excluded from validation.
        """
        return self.models.table.select("trial", "fold", *TRIAL_METRICS)

    def out_of_fold(self, trial: int) -> DataFrame:
        """Return each policy's out-of-fold ``prediction`` for the given trial."""
        trial_policies = ensure_min_partitions(self.policies).withColumn(
            "trial", F.lit(trial)
        )
        scored = predict(
            self.models,
            self.models.route(trial_policies, ["trial", "fold"], ["run_id"]),
        )
        unseen = F.col("unseen")
        return scored.withColumns(
            {
                "prediction": F.when(~unseen, F.col("prediction")),
                "error": F.when(unseen, "unseen_category"),
            }
        )


def cross_validate(
    policies: DataFrame, trials: Mapping[int, BoostSettings], n_folds: int
) -> CrossValidation:
    """Fit every trial on complete policies, holding out each ``fold`` in turn."""
    fit_specs = [
        FitSpec(*trial, fold) for trial in trials.items() for fold in range(n_folds)
    ]
    return CrossValidation(fit(policies, fit_specs).models, policies)
