"""Plans for extracting, preprocessing, splitting and scoring insurance policies."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import any_of
from modelyard.models import registry, regressor
from modelyard.models.scoring import ModelSet
from modelyard.operators import features, splits
from modelyard.operators.features import FeaturePipeline, LabelEncoder, StandardScaler
from modelyard.operators.metrics import error_metrics
from modelyard.runtime import ensure_min_partitions
from modelyard.schemas import (
    POLICY_CATEGORICAL_FEATURES,
    POLICY_FEATURES,
    POLICY_LABEL,
    POLICY_NUMERIC_FEATURES,
)
from modelyard.sources.database import run_query
from modelyard.sources.requests import INSURANCE_ENDPOINT
from modelyard.sources.warehouse import Warehouse

ALL_POLICIES_QUERY = "SELECT * FROM insurance_policies"
COHORT_QUERY = f"{ALL_POLICIES_QUERY} WHERE age >= :min_age AND smoker = :smoker"
FEATURE_STEPS = (
    ("encode", POLICY_CATEGORICAL_FEATURES),
    ("scale", POLICY_NUMERIC_FEATURES),
)


def _read_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return Warehouse(spark, data_dir, output_dir).read("insurance_policies")


def extract_policies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    statement: str = ALL_POLICIES_QUERY,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Load training data with a parameterized query over ``insurance_policies``."""
    source_tables = {"insurance_policies": _read_policies(spark, data_dir, output_dir)}
    return run_query(spark, statement, source_tables, parameters)


def extract_by_query(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_age: int = 30,
    smoker: str = "no",
) -> DataFrame:
    """Extract the cohort of policies matching a minimum age and smoking status."""
    query_params = {"min_age": min_age, "smoker": smoker}
    return extract_policies(
        spark, data_dir, output_dir, statement=COHORT_QUERY, parameters=query_params
    )


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode each categorical feature by its index in the column's sorted distinct values."""
    policies = _read_policies(spark, data_dir, output_dir)
    encoded = LabelEncoder.fit(policies, POLICY_CATEGORICAL_FEATURES).transform(
        policies, "_code"
    )
    return encoded.select(
        "policy_id", *(f"{name}_code" for name in POLICY_CATEGORICAL_FEATURES)
    )


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize each policy's numeric features to zero mean and unit variance."""
    policies = _read_policies(spark, data_dir, output_dir)
    scaled = StandardScaler.fit(policies, POLICY_NUMERIC_FEATURES).transform(
        policies, "_z"
    )
    return scaled.select(
        "policy_id", *(f"{name}_z" for name in POLICY_NUMERIC_FEATURES)
    )


def insurance_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    steps: Sequence[tuple[str, Sequence[str]]] = FEATURE_STEPS,
) -> DataFrame:
    """Build the training matrix from complete policies and save the fitted pipeline for scoring."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    policies = regressor.filter_complete(warehouse.read("insurance_policies"))
    pipeline = FeaturePipeline.fit(policies, steps)
    pipeline.save(spark, warehouse.path("feature_chain"))
    return pipeline.transform(policies).select(
        "policy_id",
        features.assemble_features(POLICY_FEATURES).alias("features"),
        F.col(POLICY_LABEL).alias("label"),
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Randomly hold out an exact fraction of the policies, deterministically for a given seed."""
    policy_ids = _read_policies(spark, data_dir, output_dir).select("policy_id")
    return splits.with_holdout(policy_ids, "policy_id", share, seed)


def kfold_assign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folds: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Randomly assign policies to equal-sized folds, deterministically for a given seed."""
    policy_ids = _read_policies(spark, data_dir, output_dir).select("policy_id")
    return splits.with_folds(policy_ids, "policy_id", folds, seed)


def encode_by_fold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, folds: int = 5
) -> DataFrame:
    """Label-encode every policy once per fold, fitting only on that fold's training rows.

    A policy is in the ``valid`` split of the fold equal to its ID modulo ``folds``.
    """
    is_validation = F.pmod("policy_id", F.lit(folds)) == F.col("fold")
    policy_folds = (
        _read_policies(spark, data_dir, output_dir)
        .withColumn("fold", F.explode(F.lit(list(range(folds)))))
        .withColumn("side", F.when(is_validation, "valid").otherwise("train"))
    )
    encoder = LabelEncoder.fit(
        policy_folds.where(~is_validation), POLICY_CATEGORICAL_FEATURES, by=["fold"]
    )
    code_columns = {name: f"{name}_code" for name in POLICY_CATEGORICAL_FEATURES}
    has_unseen = any_of(
        F.col(name).isNotNull() & F.col(code).isNull()
        for name, code in code_columns.items()
    )
    error = F.when(has_unseen, "unseen_category").alias("error")
    return encoder.transform(policy_folds, "_code").select(
        "policy_id", "fold", "side", *code_columns.values(), error
    )


def _read_insurance_versions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("model_versions").where(
        F.col("model_name").startswith(INSURANCE_ENDPOINT)
    )


def score_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every policy with every production insurance model, or return an error code."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    models = ModelSet(
        registry.get_production_models(_read_insurance_versions(warehouse))
    )
    policies = ensure_min_partitions(warehouse.read("insurance_policies"))
    predictions = models.describe(
        regressor.predict_with_validation(models, models.each(policies)), "model_name"
    )
    return predictions.select("policy_id", "model_name", "prediction", "error")


def regression_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each insurance model version's MAE, MSE and RMSE on labeled policies it can score."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    models = ModelSet(_read_insurance_versions(warehouse))
    policies = ensure_min_partitions(
        regressor.filter_complete(warehouse.read("insurance_policies"))
    )
    error = F.col("prediction") - F.col(POLICY_LABEL)
    run_metrics = (
        regressor.predict(models, models.each(policies))
        .where(~F.col("unseen"))
        .groupBy("run_id")
        .agg(F.count("*").alias("n_policies"), *error_metrics(error))
    )
    versions = models.table.select("run_id", "model_name", "model_version")
    return (
        versions.join(run_metrics, "run_id", "left")
        .fillna(0, ["n_policies"])
        .drop("run_id")
    )
