"""Model stage transitions and end-to-end jobs that train, release and serve models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.models import registry, regressor
from modelyard.models.gallery import N_NEIGHBORS, Gallery
from modelyard.models.scoring import ModelSet
from modelyard.plans import digit_training, insurance_training
from modelyard.runtime import materialize, ensure_min_partitions
from modelyard.sources.datasets import DATA_VERSION
from modelyard.sources.requests import DIGITS_ENDPOINT, INSURANCE_ENDPOINT
from modelyard.sources.warehouse import Warehouse

# Runs in the input data rarely include model artifacts, so one could become a champion that
# cannot be served.
_DELIVERED_RECORDS = ("experiment_runs", "best_model_data")


def _production_version_column(warehouse: Warehouse, model_name: str) -> Column:
    (version,) = (
        registry.get_production_model(warehouse, model_name)
        .agg(F.max("model_version"))
        .first()
    )
    return F.lit(version).cast("int").alias("model_version")


def release_champions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str | None = None,
    version: int | None = None,
    stage: str = registry.PRODUCTION,
) -> DataFrame:
    """Promote each model's champion to production and archive the versions it replaces.

    If ``model_name`` is given, only that model is updated. If ``version`` is also given, that
    version is transitioned to ``stage`` instead. Returns every version's old and new stage, and
    whether it is now serving.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    versions_table = warehouse.table("model_versions")
    versions = versions_table.read()
    if version is None and stage == registry.PRODUCTION:
        candidates = (
            versions
            if model_name is None
            else registry.get_model_versions(versions, model_name)
        )
        target_versions = registry.get_champion_models(
            candidates, warehouse.read("best_model_data")
        )
    else:
        target_versions = registry.get_model_version(versions, model_name, version)
    updated_versions = materialize(
        registry.transition_stage(versions, target_versions, stage)
    )
    if not updated_versions.where("stage != old_stage").isEmpty():
        versions_table.replace(updated_versions)
    serving_runs = registry.get_production_models(updated_versions).select(
        "run_id", F.lit(True).alias("is_serving")
    )
    stages = updated_versions.select(
        "run_id", "model_name", "model_version", "old_stage", "stage"
    )
    return stages.join(serving_runs, "run_id", "left").fillna(False, ["is_serving"])


def insurance_release_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = INSURANCE_ENDPOINT,
    trials: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Tune the insurance model, promote the best run and score policies with the production model.

    Trials are compared with the runs in the output directory, not with the input run log.
    """
    warehouse = Warehouse(spark, data_dir, output_dir, ignoring=_DELIVERED_RECORDS)
    tuning_result = insurance_training.tune(
        warehouse, experiment, trials=trials, seed=seed, only_best=True
    )
    registry.promote_champion_to_production(
        warehouse, experiment, tuning_result.search.id
    )

    model = ModelSet(registry.get_production_model(warehouse, experiment))
    policies = ensure_min_partitions(warehouse.read(insurance_training.POLICIES_TABLE))
    predictions = regressor.predict_with_validation(
        model, policies.withColumn("run_id", model.only_run_id())
    )
    split = F.when(regressor.is_complete(policies), tuning_result.split).alias("split")
    version = _production_version_column(warehouse, experiment)
    return predictions.select("policy_id", version, split, "prediction", "error")


def digit_release_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
    trials: int = 4,
    max_epochs: int = 10,
    k: int = N_NEIGHBORS,
) -> DataFrame:
    """Train and release the digit model, then score and explain all digit requests.

    Trials are compared with the runs in the output directory, not with the input run log. Scoring
    uses the production model and the registered index, which must have been built with that model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir, ignoring=_DELIVERED_RECORDS)
    search, _ = digit_training.tune(
        warehouse, DIGITS_ENDPOINT, data_version, trials, max_epochs
    )
    registry.promote_champion_to_production(warehouse, DIGITS_ENDPOINT, search.id)

    responses = Gallery.registered(warehouse).answer(
        warehouse.read("predict_requests"), k
    )
    version = _production_version_column(warehouse, DIGITS_ENDPOINT)
    return responses.select("request_id", version, *responses.columns[1:])
