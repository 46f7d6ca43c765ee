"""Model registry: version lookup, stage transitions, and saving and loading models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.models.format import Model, models_to_dataframe, signature
from modelyard.models.scoring import ModelSet
from modelyard.operators.ranking import first_per_key
from modelyard.sources.warehouse import Warehouse

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"
UNSTAGED = "None"
STAGES = (PRODUCTION, STAGING, ARCHIVED, UNSTAGED)


def _latest_in_stage(versions: DataFrame, stage: str) -> DataFrame:
    stage_versions = versions.where(F.col("stage") == stage)
    return first_per_key(stage_versions, ["model_name"], [F.desc("model_version")])


def get_production_models(versions: DataFrame) -> DataFrame:
    """Return the latest ``Production`` version of each model."""
    return _latest_in_stage(versions, PRODUCTION)


def get_champion_models(versions: DataFrame, champions: DataFrame) -> DataFrame:
    """Return the version of each model whose run is registered as its champion."""
    return versions.join(champions, ["model_name", "run_id"], "left_semi")


def get_model_versions(versions: DataFrame, name: str) -> DataFrame:
    """Return all versions of the named model."""
    return versions.where(F.col("model_name") == name)


def get_production_model(tables: Warehouse, name: str) -> DataFrame:
    """Return the production version of the named model (at most one row)."""
    return get_production_models(
        get_model_versions(tables.read("model_versions"), name)
    )


def get_model_version(
    versions: DataFrame, name: str | None, version: int | None
) -> DataFrame:
    """Return the row for one model version, raising ``ValueError`` if it does not exist."""
    version_df = get_model_versions(versions, name).where(
        F.col("model_version") == version
    )
    if version_df.isEmpty():
        raise ValueError(f"model {name} has no version {version}")
    return version_df


def transition_stage(
    versions: DataFrame, targets: DataFrame, stage: str = PRODUCTION
) -> DataFrame:
    """Move ``targets`` (one per model) to ``stage`` and return all versions with ``old_stage``.

    Promoting a version to production archives that model's other production versions.
    """
    if stage not in STAGES:
        raise ValueError(f"a stage is one of {', '.join(STAGES)}, not {stage}")
    is_superseded = (
        F.col("chosen").isNotNull()
        & (F.col("stage") == PRODUCTION)
        & (stage == PRODUCTION)
    )
    new_stage = F.when(F.col("run_id") == F.col("chosen"), stage).when(
        is_superseded, ARCHIVED
    )
    return (
        versions.join(
            targets.selectExpr("model_name", "run_id AS chosen"), "model_name", "left"
        )
        .withColumns(
            {"old_stage": F.col("stage"), "stage": F.coalesce(new_stage, "stage")}
        )
        .select(*versions.columns, "old_stage")
    )


def promote_staging(versions: DataFrame) -> DataFrame:
    """Make each model's latest ``Staging`` version its only ``Production`` version."""
    return transition_stage(versions, _latest_in_stage(versions, STAGING)).drop(
        "old_stage"
    )


def promote_champion_to_production(
    tables: Warehouse, name: str, search_id: str
) -> None:
    """Make a model's champion its only ``Production`` version. Idempotent per ``search_id``."""
    table = tables.table("model_versions")
    versions = table.read()
    champion = get_champion_models(
        get_model_versions(versions, name), tables.read("best_model_data")
    )
    updated_versions = get_model_versions(transition_stage(versions, champion), name)
    table.replace_group("model_name", name, updated_versions, f"{search_id} released")


def save_models(tables: Warehouse, models: DataFrame) -> None:
    """Save models with their preprocessing and signature, partitioned by run. Skips saved runs."""
    store = tables.table("model_store")
    records = models.withColumns({"signature": signature(), "run": F.col("run_id")})
    store.append(store.absent(records, ["run_id"]), partition_by=["run"])


def load_models(tables: Warehouse, *run_ids: str) -> ModelSet:
    """Load the stored models for the given runs, or all models if no run is given."""
    models_df = tables.read("model_store")
    return ModelSet(
        models_df.where(F.col("run").isin(*run_ids)) if run_ids else models_df
    )


def register_versions(
    tables: Warehouse, name: str, models: Mapping[str, Model], tag: str
) -> None:
    """Register ``models`` (keyed by run id) in order as the next servable versions of ``name``."""
    table = tables.table("model_versions")
    versions = get_model_versions(table.read(), name)
    latest_version = versions.agg(F.coalesce(F.max("model_version"), F.lit(0)))
    version_offset = F.array_position(F.lit(list(models)), F.col("run_id")).cast("int")
    new_versions = models_to_dataframe(tables.spark, models).withColumns(
        {
            "model_name": F.lit(name),
            "model_version": latest_version.scalar() + version_offset,
            "stage": F.lit(UNSTAGED),
        }
    )
    table.replace_group("model_name", name, versions.unionByName(new_versions), tag)
