"""Batch serving of prediction requests. A request that cannot be served gets an ``error``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.vectors import percentages
from modelyard.models import registry
from modelyard.models.format import from_model_file
from modelyard.models.scoring import ModelSet
from modelyard.operators.joins import join_lookup
from modelyard.operators.ranking import first_per_key
from modelyard.sources.requests import (
    DIGITS_ENDPOINT,
    FORECAST_ENDPOINT,
    INSURANCE_ENDPOINT,
)
from modelyard.sources.warehouse import Warehouse


def requested_model_name() -> Column:
    """Return a request's model name: its endpoint, unless an insurance request overrides it."""
    endpoint = F.col("endpoint")
    return F.coalesce(
        F.when(endpoint == INSURANCE_ENDPOINT, F.col("model_name")), endpoint
    )


def resolve_model_runs(
    requests: DataFrame, versions: DataFrame, champions: DataFrame
) -> DataFrame:
    """Add the production and champion run ids for each request's model name."""
    production = registry.get_production_models(versions).select(
        "model_name", F.col("run_id").alias("production_run_id")
    )
    champion = registry.get_champion_models(versions, champions).select(
        "model_name", F.col("run_id").alias("champion_run_id")
    )
    routes = production.join(champion, "model_name", "full_outer")
    resolved = join_lookup(
        requests.withColumn("model_name", requested_model_name()),
        routes,
        ["model_name"],
    )
    is_unknown = F.coalesce("production_run_id", "champion_run_id").isNull()
    return resolved.withColumn("error", F.when(is_unknown, "unknown_model"))


def load_serving_models(tables: Warehouse, before_tag: str | None = None) -> ModelSet:
    """Load the forecast champion and the production version of every model.

    If ``before_tag`` is given, the model table is read as it was before the commit with that tag.
    """
    versions = tables.table("model_versions").read(before_tag)
    forecaster = registry.get_champion_models(
        registry.get_model_versions(versions, FORECAST_ENDPOINT),
        tables.read("best_model_data"),
    )
    production = registry.get_production_models(versions).withColumn(
        "by_champion", F.lit(False)
    )
    return ModelSet(
        production.unionByName(forecaster.withColumn("by_champion", F.lit(True)))
    )


def champions(tables: Warehouse) -> ModelSet:
    """Load the champion version of every model, regardless of stage."""
    registry_dfs = (tables.read("model_versions"), tables.read("best_model_data"))
    return ModelSet(registry.get_champion_models(*registry_dfs))


def saved_models(tables: Warehouse, requests: DataFrame) -> ModelSet:
    """Load the saved models referenced by ``requests``, without opening any other model file.

    If several experiments saved the same name, the model with the lowest validation MAE is used.
    """
    requested_names = requests.select(
        requested_model_name().alias("model_name")
    ).distinct()
    candidates = tables.read("saved_models").join(
        requested_names, "model_name", "left_semi"
    )
    best_models = first_per_key(
        candidates, ["model_name"], [F.asc_nulls_last("val_mae"), "experiment_name"]
    )
    return ModelSet(
        from_model_file(best_models).withColumnRenamed("experiment_name", "run_id")
    )


def answer(parsed_requests: DataFrame, models: ModelSet) -> DataFrame:
    """Score parsed requests, adding ``run_id``, ``model_version`` and ``result``, or an ``error``.

    The result is the model's output, or the class percentages for digits. In order of precedence,
    the errors are ``invalid_request``, ``unknown_model``, ``unreadable_model`` (the model file
    cannot be loaded) and ``wrong_model`` (the model expects a different input length).
    """

    def column_or_default(name: str, default: Column) -> Column:
        return F.col(name) if name in models.table.columns else default.alias(name)

    endpoint = F.col("endpoint")
    keyed = parsed_requests.withColumns(
        {
            "model_name": requested_model_name(),
            "by_champion": endpoint == FORECAST_ENDPOINT,
        }
    )
    routed = models.route(
        keyed,
        [key for key in ("model_name", "by_champion") if key in models.table.columns],
        [
            "run_id",
            column_or_default("model_version", F.lit(None).cast("int")),
            column_or_default("loadable", F.lit(True)),
            F.size("input_mean").alias("n_inputs"),
        ],
    )
    error = (
        F.when(F.col("fault").isNotNull(), "invalid_request")
        .when(F.col("run_id").isNull(), "unknown_model")
        .when(~F.col("loadable"), "unreadable_model")
        .when(F.col("n_inputs") != F.size("input"), "wrong_model")
    )
    model_columns = {
        name: F.when(error.isNull(), F.col(name))
        for name in ("run_id", "model_version")
    }
    scored = models.score(routed.withColumns({"error": error, **model_columns}))
    result = F.when(endpoint == DIGITS_ENDPOINT, percentages("output")).otherwise(
        F.col("output")
    )
    return scored.withColumn("result", result).drop(
        "by_champion", "loadable", "n_inputs", "output"
    )
