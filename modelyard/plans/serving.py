"""Batch plans for validating, routing, scoring and logging prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions import vectors
from modelyard.functions.numbers import rounded_ratio
from modelyard.models import registry, serving
from modelyard.schemas import IMAGE_SIDE
from modelyard.sources.requests import (
    DIGITS_ENDPOINT,
    FORECAST_ENDPOINT,
    INSURANCE_ENDPOINT,
    deduplicate_requests,
    parse_requests,
    parse_valid_requests,
)
from modelyard.sources.warehouse import Warehouse


def _score_requests(warehouse: Warehouse, *endpoints: str) -> DataFrame:
    parsed = parse_requests(warehouse.read("predict_requests"), *endpoints)
    return serving.answer(parsed, serving.load_serving_models(warehouse))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every request against its endpoint's schema and report any error."""
    parsed = parse_requests(
        Warehouse(spark, data_dir, output_dir).read("predict_requests")
    )
    return deduplicate_requests(
        parsed.select("request_id", "endpoint", F.col("fault").alias("error"))
    )


def resolve_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each request's model name to its production run and its champion run."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    requests = warehouse.read("predict_requests").select(
        "request_id", "endpoint", "model_name"
    )
    resolved = serving.resolve_model_runs(
        deduplicate_requests(requests),
        warehouse.read("model_versions"),
        warehouse.read("best_model_data"),
    )
    return resolved.select(
        "request_id", "model_name", "production_run_id", "champion_run_id", "error"
    )


def parse_request_pixels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the flat or nested pixel payloads of digit requests into square 8-bit images."""
    requests = Warehouse(spark, data_dir, output_dir).read("predict_requests")
    flat_images = parse_requests(requests, DIGITS_ENDPOINT).select(
        "request_id", F.col("input").cast("array<smallint>").alias("pixels")
    )
    pixels = F.col("pixels")
    return deduplicate_requests(flat_images).select(
        "request_id",
        vectors.reshape(pixels, IMAGE_SIDE, IMAGE_SIDE).alias("image"),
        F.when(pixels.isNull(), "invalid_request").alias("error"),
    )


def score_insurance_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each insurance request with the production version of the requested model."""
    responses = _score_requests(
        Warehouse(spark, data_dir, output_dir), INSURANCE_ENDPOINT
    )
    charge = F.get("result", 0).alias("result")
    return deduplicate_requests(
        responses.select("request_id", "model_name", "run_id", charge, "error")
    )


def score_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score temperature requests with the champion model, forecasting 24 hours from the last 72."""
    responses = _score_requests(
        Warehouse(spark, data_dir, output_dir), FORECAST_ENDPOINT
    )
    forecast = F.col("result").alias("forecast")
    return deduplicate_requests(
        responses.select("request_id", "run_id", forecast, "error")
    )


def score_by_champion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each request with the champion run of the requested model, regardless of stage."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    parsed = parse_requests(warehouse.read("predict_requests"))
    responses = serving.answer(parsed, serving.champions(warehouse))
    return deduplicate_requests(
        responses.select("request_id", "model_name", "run_id", "result", "error")
    )


def answer_from_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score insurance requests with the model files saved during tuning, matched by model name."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    requests = warehouse.read("predict_requests").where(
        F.col("endpoint") == INSURANCE_ENDPOINT
    )
    models = serving.saved_models(warehouse, requests)
    responses = serving.answer(parse_requests(requests, INSURANCE_ENDPOINT), models)
    charge = F.get("result", 0).alias("result")
    return deduplicate_requests(
        responses.select("request_id", "model_name", charge, "error")
    )


def prediction_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each forecast and digit prediction once, with its input, model and image brightness."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    is_image = F.col("endpoint") == DIGITS_ENDPOINT
    brightness = rounded_ratio(vectors.pixel_sum("input"), F.size("input"))
    derived_columns = {
        "log_date": F.to_date("received_at"),
        "answer": F.when(is_image, vectors.argmax("result")),
        "color_avg": F.when(is_image, brightness),
    }
    predictions = _score_requests(warehouse, FORECAST_ENDPOINT, DIGITS_ENDPOINT).where(
        F.col("error").isNull()
    )
    log_table = warehouse.table("prediction_log")
    entries = predictions.withColumns(derived_columns).select(*log_table.read().columns)
    log_table.append_absent(deduplicate_requests(entries), ["request_id"])
    return log_table.read().drop("body")


def reload_and_replay_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every model version with its signature, reload it and replay the logged requests.

    Each model scores the valid requests that match its signature. Returns the element-wise mean
    output per model.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    versions = warehouse.read("model_versions")
    registry.save_models(warehouse, versions)
    models = registry.load_models(warehouse)

    valid_requests = parse_valid_requests(warehouse.read("predict_requests"))
    inputs = deduplicate_requests(valid_requests.select("request_id", "input"))
    inputs_with_size = inputs.withColumn("n_inputs", F.size("input"))
    matched_inputs = models.each(inputs_with_size, n_inputs=F.col("signature.n_inputs"))
    position_means = (
        models.score(matched_inputs)
        .select("run_id", F.posexplode("output").alias("position", "value"))
        .groupBy("run_id", "position")
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
    )
    ordered_means = F.sort_array(F.collect_list(F.struct("position", "mean")))
    replay_stats = position_means.groupBy("run_id").agg(
        F.max("n").alias("n_scored"), ordered_means["mean"].alias("mean_output")
    )
    return (
        versions.select("run_id", "model_name", "model_version")
        .join(models.table.select("run_id", "signature.*"), "run_id")
        .join(replay_stats, "run_id", "left")
        .fillna(0, ["n_scored"])
    )
