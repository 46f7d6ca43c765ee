"""Streaming jobs that process all available source rows, stop, and return their output so far.

Runs are incremental: each processes only the rows added since the previous run with the same output
directory. To run a job continuously, see :mod:`modelyard.streaming`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.operators import staging
from modelyard.plans.experiments import LOSS_METRICS
from modelyard.plans.ingest import DRIFT_GATE_THRESHOLD
from modelyard.plans.insurance_training import RETAINED_TRIALS
from modelyard.sources.requests import INSURANCE_ENDPOINT
from modelyard.sources.warehouse import Warehouse
from modelyard.streaming import experiments, landing, serving, weather
from modelyard.streaming.landing import StreamJob, ArrivalSchedule

BATCHES = 3

# The column that defines arrival order for each source table.
_ARRIVAL = {
    "experiment_runs": "started_at",
    "predict_requests": "received_at",
    "staged_trials": "staged_id",
    "trial_history": "logged_at",
    "weather_obs": "obs_time",
    "weather_pages": "page_id",
}


def _run_catch_up(
    warehouse: Warehouse, stream_name: str, table: str, batches: int, job: StreamJob
) -> None:
    def build_schedule(df: DataFrame) -> ArrivalSchedule:
        return landing.arrival_waves(df, _ARRIVAL[table], batches)

    landing.catch_up(warehouse, stream_name, table, batches, build_schedule, job)


def weather_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest landed weather pages as new, typed history rows, exactly once."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _run_catch_up(warehouse, "ingest", "weather_pages", batches, weather.ingest_pages)
    return weather.read_ingested_rows(warehouse)


def weather_gated_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
    threshold: float = DRIFT_GATE_THRESHOLD,
) -> DataFrame:
    """Run the drift-gated ingest as a stream, and return each batch's outcome per station."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = partial(weather.gate_pages, threshold=threshold)
    _run_catch_up(warehouse, "gate", "weather_pages", batches, job)
    return warehouse.read("ingest_log")


def weather_profile_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Incrementally update each station's statistics as rows arrive, without rescanning history."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _run_catch_up(warehouse, "profile", "weather_obs", batches, weather.profile_history)
    return warehouse.read("weather_profile")


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Score requests for all three models as they arrive, and write each response exactly once."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _run_catch_up(
        warehouse, "score", "predict_requests", batches, serving.answer_requests
    )
    return warehouse.read("answers").select(
        "request_id", "endpoint", "run_id", "result", "error"
    )


def model_swap_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    promoted_at: str = "2021-09-26 00:00",
) -> DataFrame:
    """Score insurance requests, promoting the staged models without restarting the stream.

    Requests received before ``promoted_at`` keep the predictions of the previous production models.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    schedule = ArrivalSchedule(
        2, (F.col("received_at") >= timestamp_ntz_literal(promoted_at)).cast("int")
    )
    job = partial(
        serving.answer_requests, endpoints=[INSURANCE_ENDPOINT], promote_at=promoted_at
    )
    landing.catch_up(
        warehouse, "swap", "predict_requests", schedule.count, lambda _: schedule, job
    )
    serving.promote_staged_models(warehouse, promoted_at)
    responses = warehouse.read("answers").where(F.col("endpoint") == INSURANCE_ENDPOINT)
    return responses.where(~F.col("error").eqNullSafe("invalid_request")).select(
        "request_id", "model_name", "model_version", F.get("result", 0).alias("result")
    )


def champion_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the champion registry as finished runs arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    _run_catch_up(
        warehouse, "champions", "experiment_runs", batches, experiments.track_champions
    )
    return warehouse.read("best_model_data")


def staged_top_k_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
    k: int = RETAINED_TRIALS,
) -> DataFrame:
    """Maintain the top ``k`` staged trials per experiment as new trials arrive."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = partial(experiments.keep_top_trials, k=k)
    _run_catch_up(warehouse, "top_trials", "staged_trials", batches, job)
    return staging.top_k_staged_trials(warehouse.read("top_trials"), k).select(
        staging.EXPERIMENT_KEY, "place", "staged_id", "model_name", "val_mae"
    )


def trial_progress_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Track the latest and best value of each tuning trial's loss metrics as they are logged."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = partial(experiments.follow_trials, metrics=LOSS_METRICS)
    _run_catch_up(warehouse, "progress", "trial_history", batches, job)
    return experiments.read_latest_progress(warehouse)
