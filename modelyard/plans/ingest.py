"""Ingest weather service response pages into the observation history table."""

import functools
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.functions.numbers import finite
from modelyard.operators import ingest
from modelyard.operators.ingest import DAY_KEYS, ITEM_KEYS, OBSERVATION_KEYS, Baseline
from modelyard.operators.joins import join_lookup
from modelyard.runtime import materialize, ensure_min_partitions
from modelyard.schemas import MEASURE_COLUMNS, STATION_COLUMN
from modelyard.sources import pages, weather_service
from modelyard.sources.history import condensed_history
from modelyard.sources.warehouse import Warehouse

# Default as-of time (UTC) for planning fetches.
PLANNING_TIME = "2021-10-03 00:00"
# Models are trained only on observations after this time.
TRAINING_START = "2020-12-31 23:00"

# Reports flag even slight drift. The gate needs a higher threshold: with 24 rows per day, bucket
# proportions change in steps of about 0.04, so a daily batch would never pass otherwise.
DRIFT_REPORT_THRESHOLD = 0.01
DRIFT_GATE_THRESHOLD = 0.5


def _read_pages(warehouse: Warehouse) -> DataFrame:
    return ensure_min_partitions(warehouse.read("weather_pages"))


def _read_new_items(warehouse: Warehouse, baseline: Baseline) -> DataFrame:
    return materialize(
        ingest.new_items(
            pages.parse_observations(baseline.with_marks(_read_pages(warehouse)))
        )
    )


def high_water_marks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each station's high-water mark (its latest stored observation time) as ``mark``."""
    return ingest.high_water_marks(
        Warehouse(spark, data_dir, output_dir).read("weather_obs")
    )


def pending_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: str = PLANNING_TIME,
) -> DataFrame:
    """Plan one fetch request per station and day, from its high-water mark through yesterday."""
    marks = high_water_marks(spark, data_dir, output_dir)
    return ingest.pending_days(marks, datetime.fromisoformat(now))


def fetch_pending_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    now: str = PLANNING_TIME,
    source: weather_service.PageSource | str | None = None,
) -> DataFrame:
    """Fetch every pending station and day, and write the responses, including failures.

    ``source`` is a page source or a URL template; by default, recorded pages are replayed. Each run
    overwrites ``landed_pages``, so failed days are retried without creating duplicates.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if source is None:
        source = weather_service.make_replay_source(warehouse.read("weather_pages"))
    elif isinstance(source, str):
        source = weather_service.make_url_source(source)
    landing_table = warehouse.table("landed_pages")
    landing_table.replace(source(pending_days(spark, data_dir, output_dir, now=now)))
    return landing_table.read().select(*DAY_KEYS, "page_id", "status", "body")


def successful_prefix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag the days before each station's first failed fetch, so that loads never skip a day."""
    parsed = pages.with_items(_read_pages(Warehouse(spark, data_dir, output_dir)))
    return ingest.successful_prefix(parsed).select(
        *DAY_KEYS, "page_id", "readable", "kept"
    )


def flatten_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode readable pages into one row per hourly item, keeping the values as raw strings."""
    parsed = pages.with_items(_read_pages(Warehouse(spark, data_dir, output_dir)))
    return pages.flatten(parsed).select(*ITEM_KEYS, STATION_COLUMN, "item.*")


def conform_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rename and cast each item's fields; ``error`` names the first column that fails to parse."""
    items = pages.parse_observations(
        _read_pages(Warehouse(spark, data_dir, output_dir))
    )
    return items.select(*ITEM_KEYS, *OBSERVATION_KEYS, *MEASURE_COLUMNS, "error")


def append_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one valid item per station and timestamp missing from history, backfilling old gaps.

    Overlapping pages and reruns do not create duplicates. Returns each station's row counts and
    high-water mark.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    history_table = warehouse.table("weather_obs")
    history_before = history_table.read()
    valid_items = materialize(
        pages.filter_valid_items(pages.parse_observations(_read_pages(warehouse)))
    )
    history_table.append_absent(
        ingest.deduplicate_observations(valid_items),
        OBSERVATION_KEYS,
        rising="obs_time",
    )

    stages = {
        "before": history_before,
        "offered": valid_items,
        "after": history_table.read(),
    }
    stage_dfs = [
        df.select(*OBSERVATION_KEYS, F.lit(name).alias("stage"))
        for name, df in stages.items()
    ]
    fetched_stations = warehouse.read("weather_pages").select(STATION_COLUMN)
    row_counts = {name: F.count_if(F.col("stage") == name) for name in stages}
    return (
        functools.reduce(DataFrame.unionByName, stage_dfs)
        .unionByName(fetched_stations, allowMissingColumns=True)
        .groupBy(STATION_COLUMN)
        .agg(
            row_counts["before"].alias("rows_before"),
            row_counts["offered"].alias("rows_offered"),
            (row_counts["after"] - row_counts["before"]).alias("rows_appended"),
            row_counts["after"].alias("rows_after"),
            F.max(F.when(F.col("stage") == "after", F.col("obs_time"))).alias("mark"),
        )
    )


def time_slice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    after: str = TRAINING_START,
    before: str | None = None,
) -> DataFrame:
    """Return the temperatures strictly between ``after`` and ``before``.

    ``before`` defaults to each station's high-water mark.
    """
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    obs_time = F.col("obs_time")
    recent = history.where(obs_time > timestamp_ntz_literal(after)).select(
        *OBSERVATION_KEYS, finite("tmp").alias("tmp")
    )
    if before is not None:
        return recent.where(obs_time < timestamp_ntz_literal(before))
    with_marks = join_lookup(
        recent, ingest.high_water_marks(recent), [STATION_COLUMN], "inner"
    )
    return with_marks.where(obs_time < F.col("mark")).drop("mark")


def weather_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_REPORT_THRESHOLD,
) -> DataFrame:
    """Compute the drift between newly fetched items and history, per station and measure."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    baseline = Baseline(warehouse.read("weather_obs"))
    return baseline.drift(_read_new_items(warehouse, baseline), threshold)


def gate_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_GATE_THRESHOLD,
) -> DataFrame:
    """Accept each station's new items, or quarantine its whole batch if any measure has drifted."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    baseline = Baseline(warehouse.read("weather_obs"))
    checked_items = baseline.gate(_read_new_items(warehouse, baseline), threshold)
    warehouse.table("quarantined_items").append_absent(
        ingest.get_rejected_rows(checked_items), ITEM_KEYS
    )
    warehouse.table("accepted_items").append_absent(
        ingest.accepted(checked_items), ITEM_KEYS
    )
    verdict = F.when(F.col("drifted_measures").isNull(), "accepted").otherwise(
        "quarantined"
    )
    return checked_items.select(
        *ITEM_KEYS, *OBSERVATION_KEYS, verdict.alias("verdict"), "drifted_measures"
    )


def load_pages(
    warehouse: Warehouse,
    threshold: float,
    pages_table: str,
    incremental: bool,
    tag: str | None = None,
) -> DataFrame:
    """Implement :func:`weather_ingest_job`. ``tag`` is recorded on history only if rows are loaded."""
    history_table = warehouse.table("weather_obs")
    baseline = Baseline(
        condensed_history(warehouse) if incremental else history_table.read()
    )
    load_plan = ingest.plan_load(
        baseline, ensure_min_partitions(warehouse.read(pages_table)), threshold
    )
    # Write history last: until the high-water marks advance, a restart computes the same load plan.
    warehouse.table("quarantined_items").append_absent(load_plan.quarantined, ITEM_KEYS)
    history_table.append(load_plan.accepted, tag, skip_empty=True)
    return load_plan.report


def weather_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_GATE_THRESHOLD,
    pages_table: str = "weather_pages",
    incremental: bool = True,
) -> DataFrame:
    """Load new pages into history, and report each station's outcome and new high-water mark.

    Each station's days are processed in order up to the first missing or failed day. Their valid
    items timestamped before that day form the station's batch, which is appended in full unless it
    has drifted. Other items and drifted batches are quarantined. Set ``pages_table`` to
    ``landed_pages`` to load the output of the last fetch. The first load builds a summary of history
    so that later loads avoid rescanning it; a one-off load can skip this with ``incremental=False``.
    """
    return load_pages(
        Warehouse(spark, data_dir, output_dir), threshold, pages_table, incremental
    )
