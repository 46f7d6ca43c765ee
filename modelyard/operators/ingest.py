"""Incremental loading of weather history: request planning, validation and drift checks.

A station's high-water mark (the ``mark`` column) is the time of its latest stored observation.
"""

from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.functions.text import is_blank, parse_minute
from modelyard.operators import drift
from modelyard.operators.joins import LookupTable, join_lookup
from modelyard.operators.profiling import aggregate_per_column, nullify_missing_values
from modelyard.operators.ranking import first_per_key
from modelyard.runtime import materialize
from modelyard.schemas import MEASURE_COLUMNS, STATION_COLUMN
from modelyard.sources import pages as page_format

DAY_KEYS = (STATION_COLUMN, "req_day")
OBSERVATION_KEYS = (STATION_COLUMN, "obs_time")
ITEM_KEYS = ("page_id", "item_pos")

# The service publishes complete days in UTC+9, so the latest available day is the date at UTC-15.
PUBLICATION_LAG = timedelta(hours=15)
LAST_HOUR = time(23)

_AFTER_WATERMARK = "mark IS NULL OR obs_time > mark"


def high_water_marks(history: DataFrame) -> DataFrame:
    """Return the latest observation time of each station as ``mark``."""
    return history.groupBy(STATION_COLUMN).agg(F.max("obs_time").alias("mark"))


def _next_expected_time() -> Column:
    return F.col("mark") + F.expr("INTERVAL 1 HOUR")


def pending_days(watermarks: DataFrame, now: datetime) -> DataFrame:
    """Return one request per station and day, from after its watermark to the last published day."""
    last_day = (now - PUBLICATION_LAG).date()
    start = _next_expected_time()
    day = F.col("req_day")
    stale_stations = watermarks.where(
        start <= timestamp_ntz_literal(datetime.combine(last_day, LAST_HOUR))
    )
    days = F.explode(F.sequence(F.to_date(start), F.lit(str(last_day)).cast("date")))
    first_hour = F.when(day == F.to_date(start), F.hour(start)).otherwise(0)
    return stale_stations.withColumn("req_day", days).select(
        *DAY_KEYS,
        F.date_format(day, "yyyyMMdd").alias("start_dt"),
        F.lpad(first_hour.cast("string"), 2, "0").alias("start_hh"),
    )


def new_items(items: DataFrame) -> DataFrame:
    """Filter typed items to the valid ones that are newer than their ``mark`` column."""
    return (
        page_format.filter_valid_items(items)
        .where(_AFTER_WATERMARK)
        .select(*ITEM_KEYS, *OBSERVATION_KEYS, *MEASURE_COLUMNS)
    )


def get_latest_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest page for each station and day, whether or not the fetch succeeded."""
    return first_per_key(pages, DAY_KEYS, [F.desc("fetched_at"), F.desc("page_id")])


def successful_prefix(parsed_pages: DataFrame) -> DataFrame:
    """Return each day's latest fetch, with ``kept`` true until the station's first failed day.

    Bodies and items are dropped and each station is reduced to one row per calendar day, so the
    window partitions stay small regardless of the number of pages.
    """
    fetch_statuses = parsed_pages.drop("body", "items")
    station_window = Window.partitionBy(STATION_COLUMN).orderBy("req_day")
    return get_latest_fetches(fetch_statuses).withColumn(
        "kept", F.min("readable").over(station_window)
    )


def deduplicate_observations(items: DataFrame, *tie_breakers: str) -> DataFrame:
    """Deduplicate by station and time, keeping the first item of the earliest page."""
    return first_per_key(items, OBSERVATION_KEYS, [*ITEM_KEYS, *tie_breakers])


class Baseline:
    """Stored history, with per-station watermarks and value ranges computed in a single pass."""

    def __init__(self, history: DataFrame):
        self.history = history
        self._stations = LookupTable(
            drift.value_ranges(
                history, [STATION_COLUMN], MEASURE_COLUMNS, mark=F.max("obs_time")
            ),
            [STATION_COLUMN],
        )
        self.marks = self._stations.table.select(STATION_COLUMN, "mark")

    def with_marks(self, df: DataFrame) -> DataFrame:
        """Add the station's watermark as ``mark``, which is null for stations without history."""
        return self._stations.join(df).select(*df.columns, "mark")

    def outstanding(self, pages: DataFrame) -> DataFrame:
        """Add ``mark`` and ``first_day`` (the first day not fully loaded) and drop earlier pages."""
        with_first_day = self.with_marks(pages).withColumn(
            "first_day", F.to_date(_next_expected_time())
        )
        return with_first_day.where("first_day IS NULL OR req_day >= first_day")

    def drift(self, batch: DataFrame, threshold: float) -> DataFrame:
        """Compute the drift between the batch and history for each station and measure."""
        ranges = self._stations.table.drop("mark")
        return drift.numeric_drift(
            self.history, batch, [STATION_COLUMN], MEASURE_COLUMNS, threshold, ranges
        )

    def gate(self, batch: DataFrame, threshold: float) -> DataFrame:
        """Add ``drifted_measures``, which is null only if none of the station's measures drifted."""
        measure_names = F.array_join(F.sort_array(F.collect_list("measure")), ",")
        drifted = self.drift(batch, threshold).where("drifted")
        drifted_stations = drifted.groupBy(STATION_COLUMN).agg(
            measure_names.alias("drifted_measures")
        )
        return join_lookup(batch, drifted_stations, [STATION_COLUMN])


def accepted(checked_batch: DataFrame) -> DataFrame:
    """Return the rows of stations that passed the drift check."""
    return checked_batch.where(F.col("drifted_measures").isNull()).drop(
        "drifted_measures"
    )


def get_rejected_rows(checked_batch: DataFrame) -> DataFrame:
    """Return the rows of stations that failed the drift check, with a ``reason`` column."""
    reason = F.concat(F.lit("drifted:"), "drifted_measures")
    drifted = checked_batch.where(F.col("drifted_measures").isNotNull())
    return drifted.withColumn("reason", reason).drop("drifted_measures")


class LoadPlan(NamedTuple):
    """The rows an ingest run would load or quarantine, and a report with one row per station."""

    accepted: DataFrame
    quarantined: DataFrame
    report: DataFrame


def _pages_until_first_failure(pages: DataFrame) -> DataFrame:
    """Return each station's page ids before ``failed_day``, its first missing or unreadable day."""
    station_window = Window.partitionBy(STATION_COLUMN).orderBy("req_day")
    first_day = F.coalesce("first_day", F.min("req_day").over(station_window))
    no_gap = F.datediff("req_day", first_day) == F.row_number().over(station_window) - 1
    contiguous_pages = (
        successful_prefix(pages).withColumn("no_gap", no_gap).where("kept AND no_gap")
    )
    failed_day = F.max("req_day").over(Window.partitionBy(STATION_COLUMN)) + 1
    return contiguous_pages.select("page_id", failed_day.alias("failed_day"))


def plan_load(baseline: Baseline, pages: DataFrame, threshold: float) -> LoadPlan:
    """Plan which rows of ``pages`` to append. A watermark never advances past a failed day."""
    parsed_pages = page_format.with_items(baseline.outstanding(pages))
    item_rows = materialize(
        page_format.conform_items(page_format.flatten(parsed_pages, keep_empty=True))
    )
    fetched_pages = item_rows.where("coalesce(item_pos, 0) = 0")
    loadable_pages = _pages_until_first_failure(fetched_pages)
    reason = F.coalesce(
        F.concat(F.lit("unparsable:"), "error"),
        F.when(F.to_date("obs_time") >= F.col("failed_day"), "beyond_failed_day"),
    )
    validated = (
        item_rows.where("item_pos IS NOT NULL")
        .join(loadable_pages, "page_id")
        .withColumn("reason", reason)
    )

    # Give each quarantined item a unique key, so that one deduplication pass preserves them all.
    quarantine_key = F.when(F.col("reason").isNotNull(), F.struct(*ITEM_KEYS)).alias(
        "own_group"
    )
    candidates = validated.where(f"reason IS NOT NULL OR {_AFTER_WATERMARK}").select(
        "*", quarantine_key
    )
    deduplicated = first_per_key(
        candidates, [*OBSERVATION_KEYS, "own_group"], ["req_day", "item_pos"]
    )
    items = materialize(
        deduplicated.select(*ITEM_KEYS, *OBSERVATION_KEYS, *MEASURE_COLUMNS, "reason")
    )
    checked_batch = baseline.gate(
        items.where("reason IS NULL").drop("reason"), threshold
    )

    report_input = (
        checked_batch.select(STATION_COLUMN, "obs_time", "drifted_measures")
        .unionByName(baseline.marks, allowMissingColumns=True)
        .unionByName(fetched_pages.select(STATION_COLUMN), allowMissingColumns=True)
    )
    batch_rows = F.count("obs_time")
    has_drift = F.count("drifted_measures") > 0
    outcome = (
        F.when(batch_rows == 0, "no_data")
        .when(has_drift, "drifted")
        .otherwise("loaded")
    )
    report = report_input.groupBy(STATION_COLUMN).agg(
        batch_rows.alias("batch_rows"),
        outcome.alias("outcome"),
        F.coalesce(F.when(~has_drift, F.max("obs_time")), F.max("mark")).alias(
            "new_mark"
        ),
    )
    quarantined = items.where("reason IS NOT NULL").unionByName(
        get_rejected_rows(checked_batch)
    )
    return LoadPlan(accepted(checked_batch), quarantined, report)


def schema_anomalies(pages: DataFrame, history: DataFrame) -> DataFrame:
    """Count the items with schema anomalies by station, item key and kind of anomaly.

    The kinds are ``new_field``, ``missing_field``, ``wrong_type`` and ``unexpected_null`` (a blank
    value for a measure that is never missing in the station's history).
    """
    required_keys = [page_format.TIME_KEY, *page_format.MEASURE_COLUMN_MAP]
    key, text = F.col("item_key"), F.col("text")
    # Reverse the entries so that array_position finds the last occurrence of a duplicate key.
    entries = page_format.flatten(
        page_format.with_items(pages, page_format.ITEM_MAP_TYPE)
    ).select(
        STATION_COLUMN,
        F.reverse(F.map_keys("item")).alias("keys"),
        F.reverse(F.map_values("item")).alias("texts"),
    )
    fields = (
        entries.withColumn(
            "item_key", F.explode(F.array_union("keys", F.lit(required_keys)))
        )
        .where(key != page_format.STATION_KEY)
        .withColumn("position", F.array_position("keys", key).cast("int"))
        .withColumn("text", F.get("texts", F.col("position") - 1))
    )
    kind = (
        F.when(~key.isin(required_keys), "new_field")
        .when(F.col("position") == 0, "missing_field")
        .when(
            key == page_format.TIME_KEY,
            F.when(parse_minute(text).isNull(), "wrong_type"),
        )
        .when(is_blank(text), "unexpected_null")
        .when(page_format.parse_measure(text).isNull(), "wrong_type")
    )
    anomalies = (
        fields.groupBy(STATION_COLUMN, "item_key", kind.alias("kind"))
        .agg(F.count("*").alias("n_items"))
        .where(F.col("kind").isNotNull())
    )

    values = nullify_missing_values(history, MEASURE_COLUMNS)
    measures_without_default = {
        item_key: values[name]
        for item_key, name in page_format.MEASURE_COLUMN_MAP.items()
        if item_key not in page_format.BLANK_DEFAULTS
    }
    completeness = aggregate_per_column(
        history,
        [STATION_COLUMN],
        measures_without_default,
        lambda value: {"always": F.bool_and(value.isNotNull())},
        "item_key",
    )
    return (
        anomalies.join(completeness, [STATION_COLUMN, "item_key"], "left")
        .where("kind != 'unexpected_null' OR always")
        .drop("always")
    )
