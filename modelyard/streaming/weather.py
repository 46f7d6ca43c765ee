"""Streaming jobs that ingest weather pages and profile the observation history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators import ingest, profiling
from modelyard.operators.ingest import OBSERVATION_KEYS, Baseline
from modelyard.operators.merge import upsert
from modelyard.runtime import (
    materialize,
    materialize_with_metrics,
    ensure_min_partitions,
)
from modelyard.schemas import MEASURE_COLUMNS, STATION_COLUMN
from modelyard.sources import pages as page_format
from modelyard.sources.history import condensed_history
from modelyard.sources.warehouse import Warehouse
from modelyard.streaming.landing import for_each_batch


def ingest_pages(tables: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Append items past each station's source high-water mark to history, one row per timestamp.

    Unparseable pages and invalid items are quarantined. Late pages are never dropped: if an earlier
    page arrives after a later one, the later page's row is retracted. ``streamed_history`` records
    the lineage from each row to its source item.
    """
    baseline = Baseline(tables.source("weather_obs"))
    history_table = tables.table("weather_obs")
    lineage_table = tables.table("streamed_history")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"ingest_pages-{batch_id}"
        parsed_df = materialize(
            page_format.with_items(baseline.with_marks(ensure_min_partitions(batch_df)))
        )
        items_df = page_format.conform_items(page_format.flatten(parsed_df))
        tables.table("quarantined_pages").append(page_format.unreadable(parsed_df), tag)
        tables.table("quarantined_items").append(
            page_format.filter_invalid_items(items_df), tag
        )

        incoming_df, existing_df = lineage_table.alongside(
            ingest.new_items(items_df), "obs_time"
        )
        item = F.struct(*ingest.ITEM_KEYS, F.struct(*MEASURE_COLUMNS).alias("values"))
        candidates_df = incoming_df.select(
            *OBSERVATION_KEYS, item.alias("new")
        ).unionByName(
            existing_df.select(*OBSERVATION_KEYS, item.alias("old")),
            allowMissingColumns=True,
        )
        earliest_df = candidates_df.groupBy(*OBSERVATION_KEYS).agg(
            *(F.min(c).alias(c) for c in ("new", "old"))
        )
        is_correction = F.col("new.values") != F.col("old.values")
        upserts_df, metrics = materialize_with_metrics(
            earliest_df.where("old IS NULL OR new < old"),
            corrections=F.count_if(is_correction),
        )
        corrections_df = upserts_df.where(is_correction)
        inserts_df = history_table.absent(
            upserts_df.where("old IS NULL"), OBSERVATION_KEYS, rising="obs_time"
        )
        if metrics["corrections"]:
            history_table.withdrawn().append(
                corrections_df.select(*OBSERVATION_KEYS, "old.values.*"), tag
            )
        history_table.append(
            inserts_df.unionByName(corrections_df).select(
                *OBSERVATION_KEYS, "new.values.*"
            ),
            tag,
        )
        lineage_table.append(
            upserts_df.select(
                *OBSERVATION_KEYS, "new.page_id", "new.item_pos", "new.values.*"
            ),
            tag,
        )

    return for_each_batch(tables, "ingest_pages", pages, process_batch)


def read_ingested_rows(tables: Warehouse) -> DataFrame:
    """Return the rows added by :func:`ingest_pages`, deduplicated by station and timestamp."""
    return ingest.deduplicate_observations(tables.read("streamed_history")).select(
        *OBSERVATION_KEYS, *MEASURE_COLUMNS
    )


def gate_pages(
    tables: Warehouse, pages: DataFrame, threshold: float
) -> DataStreamWriter:
    """Run the quality-gated ingest on each batch, against history that includes earlier batches.

    Pages after a failed day and pages in a drifted batch are deferred and retried with the next
    batch. Every decision is logged to ``ingest_log``. Only the first batch scans the full history.
    """
    history_table = tables.table("weather_obs")
    pending_table = tables.table("held_pages")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"gate_pages-{batch_id}"
        if history_table.has(tag):
            return
        baseline = Baseline(condensed_history(tables))
        pending_table.replace(
            baseline.outstanding(pending_table.read().unionByName(batch_df)), tag
        )
        plan = ingest.plan_load(
            baseline, ensure_min_partitions(pending_table.read()), threshold
        )
        tables.table("quarantined_items").append_absent(
            plan.quarantined, ingest.ITEM_KEYS
        )
        tables.table("ingest_log").append(
            plan.report.withColumn("batch_id", F.lit(batch_id)), tag
        )
        history_table.append(plan.accepted, tag)

    return for_each_batch(tables, "gate_pages", pages, process_batch)


def profile_history(tables: Warehouse, observations: DataFrame) -> DataStreamWriter:
    """Update ``weather_profile`` incrementally, with one state row of moments per station."""
    profile_table = tables.table("weather_profile")

    def process_batch(updates_df: DataFrame, _: int) -> None:
        profile_table.replace(
            upsert(profile_table.read(), updates_df, [STATION_COLUMN, "measure"])
        )

    stats_df = profiling.summarize_measures(
        observations, [STATION_COLUMN], MEASURE_COLUMNS, mark=F.max("obs_time")
    )
    return for_each_batch(tables, "profile_history", stats_df, process_batch)
