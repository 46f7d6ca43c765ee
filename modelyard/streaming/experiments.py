"""Streaming jobs that track running hyperparameter searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators import curves, runs, staging
from modelyard.operators.ranking import first_per_key
from modelyard.sources.warehouse import Warehouse
from modelyard.streaming.landing import for_each_batch


def track_champions(tables: Warehouse, finished_runs: DataFrame) -> DataStreamWriter:
    """Update the champion registry as runs finish.

    The streaming state holds each experiment's best run so far. Only that run is compared against
    the registry, so tie-breaking does not depend on arrival order.
    """
    champions_table = tables.table("best_model_data")

    def process_batch(best_runs_df: DataFrame, _: int) -> None:
        champions_table.replace(runs.promote(champions_table.read(), best_runs_df))

    return for_each_batch(
        tables, "track_champions", runs.best_runs(finished_runs), process_batch
    )


def keep_top_trials(tables: Warehouse, staged: DataFrame, k: int) -> DataStreamWriter:
    """Maintain each experiment's top ``k`` staged trials and their files in ``top_trials``."""
    top_trials_table = tables.table("top_trials")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_k_df = staging.top_k_staged_trials(
            top_trials_table.read().unionByName(batch_df), k
        )
        top_trials_table.replace(top_k_df, f"keep_top_trials-{batch_id}")

    return for_each_batch(tables, "keep_top_trials", staged, process_batch)


def follow_trials(
    tables: Warehouse, reports: DataFrame, metrics: Sequence[str]
) -> DataStreamWriter:
    """Track the latest and best value of each learning curve; see :func:`read_latest_progress`.

    A corrected report can invalidate a curve's best value, so the reports are also stored and
    used to recompute the summary of every trial affected by a batch.
    """
    reports_table = tables.table("streamed_reports")
    progress_table = tables.table("trial_progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"follow_trials-{batch_id}"
        incoming_df, existing_df = reports_table.alongside(
            curves.deduplicate_reports(batch_df, metrics), "trial_id"
        )
        affected_trials = incoming_df.select(*curves.TRIAL_KEYS).distinct()
        combined_df = existing_df.join(
            affected_trials, list(curves.TRIAL_KEYS), "left_semi"
        ).unionByName(incoming_df)
        summary_df = curves.progress(curves.deduplicate_reports(combined_df))
        progress_table.append(summary_df.withColumn("batch_id", F.lit(batch_id)), tag)
        reports_table.append(incoming_df, tag)

    return for_each_batch(tables, "follow_trials", reports, process_batch)


def read_latest_progress(tables: Warehouse) -> DataFrame:
    """Return the latest summary written by :func:`follow_trials` for each learning curve."""
    summaries_df = tables.read("trial_progress")
    return first_per_key(summaries_df, curves.CURVE_KEYS, [F.desc("batch_id")]).drop(
        "batch_id"
    )
