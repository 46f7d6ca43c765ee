"""Ranking of staged trials and upserts into the saved models table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName
from modelyard.functions.numbers import finite
from modelyard.operators.merge import upsert
from modelyard.operators.ranking import first_per_key, top_k
from modelyard.schemas import TRIAL_METRICS

EXPERIMENT_KEY = "experiment_name"


def top_k_staged_trials(
    staged: DataFrame, k: int, score: ColumnOrName = "val_mae"
) -> DataFrame:
    """Return each experiment's ``k`` lowest-scoring trials, with the rank in ``place``.

    NaN and null scores sort last.
    """
    return top_k(staged, [EXPERIMENT_KEY], [F.asc_nulls_last(score), "staged_id"], k)


def _to_saved_model_rows(trials: DataFrame) -> DataFrame:
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
    return trials.withColumn("created_at", now)


def save_winners(
    saved: DataFrame, staged: DataFrame, score: str = "val_mae"
) -> DataFrame:
    """Upsert each experiment's best staged trial into the saved models if it is strictly better.

    An update overwrites the model file and metrics, and leaves the names and version unchanged.
    """
    scored_trials = staged.where(finite(score).isNotNull())
    best_trials = first_per_key(scored_trials, [EXPERIMENT_KEY], [score, "staged_id"])
    return upsert(
        saved,
        _to_saved_model_rows(best_trials),
        [EXPERIMENT_KEY],
        update=["model_file", *TRIAL_METRICS],
        when=lambda target, source: target[score] > source[score],
    )


def upsert_latest_trials(
    saved: DataFrame, staged: DataFrame, update_columns: Sequence[str]
) -> DataFrame:
    """Upsert each experiment's latest staged trial into the saved models, regardless of score."""
    latest_trials = first_per_key(staged, [EXPERIMENT_KEY], [F.desc("staged_id")])
    return upsert(
        saved,
        _to_saved_model_rows(latest_trials),
        [EXPERIMENT_KEY],
        update=update_columns,
    )
