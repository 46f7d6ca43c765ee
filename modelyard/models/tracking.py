"""Experiment tracking for hyperparameter searches: log runs, save models and promote champions.

Every write is tagged with the search ID, which makes it idempotent across job restarts.
"""

import functools
import hashlib
import json
import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import timestamp_ntz_literal
from modelyard.models import registry
from modelyard.models.format import Model, models_to_dataframe
from modelyard.operators import runs, staging
from modelyard.runtime import create_local_df, materialize_with_metrics
from modelyard.schemas import TABLE_SCHEMAS
from modelyard.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def stable_id(*parts: Any) -> str:
    """Return a deterministic 32-character hex hash of ``parts``."""
    return hashlib.sha256(json.dumps(parts, default=repr).encode()).hexdigest()[:32]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def nulls_last_key(score: float | None) -> float:
    """Return a sort key that orders null and non-finite scores last."""
    return score if score is not None and math.isfinite(score) else math.inf


@dataclass(frozen=True)
class Trial:
    """A completed trial of a hyperparameter search."""

    number: int
    params: Mapping[str, Any]
    metrics: Mapping[str, float | None]
    model: Model | None = None


def select_best_trial(trials: Sequence[Trial], *metrics: str) -> Trial:
    """Return the trial with the lowest ``metrics``, compared in order, then the lowest number."""
    return min(
        trials,
        key=lambda t: (
            *(nulls_last_key(t.metrics[name]) for name in metrics),
            t.number,
        ),
    )


class HyperparameterSearch:
    """Tracks one search of an experiment on the current contents of ``training_table``.

    The same ``options`` and data produce the same search ID, so a rerun is treated as a restart.
    If no table is given, ``options`` must identify the training data.
    """

    def __init__(
        self,
        tables: Warehouse,
        experiment: str,
        metric: str,
        training_table: str | None,
        **options: Any,
    ):
        self.tables = tables
        self.experiment = experiment
        self.metric = metric
        table_version = training_table and tables.edition(training_table)
        self.id = stable_id(experiment, metric, training_table, table_version, options)

    def run_id(self, trial_number: int) -> str:
        """Return the run ID for a trial.

        IDs increase with the trial number, so ties for champion resolve to the trial whose model
        was saved.
        """
        return f"{self.id[:24]}{trial_number:08x}"

    def previous_best(self) -> float | None:
        """Return the experiment's lowest score logged before this search."""
        previous_runs = self._own(
            self.tables.table("experiment_runs").read(before=self.id)
        )
        return previous_runs.agg(F.min(runs.score(self.metric))).first()[0]

    def log(self, trials: Sequence[Trial], model_type: str) -> None:
        """Append the trials to the run log, in order."""
        now = utc_now()
        rows = [
            {
                "run_id": self.run_id(trial.number),
                "experiment": self.experiment,
                "model_type": model_type,
                "target_metric": self.metric,
                "started_at": now + timedelta(microseconds=position),
                "metrics": dict(trial.metrics),
                "params": {name: str(value) for name, value in trial.params.items()},
            }
            for position, trial in enumerate(trials)
        ]
        runs_df = create_local_df(
            self.tables.spark, rows, TABLE_SCHEMAS["experiment_runs"]
        )
        self.tables.table("experiment_runs").append(runs_df.coalesce(1), self.id)

    def log_steps(self, scores: DataFrame, metrics: Sequence[str]) -> None:
        """Unpivot ``metrics`` per ``(trial, fold, step)`` and append them to the trial history."""
        reports = scores.unpivot(
            ["trial", "fold", "step"], list(metrics), "metric", "metric_value"
        )
        metadata_cols = {
            "trial_id": F.shiftrightunsigned(F.xxhash64(F.lit(self.id), "trial"), 1),
            "experiment": F.lit(self.experiment),
            "logged_at": timestamp_ntz_literal(utc_now()),
        }
        self.tables.table("trial_history").append(
            reports.withColumns(metadata_cols), self.id
        )

    def save(self, trials: Sequence[Trial], only_last: bool = False) -> None:
        """Save the trials' models by run ID and register all, or only the last, as versions."""
        models = {self.run_id(trial.number): trial.model for trial in trials}
        if models:
            registry.save_models(
                self.tables, models_to_dataframe(self.tables.spark, models)
            )
            versions = dict([models.popitem()]) if only_last else models
            registry.register_versions(self.tables, self.experiment, versions, self.id)

    def promote(self) -> str | None:
        """Merge the experiment's best run into the champion registry and return the action taken."""
        best_run = runs.best_runs(
            self._own(self.tables.read("experiment_runs")), self.metric
        )
        return self._merge(
            "best_model_data",
            "model_name",
            lambda existing: runs.promote(existing, best_run),
        )

    def record(self, trials: Sequence[Trial], only_best: bool = False) -> str | None:
        """Save models that improve on all earlier runs, log every trial and promote the best run.

        With ``only_best``, only the best of those models is registered as a new version.
        """
        best_score = nulls_last_key(self.previous_best())
        improved_trials = []
        for trial in trials:
            if nulls_last_key(trial.metrics[self.metric]) < best_score:
                best_score = trial.metrics[self.metric]
                improved_trials.append(trial)
        self.save(improved_trials, only_best)
        self.log(trials, trials[0].model.flavor)
        return self.promote()

    def staged(self) -> DataFrame:
        """Return the experiment's staged trials as they were before this search staged any."""
        previously_staged = self.tables.table("staged_trials").read(before=self.id)
        return previously_staged.where(F.col(staging.EXPERIMENT_KEY) == self.experiment)

    def stage(self, trials: DataFrame, step: str = "") -> None:
        """Overwrite only this experiment's staged trials. Idempotent per ``step``."""
        table = self.tables.table("staged_trials")
        table.replace_group(
            staging.EXPERIMENT_KEY, self.experiment, trials, self.id + step
        )

    def as_staged(
        self,
        completed_trials: DataFrame,
        model_name: str,
        experimenter: str,
        version: float,
    ) -> DataFrame:
        """Convert completed trials to staging rows, offsetting IDs by the table's highest ID."""
        previously_staged = self.tables.table("staged_trials").read(before=self.id)
        max_staged_id = previously_staged.agg(F.max("staged_id")).first()[0] or 0
        return completed_trials.withColumns(
            {
                "staged_id": F.col("trial").cast("bigint") + max_staged_id,
                "model_name": F.lit(model_name),
                staging.EXPERIMENT_KEY: F.lit(self.experiment),
                "experimenter": F.lit(experimenter),
                "exp_version": F.lit(float(version)),
            }
        )

    def save_winner(self, staged: DataFrame) -> str | None:
        """Merge the best trial in ``staged`` into the saved models and return the action taken."""
        merge_fn = functools.partial(
            staging.save_winners, staged=staged, score=self.metric
        )
        return self._merge("saved_models", staging.EXPERIMENT_KEY, merge_fn)

    def _own(self, runs_df: DataFrame) -> DataFrame:
        return runs_df.where(F.col("experiment") == self.experiment)

    def _merge(
        self, table_name: str, key_col: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> str | None:
        """Upsert the experiment's registry row using ``merge_fn`` and return the action taken."""
        table = self.tables.table(table_name)
        existing = table.read(before=self.id).where(F.col(key_col) == self.experiment)
        merged, observed_metrics = materialize_with_metrics(
            merge_fn(existing), action=F.max("action")
        )
        table.replace_group(key_col, self.experiment, merged, self.id)
        logger.info(
            "%s of %s: %s", table_name, self.experiment, observed_metrics["action"]
        )
        return observed_metrics["action"]
