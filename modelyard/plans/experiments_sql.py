"""DuckDB reference queries for the run log, learning curve and staging plans."""

from modelyard.plans.common_sql import format_each
from modelyard.schemas import TRIAL_METRICS

_RUNS_CTE = """
scored_runs AS (
    SELECT *, if(isfinite(metrics[target_metric]), metrics[target_metric], NULL) AS score
    FROM experiment_runs),
best_runs AS (
    SELECT *, count(*) OVER (PARTITION BY experiment) AS n_scored
    FROM scored_runs WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY score, run_id) = 1)"""

REPORTS_CTE = """
counted AS (
    FROM trial_history WHERE isfinite(metric_value) QUALIFY row_number() OVER (
        PARTITION BY experiment, trial_id, fold, metric, step
        ORDER BY logged_at DESC, metric_value) = 1),
curves AS (
    SELECT experiment, trial_id, fold, metric, count(*) AS n_steps, max(step) AS last_step,
        last(metric_value ORDER BY step) AS last_value,
        first(step ORDER BY metric_value, step) AS best_step, min(metric_value) AS best_value,
        min(logged_at) AS first_logged
    FROM counted GROUP BY ALL)"""

SEARCH_RUNS = f"""
SELECT run_id, experiment, started_at,
    {format_each(
        "if(isfinite(metrics['{0}']), metrics['{0}'], NULL) AS metric_{0}",
        ["mae", "rmse", "mse", "loss", "accuracy"],
    )},
    {format_each(
        "params['{0}'] AS param_{0}", ["max_depth", "eta", "cell", "l1", "lr", "data_version"]
    )}
FROM experiment_runs"""

BEST_RUN = f"""WITH {_RUNS_CTE}
SELECT experiment, run_id, target_metric AS metric, score, n_scored FROM best_runs"""

IMPROVING_RUNS = f"""WITH {_RUNS_CTE}
SELECT *, score IS NOT NULL AND (previous_best IS NULL OR previous_best > score) AS improved FROM (
    SELECT run_id, experiment, score, min(score) OVER (
        PARTITION BY experiment ORDER BY started_at, run_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
    FROM scored_runs)"""

LATEST_INDEX_RUN = r"""
SELECT experiment, experiment || '_knn' AS model_name, run_id,
    try_cast(params['time'] AS double) AS index_time
FROM experiment_runs
WHERE regexp_full_match(params['time'], '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    AND isfinite(index_time)
QUALIFY row_number() OVER (PARTITION BY experiment ORDER BY index_time DESC, run_id) = 1"""

PROMOTE_CHAMPIONS = f"""WITH {_RUNS_CTE},
winners AS (
    SELECT experiment AS model_name, r.run_id, r.model_type, target_metric AS metric,
        score AS metric_score, if(c.model_name IS NULL, 'inserted', 'updated') AS action
    FROM best_runs r LEFT JOIN best_model_data c ON c.model_name = experiment
    WHERE NOT coalesce(c.metric_score < score, false))
FROM winners
UNION ALL SELECT *, 'kept' FROM best_model_data ANTI JOIN winners USING (model_name)"""

_RANDOM_DRAW_COLUMNS = format_each(
    "('0x' || md5('42:{0}:' || trial || ':' || experiment)[:12])::bigint / pow(16, 12) AS u_{0}",
    ["max_depth", "min_child_weight", "subsample", "eta", "l1"],
)

SAMPLE_TRIALS = f"""
WITH trials AS (
    SELECT experiment, unnest(range(1, 11))::int AS trial FROM experiment_runs GROUP BY experiment)
SELECT experiment, trial, 'squared_error' AS objective,
    1 + floor(8 * u_max_depth)::int AS max_depth,
    1 + floor(3 * u_min_child_weight)::int AS min_child_weight, (1 + u_subsample) / 2 AS subsample,
    pow(10, 3 * u_eta - 4) AS eta, if(u_l1 < 0.5, 128, 256) AS l1
FROM (SELECT *, {_RANDOM_DRAW_COLUMNS} FROM trials)"""

LOG_TRIAL_RUNS = f"""WITH {REPORTS_CTE}
SELECT experiment, concat_ws('-', 'trial', trial_id, experiment) AS run_id, metric,
    last_value AS metric_value,
    (max(last_step) OVER trial)::varchar AS steps, min(first_logged) OVER trial AS started_at
FROM curves WHERE fold IS NULL AND run_id NOT IN (SELECT r.run_id FROM experiment_runs r)
WINDOW trial AS (PARTITION BY experiment, trial_id)"""

BEST_TRIAL = f"""WITH {REPORTS_CTE}
SELECT c.experiment, c.trial_id, last_step, last_value AS loss, a.metric_value AS accuracy
FROM curves c LEFT JOIN counted a ON a.experiment = c.experiment AND a.trial_id = c.trial_id
    AND a.step = last_step AND a.metric = 'accuracy' AND a.fold IS NULL
WHERE c.metric = 'loss' AND c.fold IS NULL
QUALIFY row_number() OVER (PARTITION BY c.experiment ORDER BY last_value, c.trial_id) = 1"""

_MINIMUM_COLUMNS = format_each(
    """min(best_value) FILTER (metric = '{0}') AS {0},
    min(best_step) FILTER (metric = '{0}') AS {0}_step""",
    ["mae", "rmse"],
)

CURVE_MINIMUM = f"""WITH {REPORTS_CTE}
SELECT experiment, trial_id, {_MINIMUM_COLUMNS}
FROM curves WHERE fold IS NULL AND metric IN ('mae', 'rmse') GROUP BY ALL"""

EARLY_STOP = f"""WITH {REPORTS_CTE},
flagged AS (
    SELECT *, row_number() OVER curve AS position, coalesce(metric_value < min(metric_value) OVER (
        curve ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM counted WHERE metric IN ('val_loss', 'val_rmse')
    WINDOW curve AS (PARTITION BY experiment, trial_id, fold, metric ORDER BY step)),
waited AS (
    SELECT *, position - max(position) FILTER (improves) OVER curve
            = if(metric = 'val_loss', 5, 10) AS stopped,
        max(step) FILTER (improves) OVER curve AS best_step,
        min(metric_value) OVER curve AS best_value
    FROM flagged WINDOW curve AS (PARTITION BY experiment, trial_id, fold, metric ORDER BY step))
SELECT experiment, trial_id, fold, metric, stopped, step AS stop_step, best_step, best_value
FROM waited QUALIFY row_number() OVER (
    PARTITION BY experiment, trial_id, fold, metric
    ORDER BY stopped DESC, if(stopped, step, -step)) = 1"""


def _rung_cte(step: int, candidates_sql: str) -> str:
    return f"""rung_{step} AS (
    SELECT experiment, step AS rung, trial_id, metric_value AS loss,
        row_number() OVER (PARTITION BY experiment ORDER BY metric_value, trial_id)::int AS place,
        place <= ceil(count(*) OVER (PARTITION BY experiment) / 2) AS survives
    FROM counted SEMI JOIN ({candidates_sql}) USING (experiment, trial_id)
    WHERE metric = 'loss' AND fold IS NULL AND step = {step})"""


HALVING_SURVIVORS = f"""WITH {REPORTS_CTE},
{_rung_cte(1, "FROM counted")},
{_rung_cte(2, "FROM rung_1 WHERE survives")},
{_rung_cte(4, "FROM rung_2 WHERE survives")},
{_rung_cte(8, "FROM rung_4 WHERE survives")}
FROM rung_1 UNION ALL FROM rung_2 UNION ALL FROM rung_4 UNION ALL FROM rung_8"""

FOLD_SUMMARY = f"""WITH {REPORTS_CTE},
folds AS (
    SELECT experiment, trial_id, fold,
        {format_each("min(last_value) FILTER (metric = '{0}') AS {0}", TRIAL_METRICS)}
    FROM curves WHERE fold IS NOT NULL GROUP BY ALL)
SELECT experiment, trial_id, count(*)::int AS n_folds, {format_each("avg({0}) AS {0}", TRIAL_METRICS)},
    first(fold ORDER BY folds.val_mae, fold) AS best_fold
FROM folds WHERE {format_each("{0} IS NOT NULL", TRIAL_METRICS, " AND ")} GROUP BY ALL"""

RETAIN_TOP_K = """
SELECT staged_id, experiment_name,
    row_number() OVER (PARTITION BY experiment_name ORDER BY val_mae, staged_id)::int AS place,
    model_name, val_mae
FROM staged_trials QUALIFY place <= 3"""


def _saved_model_columns(update_columns: list[str]) -> str:
    columns = [
        "model_name",
        "model_file",
        "experimenter",
        "exp_version",
        *TRIAL_METRICS,
    ]
    overwrite_conditions = {True: "action <> 'kept'", False: "action = 'inserted'"}
    return ", ".join(
        f"if({overwrite_conditions[name in update_columns]}, t.{name}, s.{name}) AS {name}"
        for name in columns
    )


UPSERT_SAVED_MODELS = f"""
WITH newest AS (
    FROM staged_trials QUALIFY staged_id = max(staged_id) OVER (PARTITION BY experiment_name))
SELECT experiment_name,
    CASE WHEN s.experiment_name IS NULL THEN 'inserted' WHEN staged_id IS NULL THEN 'kept'
        ELSE 'updated' END AS action,
    {_saved_model_columns(["model_file", "val_mae", "val_mse"])}
FROM saved_models s FULL JOIN newest t USING (experiment_name)"""

FINALIZE_EXPERIMENTS = f"""
WITH winners AS (
    FROM staged_trials WHERE isfinite(val_mae)
    QUALIFY row_number() OVER (PARTITION BY experiment_name ORDER BY val_mae, staged_id) = 1),
waiting AS (SELECT experiment_name, count(*) AS n FROM staged_trials GROUP BY ALL)
SELECT experiment_name,
    CASE WHEN s.experiment_name IS NULL THEN 'inserted'
        WHEN staged_id IS NOT NULL AND (isnan(s.val_mae) OR s.val_mae > t.val_mae) THEN 'updated'
        ELSE 'kept' END AS action,
    {_saved_model_columns(["model_file", *TRIAL_METRICS])}, coalesce(n, 0) AS purged
FROM saved_models s FULL JOIN winners t USING (experiment_name)
LEFT JOIN waiting USING (experiment_name)"""
