"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from modelyard.plans.common_sql import (
    MODEL_OUTPUTS_CTE,
    PAGES_CTE,
    REQUESTS_CTE,
    format_each,
    unpivot_measures,
)
from modelyard.plans.experiments_sql import PROMOTE_CHAMPIONS, REPORTS_CTE, RETAIN_TOP_K
from modelyard.plans.serving_sql import answers

WEATHER_INGEST_STREAM = f"""WITH {PAGES_CTE}
SELECT station_id, obs_time, {format_each("{0}")} FROM new_items
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY page_id, item_pos) = 1"""

WEATHER_PROFILE_STREAM = f"""WITH {PAGES_CTE}
SELECT station_id, measure, count(x) AS n_present, count(*) - count(x) AS n_missing, avg(x) AS mean,
    stddev_pop(x) AS std, min(x) AS min_value, max(x) AS max_value, mark
FROM ({unpivot_measures("weather_obs")}) JOIN marks USING (station_id) GROUP BY ALL"""

SCORE_REQUEST_STREAM = f"""WITH RECURSIVE {answers("true")}
SELECT request_id, endpoint, run_id, result, error FROM answers"""

MODEL_SWAP_STREAM = f"""WITH RECURSIVE {REQUESTS_CTE},
in_service AS (
    FROM (SELECT *, unnest([false, true]) AS late FROM model_versions)
    WHERE stage = 'Production' OR late AND stage = 'Staging'
    QUALIFY row_number() OVER (
        PARTITION BY model_name, late ORDER BY stage = 'Staging' DESC, model_version DESC) = 1),
inputs AS (
    SELECT request_id AS id, r.model_name, model_version, run_id, input
    FROM requests r LEFT JOIN in_service s ON s.model_name = r.model_name AND len(input_mean) = 6
        AND late = (received_at >= TIMESTAMP '2021-09-26')
    WHERE endpoint = 'insurance' AND fault IS NULL),
{MODEL_OUTPUTS_CTE}
SELECT id AS request_id, model_name, model_version, output[1] AS result
FROM inputs LEFT JOIN outputs USING (id)"""

CHAMPION_STREAM = f"SELECT * EXCLUDE (action) FROM ({PROMOTE_CHAMPIONS})"

STAGED_TOP_K_STREAM = f"""
SELECT experiment_name, place, staged_id, model_name, val_mae FROM ({RETAIN_TOP_K})"""

TRIAL_PROGRESS_STREAM = f"""WITH {REPORTS_CTE}
SELECT * EXCLUDE (first_logged) FROM curves
WHERE metric IN ('mae', 'rmse', 'loss', 'val_loss', 'val_rmse')"""
