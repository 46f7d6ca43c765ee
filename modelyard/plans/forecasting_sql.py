"""DuckDB reference queries for the windowing and backtest plans."""

from modelyard.plans.common_sql import MODEL_OUTPUTS_CTE, PRODUCTION_CTE, format_each


def _windows_cte(after: str) -> str:
    return f"""
points AS (
    SELECT station_id, obs_time, row_number() OVER series - 1 AS window_no,
        count(*) OVER (PARTITION BY station_id) AS n,
        last_value(max(tmp) FILTER (isfinite(tmp)) IGNORE NULLS) OVER series AS value
    FROM weather_obs WHERE obs_time > TIMESTAMP '{after}' GROUP BY station_id, obs_time
    WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)),
spans AS (
    SELECT *, n - 96 AS m, lead(obs_time, 72) OVER series AS target_time,
        list(value) OVER (series ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING) AS span
    FROM points WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)),
windows AS (
    SELECT station_id, window_no, obs_time AS start_time, span[:72] AS x, span[73:] AS y,
        CASE WHEN window_no < round_even(0.6e0 * m, 0) THEN 'train'
            WHEN window_no < round_even(0.8999999999999999e0 * m, 0) THEN 'valid'
            ELSE 'test' END AS split,
        list_count(span) < 96 AS has_null
    FROM spans WHERE window_no < m),
test_windows AS (FROM windows WHERE split = 'test' AND NOT has_null)"""


_ALL_WINDOWS_CTE = _windows_cte("-infinity")
_TRAINING_WINDOWS_CTE = _windows_cte("2020-12-31 23:00")

FORWARD_FILL = f"""
SELECT station_id, obs_time,
    {format_each("last_value(max({0}) FILTER (isfinite({0})) IGNORE NULLS) OVER series AS {0}")}
FROM weather_obs GROUP BY station_id, obs_time
WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)"""

MULTI_STEP_WINDOWS = f"""WITH {_ALL_WINDOWS_CTE}
SELECT station_id, window_no, start_time, x, y FROM windows"""

MULTI_MEASURE_WINDOWS = f"""
SELECT station_id, row_number() OVER series - 1 AS window_no, obs_time AS start_time,
    list([ws, mslp, rh]) OVER (series ROWS BETWEEN CURRENT ROW AND 71 FOLLOWING) AS x,
    list(tmp) OVER (series ROWS BETWEEN 72 FOLLOWING AND 95 FOLLOWING) AS y
FROM ({FORWARD_FILL}) WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
QUALIFY window_no < count(*) OVER (PARTITION BY station_id) - 96"""

STATION_FORECAST_JOB = f"""WITH RECURSIVE {_ALL_WINDOWS_CTE}, {PRODUCTION_CTE},
latest AS (
    SELECT station_id, max(obs_time) AS mark, list(value ORDER BY obs_time) AS input,
        (SELECT run_id FROM champions WHERE model_name = 'atmos_tmp') AS champion
    FROM points WHERE window_no >= n - 72 GROUP BY station_id),
checked AS (
    SELECT *, CASE WHEN len(input) < 72 THEN 'short_history'
        WHEN list_count(input) < 72 THEN 'missing_value'
        WHEN champion IS NULL THEN 'unknown_model' END AS error
    FROM latest),
inputs AS (SELECT station_id AS id, champion AS run_id, input FROM checked WHERE error IS NULL),
{MODEL_OUTPUTS_CTE}
SELECT station_id, mark, run_id, output AS forecast, error
FROM checked LEFT JOIN outputs ON id = station_id"""

ONE_STEP_WINDOWS = f"""WITH {_ALL_WINDOWS_CTE}
SELECT station_id, window_no, target_time, span[:72] AS x, span[73] AS y
FROM spans WHERE window_no < n - 72"""

CHRONOLOGICAL_SPLIT = f"""WITH {_TRAINING_WINDOWS_CTE}
SELECT station_id, window_no, start_time, split, has_null FROM windows"""

REPEAT_DAY_BACKTEST = f"""WITH {_TRAINING_WINDOWS_CTE}
SELECT station_id, count(DISTINCT window_no) AS n_windows, avg(abs(error)) AS mae,
    avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM (SELECT station_id, window_no, unnest(x[49:]) - unnest(y) AS error FROM test_windows)
GROUP BY ALL"""

FORECAST_MODEL_BACKTEST = f"""WITH RECURSIVE {_TRAINING_WINDOWS_CTE},
inputs AS (
    SELECT station_id || '/' || window_no AS id, run_id, model_version, x AS input, y
    FROM test_windows JOIN model_versions ON model_name = 'atmos_tmp'),
{MODEL_OUTPUTS_CTE}
SELECT model_version, horizon, count(*) AS n_windows, avg(abs(error)) AS mae,
    avg(error * error) AS mse
FROM (SELECT model_version, generate_subscripts(y, 1)::int AS horizon,
        unnest(output) - unnest(y) AS error
    FROM inputs JOIN outputs USING (id, run_id))
GROUP BY ALL"""
