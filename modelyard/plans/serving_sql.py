"""DuckDB reference queries for the serving plans."""

from modelyard.plans.common_sql import (
    MODEL_OUTPUTS_CTE,
    PRODUCTION_CTE,
    REQUESTS_CTE,
    argmax,
    divide_to_two_decimals,
)


def answers(condition: str, by_champion: str = "endpoint = 'atmos_tmp'") -> str:
    """Build the ``answers`` CTE and its dependencies for the requests matching ``condition``."""
    return f"""{REQUESTS_CTE}, {PRODUCTION_CTE},
in_service AS (
    SELECT model_name, run_id, len(input_mean) AS n_inputs, true AS is_champion FROM champions
    UNION ALL SELECT model_name, run_id, len(input_mean), false FROM production),
routed AS (
    SELECT r.*, request_id AS id,
        CASE WHEN fault IS NOT NULL THEN 'invalid_request'
            WHEN s.run_id IS NULL THEN 'unknown_model'
            WHEN n_inputs <> len(input) THEN 'wrong_model' END AS error,
        if(error IS NULL, s.run_id, NULL) AS run_id
    FROM requests r
    LEFT JOIN in_service s ON s.model_name = r.model_name AND is_champion = ({by_champion})
    WHERE {condition}),
inputs AS (SELECT id, run_id, input FROM routed),
{MODEL_OUTPUTS_CTE},
answers AS (
    SELECT routed.*, if(endpoint = 'digits', percentages, output) AS result
    FROM routed LEFT JOIN outputs USING (id))"""


VALIDATE_REQUESTS = (
    f"WITH {REQUESTS_CTE} SELECT request_id, endpoint, fault AS error FROM requests"
)

RESOLVE_MODELS = f"""WITH {REQUESTS_CTE}, {PRODUCTION_CTE}
SELECT request_id, model_name, p.run_id AS production_run_id, c.run_id AS champion_run_id,
    if(p.run_id IS NULL AND c.run_id IS NULL, 'unknown_model', NULL) AS error
FROM requests LEFT JOIN production p USING (model_name) LEFT JOIN champions c USING (model_name)"""

PARSE_REQUEST_PIXELS = f"""WITH {REQUESTS_CTE}
SELECT request_id,
    if(fault IS NULL, [input[28 * r + 1:28 * r + 28]::smallint[] FOR r IN range(28)], NULL)
        AS image,
    if(fault IS NULL, NULL, 'invalid_request') AS error
FROM requests WHERE endpoint = 'digits'"""

SCORE_INSURANCE_REQUESTS = f"""WITH RECURSIVE {answers("endpoint = 'insurance'")}
SELECT request_id, model_name, run_id, result[1] AS result, error FROM answers"""

SCORE_FORECAST_REQUESTS = f"""WITH RECURSIVE {answers("endpoint = 'atmos_tmp'")}
SELECT request_id, run_id, result AS forecast, error FROM answers"""

SCORE_BY_CHAMPION = f"""WITH RECURSIVE {answers("true", by_champion="true")}
SELECT request_id, model_name, run_id, result, error FROM answers"""

PREDICTION_LOG = f"""WITH RECURSIVE {answers("endpoint IN ('atmos_tmp', 'digits')")}
SELECT request_id, received_at::date AS log_date, model_name, run_id, result,
    if(endpoint = 'digits', {argmax("result")}, NULL) AS answer,
    if(endpoint = 'digits', {divide_to_two_decimals("list_sum(input)", "784")}, NULL) AS color_avg
FROM answers WHERE error IS NULL"""

RELOAD_AND_REPLAY_MODELS = f"""WITH RECURSIVE {REQUESTS_CTE},
inputs AS (
    SELECT request_id AS id, run_id, input
    FROM requests JOIN model_versions ON len(input) = len(input_mean)),
{MODEL_OUTPUTS_CTE},
positions AS (
    SELECT run_id, position, count(*) AS n, avg(value) AS mean
    FROM (SELECT run_id, generate_subscripts(output, 1) AS position, unnest(output) AS value
        FROM outputs)
    GROUP BY ALL),
replayed AS (
    SELECT run_id, max(n) AS n, list(mean ORDER BY position) AS mean_output
    FROM positions GROUP BY ALL)
SELECT run_id, model_name, model_version, len(input_mean)::int AS n_inputs,
    if(flavor = 'trees', 1, len(layers[-1].bias))::int AS n_outputs, coalesce(n, 0) AS n_scored,
    mean_output
FROM model_versions LEFT JOIN replayed USING (run_id)"""
