"""DuckDB reference queries for the release plans."""

from modelyard.plans.common_sql import PRODUCTION_CTE

RELEASE_CHAMPIONS = f"""WITH {PRODUCTION_CTE},
staged AS (
    SELECT v.run_id, model_name, v.model_version, v.stage AS old_stage,
        CASE WHEN v.run_id = c.run_id THEN 'Production'
            WHEN c.run_id IS NOT NULL AND v.stage = 'Production' THEN 'Archived'
            ELSE v.stage END AS stage
    FROM model_versions v LEFT JOIN champions c USING (model_name))
SELECT *, model_version IS NOT DISTINCT FROM
    max(model_version) FILTER (stage = 'Production') OVER (PARTITION BY model_name) AS is_serving
FROM staged"""
