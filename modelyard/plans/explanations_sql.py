"""DuckDB reference queries for the similarity plans, using brute-force nearest neighbour search."""

from modelyard.plans.common_sql import (
    IMAGES_CTE,
    MODEL_OUTPUTS_CTE,
    PRODUCTION_CTE,
    REQUESTS_CTE,
    argmax,
)

_VALID_IMAGES = (
    "SELECT line_id, 'query', pixels FROM version_images WHERE split = 'valid'"
)
_REQUESTED_IMAGES = (
    "SELECT request_id, 'query', input FROM requests WHERE endpoint = 'digits'"
)


def _neighbors_cte(query_images_sql: str) -> str:
    return f"""{IMAGES_CTE}, {PRODUCTION_CTE},
subjects (number, role, input) AS (
    SELECT line_id, 'index', pixels FROM version_images WHERE split = 'train' UNION ALL {query_images_sql}),
inputs AS (
    SELECT role || number AS id, run_id, input, number, role
    FROM subjects JOIN production ON model_name = 'digits'),
{MODEL_OUTPUTS_CTE},
described AS MATERIALIZED (
    SELECT number, role, run_id, features, percentages FROM inputs JOIN outputs USING (id, run_id)),
neighbors AS (
    SELECT q.number AS query_id, i.number AS neighbor_id,
        round(list_distance(q.features, i.features), 6) AS distance,
        row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::int AS place
    FROM described q JOIN described i ON q.role = 'query' AND i.role = 'index' QUALIFY place <= 3),
votes AS (
    SELECT query_id, min_by(neighbor_id, place) AS nearest_id, min(neighbor_id) AS exemplar_id
    FROM neighbors GROUP BY ALL),
exemplars AS (
    SELECT votes.*, label AS exemplar_label, pixels AS exemplar_pixels
    FROM votes JOIN images ON line_id = exemplar_id)"""


REBUILD_NEIGHBOR_INDEX = f"""WITH RECURSIVE {_neighbors_cte(_VALID_IMAGES)}
SELECT line_id, label, run_id, 3 AS data_version, features
FROM described JOIN images ON line_id = number AND role = 'index'"""

KNN_JOIN = f"""WITH RECURSIVE {_neighbors_cte(_VALID_IMAGES)}
SELECT query_id, place, neighbor_id, label AS neighbor_label, distance
FROM neighbors JOIN images ON line_id = neighbor_id"""

NEAREST_EXEMPLAR = f"WITH RECURSIVE {_neighbors_cte(_VALID_IMAGES)} FROM exemplars"

CLASSIFY_AND_EXPLAIN = f"""WITH RECURSIVE {REQUESTS_CTE}, {_neighbors_cte(_REQUESTED_IMAGES)}
SELECT request_id, percentages, {argmax("percentages")} AS answer, exemplar_id,
    exemplar_pixels,
    CASE WHEN fault IS NOT NULL THEN 'invalid_request'
        WHEN percentages IS NULL THEN 'unknown_model' END AS error
FROM requests LEFT JOIN described ON number = request_id AND role = 'query'
LEFT JOIN exemplars ON query_id = request_id WHERE endpoint = 'digits'"""
