"""DuckDB reference queries for the profiling and validation plans."""

from modelyard.plans.common_sql import (
    DECIMAL_PATTERN,
    IMAGES_CTE,
    MODEL_OUTPUTS_CTE,
    PAGES_CTE,
    PRODUCTION_CTE,
    REQUESTS_CTE,
    argmax,
    format_each,
    unpivot_measures,
    parse_timestamp,
)
from modelyard.schemas import POLICY_CATEGORICAL_FEATURES

_VALUES_CTE = f"stored_values AS ({unpivot_measures('weather_obs')})"

_CATEGORIES_CTE = "categories AS ({})".format(
    format_each(
        "SELECT policy_id, '{0}' AS column_name, {0} AS category FROM insurance_policies",
        POLICY_CATEGORICAL_FEATURES,
        " UNION ALL ",
    )
)

_ENCODED_CTE = f"""{PRODUCTION_CTE}, {_CATEGORIES_CTE},
coded AS (
    SELECT c.*, list_position(
        CASE column_name WHEN 'sex' THEN vocabulary.sex WHEN 'smoker' THEN vocabulary.smoker
            ELSE vocabulary.region END, category) - 1 AS code
    FROM categories c JOIN production ON model_name = 'insurance' WHERE category IS NOT NULL)"""

PROFILE_MEASURES = f"""WITH {_VALUES_CTE}
SELECT station_id, measure, count(x) AS n_present, count(*) - count(x) AS n_missing,
    count(*) FILTER (x = 0) AS n_zero, avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min_value,
    median(x) AS median, max(x) AS max_value
FROM stored_values GROUP BY ALL"""

MEASURE_HISTOGRAMS = f"""WITH {_VALUES_CTE},
extremes AS (
    SELECT station_id, measure, min(x) AS lo, max(x) AS hi, count(x) AS total
    FROM stored_values WHERE x IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT station_id, measure, x,
        if(lo = hi, 0, least(9, floor(10 * (x - lo) / (hi - lo))))::int AS bucket
    FROM stored_values JOIN extremes USING (station_id, measure) WHERE x IS NOT NULL)
SELECT station_id, measure, bucket, lo, hi, count(x) AS n, count(x) / any_value(total) AS share
FROM (SELECT *, unnest(range(10))::int AS bucket FROM extremes)
LEFT JOIN placed USING (station_id, measure, bucket) GROUP BY ALL"""

PROFILE_CATEGORIES = f"""WITH {_CATEGORIES_CTE},
ranked AS (
    SELECT column_name,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::int AS place,
        category, count(*) AS n
    FROM categories WHERE category IS NOT NULL GROUP BY column_name, category),
whole AS (
    SELECT column_name, count(*) - count(category) AS n_missing,
        count(DISTINCT category) AS n_distinct, avg(length(category)) AS mean_length
    FROM categories GROUP BY ALL)
FROM ranked JOIN whole USING (column_name) WHERE place <= 20"""

_NUMERIC_EXPECTATIONS = format_each(
    """SELECT '{0}', if('{0}' IN ('age', 'children'), 'int', 'double'),
        count(*) FILTER (isfinite({0})) = count(*),
        count(*) FILTER (isfinite({0})) / nullif(count(*), 0), NULL
    FROM insurance_policies""",
    ["age", "bmi", "children", "charges"],
    " UNION ALL ",
)

_TEXT_EXPECTATIONS = format_each(
    """SELECT '{0}' AS column_name, 'string' AS data_type, count({0}) = count(*) AS required,
        count({0}) / nullif(count(*), 0) AS present_share,
        if(count(DISTINCT {0}) <= 100, list_sort(list_distinct(coalesce(list({0}), []))), NULL)
            AS allowed
    FROM insurance_policies""",
    POLICY_CATEGORICAL_FEATURES,
    " UNION ALL ",
)

INFER_EXPECTATIONS = f"{_TEXT_EXPECTATIONS} UNION ALL {_NUMERIC_EXPECTATIONS}"

SCHEMA_ANOMALIES = f"""WITH {PAGES_CTE}, {_VALUES_CTE},
known (item_key, measure) AS (
    VALUES ('tm', 'time'), ('ta', 'tmp'), ('rn', 'precip'), ('wd', 'wd'), ('ws', 'ws'), ('pa', 'p'),
        ('ps', 'mslp'), ('hm', 'rh')),
item_fields AS (
    SELECT station_id, item,
        unnest(list_distinct(json_keys(item) || (SELECT list(item_key) FROM known))) AS item_key
    FROM json_items),
presence AS (
    SELECT station_id, measure, count(x) = count(*) AS always FROM stored_values GROUP BY ALL),
field_texts AS (
    SELECT *, item ->> if(measure IS NULL, 'tm', item_key) AS text
    FROM item_fields LEFT JOIN known USING (item_key) LEFT JOIN presence USING (station_id, measure)
    WHERE item_key <> 'stn')
SELECT station_id, item_key,
    CASE WHEN measure IS NULL THEN 'new_field'
        WHEN NOT list_contains(json_keys(item), item_key) THEN 'missing_field'
        WHEN item_key = 'tm' THEN if({parse_timestamp("text")} IS NULL, 'wrong_type', NULL)
        WHEN trim(coalesce(text, ''), ' ') = ''
        THEN if(always AND item_key <> 'rn', 'unexpected_null', NULL)
        WHEN NOT regexp_full_match(trim(text, ' '), {DECIMAL_PATTERN}) THEN 'wrong_type' END AS kind,
    count(*) AS n_items
FROM field_texts WHERE kind IS NOT NULL GROUP BY ALL"""

DOMAIN_ANOMALIES = f"""WITH {_ENCODED_CTE}
SELECT column_name, category, count(*) AS n_policies,
    count(*) / (SELECT count(*) FROM insurance_policies) AS share, min(policy_id) AS first_policy_id
FROM coded WHERE code IS NULL GROUP BY column_name, category"""

SERVING_DRIFT = f"""WITH {_ENCODED_CTE}, {REQUESTS_CTE},
trained AS (
    SELECT column_name AS feature, histogram(code::double) AS expected, count(*) AS n_trained
    FROM coded WHERE code IS NOT NULL GROUP BY ALL),
served AS (
    SELECT log_date, feature, histogram(code + 0) AS seen, count(*) AS n_requests
    FROM (SELECT received_at::date AS log_date, unnest(['sex', 'smoker', 'region']) AS feature,
            unnest([input[2], input[5], input[6]]) AS code
        FROM requests WHERE endpoint = 'insurance' AND fault IS NULL)
    GROUP BY ALL),
compared AS (
    SELECT log_date, feature, n_requests,
        list_max([abs(coalesce(seen[c], 0) / n_requests - coalesce(expected[c], 0) / n_trained)
            FOR c IN map_keys(seen) || map_keys(expected)]) AS distance
    FROM served LEFT JOIN trained USING (feature))
SELECT *, coalesce(distance > 0.01, false) AS drifted FROM compared"""

INTENSITY_SKEW = f"""WITH RECURSIVE {PRODUCTION_CTE}, {REQUESTS_CTE}, {IMAGES_CTE},
inputs AS (
    SELECT request_id AS id, run_id, input FROM requests JOIN production USING (model_name)
    WHERE endpoint = 'digits'),
{MODEL_OUTPUTS_CTE},
served AS (
    SELECT received_at::date AS log_date, {argmax("percentages")} AS answer,
        count(*) AS n_requests, avg(list_avg(input)) AS served_mean
    FROM requests JOIN outputs ON id = request_id GROUP BY ALL),
trained AS (
    SELECT label AS answer, avg(list_avg(pixels)) AS train_mean FROM version_images
    WHERE split = 'train' GROUP BY ALL)
SELECT *, served_mean / nullif(train_mean, 0) AS ratio FROM served LEFT JOIN trained USING (answer)
"""
