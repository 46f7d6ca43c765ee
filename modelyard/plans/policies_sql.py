"""DuckDB reference queries for the policy preprocessing and scoring plans."""

from modelyard.plans.common_sql import MODEL_OUTPUTS_CTE, PRODUCTION_CTE, format_each
from modelyard.schemas import (
    POLICY_CATEGORICAL_FEATURES,
    POLICY_FEATURES,
    POLICY_NUMERIC_FEATURES,
)

_LABEL_CODE_TEMPLATE = (
    "if({0} IS NULL, NULL, dense_rank() OVER (ORDER BY {0} NULLS LAST) - 1)::int"
)
_Z_SCORE_TEMPLATE = """CASE WHEN NOT coalesce(isfinite({0}), false) THEN NULL
    WHEN count(DISTINCT {0}) FILTER (isfinite({0})) OVER () = 1 THEN 0
    ELSE ({0} - avg({0}) FILTER (isfinite({0})) OVER ())
        / stddev_pop({0}) FILTER (isfinite({0})) OVER () END"""
_HAS_FEATURES = (
    f"({format_each('{0} IS NOT NULL', POLICY_FEATURES, ' AND ')} AND isfinite(bmi))"
)


def _predictions_cte(models_table: str) -> str:
    return f"""{PRODUCTION_CTE},
pairs AS (
    SELECT policy_id AS id, run_id, model_name, charges, {_HAS_FEATURES} AS has_features,
        [age, list_position(vocabulary.sex, sex) - 1, bmi, children,
            list_position(vocabulary.smoker, smoker) - 1,
            list_position(vocabulary.region, region) - 1] AS input
    FROM insurance_policies JOIN {models_table} ON starts_with(model_name, 'insurance')),
inputs AS (FROM pairs WHERE has_features AND list_count(input) = 6),
{MODEL_OUTPUTS_CTE}"""


EXTRACT_BY_QUERY = "SELECT * FROM insurance_policies WHERE age >= 30 AND smoker = 'no'"

LABEL_ENCODE = f"""
SELECT policy_id, {format_each(_LABEL_CODE_TEMPLATE + " AS {0}_code", POLICY_CATEGORICAL_FEATURES)} FROM insurance_policies"""

STANDARD_SCALE = f"""
SELECT policy_id, {format_each(_Z_SCORE_TEMPLATE + " AS {0}_z", POLICY_NUMERIC_FEATURES)} FROM insurance_policies"""

_FEATURE_EXPRESSIONS = ", ".join(
    (
        _LABEL_CODE_TEMPLATE
        if name in POLICY_CATEGORICAL_FEATURES
        else _Z_SCORE_TEMPLATE
    ).format(name)
    for name in POLICY_FEATURES
)

INSURANCE_FEATURES = f"""
SELECT policy_id, [{_FEATURE_EXPRESSIONS}] AS features, charges AS label
FROM insurance_policies WHERE {_HAS_FEATURES} AND isfinite(charges)"""

_HAS_UNSEEN_CATEGORY = format_each(
    "{0} IS NOT NULL AND {0}_code IS NULL", POLICY_CATEGORICAL_FEATURES, " OR "
)

ENCODE_BY_FOLD = f"""
WITH sided AS (
    SELECT *, if((policy_id % 5 + 5) % 5 = fold, 'valid', 'train') AS side
    FROM (SELECT *, unnest(range(5))::int AS fold FROM insurance_policies)),
vocabularies AS (
    SELECT fold, {format_each("list_sort(list_distinct(list({0}))) AS {0}_words", POLICY_CATEGORICAL_FEATURES)}
    FROM sided WHERE side = 'train' GROUP BY fold)
SELECT policy_id, fold, side,
    {format_each("(list_position({0}_words, {0}) - 1)::int AS {0}_code", POLICY_CATEGORICAL_FEATURES)},
    if({_HAS_UNSEEN_CATEGORY}, 'unseen_category', NULL) AS error
FROM sided LEFT JOIN vocabularies USING (fold)"""

SCORE_POLICIES = f"""WITH RECURSIVE {_predictions_cte("production")}
SELECT id AS policy_id, model_name, output[1] AS prediction,
    CASE WHEN NOT has_features THEN 'missing_value'
        WHEN output IS NULL THEN 'unseen_category' END AS error
FROM pairs LEFT JOIN outputs USING (id, run_id)"""

REGRESSION_METRICS = f"""WITH RECURSIVE {_predictions_cte("model_versions")},
errors AS (
    SELECT run_id, output[1] - charges AS error FROM inputs JOIN outputs USING (id, run_id)
    WHERE isfinite(charges))
SELECT model_name, model_version, count(error) AS n_policies, avg(abs(error)) AS mae,
    avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse
FROM model_versions LEFT JOIN errors USING (run_id)
WHERE starts_with(model_name, 'insurance') GROUP BY ALL"""
