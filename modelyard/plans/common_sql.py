"""Common table expressions shared by the plans' reference queries (DuckDB dialect)."""

from modelyard.schemas import MEASURE_COLUMNS, POLICY_FEATURES
from modelyard.sources.pages import MEASURE_COLUMN_MAP

DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"


def format_each(template: str, names=MEASURE_COLUMNS, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, or yields null if it is invalid."""
    pattern = "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]'"
    return f"if(regexp_full_match({expr}, {pattern}), try_strptime({expr}, '%Y-%m-%d %H:%M'), NULL)"


def _parse_measure(key: str, name: str) -> str:
    return f"""CASE WHEN trim(coalesce({key}, ''), ' ') = '' THEN {0 if key == "rn" else "NULL"}
        WHEN regexp_full_match(trim({key}, ' '), {DECIMAL_PATTERN}) THEN try_cast({key} AS double)
        END AS typed_{name}"""


_INVALID_MEASURE_CASES = " ".join(
    f"WHEN typed_{name} IS NULL AND trim({key}, ' ') <> '' THEN '{name}'"
    for key, name in MEASURE_COLUMN_MAP.items()
)

PAGES_CTE = f"""
located AS (
    SELECT *, if(status < 400, try(body::json -> '$.response.body.items.item'), NULL) AS found
    FROM weather_pages),
listed AS (SELECT *, if(json_type(found) = 'ARRAY', found -> '$[*]', NULL) AS items FROM located),
checked_pages AS (
    SELECT *, coalesce(len([i FOR i IN items IF json_type(i) = 'OBJECT']) = len(items), false)
        AS readable
    FROM listed),
last_pages AS (
    FROM checked_pages QUALIFY row_number() OVER (
        PARTITION BY station_id, req_day ORDER BY fetched_at DESC, page_id DESC) = 1),
json_items AS (
    SELECT page_id, (generate_subscripts(items, 1) - 1)::int AS item_pos, station_id, req_day,
        unnest(items) AS item
    FROM checked_pages WHERE readable),
raw_items AS (
    SELECT * EXCLUDE (item), {format_each("item ->> '{0}' AS {0}", ["tm", *MEASURE_COLUMN_MAP])}
    FROM json_items),
parsed_items AS (
    SELECT *, {parse_timestamp("tm")} AS obs_time,
        {", ".join(_parse_measure(key, name) for key, name in MEASURE_COLUMN_MAP.items())}
    FROM raw_items),
typed_items AS (
    SELECT page_id, item_pos, station_id, req_day, obs_time, {format_each("typed_{0} AS {0}")},
        CASE WHEN obs_time IS NULL THEN 'obs_time' {_INVALID_MEASURE_CASES} END AS error
    FROM parsed_items),
sound_items AS (FROM typed_items WHERE error IS NULL),
marks AS (SELECT station_id, max(obs_time) AS mark FROM weather_obs GROUP BY ALL),
new_items AS (
    SELECT i.* FROM sound_items i LEFT JOIN marks USING (station_id)
    WHERE mark IS NULL OR obs_time > mark)"""


def unpivot_measures(table: str) -> str:
    """Return SQL that unpivots ``table`` to ``(station_id, measure, x)``, nulling non-finite values."""
    columns = "station_id, '{0}' AS measure, if(isfinite({0}), {0}, NULL) AS x"
    return format_each(f"SELECT {columns} FROM {table}", separator=" UNION ALL ")


PRODUCTION_CTE = """
production AS (
    FROM model_versions WHERE stage = 'Production'
    QUALIFY model_version = max(model_version) OVER (PARTITION BY model_name)),
champions AS (FROM model_versions SEMI JOIN best_model_data USING (model_name, run_id))"""

IMAGES_CTE = """
split_lines AS (
    SELECT *, string_split(csv_line, ',') AS cells FROM digit_lines
    WHERE NOT starts_with(coalesce(csv_line, ''), 'label,')),
numbered_lines AS (
    SELECT *, [if(regexp_full_match(c, '[0-9]{1,3}'), try_cast(c AS smallint), 999) FOR c IN cells]
        AS numbers
    FROM split_lines),
checked_lines AS (
    SELECT *, CASE WHEN coalesce(csv_line, '') = '' THEN 'empty'
        WHEN len(cells) <> 785 THEN 'bad_width' WHEN numbers[1] > 9 THEN 'bad_label'
        WHEN list_max(numbers) > 255 THEN 'bad_pixel' END AS error
    FROM numbered_lines),
images AS MATERIALIZED (
    SELECT line_id, file_path, numbers[1]::int AS label, numbers[2:]::smallint[] AS pixels
    FROM checked_lines WHERE error IS NULL),
version_images AS (
    SELECT line_id, split, label, pixels FROM images JOIN data_info USING (file_path)
    WHERE exp_name = 'digits' AND data_version = 3 AND split IN ('train', 'valid'))"""


def _parse_json_number(json_expr: str, quoted: bool = True) -> str:
    text = f"({json_expr} ->> '$')"
    is_numeric = f"json_type({json_expr}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    if quoted:
        is_numeric += f" OR json_type({json_expr}) = 'VARCHAR' AND regexp_full_match({text}, {DECIMAL_PATTERN})"
    number = f"try_cast({text} AS double)"
    return f"if(({is_numeric}) AND isfinite({number}), {number}, NULL)"


REQUESTS_CTE = f"""
documents AS (SELECT DISTINCT *, try_cast(body AS json) AS document FROM predict_requests),
request_fields AS (
    SELECT *, CASE endpoint
        WHEN 'insurance' THEN [{format_each("document -> '{0}'", POLICY_FEATURES)}]
        WHEN 'digits' THEN [document -> 'pixels'] ELSE document -> '$[*]' END AS fields,
        if(json_type(document -> 'pixels') = 'VARCHAR',
            try_cast(document ->> 'pixels' AS json), NULL) AS grid
    FROM documents),
request_numbers AS (
    SELECT *, CASE WHEN endpoint <> 'digits' THEN [{_parse_json_number("f")} FOR f IN fields]
        WHEN json_type(grid) IS DISTINCT FROM 'ARRAY' THEN NULL
        WHEN list_distinct([coalesce(json_type(r), '') FOR r IN json_extract(grid, '$[*]')])
            = ['ARRAY']
            AND list_unique([json_array_length(r) FOR r IN json_extract(grid, '$[*]')]) = 1
        THEN [{_parse_json_number("v", quoted=False)} FOR v IN json_extract(grid, '$[*][*]')]
        ELSE [{_parse_json_number("v", quoted=False)} FOR v IN json_extract(grid, '$[*]')] END AS numbers
    FROM request_fields),
request_faults AS (
    SELECT *, CASE WHEN endpoint NOT IN ('insurance', 'atmos_tmp', 'digits') THEN 'unknown_endpoint'
        WHEN json_type(document) IS DISTINCT FROM if(endpoint = 'atmos_tmp', 'ARRAY', 'OBJECT')
        THEN 'unreadable'
        WHEN endpoint <> 'atmos_tmp'
            AND len([f FOR f IN fields IF json_type(f) <> 'NULL']) < len(fields)
        THEN 'missing_field'
        WHEN numbers IS NULL OR list_count(numbers) < len(numbers) THEN 'bad_value'
        WHEN len(numbers)
            <> CASE endpoint WHEN 'insurance' THEN 6 WHEN 'digits' THEN 784 ELSE 72 END
        THEN 'bad_length' END AS fault
    FROM request_numbers),
requests AS MATERIALIZED (
    SELECT request_id, received_at, endpoint, fault,
        if(endpoint = 'insurance', coalesce(model_name, endpoint), endpoint) AS model_name,
        CASE WHEN fault IS NOT NULL THEN NULL WHEN endpoint = 'atmos_tmp' THEN numbers
            WHEN endpoint = 'digits' THEN [(trunc(x) % 256 + 256) % 256 FOR x IN numbers]
            ELSE [if(i = 3, x, trunc(x)) FOR x, i IN numbers] END AS input
    FROM request_faults)"""

# Runs inference on `inputs (id, run_id, input)` to produce
# `outputs (id, run_id, output, features, percentages)`. The query must start with WITH RECURSIVE.
MODEL_OUTPUTS_CTE = """
scaled AS MATERIALIZED (
    SELECT id, run_id, flavor,
        [(v[1] - v[2]) / v[3] FOR v IN list_zip(input, input_mean, input_std)] AS z
    FROM inputs JOIN model_versions USING (run_id) WHERE input IS NOT NULL),
model_layers AS (
    SELECT run_id, generate_subscripts(layers, 1) AS depth, unnest(layers, max_depth := 2)
    FROM model_versions),
model_weights AS (
    SELECT run_id, depth, len(bias) AS width, generate_subscripts(weights, 1) - 1 AS k,
        unnest(weights) AS weight
    FROM model_layers),
units AS MATERIALIZED (
    SELECT run_id, depth, unit, incoming, bias[unit] AS bias, relu
    FROM (SELECT run_id, depth, k % width + 1 AS unit, list(weight ORDER BY k) AS incoming
        FROM model_weights GROUP BY ALL)
    JOIN model_layers USING (run_id, depth)),
forward AS (
    SELECT id, run_id, 0::bigint AS depth, z AS output, NULL::double[] AS hidden
    FROM scaled WHERE flavor = 'dense'
    UNION ALL
    SELECT id, f.run_id, u.depth,
        list(greatest(bias + list_dot_product(f.output, incoming), if(relu, 0, NULL))
            ORDER BY unit),
        any_value(f.output)
    FROM forward f JOIN units u ON u.run_id = f.run_id AND u.depth = f.depth + 1
    GROUP BY id, f.run_id, u.depth),
tree_nodes AS MATERIALIZED (
    SELECT run_id, tree, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2)
    FROM (SELECT run_id, generate_subscripts(trees, 1) AS tree, unnest(trees) AS nodes
        FROM model_versions WHERE flavor = 'trees')),
descent AS (
    SELECT id, z, n.* FROM scaled s JOIN tree_nodes n ON n.run_id = s.run_id AND node = 0
    UNION ALL
    SELECT id, z, n.* FROM descent d JOIN tree_nodes n ON n.run_id = d.run_id AND n.tree = d.tree
        AND n.node = if(z[d.feature + 1] < d.threshold, d.below, d.above)
    WHERE d.feature IS NOT NULL),
raw_outputs AS (
    (SELECT id, run_id, output, hidden FROM forward
        QUALIFY depth = max(depth) OVER (PARTITION BY run_id))
    UNION ALL
    SELECT id, run_id, [sum(leaf)], NULL FROM descent WHERE feature IS NULL GROUP BY id, run_id),
masses AS (SELECT *, [exp(v - list_max(output)) FOR v IN output] AS mass FROM raw_outputs),
outputs AS MATERIALIZED (
    SELECT id, run_id, output, hidden || [10 * m / list_sum(mass) FOR m IN mass] AS features,
        [round(100 * m / list_sum(mass), 2) FOR m IN mass] AS percentages
    FROM masses)"""


def argmax(values: str) -> str:
    """Return SQL for the 0-based index of the first maximum in ``values``."""
    return f"(list_position({values}, list_max({values})) - 1)::int"


def divide_to_two_decimals(numerator: str, denominator: str) -> str:
    """Return SQL that divides integers to two decimals, rounding half to even in integer math."""
    scaled = f"(100 * {numerator})::hugeint"
    divisor = f"nullif({denominator}, 0)::hugeint"
    quotient = f"({scaled} // {divisor})"
    twice_remainder = f"2 * ({scaled} % {divisor})"
    round_up = f"({twice_remainder} > {divisor} OR {twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return f"(({quotient} + {round_up}::int) / 100)"
