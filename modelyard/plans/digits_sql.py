"""DuckDB reference queries for the digit dataset and evaluation plans."""

from modelyard.plans.common_sql import (
    IMAGES_CTE,
    MODEL_OUTPUTS_CTE,
    PRODUCTION_CTE,
    argmax,
    divide_to_two_decimals,
)

READ_DIGIT_CSV = f"""WITH {IMAGES_CTE}
SELECT line_id, file_path, label, pixels, error
FROM checked_lines LEFT JOIN images USING (line_id, file_path)"""

LOAD_DATASET_VERSION = f"WITH {IMAGES_CTE} FROM version_images"

REGISTER_DATASET = f"""WITH {IMAGES_CTE},
entries AS (
    SELECT *, false AS is_new FROM data_info
    UNION ALL
    SELECT DISTINCT file_path, 'digits',
        (SELECT coalesce(max(data_version), 0) + 1 FROM data_info WHERE exp_name = 'digits'),
        'upload', if(ends_with(file_path, 'valid.csv'), 'valid', 'train'), true
    FROM digit_lines ANTI JOIN data_info USING (file_path))
SELECT entries.*, count(line_id) AS n_images
FROM entries LEFT JOIN images USING (file_path) GROUP BY ALL"""

IMAGE_BATCHES = f"""WITH {IMAGES_CTE}
SELECT *, row_no // 64 AS batch_no FROM (
    SELECT line_id, file_path,
        row_number() OVER (PARTITION BY file_path ORDER BY line_id) - 1 AS row_no
    FROM images)"""

NORMALIZE_PIXELS = f"""WITH {IMAGES_CTE}
SELECT line_id, label, [(x / 255 - 0.1307) / 0.3081 FOR x IN pixels] AS normalized FROM images"""

CLASS_MEAN_INTENSITY = f"""WITH {IMAGES_CTE}
SELECT exp_name, data_version, split, label, count(*) AS n_images,
    {divide_to_two_decimals("sum(list_sum(pixels))", "784 * count(*)")} AS color_avg
FROM images JOIN data_info USING (file_path) GROUP BY ALL"""

CLASS_PERCENTAGES = f"""WITH RECURSIVE {IMAGES_CTE}, {PRODUCTION_CTE},
inputs AS (
    SELECT line_id AS id, run_id, pixels AS input
    FROM images JOIN production ON model_name = 'digits'),
{MODEL_OUTPUTS_CTE}
SELECT line_id, label, percentages, {argmax("percentages")} AS answer
FROM images JOIN outputs ON id = line_id"""

CLASSIFIER_VALIDATION = f"""WITH RECURSIVE {IMAGES_CTE},
inputs AS (
    SELECT line_id AS id, run_id, pixels AS input, model_version, exp_name, data_version, label,
        (row_number() OVER (PARTITION BY run_id, exp_name, data_version ORDER BY line_id) - 1) // 64
            AS batch_no
    FROM images JOIN data_info USING (file_path) JOIN model_versions ON model_name = 'digits'
    WHERE split = 'valid' AND exp_name IS NOT NULL AND data_version IS NOT NULL),
{MODEL_OUTPUTS_CTE},
judged AS (
    SELECT *, {argmax("output")} = label AS correct,
        ln(list_sum([exp(v - list_max(output)) FOR v IN output])) + list_max(output)
            - output[label + 1] AS image_loss,
        count(*) OVER (PARTITION BY run_id, exp_name, data_version, batch_no) AS batch_images
    FROM inputs JOIN outputs USING (id, run_id))
SELECT model_version, exp_name, data_version, count(*) AS n_images, avg(correct::int) AS accuracy,
    avg(image_loss) AS loss, sum(image_loss / batch_images) / count(DISTINCT batch_no) AS batch_loss
FROM judged GROUP BY ALL"""

PER_CLASS_ACCURACY = f"""WITH RECURSIVE {IMAGES_CTE},
inputs AS (
    SELECT line_id AS id, run_id, pixels AS input, label
    FROM version_images JOIN model_versions ON model_name = 'digits' WHERE split = 'valid'),
{MODEL_OUTPUTS_CTE},
tallies AS (
    SELECT model_version, label, label || '_acc_percentage' AS metric, count(id) AS n_images,
        count(*) FILTER ({argmax("output")} = label) AS n_correct
    FROM (SELECT run_id, model_version, unnest(range(10))::int AS label
        FROM model_versions WHERE model_name = 'digits')
    LEFT JOIN inputs USING (run_id, label) LEFT JOIN outputs USING (id, run_id) GROUP BY ALL)
SELECT *, {divide_to_two_decimals("100 * n_correct", "n_images")} AS acc_percentage FROM tallies"""
