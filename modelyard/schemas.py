"""Schemas of all input and output tables, and the features and dimensions of the three models."""

STATION_COLUMN = "station_id"
MEASURE_COLUMNS = ("tmp", "precip", "wd", "ws", "p", "mslp", "rh")
FORECAST_INPUT_LENGTH = 72
FORECAST_HORIZON = 24

POLICY_FEATURES = ("age", "sex", "bmi", "children", "smoker", "region")
POLICY_CATEGORICAL_FEATURES = ("sex", "smoker", "region")
POLICY_NUMERIC_FEATURES = ("age", "bmi", "children")
POLICY_LABEL = "charges"

IMAGE_SIDE = 28
IMAGE_PIXELS = IMAGE_SIDE * IMAGE_SIDE
NUM_DIGIT_CLASSES = 10

TRIAL_METRICS = ("train_mae", "val_mae", "train_mse", "val_mse")

_MEASURE_FIELDS = ", ".join(f"{measure} double" for measure in MEASURE_COLUMNS)
_METRIC_FIELDS = ", ".join(f"{metric} double" for metric in TRIAL_METRICS)
_OBSERVATION_SCHEMA = f"station_id bigint, obs_time timestamp_ntz, {_MEASURE_FIELDS}"
_ITEM_SCHEMA = f"page_id bigint, item_pos int, {_OBSERVATION_SCHEMA}"
_PAGE_SCHEMA = """page_id bigint, station_id bigint, req_day date, start_hour int,
    fetched_at timestamp_ntz, status int, body string"""

IMAGE_SCHEMA = "label int, pixels array<smallint>"

# A fitted model (dense network or additive regression tree ensemble) and its preprocessing.
MODEL_SCHEMA = """flavor string,
    vocabulary struct<sex: array<string>, smoker: array<string>, region: array<string>>,
    input_mean array<double>, input_std array<double>,
    layers array<struct<weights: array<double>, bias: array<double>, relu: boolean>>,
    trees array<array<struct<
        feature: int, threshold: double, below: int, above: int, leaf: double>>>"""
_MODEL_WITH_SIGNATURE_SCHEMA = (
    f"run_id string, {MODEL_SCHEMA}, signature struct<n_inputs: int, n_outputs: int>"
)

# Source tables, stored as NAME.parquet in the data directory.
SOURCE_SCHEMAS = {
    "weather_obs": _OBSERVATION_SCHEMA,
    "weather_pages": _PAGE_SCHEMA,
    "insurance_policies": """policy_id bigint, age int, sex string, bmi double, children int,
        smoker string, region string, charges double""",
    "digit_lines": "line_id bigint, file_path string, csv_line string",
    "data_info": """file_path string, exp_name string, data_version int, data_from string,
        split string""",
    "experiment_runs": """run_id string, experiment string, model_type string,
        target_metric string, started_at timestamp_ntz, metrics map<string, double>,
        params map<string, string>""",
    "best_model_data": """model_name string, run_id string, model_type string, metric string,
        metric_score double""",
    "trial_history": """trial_id bigint, experiment string, fold int, step int, metric string,
        metric_value double, logged_at timestamp_ntz""",
    "staged_trials": f"""staged_id bigint, model_name string, model_file binary,
        experiment_name string, experimenter string, exp_version double, {_METRIC_FIELDS}""",
    "saved_models": f"""experiment_name string, model_name string, model_file binary,
        experimenter string, exp_version double, {_METRIC_FIELDS}, created_at timestamp_ntz""",
    "model_versions": f"run_id string, model_name string, model_version int, stage string, {MODEL_SCHEMA}",
    "predict_requests": """request_id bigint, received_at timestamp_ntz, endpoint string,
        model_name string, body string""",
    "policy_delivery": """policy_id bigint, channel string, age string, sex string,
        body_mass double, children int, smoker string, region string, charges double""",
}

# Derived tables, which start empty and exist only in the output directory.
DERIVED_SCHEMAS = {
    "landed_pages": _PAGE_SCHEMA,
    "held_pages": _PAGE_SCHEMA,
    "condensed_history": f"{_OBSERVATION_SCHEMA}, weight bigint",
    "quarantined_pages": f"{_PAGE_SCHEMA}, reason string",
    "accepted_items": _ITEM_SCHEMA,
    "streamed_history": _ITEM_SCHEMA,
    "quarantined_items": f"{_ITEM_SCHEMA}, reason string",
    "ingest_log": """batch_id bigint, station_id bigint, batch_rows bigint, outcome string,
        new_mark timestamp_ntz""",
    "weather_profile": """station_id bigint, measure string, n_present bigint, n_missing bigint,
        mean double, std double, min_value double, max_value double, mark timestamp_ntz""",
    "model_store": f"{_MODEL_WITH_SIGNATURE_SCHEMA}, run string",
    "station_forecasters": f"station_id bigint, {_MODEL_WITH_SIGNATURE_SCHEMA}",
    "finished_trials": f"search_id string, trial int, model_file binary, {_METRIC_FIELDS}",
    "station_scores": "station_id bigint, n_windows bigint, mae double, mse double",
    "quarantined_policies": f"{SOURCE_SCHEMAS['insurance_policies']}, reason string",
    "quarantined_lines": f"{SOURCE_SCHEMAS['digit_lines']}, reason string",
    "dataset_images": f"""line_id bigint, file_path string, {IMAGE_SCHEMA}, exp_name string,
        data_version int, split string""",
    "neighbor_index": """line_id bigint, label int, run_id string, data_version int,
        features array<double>, cell int, index_run string""",
    "neighbor_cells": """run_id string, data_version int, cell int, pivot array<double>,
        radius double, index_run string""",
    "station_forecasts": """station_id bigint, mark timestamp_ntz, run_id string,
        forecast array<double>, error string""",
    "delivery_expectations": """delivery_id string, column_name string, data_type string,
        required boolean, present_share double, allowed array<string>""",
    "delivery_reports": """delivery_id string, column_name string, expected_type string,
        found_type string, anomaly string, n_unexpected_null bigint, n_out_of_domain bigint,
        distance double, drifted boolean, accepted boolean""",
    "trial_progress": """experiment string, trial_id bigint, fold int, metric string,
        n_steps bigint, last_step int, last_value double, best_step int, best_value double,
        batch_id bigint""",
    "streamed_reports": SOURCE_SCHEMAS["trial_history"],
    "top_trials": SOURCE_SCHEMAS["staged_trials"],
    "prediction_log": """request_id bigint, log_date date, model_name string, run_id string,
        result array<double>, answer int, color_avg double, body string""",
    "answers": """request_id bigint, endpoint string, model_name string, model_version int,
        run_id string, result array<double>, error string""",
}

TABLE_SCHEMAS = SOURCE_SCHEMAS | DERIVED_SCHEMAS
