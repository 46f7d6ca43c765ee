"""Small edge-case tables for tests. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta

import numpy as np

from modelyard.models.format import LEAF, Layer, Model, Tree

NAN, INF = math.nan, math.inf
START_TIME = datetime(2021, 9, 20)
# Names that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
EDGE_CASE_NAMES = [
    "",
    "coast",
    "Coast",
    "coast ",
    "vallée",
    "vallée",
    "ｍ",
    "\U0001f3d4",
]


def hours_after_start(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START_TIME``."""
    return START_TIME + timedelta(hours=hours)


def make_observation(
    station_id: int, obs_time: datetime, tmp: float | None, **measurements: float
) -> dict:
    """Build a ``weather_obs`` row."""
    return {"station_id": station_id, "obs_time": obs_time, "tmp": tmp, **measurements}


def item(obs_time: datetime, ta: str | None = "10.0", **overrides: str | None) -> dict:
    """Build one hourly item of a weather API response."""
    defaults = dict.fromkeys(["rn", "wd", "ws", "pa", "ps", "hm"], "")
    return {
        "tm": f"{obs_time:%Y-%m-%d %H:%M}",
        "stn": "1",
        "ta": ta,
        **defaults,
        **overrides,
    }


def make_page_body(items: list | str) -> str:
    """Wrap a list of items, or raw JSON text, in the weather API response envelope."""
    items_json = items if isinstance(items, str) else json.dumps(items)
    return (
        '{"response": {"header": {}, "body": {"items": {"item": ' + items_json + "}}}}"
    )


def page(
    page_id: int,
    station_id: int,
    req_day: date,
    body: str | None,
    status: int | None = 200,
) -> dict:
    """Build a ``weather_pages`` row whose fetch time is non-decreasing in ``page_id``."""
    return {
        "page_id": page_id,
        "station_id": station_id,
        "req_day": req_day,
        "start_hour": 0,
        "fetched_at": hours_after_start(1000 + page_id // 2),
        "status": status,
        "body": body,
    }


def make_daily_page(
    page_id: int, station_id: int, day_offset: int, ta: str = "10.0", status: int = 200
) -> dict:
    """Build a page of 24 identical temperatures, ``day_offset`` days after ``START_TIME``."""
    items = [item(hours_after_start(24 * day_offset + hour), ta) for hour in range(24)]
    return page(
        page_id,
        station_id,
        hours_after_start(24 * day_offset).date(),
        make_page_body(items),
        status,
    )


def _make_weather_obs(rng: random.Random) -> list[dict]:
    def maybe_corrupt(value: float) -> float | None:
        return rng.choice([value] * 12 + [None, NAN, INF, -0.0, 99.9])

    hot_key_rows = [
        make_observation(
            1,
            hours_after_start(-step / 7),
            maybe_corrupt(round(10 + math.sin(step / 9), 1)),
            rh=maybe_corrupt(50.0),
        )
        for step in range(1300)
    ]
    duplicates = [make_observation(1, hours_after_start(-3), 12.5, ws=0.0)] * 700
    boundary_lengths = [
        make_observation(
            length, hours_after_start(-step - 1), 10.0 + step % 3, precip=0.0, p=1000.0
        )
        for length in (72, 73, 96, 97, 111)
        for step in range(length)
    ]
    leading_nulls = [
        make_observation(
            2, hours_after_start(step - 300), None if step < 190 else 1.0 * step
        )
        for step in range(300)
    ]
    year_end = datetime(2020, 12, 31, 23)
    across_cutoff = [
        make_observation(
            3, year_end + timedelta(hours=step), 5.0 if step in (0, 9) else NAN
        )
        for step in range(-20, 140)
    ]
    up_to_date = [
        make_observation(4, datetime(2021, 10, 2, 22), None),
        make_observation(5, datetime(2021, 10, 2, 22, 0, 0, 1), 1.0),
    ]
    return (
        hot_key_rows
        + duplicates
        + boundary_lengths
        + leading_nulls
        + across_cutoff
        + up_to_date
    )


def _make_weather_pages() -> list[dict]:
    raw_values = [
        "",
        " ",
        None,
        " 1.5 ",
        "NaN",
        "1e3",
        "+1",
        "1.",
        ".5",
        "-0",
        "\t1",
        "1\n",
        "١",
    ]
    invalid_times = [
        "2021-02-30 00:00",
        "2021-09-20 24:00",
        "2021-9-20 01:00",
        "2021-09-20 01:00:00",
        None,
    ]
    malformed_items = [
        *(
            item(hours_after_start(n), text, rn=text)
            for n, text in enumerate(raw_values)
        ),
        *(item(START_TIME, tm=time, hm="wet") for time in invalid_times),
        item(hours_after_start(3), "11.0", TA="1", uv="2"),
        {},
    ]
    valid_body = make_page_body([item(START_TIME)])
    malformed_bodies = [
        None,
        "",
        "<html>busy</html>",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " trailing",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        make_page_body("{}"),
        make_page_body("null"),
        make_page_body("[{}, null]"),
        make_page_body("[{}, 7]"),
        '{"response": {"body": {"items": ""}}}',
    ]
    return [
        page(1, 72, START_TIME.date(), make_page_body(malformed_items)),
        *(
            make_daily_page(10 + day, 73, day, status=500 if day == 2 else 200)
            for day in range(-1, 4)
        ),
        *(make_daily_page(20 + day, 96, day, ta="11.0") for day in (0, 2)),
        make_daily_page(30, 97, 0, ta="55.0"),
        make_daily_page(32, 111, 0),
        make_daily_page(33, 111, 0, status=400),
        make_daily_page(40, 6, 1, status=399),
        page(41, 6, START_TIME.date(), make_page_body([])),
        page(42, 7, START_TIME.date(), None, None),
        page(
            43,
            1,
            START_TIME.date(),
            make_page_body(
                [item(hours_after_start(5), ""), item(hours_after_start(-400))]
            ),
        ),
        *(
            page(50 + n, 9, hours_after_start(24 * n).date(), body)
            for n, body in enumerate(malformed_bodies)
        ),
    ]


def policies(rng: random.Random, count: int) -> list[dict]:
    """Generate fully populated policies whose charges depend on age, smoking status and BMI."""
    rows = []
    for policy_id in range(count):
        age = rng.randint(18, 64)
        bmi = rng.uniform(18, 42)
        is_smoker = rng.random() < 0.25
        rows.append(
            {
                "policy_id": policy_id,
                "age": age,
                "sex": rng.choice(["female", "male"]),
                "bmi": round(bmi, 1),
                "children": 2,
                "smoker": "yes" if is_smoker else "no",
                "region": rng.choice(["coast", "metro"]),
                "charges": 250.0 * age + is_smoker * 600 * bmi + rng.gauss(0, 500),
            }
        )
    return rows


def _make_insurance_policies(rng: random.Random) -> list[dict]:
    valid_rows = policies(rng, 80)
    overrides = [
        *({name: None} for name in valid_rows[0] if name != "policy_id"),
        *({name: value} for name in ("bmi", "charges") for value in (NAN, -INF)),
        *({"region": name} for name in EDGE_CASE_NAMES),
        {"age": 999},
        {"smoker": " no"},
        {},
    ]
    return valid_rows + [
        valid_rows[0] | override | {"policy_id": -n}
        for n, override in enumerate(overrides, 1)
    ]


def image(rng: random.Random, label: int) -> list[int]:
    """Generate low-intensity noise with one bright stripe whose position encodes the label."""
    return [
        rng.randint(200, 255) if n // 78 == label else rng.randint(0, 40)
        for n in range(784)
    ]


def csv_line(*fields: object) -> str:
    """Join the fields with commas."""
    return ",".join(map(str, fields))


def make_striped_digit_tables(previous_loss: float) -> dict[str, list[dict]]:
    """Build the tables for an easily learned digit dataset with one previous experiment run."""
    rng = random.Random(0)
    lines = [csv_line(n % 9, *image(rng, n % 9)) for n in range(180)] + ["cut off"]
    return {
        "digit_lines": [
            {
                "line_id": n,
                "file_path": "valid" if n < 45 else "train",
                "csv_line": line,
            }
            for n, line in enumerate(lines)
        ],
        "data_info": [
            {
                "file_path": split,
                "exp_name": "digits",
                "data_version": 3,
                "split": split,
            }
            for split in ("train", "valid")
        ],
        "experiment_runs": [
            {
                "run_id": "earlier",
                "experiment": "digits",
                "metrics": {"loss": previous_loss},
            }
        ],
    }


def _make_digit_lines(rng: random.Random) -> list[dict]:
    blank_image, padding = [0] * 784, [0] * 783
    edge_case_lines = [
        None,
        "",
        "label,px0",
        "label",
        csv_line(1, *padding),
        csv_line(1, *blank_image, ""),
        *(
            csv_line(label, *blank_image)
            for label in ("10", "", "-1", " 1", "0007", "007")
        ),
        *(
            csv_line(1, *padding, last)
            for last in ("256", "", "+1", "1.0", "0001", "1\n", "055")
        ),
        *(
            csv_line(1, first, *padding)
            for first in ("1000", "65536", "99999", "", "-0", "1]")
        ),
    ]
    lines_by_path = {
        "v3/train.csv": [csv_line(n % 10, *image(rng, n % 10)) for n in range(60)]
        + [csv_line(n % 10, *blank_image) for n in range(40)]
        + edge_case_lines,
        "v3/held.csv": [csv_line(n % 9, *image(rng, n % 9)) for n in range(66)]
        + [csv_line(0, *blank_image)],
        "unsorted.csv": [csv_line(4, 98, *padding)],
        "new/train.csv": [csv_line(2, *blank_image), "oops"],
        "new/invalid.csv": ["label,px0"],
    }
    lines = [
        (path, line)
        for path, file_lines in lines_by_path.items()
        for line in file_lines
    ]
    rng.shuffle(lines)
    return [
        {"line_id": 3 * n, "file_path": path, "csv_line": line}
        for n, (path, line) in enumerate(lines)
    ]


def _make_data_info() -> list[dict]:
    rows = [
        ("v3/train.csv", "digits", 3, "train"),
        ("v3/held.csv", "digits", 3, "valid"),
        ("lost.csv", "Digits", 9, "valid"),
        ("unsorted.csv", None, None, "valid"),
    ]
    columns = ("file_path", "exp_name", "data_version", "split")
    return [dict(zip(columns, row, strict=True)) for row in rows]


def _make_experiment_runs(rng: random.Random) -> list[dict]:
    mae_metrics = [
        {"mae": value} for value in (0.0, 2.0, 2.0, 3.0, 5.0, NAN, -INF, None)
    ]
    raw_times = ("9", "10", "1e1", "-1.5", "", "1e999", "0x1F", "10 ", None)
    time_params = [{"time": text} for text in raw_times]
    return [
        {
            "run_id": f"{rng.getrandbits(128):032x}",
            "experiment": rng.choice(["busy"] * 5 + EDGE_CASE_NAMES),
            "model_type": "trees",
            "target_metric": rng.choice(["mae"] * 5 + ["loss"]),
            "started_at": hours_after_start(rng.randrange(4)),
            "metrics": rng.choice([*mae_metrics, {}, None]),
            "params": rng.choice([*time_params, {"eta": "0.1"}, None]),
        }
        for _ in range(120)
    ]


def make_champion(model_name: str, run_id: str, score: float) -> dict:
    """Build a row of the champion model registry."""
    row = {"model_name": model_name, "run_id": run_id, "metric_score": score}
    return row | {"model_type": "dense", "metric": "mae"}


def _make_best_model_data() -> list[dict]:
    scores = {"busy": 0.0, "coast": NAN, "Coast": -1.0, "": INF, "gone": 1.0}
    stale_rows = [make_champion(name, "stale", score) for name, score in scores.items()]
    stored_model_rows = [
        make_champion("atmos_tmp", "atmos_tmp-1", 9.0),
        make_champion("digits", "insurance-1", 9.0),
    ]
    return stale_rows + stored_model_rows


def _make_trial_history(rng: random.Random) -> list[dict]:
    step_counts_by_fold = {
        None: {"loss": 9, "accuracy": 9, "mae": 4, "rmse": 4, "val_loss": 20},
        0: {"val_rmse": 30, "train_mae": 2, "val_mae": 2, "train_mse": 2, "val_mse": 2},
        1: {
            "val_rmse": 12,
            "train_mae": 1,
            "val_mae": 1,
            "train_mse": 1,
            "val_mse": 1,
            "loss": 2,
        },
    }
    return [
        {
            "trial_id": trial_id,
            "experiment": "busy" if trial_id < 12 else EDGE_CASE_NAMES[trial_id % 4],
            "fold": fold,
            "step": step,
            "metric": metric,
            "metric_value": rng.choice([*map(float, range(12)), None, NAN, -INF]),
            "logged_at": hours_after_start(rng.randrange(3)),
        }
        for trial_id in range(18)
        for fold, step_counts in step_counts_by_fold.items()
        for metric, num_steps in step_counts.items()
        for step in range(1, num_steps + 1)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]


def make_staged_trial(staged_id: int, experiment: str, val_mae: float) -> dict:
    """Build a ``staged_trials`` row, which can also be used as a ``saved_models`` row."""
    return {
        "staged_id": staged_id,
        "model_name": f"model-{staged_id}",
        "model_file": bytes([staged_id % 256, 0, 255]),
        "experiment_name": experiment,
        "experimenter": f"analyst-{staged_id}",
        "exp_version": float(staged_id),
        "val_mae": val_mae,
        **dict.fromkeys(["train_mae", "train_mse", "val_mse"], staged_id + 0.5),
    }


def _make_staged_trials(rng: random.Random) -> list[dict]:
    experiments = ["busy"] * 5 + EDGE_CASE_NAMES[:4]
    scores = [2.0, 9.0, 10.0, NAN, -INF]
    rows = [
        make_staged_trial(n, rng.choice(experiments), rng.choice(scores))
        for n in range(60)
    ]
    return [*rows, make_staged_trial(60, "hopeless", NAN)]


def _make_saved_models() -> list[dict]:
    scores = {"busy": 2.0, "coast": NAN, "Coast": 50.0, "idle": 1.0}
    return [
        make_staged_trial(100, name, score) | {"exp_version": None}
        for name, score in scores.items()
    ]


def _make_model_versions() -> list[dict]:
    rng = np.random.default_rng(0)
    vocabulary = {
        "sex": ["male", "female"],
        "smoker": ["no", "yes"],
        "region": ["metro", "coast"],
    }

    def make_dense_model(*widths: int, std: float = 2.0, **options) -> Model:
        layers = [
            Layer(
                rng.normal(0, 0.2, (n_in, n_out)),
                rng.normal(0, 1, n_out),
                depth < len(widths) - 1,
            )
            for depth, (n_in, n_out) in enumerate(
                zip(widths, widths[1:], strict=False), 1
            )
        ]
        return Model(
            np.ones(widths[0]), np.full(widths[0], std), layers=layers, **options
        )

    def make_tree_model(base_score: float) -> Model:
        node_arrays = (
            [4, LEAF, 0, LEAF, LEAF],
            [0, 0, 20, 0, 0],
            [1, 0, 4, 0, 0],
            [2, 0, 3, 0, 0],
        )
        trees = [
            Tree.constant(base_score),
            Tree(*map(np.array, node_arrays), np.arange(5.0) * 100),
        ]
        return Model(np.ones(6), np.full(6, 2.0), trees=trees, vocabulary=vocabulary)

    versions = [
        ("insurance", 1, "Production", make_tree_model(1000)),
        ("insurance", 10, "Production", make_tree_model(2000)),
        ("insurance", 2, "Staging", make_tree_model(3000)),
        ("insurance_beta", 1, "Staging", make_dense_model(6, 1)),
        (
            "insurance_linear",
            1,
            "Production",
            make_dense_model(6, 1, vocabulary=vocabulary),
        ),
        ("atmos_tmp", 1, "Archived", make_dense_model(72, 8, 24)),
        ("atmos_tmp", 2, "Production", make_dense_model(72, 24)),
        ("digits", 1, "Production", make_dense_model(784, 64, 10, std=200.0)),
        ("digits", 2, "None", make_dense_model(784, 64, 10, std=0.01)),
    ]
    return [
        model.to_row(f"{name}-{version}")
        | {"model_name": name, "model_version": version, "stage": stage}
        for name, version, stage, model in versions
    ]


def make_insurance_request(
    request_id: int, model_name: str | None = None, body: str = ""
) -> dict:
    """Build an insurance request, by default for age 40 with every category code set to 0."""
    features = {
        "age": 40,
        "sex": 0,
        "bmi": 25.0,
        "children": 2,
        "smoker": 0,
        "region": 0,
    }
    return {
        "request_id": request_id,
        "received_at": hours_after_start(request_id),
        "endpoint": "insurance",
        "model_name": model_name,
        "body": body or json.dumps(features),
    }


def _make_predict_requests(rng: random.Random) -> list[dict]:
    fields = '"sex": 1, "bmi": 30.5, "children": -0.9, "smoker": "1", "region": 7.9'
    ages = [
        "41",
        "40.9",
        '"41.5"',
        "4e1",
        '"4e1"',
        '" 41"',
        '""',
        "null",
        "true",
        "[1]",
        "1e999",
    ]
    policy_json = f'{{"age": 30, {fields}}}'
    policy_bodies = [
        *(f'{{"age": {age}, {fields}}}' for age in [*ages, "041"]),
        f'{{"Age": 30, {fields}}}',
        f'{{{fields}, "age": 50, "memo": [{{}}]}}',
        policy_json + "x",
        f"[{policy_json}]",
    ]
    series_bodies = [
        *(json.dumps([1.5] * length) for length in (0, 71, 72, 73)),
        *(
            json.dumps([1.5] * 71 + [last])
            for last in ("-2.5", "2e1", None, [1], False)
        ),
        json.dumps({"time_series": [1.5] * 72}),
    ]
    pixels = [255.6, 300, -2.5, -1, 1e30] + [0] * 779
    images = [
        *(image(rng, label) for label in range(6)),
        [0] * 784,
        pixels,
        [pixels[start : start + 14] for start in range(0, 784, 14)],
        [pixels[:400], pixels[400:]],
        [[pixels]],
        [pixels, None],
        [[], []],
        pixels[1:],
        *([*pixels[1:], last] for last in ("1", None, [1])),
        {},
    ]
    image_bodies = [
        *(json.dumps({"pixels": json.dumps(img, indent=1)}) for img in images),
        *(
            json.dumps({"pixels": value})
            for value in (pixels, None, "", json.dumps(pixels) + "]")
        ),
    ]
    model_names = [
        None,
        "",
        "Insurance",
        "insurance_beta",
        "insurance_linear",
        "digits",
        "atmos_tmp",
    ]
    requests = [
        *(("insurance", None, body) for body in policy_bodies),
        *(("insurance", name, policy_json) for name in model_names * 2),
        *(("atmos_tmp", "ignored", body) for body in series_bodies),
        *(("digits", None, body) for body in image_bodies),
        *(
            (endpoint, None, body)
            for endpoint in ("insurance", "atmos_tmp", "digits", "Digits")
            for body in (None, "", "null", "7", "{}")
        ),
    ]
    rows = [
        {
            "request_id": n,
            "received_at": hours_after_start(143 + n % 2),
            "endpoint": endpoint,
        }
        | {"model_name": name, "body": body}
        for n, (endpoint, name, body) in enumerate(requests)
    ]
    return rows + rows[::3] + rows[:1] * 60


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build edge-case rows for every source table, keyed by table name."""
    rng = random.Random(7)
    return {
        "weather_obs": _make_weather_obs(rng),
        "weather_pages": _make_weather_pages(),
        "insurance_policies": _make_insurance_policies(rng),
        "digit_lines": _make_digit_lines(rng),
        "data_info": _make_data_info(),
        "experiment_runs": _make_experiment_runs(rng),
        "best_model_data": _make_best_model_data(),
        "trial_history": _make_trial_history(rng),
        "staged_trials": _make_staged_trials(rng),
        "saved_models": _make_saved_models(),
        "model_versions": _make_model_versions(),
        "predict_requests": _make_predict_requests(rng),
    }
