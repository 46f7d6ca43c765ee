"""Small test cases with expected values computed by hand, independently of the plans and SQL."""

import json
import math

import numpy as np
import pytest

from modelyard.models.format import Layer, Model
from modelyard.plans import digits, experiments, policies, quality, serving
from tests import odd_tables as odd
from tests.support import run, values


def _make_learning_curve(trial_id, metric, scores, fold=None, hour=0):
    common_fields = {
        "trial_id": trial_id,
        "experiment": "e",
        "fold": fold,
        "logged_at": odd.hours_after_start(hour),
    }
    return [
        common_fields | {"step": step, "metric": metric, "metric_value": score}
        for step, score in enumerate(scores, 1)
    ]


def _collect_sorted(df, *sort_keys):
    return [tuple(row) for row in df.orderBy(*sort_keys).collect()]


def test_experiment_run_queries(warehouse):
    scores_and_times = zip(
        [5, 5, 3, 0, 2, odd.NAN], ["9", "1e1", "10", "soon", "", " 99"], strict=True
    )
    runs = [
        {
            "run_id": f"r{n}",
            "experiment": "e",
            "target_metric": "mae",
            "started_at": odd.hours_after_start(n),
        }
        | {"metrics": {"mae": score}, "params": {"time": time}}
        for n, (score, time) in enumerate(scores_and_times)
    ]
    tables = warehouse(experiment_runs=runs)
    assert [
        row[3:]
        for row in _collect_sorted(run(experiments.improving_runs, tables), "run_id")
    ] == [
        (None, True),
        (5, False),
        (5, True),
        (3, True),
        (0, False),
        (0, False),
    ]
    assert run(experiments.best_run, tables).collect() == [("e", "r3", "mae", 0, 5)]
    assert run(experiments.latest_index_run, tables).collect() == [
        ("e", "e_knn", "r1", 10)
    ]


def test_learning_curve_queries(warehouse):
    scores_by_fold = {0: (1, 4, 1, 16), 1: (3, 2, 9, 4), 2: (0, 0, 0, None)}
    metrics = ("train_mae", "val_mae", "train_mse", "val_mse")
    tables = warehouse(
        trial_history=[
            *_make_learning_curve(1, "val_loss", [9, 4, 4, None, 5, 6, 7, 8, 1]),
            *_make_learning_curve(2, "mae", [1, 2, 2])
            + _make_learning_curve(2, "mae", [3], hour=1),
            *_make_learning_curve(2, "rmse", [5, 6, 4]),
            *_make_learning_curve(3, "loss", [1, 6])
            + _make_learning_curve(4, "loss", [2, 3])
            + _make_learning_curve(5, "loss", [4, 3]),
            *_make_learning_curve(4, "accuracy", [0.5, 0.75]),
            *(
                record
                for fold, scores in scores_by_fold.items()
                for metric, score in zip(metrics, scores, strict=True)
                for record in _make_learning_curve(6, metric, [score], fold)
            ),
        ]
    )
    (early_stop_row,) = run(experiments.early_stop, tables).collect()
    assert early_stop_row == ("e", 1, None, "val_loss", True, 8, 2, 4)
    assert run(experiments.curve_minimum, tables).collect() == [("e", 2, 2, 2, 4, 3)]
    assert run(experiments.best_trial, tables).collect() == [("e", 4, 2, 3, 0.75)]
    assert run(experiments.fold_summary, tables).collect() == [
        ("e", 6, 2, 2, 3, 5, 10, 1)
    ]
    assert values(
        run(experiments.halving_survivors, tables), "rung", "trial_id", "survives"
    ) == [
        (1, 3, True),
        (1, 4, True),
        (1, 5, False),
        (2, 3, False),
        (2, 4, True),
    ]


def test_profiling_domain_checks_label_encoding_and_model_routing(warehouse):
    regions = {0: "coast", 1: "metro", 2: "Coast", 3: None, 6: "coast"}
    tables = warehouse(
        weather_obs=[
            odd.make_observation(1, odd.START_TIME, tmp)
            for tmp in (0, 0, 2, 6, odd.NAN, None)
        ],
        insurance_policies=[
            {"policy_id": n, "region": region} for n, region in regions.items()
        ],
        model_versions=odd.make_edge_case_tables()["model_versions"],
        best_model_data=[odd.make_champion("insurance", "insurance-2", 1.0)],
        predict_requests=[
            odd.make_insurance_request(1),
            odd.make_insurance_request(2, "Insurance"),
        ]
        * 2,
    )
    profile = run(quality.profile_measures, tables).where("measure = 'tmp'").first()
    assert profile[2:] == pytest.approx((4, 2, 2, 2, math.sqrt(6), 0, 1, 6))
    assert run(quality.domain_anomalies, tables).collect() == [
        ("region", "Coast", 1, 0.2, 2)
    ]
    validation_df = run(policies.encode_by_fold, tables).where("side = 'valid'")
    assert _collect_sorted(
        validation_df.select("policy_id", "fold", "region_code", "error"), "policy_id"
    ) == [
        (0, 0, 1, None),
        (1, 1, None, "unseen_category"),
        (2, 2, None, "unseen_category"),
        (3, 3, None, None),
        (6, 1, 1, None),
    ]
    assert _collect_sorted(run(serving.resolve_models, tables), "request_id") == [
        (1, "insurance", "insurance-10", "insurance-2", None),
        (2, "Insurance", None, None, "unknown_model"),
    ]


def test_metrics_for_constant_classifier_predicting_class_one_at_50_percent(warehouse):
    layer = Layer(np.zeros((784, 10)), np.log([1, 9, *[1] * 8]), relu=False)
    model = Model(np.zeros(784), np.ones(784), layers=[layer]).to_row("constant")
    model |= {"model_name": "digits", "model_version": 1, "stage": "Production"}
    samples = [("valid", 1, 0)] * 2 + [
        ("valid", 0, 0),
        ("train", 1, 10),
        ("train", 1, 30),
    ]
    request = odd.make_insurance_request(
        1, body=json.dumps({"pixels": json.dumps([50] * 784)})
    )
    tables = warehouse(
        digit_lines=[
            {
                "line_id": n,
                "file_path": split,
                "csv_line": odd.csv_line(label, *[pixel] * 784),
            }
            for n, (split, label, pixel) in enumerate(samples)
        ],
        data_info=odd.make_striped_digit_tables(0.0)["data_info"],
        model_versions=[model],
        predict_requests=[request | {"endpoint": "digits"}],
    )
    correct_loss = math.log(2)
    incorrect_loss = math.log(18)
    (metrics,) = run(digits.classifier_validation, tables, batch_size=2).collect()
    assert metrics[3:] == pytest.approx(
        (
            3,
            2 / 3,
            (2 * correct_loss + incorrect_loss) / 3,
            (correct_loss + incorrect_loss) / 2,
        )
    )
    per_class_rows = _collect_sorted(run(digits.per_class_accuracy, tables), "label")
    assert [row[3:] for row in per_class_rows] == [(1, 0, 0), (2, 2, 100)] + [
        (0, 0, None)
    ] * 8
    assert run(quality.intensity_skew, tables).collect() == [
        (odd.START_TIME.date(), 1, 1, 50, 20, 2.5)
    ]
