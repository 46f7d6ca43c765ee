"""Tests that release jobs serve the models they train and deliveries are ingested atomically."""

import json
import random

import pytest

from modelyard.models.gallery import Gallery
from modelyard.plans import quality, releases, serving
from tests import odd_tables as odd
from tests.support import run, values

MODEL_VERSIONS = odd.make_edge_case_tables()["model_versions"]


def _get_production_versions(tables, model_name):
    production_df = tables.read("model_versions").where(
        f"stage = 'Production' AND model_name = '{model_name}'"
    )
    return values(production_df, "model_version")


def test_stage_transition_is_idempotent_and_rejects_invalid_arguments(warehouse):
    tables = warehouse(model_versions=MODEL_VERSIONS)
    for invalid_kwargs in (
        {"version": 3},
        {"version": 2, "stage": "production"},
        {"stage": "Archived"},
    ):
        with pytest.raises(ValueError, match="no version|a stage is"):
            run(
                releases.release_champions,
                tables,
                model_name="insurance",
                **invalid_kwargs,
            )
    for _ in range(2):
        run(releases.release_champions, tables, model_name="insurance", version=2)
    assert (
        _get_production_versions(tables, "insurance"),
        _get_production_versions(tables, "digits"),
    ) == ([2], [1])
    assert tables.table("model_versions").version() == 1


def test_released_insurance_model_scores_policies_and_serves_requests(
    warehouse, stopping_at
):
    rows = odd.policies(random.Random(0), 503)
    rows[0]["age"], rows[1]["charges"] = None, None
    rows[2] |= {"charges": None, "region": "nowhere"}
    tables = warehouse(
        insurance_policies=rows,
        model_versions=MODEL_VERSIONS,
        best_model_data=[odd.make_champion("insurance", "without a model", 0.0)],
        predict_requests=[odd.make_insurance_request(1)],
    )
    with stopping_at("model_versions", after_writes=1):
        run(releases.insurance_release_job, tables, trials=3)
    predictions = (
        run(releases.insurance_release_job, tables, trials=3)
        .orderBy("policy_id")
        .toPandas()
    )

    assert (
        predictions.error.fillna("").tolist()
        == ["missing_value", "", "unseen_category"] + [""] * 500
    )
    assert predictions.split.value_counts().to_dict() == {"train": 400, "holdout": 100}
    assert predictions.prediction.isna().equals(predictions.error.notna())
    assert (
        list(set(predictions.model_version))
        == _get_production_versions(tables, "insurance")
        == [11]
    )
    (champion_run_id,) = values(tables.read("best_model_data"), "run_id")
    for plan in (serving.score_by_champion, serving.score_insurance_requests):
        assert values(run(plan, tables), "run_id", "error") == [(champion_run_id, None)]


def test_released_digit_model_serves_from_matching_index(warehouse, stopping_at):
    rng = random.Random(1)
    bodies = [
        json.dumps({"pixels": json.dumps(odd.image(rng, label))}) for label in range(9)
    ]
    requests = [
        odd.make_insurance_request(n, body=body) | {"endpoint": "digits"}
        for n, body in enumerate([*bodies, "{}"])
    ]
    source_tables = odd.make_striped_digit_tables(previous_loss=0.0)
    tables = warehouse(
        **source_tables, model_versions=MODEL_VERSIONS, predict_requests=requests
    )
    with stopping_at("model_versions", after_writes=1):
        run(releases.digit_release_job, tables)
    with pytest.raises(ValueError, match="the index was made with run"):
        Gallery.registered(tables)

    *responses, error_response = (
        run(releases.digit_release_job, tables).orderBy("request_id").collect()
    )
    assert (
        sum(row.answer == row.exemplar_label == row.request_id for row in responses)
        >= 7
    )
    assert error_response[1:] == (3, None, None, None, None, None, "invalid_request")
    assert _get_production_versions(tables, "digits") == [3]
    assert tables.read("neighbor_index").count() == 135


def test_delivery_is_appended_or_quarantined_atomically_and_idempotently(
    spark, warehouse
):
    rows = [
        row | {"age": 20 + n % 2, "region": "coast"}
        for n, row in enumerate(odd.policies(random.Random(0), 4))
    ]
    drifted_rows = [
        {
            "policy_id": 9,
            "age": "20",
            "children": None,
            "region": "Coast",
            "charges": odd.NAN,
        },
        *({"policy_id": 10 + n, "children": n, "region": "coast"} for n in (2, 2, 3)),
    ]
    tables = warehouse(insurance_policies=rows, policy_delivery=drifted_rows)
    tables.read("insurance_policies").write.parquet(tables.source_path("alike"))
    for _ in range(2):
        rejected_report_df = run(quality.policy_delivery_job, tables)
        accepted_report_df = run(quality.policy_delivery_job, tables, delivery="alike")

    assert {row.column_name: row[3:] for row in rejected_report_df.collect()} == {
        "age": ("wrong_type", None, None, None, False, False),
        "bmi": ("missing_column", None, None, None, False, False),
        **dict.fromkeys(
            ["body_mass", "channel"], ("new_column", None, None, None, False, False)
        ),
        **dict.fromkeys(["sex", "smoker", "charges"], (None, 4, 0, None, False, False)),
        "children": (None, 1, 0, pytest.approx(1 / 3), True, False),
        "region": (None, 0, 1, 0.25, True, False),
    }
    assert set(values(accepted_report_df, "distance", "accepted")) == {(0.0, True)}
    assert tables.read("insurance_policies").count() == 8
    quarantined_df = spark.read.parquet(
        tables.path("quarantined_deliveries", "*", "commit=*")
    )
    assert [
        "wrong_type:age" in reasons
        for reasons in values(quarantined_df, "rejected_for")
    ] == [True] * 4
