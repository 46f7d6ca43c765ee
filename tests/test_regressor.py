"""Tests for boosted trees: accuracy, parity with exhaustive split search, and idempotent jobs."""

import random
from pathlib import Path
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelyard.arrays import table_to_struct_array
from modelyard.models import boosting, regressor
from modelyard.models.boosting import FitSpec
from modelyard.models.format import Model, from_model_file
from modelyard.models.trees import BinnedTree, BoostSettings
from modelyard.operators import splits
from modelyard.plans import insurance_training as training
from modelyard.plans import serving
from modelyard.runtime import get_shared_dir
from modelyard.schemas import TRIAL_METRICS
from tests import odd_tables as odd
from tests.support import read_added_rows, get_data_dir, run, values


def _collect_models(fit_result):
    return list(
        map(
            Model.from_row,
            table_to_struct_array(fit_result.models.table.toArrow().sort_by("trial")),
        )
    )


def _fit_numeric_features(spark, features, labels, fit_specs, folds=0):
    feature_cols = [f"x{n}" for n in range(features.shape[1])]
    pdf = (
        pd.DataFrame(features, columns=feature_cols)
        .assign(y=labels, fold=folds)
        .reset_index()
    )
    return _collect_models(
        boosting.fit_boosted(
            spark.createDataFrame(pdf), "index", feature_cols, [], "y", fit_specs
        )
    )


def _fit_reference_tree(features, residual, depth):
    def score_node(mask):
        return residual[mask].sum() ** 2 / (mask.sum() + 1)

    split_masks = [
        column <= value for column in features.T for value in np.unique(column)[:-1]
    ]
    best_split = max(
        split_masks, key=lambda left: score_node(left) + score_node(~left), default=None
    )
    if (
        not depth
        or best_split is None
        or score_node(best_split) + score_node(~best_split)
        <= score_node(best_split | ~best_split)
    ):
        return np.full(len(residual), residual.sum() / (len(residual) + 1))
    leaf_values = np.empty(len(residual))
    for child_mask in (best_split, ~best_split):
        leaf_values[child_mask] = _fit_reference_tree(
            features[child_mask], residual[child_mask], depth - 1
        )
    return leaf_values


@pytest.mark.parametrize("n_rows", [2, 37, 200])
def test_histogram_splits_match_exhaustive_search(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    depths = range(1, 5)
    features = rng.integers(4, size=(n_rows, 3))
    labels = 5.0 * features[:, 0] * (features[:, 1] > 1) + rng.normal(size=n_rows)
    fit_specs = [
        FitSpec(depth, BoostSettings(3, depth, 0.5, overlap=False)) for depth in depths
    ]
    overlap_spec = FitSpec(5, BoostSettings(3, 4, 0.5))
    *models, overlap_model = _fit_numeric_features(
        spark, features, labels, [*fit_specs, overlap_spec]
    )
    for depth, model in zip(depths, models, strict=True):
        expected = np.full(n_rows, labels.mean())
        for _ in range(3):
            expected += 0.5 * _fit_reference_tree(features, labels - expected, depth)
        np.testing.assert_allclose(model.apply(features)[0][:, 0], expected, atol=1e-6)
    assert np.std(overlap_model.apply(features)[0][:, 0] - labels) <= 1.1 * np.std(
        expected - labels
    )


def test_early_stopping_keeps_best_validation_iteration(spark):
    features = np.tile([[0], [1], [0], [1]], (2000, 1))
    labels = np.tile([-8, 8, -6, 6], 2000)
    fit_spec = FitSpec(1, BoostSettings(100, 1, 0.5, patience=3), fold=1)
    (model,) = _fit_numeric_features(
        spark, features, labels, [fit_spec], folds=np.tile([0, 0, 1, 1], 2000)
    )
    assert len(model.trees) == 1 + 2
    assert model.apply(features[:2])[0][:, 0] == pytest.approx([-6, 6], abs=0.01)


def _make_noisy_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "int(id % 2) AS fold",
        "id % 7 AS x",
        "if(id = 0, 'only here', string(id % 3)) AS region",
        "id % 7 * (id % 3) + hash(id) / 1e9 AS y",
    )


def _fit_noisy_data(df, fit_specs):
    return boosting.fit_boosted(df, "id", ["x", "region"], ["region"], "y", fit_specs)


def test_long_fit_keeps_only_latest_residuals_on_disk(spark, monkeypatch):
    shared_dir = Path(get_shared_dir(spark))
    disk_usage = []
    original_advance = boosting._Booster.advance
    existing_files = set(shared_dir.rglob("part-*"))

    def spy_advance(booster, outcome):
        disk_usage.append(
            sum(
                path.stat().st_size
                for path in set(shared_dir.rglob("part-*")) - existing_files
            )
        )
        original_advance(booster, outcome)

    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 1)
    monkeypatch.setattr(boosting._Booster, "advance", spy_advance)
    _fit_noisy_data(_make_noisy_df(spark, 2000), [FitSpec(1, BoostSettings(4, 1, 0.5))])
    assert 0 < max(disk_usage) <= 1.05 * disk_usage[0]


def test_row_aggregation_and_executor_side_splits_preserve_models_and_scores(
    spark, monkeypatch
):
    df = _make_noisy_df(spark, 600)
    trials = [
        BoostSettings(9, 3, 0.9, patience=1),
        BoostSettings(4, 2, 0.3, colsample=0.5),
    ]
    fit_specs = [
        FitSpec(2 * n + fold, settings, fold)
        for n, settings in enumerate(trials)
        for fold in (0, 1)
    ]
    baseline = _fit_noisy_data(df, fit_specs)
    monkeypatch.setattr(boosting, "POOLED_FROM_ROWS", 0)
    monkeypatch.setattr(boosting, "COLLECTED_BYTES", 0)
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    aggregated = _fit_noisy_data(df, fit_specs)

    scores = (
        values(result.models.table, "trial", *TRIAL_METRICS)
        for result in (aggregated, baseline)
    )
    np.testing.assert_allclose(*scores, rtol=1e-6)
    inputs = np.indices((7, 3)).reshape(2, -1).T
    for actual, expected in zip(
        _collect_models(aggregated), _collect_models(baseline), strict=True
    ):
        np.testing.assert_allclose(
            actual.apply(inputs)[1], expected.apply(inputs)[1], atol=1e-6
        )


def test_passes_over_large_table_read_only_distinct_bin_combinations(
    spark, monkeypatch
):
    weights = []
    original_outcomes = boosting._outcomes

    def spy_outcomes(blocks, pass_specs):
        weights[:] = np.concatenate(
            [np.frombuffer(row.weight) for row in blocks.collect()]
        )
        return original_outcomes(blocks, pass_specs)

    monkeypatch.setattr(boosting, "_outcomes", spy_outcomes)
    _fit_noisy_data(
        _make_noisy_df(spark, 140_000), [FitSpec(1, BoostSettings(1, 1, 0.5), fold=1)]
    )
    assert (len(weights), sum(weights)) == (2 * 7 * 3 + 1, 140_000)


def test_rows_are_pre_aggregated_within_tasks(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    output_stats = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        mapped_df = original_map_in_arrow(df, func, schema)
        if "train" in mapped_df.columns:
            output_stats.append(mapped_df.agg(F.count("*"), F.sum("weight")).first())
        return mapped_df

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    fit_specs = [FitSpec(1, BoostSettings(1, 1, 0.5), fold) for fold in (0, 1, None)]
    _fit_noisy_data(_make_noisy_df(spark, 140_000), fit_specs)
    ((n_points, total_weight),) = output_stats
    assert total_weight == 3 * 140_000 - 1
    assert n_points < 200


@pytest.mark.parametrize(
    ("n_trees", "n_columns", "additions"), [(4, 4, 4), (6, 3, 4 + 2 * 3)]
)
def test_shallow_trees_share_one_histogram_pass(n_trees, n_columns, additions):
    rng = np.random.default_rng(0)
    bins_per_feature = np.array([5, 2, 9, 7])
    n_points = 500
    bins = rng.integers(
        bins_per_feature[:, None], size=(len(bins_per_feature), n_points)
    ).astype(np.uint8)
    residuals = rng.normal(0, 50, n_points).round()
    fit_spec = FitSpec(1, BoostSettings(9, n_trees, 0.5))

    def compute_histogram(tree):
        histogram = np.zeros(tree.histogram_size(bins_per_feature))
        tree.tally(histogram, bins, 1 + 1j * residuals, bins_per_feature)
        return histogram

    def grow_tree(depth):
        tree = BinnedTree.root(
            depth, np.sort((np.arange(n_columns) + depth) % len(bins_per_feature))
        )
        for _ in range(depth):
            tree = tree.deepened(
                compute_histogram(tree), bins_per_feature, fit_spec.settings
            )
        return tree

    pass_spec = boosting._PassSpec(
        fit_spec,
        0,
        0,
        bins_per_feature,
        1.0,
        [],
        [grow_tree(n) for n in reversed(range(n_trees))],
    )
    points = {"key": np.arange(n_points), "bins": bins, "weight": np.ones(n_points)}
    block = boosting._PointBlock(
        points | {"coding": 0, "n_train": n_points, "residuals": residuals}
    )
    totals = np.zeros(pass_spec.ends()[-1])
    with mock.patch.object(np, "add", wraps=np.add) as mock_add:
        block.tally(totals, pass_spec)
    assert mock_add.at.call_count == additions
    expected = np.concatenate([compute_histogram(tree) for tree in pass_spec.growing])
    np.testing.assert_array_equal(totals[pass_spec.ends()[0] :], expected)


def _relative_absolute_error(predictions, mean):
    return (predictions.prediction - predictions.charges).abs().mean() / (
        predictions.charges - mean
    ).abs().mean()


def test_regressor_beats_mean_baseline_on_holdout(warehouse):
    tables = warehouse(get_data_dir("sf0.001"))
    predictions = run(training.fit_boosted_regressor, tables).toPandas()
    train = predictions[predictions.split == "train"]
    holdout = predictions[predictions.split == "holdout"]
    assert np.isfinite(predictions.prediction).all()
    assert _relative_absolute_error(holdout, train.charges.mean()) <= 0.7

    learning_curve = values(
        read_added_rows(tables, "trial_history", "trial_id"),
        "metric",
        "step",
        "metric_value",
    )
    assert [row[:2] for row in learning_curve] == [
        (m, s) for m in ("mae", "rmse") for s in range(1, 11)
    ]
    assert learning_curve[9][2] == pytest.approx(
        (holdout.prediction - holdout.charges).abs().mean()
    )


def test_cross_validation_predicts_out_of_fold(warehouse):
    rows = odd.policies(random.Random(0), 503)
    rows[0]["region"], rows[1]["bmi"] = "only here", odd.NAN
    tables = warehouse(insurance_policies=rows)
    predictions = run(training.cross_validate_regressor, tables).toPandas()
    scored = predictions[predictions.error.isna()]
    assert sorted(predictions.fold.value_counts()) == [100, 100, 100, 101, 101]
    assert predictions[predictions.prediction.isna()][
        ["policy_id", "error"]
    ].values.tolist() == [[0, "unseen_category"]]
    assert _relative_absolute_error(scored, scored.charges.mean()) <= 0.6

    mae_by_fold = (scored.prediction - scored.charges).abs().groupby(scored.fold).mean()
    (logged_run,) = tables.read("experiment_runs").collect()
    (saved_model,) = tables.read("model_store").collect()
    assert logged_run.metrics["val_mae"] == pytest.approx(mae_by_fold.mean())
    rare_category_fold = predictions.fold[predictions.policy_id == 0].item()
    assert ("only here" in saved_model.vocabulary.region) == (
        mae_by_fold.idxmin() != rare_category_fold
    )


def test_trees_are_independent_of_block_size_and_held_out_fold(warehouse, monkeypatch):
    tables = warehouse(insurance_policies=odd.policies(random.Random(0), 400))
    df = splits.with_folds(tables.read("insurance_policies"), "policy_id")
    fit_specs = [
        FitSpec(1, BoostSettings(10, 2, 0.5, subsample=0.8, colsample=0.9), fold=0)
    ]
    baseline = regressor.fit(df, fit_specs)
    held_out = regressor.predict(
        baseline.models, baseline.models.each(df.where("fold = 0"))
    ).toPandas()
    assert _relative_absolute_error(held_out, held_out.charges.mean()) <= 0.3

    monkeypatch.setattr(boosting, "BLOCK_ROWS", 30)
    perturbations = {"bmi": "bmi + 50", "region": "'elsewhere'", "charges": "-charges"}
    df = df.withColumns(
        {
            name: F.expr(f"if(fold = 0, {expr}, {name})")
            for name, expr in perturbations.items()
        }
    )
    (baseline_model,), (perturbed_model,) = _collect_models(baseline), _collect_models(
        regressor.fit(df, fit_specs)
    )
    np.testing.assert_equal(baseline_model.to_row(""), perturbed_model.to_row(""))


@pytest.mark.parametrize("n_regions", [150, 1500])
def test_high_cardinality_categories_are_all_kept_and_learned(warehouse, n_regions):
    rng = random.Random(0)
    charges = [rng.uniform(1000, 40_000) for _ in range(n_regions)]
    rows = [
        row | {"region": f"r{n % n_regions}", "charges": charges[n % n_regions]}
        for n, row in enumerate(odd.policies(rng, 10 * n_regions))
    ]
    tables = warehouse(insurance_policies=rows)
    predictions = run(training.fit_boosted_regressor, tables).toPandas()
    assert (
        _relative_absolute_error(
            predictions[predictions.split == "holdout"], predictions.charges.mean()
        )
        <= 0.5
    )
    assert len(tables.read("model_store").first().vocabulary.region) == n_regions


def test_restarted_training_job_logs_no_duplicate_trials(warehouse, stopping_at):
    rows = odd.policies(random.Random(0), 501)
    rows[0]["smoker"] = None
    tables = warehouse(insurance_policies=rows)
    with stopping_at("best_model_data"):
        run(training.insurance_training_job, tables)
    report = run(training.insurance_training_job, tables).toPandas()

    (best_trial,) = report[report.is_best].itertuples()
    assert report.trial.tolist() == list(range(1, 11))
    assert (best_trial.n_train, best_trial.n_holdout, best_trial.action) == (
        400,
        100,
        "inserted",
    )
    assert best_trial.mae == report.mae.min() < best_trial.baseline_mae
    assert tables.read("experiment_runs").count() == 10
    assert tables.read("model_store").count() == report.mae.cummin().nunique()
    assert values(tables.read("quarantined_policies"), "reason") == ["missing:smoker"]
    champion_df = tables.read("best_model_data").join(
        tables.read("model_versions"), "run_id"
    )
    assert values(champion_df, "metric_score") == pytest.approx([best_trial.mae])


def test_cv_search_saves_best_model_before_purging_staged_trials(
    warehouse, stopping_at
):
    staged_scores = [("insurance", score) for score in (1e9, 2e9, -odd.INF)] + [
        ("other", 1.0)
    ] * 4
    tables = warehouse(
        insurance_policies=odd.policies(random.Random(0), 300),
        staged_trials=[
            odd.make_staged_trial(n, *trial) for n, trial in enumerate(staged_scores)
        ],
        saved_models=[odd.make_staged_trial(99, "insurance", 1e6)],
        predict_requests=[odd.make_insurance_request(1, "model-99")],
    )
    assert values(run(serving.answer_from_saved_models, tables), "error") == [
        "unreadable_model"
    ]
    space = {
        "n_estimators": ("integers", 15, 20),
        "learning_rate": ("uniform", 0.3, 0.4),
    }
    with stopping_at("staged_trials", after_writes=1):
        run(training.insurance_cv_search_job, tables, trials=2, space=space)
    assert values(tables.read("staged_trials"), "staged_id") == list(range(9))
    with stopping_at("saved_models"):
        run(training.insurance_cv_search_job, tables, trials=2, space=space)
    assert values(tables.read("staged_trials"), "staged_id") == [0, 3, 4, 5, 6, 7, 8]

    report_df = run(training.insurance_cv_search_job, tables, trials=2, space=space)
    assert (
        values(report_df, "n_rows", "retained", "action")
        == [(300, True, "updated")] * 2
    )
    assert values(tables.read("staged_trials"), "experiment_name") == ["other"] * 4
    (saved_model,) = from_model_file(tables.read("saved_models")).collect()
    assert (saved_model.model_name, saved_model.flavor) == ("model-99", "trees")
    assert saved_model.val_mae == values(report_df, "val_mae")[0] < 2000
    (response,) = run(serving.answer_from_saved_models, tables).collect()
    assert response.error is None
    assert response.result == pytest.approx(250 * 40, rel=0.3)
