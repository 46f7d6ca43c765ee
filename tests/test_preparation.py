"""Tests for random splits, feature pipelines, sketches, expectations and search spaces."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import drift, profiling, search_space, splits
from modelyard.operators.features import FeaturePipeline, LabelEncoder
from modelyard.plans import policies, quality
from modelyard.plans.experiments import SAMPLED_SPACE
from modelyard.schemas import POLICY_CATEGORICAL_FEATURES
from tests.support import get_data_dir, get_physical_plan, read_source_rows, values


@pytest.mark.parametrize("n", [0, 1, 15, 20_003])
def test_splits_have_exact_sizes(spark, n):
    rows = splits.with_folds(splits.with_holdout(spark.range(n), "id"), "id").collect()
    assert sum(row.split == "holdout" for row in rows) == -(-n // 5)
    assert Counter(row.fold for row in rows) == Counter(
        position % 5 for position in range(n)
    )


def test_coarser_histograms_produce_same_split(spark, monkeypatch):
    expected = values(splits.with_folds(spark.range(999), "id"), "id", "fold")
    monkeypatch.setattr(splits, "_BITS_PER_PASS", 3)
    assert values(splits.with_folds(spark.range(999), "id"), "id", "fold") == expected


def test_split_depends_only_on_seed_and_ids(spark):
    ids_df = spark.range(500)

    def assign_folds(df, seed):
        return values(splits.with_folds(df, "id", seed=seed), "id", "fold")

    assert (
        assign_folds(ids_df, 1)
        == assign_folds(ids_df.orderBy(F.desc("id")).repartition(3), 1)
        != assign_folds(ids_df, 2)
    )


def test_policy_splits_ignore_id_order_and_need_no_shuffle(spark):
    split_df = policies.holdout_split(spark, get_data_dir("sf0.01"))
    is_holdout = [
        split == "holdout" for _, split in values(split_df, "policy_id", "split")
    ]
    folds_df = policies.kfold_assign(spark, get_data_dir("sf0.01"))
    folds = [fold for _, fold in values(folds_df, "policy_id", "fold")]
    expected_fraction = pytest.approx(0.2, abs=3 / math.sqrt(len(is_holdout)))
    assert np.mean(is_holdout[: len(is_holdout) // 2]) == expected_fraction
    assert np.mean(np.diff(folds) == 0) == expected_fraction
    assert "Exchange" not in get_physical_plan(split_df) + get_physical_plan(folds_df)


def test_label_encoder_encodes_numbers_in_numeric_order(spark):
    df = spark.createDataFrame([(10,), (2,), (1,), (2,)], "n int")
    encoded_df = LabelEncoder.fit(df, ["n"]).transform(df, "_code")
    assert values(encoded_df, "n", "n_code") == [(1, 0), (2, 1), (2, 1), (10, 2)]


def test_saved_feature_pipeline_transforms_new_rows(spark, tmp_path):
    schema = "word string, size int, same int"
    train_df = spark.createDataFrame([("b", 1, 7), ("a", 2, 7), ("b", 3, 7)], schema)
    steps = [("encode", ["word"]), ("scale", ["size", "same"])]
    FeaturePipeline.fit(train_df, steps).save(spark, str(tmp_path))

    new_df = spark.createDataFrame([("b", 3, 8), ("c", None, None)], schema)
    seen_row, unseen_row = (
        FeaturePipeline.load(spark, str(tmp_path)).transform(new_df).collect()
    )
    assert (seen_row.word, seen_row.size, seen_row.same) == (
        1,
        pytest.approx(1.224745),
        0.0,
    )
    assert set(unseen_row) == {None}


def test_unknown_transformation_is_rejected(spark):
    with pytest.raises(ValueError, match="whiten"):
        FeaturePipeline.fit(spark.range(1), [("scale", ["id"]), ("whiten", ["id"])])


def test_approximate_deciles_and_distinct_counts_are_within_tolerance(spark, odd_dir):
    for data_dir in (odd_dir, get_data_dir("sf0.01")):
        observations, deciles_df = read_source_rows(
            data_dir, "weather_obs"
        ), quality.profile_approx(spark, data_dir)
        for measure, rows in deciles_df.toPandas().groupby("measure"):
            exact = np.array([row[measure] for row in observations], float)
            exact = np.sort(exact[np.isfinite(exact)])
            target_rank = len(exact) * rows.decile / 10
            tolerance = 0.001 * len(exact) + 1
            assert sorted(rows.decile) == list(range(1, 10))
            assert set(rows.n) == {len(exact)}
            assert all(
                np.searchsorted(exact, rows.estimate, "left") + 1
                <= target_rank + tolerance
            )
            assert all(
                np.searchsorted(exact, rows.estimate, "right")
                >= target_rank - tolerance
            )
            assert rows.approx_distinct.iloc[0] == pytest.approx(
                len(set(exact)), rel=0.05, abs=2
            )


def test_detects_every_kind_of_expectation_violation(spark):
    baseline_df = spark.createDataFrame(
        [("a", 1.0, 1, 1)], "word string, size double, n int, gone int"
    )
    batch_df = spark.createDataFrame(
        [("a", math.nan, "1", 0), ("A", 2.0, "1", 0), (None, 3.0, "1", 0)],
        "word string, size double, n string, extra int",
    )
    expectations = profiling.infer_expectations(
        baseline_df, baseline_df.columns, max_domain=5
    )
    assert profiling.expectation_anomalies(baseline_df, expectations).isEmpty()
    anomalies_df = profiling.expectation_anomalies(batch_df, expectations)
    assert values(anomalies_df, "column_name", "kind", "n_rows") == [
        ("extra", "new_column", 3),
        ("gone", "missing_column", 3),
        ("n", "wrong_type", 3),
        ("size", "unexpected_null", 1),
        ("word", "out_of_domain", 1),
        ("word", "unexpected_null", 1),
    ]


def test_policy_anomalies_match_python_reference(spark):
    data_dir = get_data_dir("sf0.01")
    split_by_id = dict(
        values(policies.holdout_split(spark, data_dir), "policy_id", "split")
    )
    rows = read_source_rows(data_dir, "insurance_policies")

    def is_missing(value):
        return value is None or isinstance(value, float) and not math.isfinite(value)

    complete_rows = [row for row in rows if not any(map(is_missing, row.values()))]
    train_rows = [
        row for row in complete_rows if split_by_id[row["policy_id"]] == "train"
    ]
    domains = {
        name: {row[name] for row in train_rows} for name in POLICY_CATEGORICAL_FEATURES
    }
    expected = Counter(
        (name, "unexpected_null" if is_missing(value) else "out_of_domain")
        for row in rows
        if split_by_id[row["policy_id"]] == "holdout"
        for name, value in row.items()
        if is_missing(value) or value not in domains.get(name, {value})
    )
    anomalies = quality.expectation_anomalies(spark, data_dir).collect()
    assert {(name, kind): n for name, kind, n in anomalies} == expected


def test_to_weighted_values_aggregates_each_measure_separately(spark):
    df = spark.createDataFrame(
        [(1, 2.0, 5.0), (1, 2.0, None), (1, 3.0, 5.0)],
        "station int, a double, b double",
    )
    weighted_df = drift.to_weighted_values(df, ["station"], ["a", "b"])
    assert set(re.findall(r"Keys \[(\d+)\]", get_physical_plan(weighted_df))) == {"2"}
    expected = [
        (1, 2.0, None, 2),
        (1, 3.0, None, 1),
        (1, None, 5.0, 2),
        (1, None, None, 1),
    ]
    assert Counter(map(tuple, weighted_df.collect())) == Counter(expected)


def test_categorical_drift_includes_codes_from_baseline_and_batch(spark):
    baseline_df = spark.createDataFrame(
        [("f", "a", 2), ("f", "b", 2)], "feature string, code string, n long"
    )
    batches_df = spark.createDataFrame(
        [
            (1, "f", "a", 3),
            (1, "f", "c", 1),
            (2, "f", "a", 5),
            (2, "f", "b", 5),
            (2, "g", "a", 1),
        ],
        "day int, feature string, code string, n long",
    )
    distances_df = drift.categorical_drift(baseline_df, batches_df, ["day"], 0.01)
    assert values(distances_df, "day", "feature", "distance", "drifted") == [
        (1, "f", 0.5, True),
        (2, "f", 0.0, False),
        (2, "g", None, False),
    ]


def test_unknown_parameters_and_distributions_are_rejected(spark):
    with pytest.raises(ValueError, match="gamma"):
        search_space.override_space(SAMPLED_SPACE, {"gamma": ["constant", 1]})
    with pytest.raises(ValueError, match="normal"):
        search_space.sample_trial_settings(
            spark, "any", {"eta": ["normal", 0, 1]}, 1, seed=0
        )


def test_sampled_hyperparameters_follow_their_distributions(spark):
    experiments_df = spark.range(300).selectExpr("string(id) AS experiment")
    samples = search_space.sample_trials(
        experiments_df, SAMPLED_SPACE, 10, seed=42
    ).toPandas()
    expected_cdfs = {
        "max_depth": lambda x: x / 8,
        "min_child_weight": lambda x: x / 3,
        "subsample": lambda x: 2 * x - 1,
        "eta": lambda x: (np.log10(x) + 4) / 3,
        "l1": lambda x: x / 256,
    }
    for name, cdf in expected_cdfs.items():
        empirical_cdf = samples[name].rank(method="max", pct=True)
        assert (empirical_cdf - cdf(samples[name])).abs().max() < 2.5 / math.sqrt(
            len(samples)
        )
    trial_settings = search_space.sample_trial_settings(
        spark, "17", SAMPLED_SPACE, 3, seed=42
    )
    assert (
        trial_settings[3]["eta"]
        == samples.query("experiment == '17' and trial == 3").eta.item()
    )
