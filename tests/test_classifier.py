"""Tests for digit classifier training, checkpoint recovery and publishing on improvement."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from modelyard.models.format import Model
from modelyard.models.network import (
    Averaging,
    NetworkSettings,
    Training,
    TrainingSet,
    _adam_step,
    compute_loss_gradient,
)
from modelyard.plans import digit_training as training
from modelyard.plans import releases
from tests import odd_tables as odd
from tests.support import read_added_rows, get_data_dir, run, settings, values


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = NetworkSettings(l1=8, lr=0.1, batch_size=4)
    parameters = config.initial_state()[:-1].reshape(3, -1)[0].astype(float)
    inputs = rng.normal(size=(5, 784))
    labels = rng.integers(10, size=5)

    def compute_loss(params):
        logits, _ = Model(
            np.zeros(784), np.ones(784), layers=config.layers(params)
        ).apply(inputs)
        return np.mean(np.log(np.exp(logits).sum(axis=1)) - logits[range(5), labels])

    gradient = compute_loss_gradient(config, parameters, inputs, labels)
    for delta in rng.normal(0, 1e-8, (5, len(parameters))):
        central_diff = (
            compute_loss(parameters + delta) - compute_loss(parameters - delta)
        ) / 2
        assert gradient @ delta == pytest.approx(central_diff, rel=1e-4)


def test_decayed_adam_moments_flush_to_zero_without_changing_weights(monkeypatch):
    rng = np.random.default_rng(0)
    config = NetworkSettings(l1=8, lr=0.001, batch_size=4)
    inputs = rng.normal(size=(4, 784)).astype(np.float32)
    labels = np.arange(4)

    def train():
        state = config.initial_state()
        for step in range(1024):
            _adam_step(config, state, inputs * (step < 4), labels)
        return state[:-1].reshape(3, -1)

    parameters, momentum, _ = train()
    assert not config.layers(momentum)[0].weights.any()
    monkeypatch.setattr("modelyard.models.network._VANISHED", 0)
    np.testing.assert_array_equal(parameters, train()[0])


def test_later_epochs_do_not_reread_parsed_lines(spark, tmp_path):
    lines_df = spark.range(20).selectExpr(
        "id AS line_id",
        "if(id < 12, 'train', 'valid') AS split",
        "int(id % 10) AS label",
        "transform(sequence(1, 784), n -> smallint(pmod(hash(id, n), 256))) AS pixels",
        "string(NULL) AS error",
    )
    dataset = TrainingSet(lines_df, Averaging())
    trainer = Training(
        dataset, {1: NetworkSettings(l1=8, lr=0.1, batch_size=4)}, str(tmp_path)
    )
    trainer.run(1)
    dataset.lines, dataset.images = dataset.lines.limit(0), dataset.images.limit(0)
    trainer.run(2)
    first_report, second_report = trainer.reports
    assert sum(first_report.n_images) == sum(second_report.n_images) == 8
    assert first_report.loss != second_report.loss


def test_saved_model_classifies_held_out_digits(warehouse):
    tables = warehouse(get_data_dir("sf0.01"))
    pdf = run(training.fit_digit_classifier, tables).toPandas()
    probabilities = np.stack(pdf.probabilities)
    accuracy = (pdf.prediction == pdf.label).mean()
    assert accuracy >= 0.8
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)

    history_df = read_added_rows(tables, "trial_history", "trial_id")
    assert history_df.count() == 10 * 12
    final_metrics = dict(
        values(history_df.where("step = 10"), "metric", "metric_value")
    )
    loss = -np.log(probabilities[pdf.index, pdf.label]).mean()
    assert (final_metrics["accuracy"], final_metrics["loss"]) == pytest.approx(
        (accuracy, loss), rel=1e-4
    )


def test_resumed_training_equals_uninterrupted_training(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    resumed_df = run(training.resume_digit_training, tables, stop_after=2, epochs=4)
    uninterrupted_df = run(
        training.resume_digit_training, tables, stop_after=4, epochs=4
    )
    assert values(resumed_df, "attempt", "epoch") == [
        (1, 1),
        (1, 2),
        (2, 2),
        (2, 3),
        (2, 4),
    ]
    curve_cols = ("epoch", "loss", "accuracy")
    assert set(values(resumed_df, *curve_cols)) == set(
        values(uninterrupted_df, *curve_cols)
    )
    rerun_df = run(training.resume_digit_training, tables, stop_after=2, epochs=4)
    assert values(rerun_df, "attempt", *curve_cols) == values(
        resumed_df, "attempt", *curve_cols
    )


def test_model_depends_on_averaging_options_not_cluster_config(
    spark, warehouse, monkeypatch
):
    data_dir = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0)).data_dir

    def get_loss(averaging):
        return (
            training.digit_training_job(spark, data_dir, averaging=averaging)
            .first()
            .loss
        )

    expected = get_loss((3, 25))
    monkeypatch.setattr(SparkContext, "defaultParallelism", 7)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert get_loss((3, 25)) == pytest.approx(expected, rel=1e-6)
    assert get_loss((2, 100)) != pytest.approx(expected, rel=1e-4)


@pytest.fixture
def collected_states(spark, monkeypatch):
    """Record how many shard states each ``toArrow`` call collects to the driver."""
    dataframe_cls, counts = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        if "nonzero" in table.column_names:
            counts.append(
                sum(length > 100_000 for length in table["length"].to_pylist())
            )
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", spy_to_arrow)
    return counts


def test_search_collects_states_only_at_epoch_boundaries(warehouse, collected_states):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    run(training.tune_classifier_halving, tables, trials=2, averaging=(2, 40))
    assert sum(collected_states) == 2 * (2 + 7)


@pytest.mark.parametrize("shards", [2, 5])
def test_distributed_state_averaging_matches_local_averaging(
    spark, monkeypatch, tmp_path, shards
):
    monkeypatch.setattr("modelyard.models.network.LEGS_PER_PLAN", 2)
    lines_df = spark.range(4 * shards).selectExpr(
        "id AS line_id",
        "'train' AS split",
        "int(id % 10) AS label",
        "transform(sequence(1, 784), n -> smallint(pmod(hash(id, n), 256))) AS pixels",
        "string(NULL) AS error",
    )
    config = NetworkSettings(l1=8, lr=0.1, batch_size=64)
    trainer = Training(
        TrainingSet(lines_df, Averaging(shards, 1)), {1: config}, str(tmp_path)
    )
    trainer.run(1)

    partition_exprs = (
        "shiftrightunsigned(xxhash64(line_id), 62) leg",
        f"pmod(hash(line_id), {shards}) at",
    )
    expected = config.initial_state()
    for _, round_pdf in (
        lines_df.selectExpr("*", *partition_exprs).toPandas().groupby("leg")
    ):
        states = {
            shard_id: expected.copy() for shard_id in sorted(set(round_pdf["at"]))
        }
        for shard_id, shard_pdf in round_pdf.groupby("at"):
            inputs = (
                np.stack(shard_pdf.pixels).astype(np.float32) / 255 - 0.1307
            ) / 0.3081
            _adam_step(config, states[shard_id], inputs, shard_pdf.label.to_numpy())
        expected = np.float32(
            np.average(list(states.values()), 0, round_pdf.groupby("at").size())
        )
    for actual_layer, expected_layer in zip(
        trainer.model(trainer.reports[0]).layers, config.layers(expected)
    ):
        np.testing.assert_allclose(
            actual_layer.weights, expected_layer.weights, atol=1e-4
        )


def test_successive_halving_keeps_best_half_of_trials(warehouse):
    tables = warehouse(get_data_dir("sf0.01"))
    results_pdf = run(training.tune_classifier_halving, tables).toPandas()
    active_trials = set(range(1, 9))
    for _, rung_pdf in results_pdf.groupby("rung"):
        assert set(rung_pdf.trial) == active_trials
        assert rung_pdf.sort_values("place").loss.is_monotonic_increasing
        active_trials = set(rung_pdf.trial[rung_pdf.survives])
    assert results_pdf.groupby("rung").size().to_dict() == {1: 8, 2: 4, 4: 2, 8: 1}
    assert results_pdf.accuracy.iloc[-1] >= 0.7
    logged_df = read_added_rows(tables, "experiment_runs", "run_id").selectExpr(
        "metrics.loss"
    )
    assert values(logged_df, "loss") == sorted(results_pdf.groupby("trial").loss.last())


def test_improved_model_is_published_once_despite_interruptions(warehouse, stopping_at):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=9.0))
    for table_name, num_writes in (("training_checkpoints", 1), ("neighbor_index", 0)):
        with stopping_at(table_name, num_writes):
            run(training.digit_training_job, tables, trials=2, max_epochs=3)
    report_df = run(training.digit_training_job, tables, trials=2, max_epochs=3)

    outcome_cols = ("previous_loss", "improved", "index_rows", "promoted")
    assert set(values(report_df, *outcome_cols)) == {(9.0, True, 135, True)}
    assert values(report_df, "n_train", "n_valid") == [(0, 0)] + [(15, 5)] * 9
    assert values(report_df.where("acc_percentage IS NULL"), "label") == [9]
    runs_df = read_added_rows(tables, "experiment_runs", "run_id")
    assert values(runs_df, "model_type") == ["dense", "knn"]
    assert "train_color_avg_0" in runs_df.where("model_type = 'dense'").first().params
    assert values(tables.read("best_model_data"), "model_name") == [
        "digits",
        "digits_knn",
    ]
    assert values(tables.read("model_store"), "signature") == [(784, 10)]
    assert tables.read("neighbor_index").where("size(features) = 74").count() == 135
    assert values(tables.read("quarantined_lines"), "reason") == ["bad_width"]


def test_job_publishes_nothing_without_improvement(warehouse):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    report_df = run(training.digit_search_job, tables)
    assert set(values(report_df, "improved", "index_rows", "promoted")) == {
        (False, 0, False)
    }
    assert report_df.first().accuracy >= 0.7
    for name in ("experiment_runs", "best_model_data", "model_store", "neighbor_index"):
        assert tables.table(name).version() == 0


def test_csv_job_registers_and_trains_on_new_data_version(
    warehouse, tmp_path, stopping_at
):
    source_data = odd.make_striped_digit_tables(previous_loss=0.0)
    tables = warehouse(data_info=source_data["data_info"])
    paths = {}
    for split in ("train", "valid"):
        lines = [
            row["csv_line"]
            for row in source_data["digit_lines"]
            if row["file_path"] == split
        ]
        paths[split] = str(tmp_path / f"{split}.csv")
        Path(paths[split]).write_text("\n".join(["label,px0", *lines]))
    with stopping_at("quarantined_lines"):
        run(training.train_from_csv_job, tables, **paths)
    assert read_added_rows(tables, "data_info", "file_path").isEmpty()

    for _ in range(2):
        report_pdf = run(training.train_from_csv_job, tables, **paths).toPandas()
    assert set(report_pdf.data_version) == {4}
    assert report_pdf[["n_train", "n_valid"]].sum().tolist() == [135, 45]
    assert report_pdf.n_correct.sum() >= 0.8 * 45
    pixel_rows = [row["csv_line"].split(",")[1:] for row in source_data["digit_lines"]]
    assert report_pdf.pixel_sum.sum() == sum(
        int(pixel) for pixels in pixel_rows for pixel in pixels
    )
    assert (
        dict(
            values(
                read_added_rows(tables, "data_info", "file_path"), "split", "file_path"
            )
        )
        == paths
    )
    assert tables.read("experiment_runs").first().params["data_version"] == "4"
    (malformed_row,) = tables.read("quarantined_lines").collect()
    assert (malformed_row.file_path[-9:], malformed_row.reason) == (
        "train.csv",
        "bad_width",
    )


def test_training_job_collects_states_once_per_trial_shard_and_epoch(
    warehouse, collected_states
):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    run(training.digit_training_job, tables, trials=2, averaging=(2, 12))
    assert sum(collected_states) == 2 * 2


def test_release_job_collects_states_once_per_epoch(
    warehouse, collected_states, monkeypatch
):
    monkeypatch.setattr(training, "Averaging", lambda *_: Averaging(2, 40))
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    run(releases.digit_release_job, tables, trials=1, max_epochs=1)
    assert sum(collected_states) == 2


def test_training_from_csv_collects_states_once_per_epoch(
    warehouse, collected_states, tmp_path
):
    source_data = odd.make_striped_digit_tables(previous_loss=0.0)
    paths = {}
    for split in ("train", "valid"):
        lines = [
            row["csv_line"]
            for row in source_data["digit_lines"]
            if row["file_path"] == split
        ]
        paths[split] = str(tmp_path / f"{split}.csv")
        Path(paths[split]).write_text("\n".join(lines))
    run(training.train_from_csv_job, warehouse(), **paths, epochs=1, averaging=(2, 40))
    assert sum(collected_states) == 2


def test_single_fit_collects_states_once_per_epoch(warehouse, collected_states):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    run(training.fit_digit_classifier, tables, epochs=1, averaging=(2, 40))
    assert sum(collected_states) == 2


def test_resumed_training_collects_states_once_per_epoch(warehouse, collected_states):
    tables = warehouse(**odd.make_striped_digit_tables(previous_loss=0.0))
    run(
        training.resume_digit_training,
        tables,
        stop_after=1,
        epochs=2,
        averaging=(2, 40),
    )
    assert sum(collected_states) == 2 * 2
