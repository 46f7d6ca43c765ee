"""Training and tuning the digit classifier."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import argmax, pixel_sum, softmax
from modelyard.models import network, registry, similarity
from modelyard.models.format import models_to_dataframe
from modelyard.models.network import (
    Averaging,
    NetworkSettings,
    EpochReport,
    Training,
    TrainingSet,
)
from modelyard.models.tracking import HyperparameterSearch, Trial, nulls_last_key
from modelyard.operators import metrics
from modelyard.operators.search_space import (
    SearchSpace,
    override_space,
    sample_trial_settings,
)
from modelyard.runtime import create_local_df
from modelyard.schemas import NUM_DIGIT_CLASSES
from modelyard.sources import datasets
from modelyard.sources.datasets import DATA_VERSION
from modelyard.sources.requests import DIGITS_ENDPOINT
from modelyard.sources.warehouse import Warehouse

CLASSIFIER_SPACE = {
    "l1": ("powers_of_two", 7, 8),
    "lr": ("log_uniform", 1e-4, 1e-1),
    "batch_size": ("choice", 64, 128, 256),
}
DEFAULT_SETTINGS = NetworkSettings(l1=128, lr=0.015, batch_size=64, seed=42)
RUNGS = (1, 2, 4, 8)
# Raise the shard count to match the available training cores; no other cluster tuning is needed.
AVERAGING = Averaging()

_RESUME_REPORT = """attempt int, epoch int, n_train bigint, n_valid bigint, loss double,
    accuracy double"""
_HALVING_REPORT = """rung int, place int, trial int, l1 int, lr double, batch_size int,
    n_valid bigint, loss double, accuracy double, survives boolean"""
_JOB_REPORT = """label int, n_train bigint, n_valid bigint, acc_percentage double, loss double,
    accuracy double, previous_loss double, improved boolean, index_rows bigint, promoted boolean"""
_CSV_REPORT = """label int, data_version int, n_train bigint, n_valid bigint, pixel_sum bigint,
    n_correct bigint"""


def _prepare_search(
    tables: Warehouse,
    experiment: str,
    data_version: int,
    averaging: Sequence[int],
    **options: Any,
) -> tuple[HyperparameterSearch, TrainingSet]:
    """Create a hyperparameter search and load its training set.

    The search ID includes the data fingerprint, so changed data starts a new search.
    """
    options |= {
        "data": (
            data_version,
            datasets.get_version_fingerprint(tables, experiment, data_version),
        ),
        "averaging": averaging,
    }
    lines_df = datasets.read_version_lines(tables, experiment, data_version)
    search = HyperparameterSearch(tables, experiment, "loss", None, **options)
    return search, TrainingSet(lines_df, Averaging(*averaging))


def _create_training(
    search: HyperparameterSearch,
    data: TrainingSet,
    trials: Mapping[int, NetworkSettings],
) -> Training:
    return Training(data, trials, search.tables.path("training_checkpoints", search.id))


def _sample_trial_settings(
    spark: SparkSession,
    experiment: str,
    space: SearchSpace | None,
    trials: int,
    seed: int,
) -> dict[int, NetworkSettings]:
    samples = sample_trial_settings(
        spark, experiment, override_space(CLASSIFIER_SPACE, space), trials, seed
    )
    return {
        trial: NetworkSettings(**params, seed=seed + trial)
        for trial, params in samples.items()
    }


def _build_run_params(settings: NetworkSettings, data_version: int) -> dict[str, Any]:
    hyperparams = {name: getattr(settings, name) for name in CLASSIFIER_SPACE}
    return hyperparams | {"data_version": data_version}


def _log_epochs(search: HyperparameterSearch, training: Training) -> None:
    rows = [
        {"trial": r.trial, "step": r.epoch, **r.metrics()} for r in training.reports
    ]
    metric_names = list(training.reports[0].metrics())
    schema = ", ".join(
        [
            "trial int, fold int, step int",
            *(f"`{name}` double" for name in metric_names),
        ]
    )
    search.log_steps(
        create_local_df(search.tables.spark, rows, schema).coalesce(1), metric_names
    )


def fit_digit_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
    epochs: int = 10,
    averaging: Sequence[int] = AVERAGING,
) -> DataFrame:
    """Train and save the digit classifier, then score the validation set with the reloaded model.

    Validation loss, accuracy and per-class accuracy for each epoch are logged to the trial history.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    search, data = _prepare_search(
        tables, experiment, data_version, averaging, epochs=epochs
    )
    training = _create_training(search, data, {1: DEFAULT_SETTINGS})
    training.run(epochs)
    _log_epochs(search, training)

    run_id = search.run_id(1)
    model_df = models_to_dataframe(
        spark, {run_id: training.model(training.last_reports()[1])}
    )
    registry.save_models(tables, model_df)
    classifier = registry.load_models(tables, run_id)
    scored_df = classifier.score(
        classifier.each(data.images.where("split = 'valid'")), "pixels"
    )
    return scored_df.withColumn("probabilities", softmax("output")).select(
        "line_id", "label", argmax("probabilities").alias("prediction"), "probabilities"
    )


def train_from_csv_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train: str | None = None,
    valid: str | None = None,
    experiment: str = DIGITS_ENDPOINT,
    origin: str = "csv",
    epochs: int = 10,
    averaging: Sequence[int] = AVERAGING,
) -> DataFrame:
    """Ingest CSV files as a new data version, then train the classifier on it and save the model.

    ``train`` and ``valid`` are file or directory paths, defaulting to ``train`` and ``valid`` under
    ``data_dir``. Malformed lines are quarantined. Returns image and correct prediction counts per
    class.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    input_paths = (train or f"{data_dir}/train", valid or f"{data_dir}/valid")
    data_version = datasets.publish_csv(tables, experiment, origin, *input_paths)
    search, data = _prepare_search(
        tables, experiment, data_version, averaging, epochs=epochs
    )
    training = _create_training(search, data, {1: DEFAULT_SETTINGS})
    training.run(epochs)
    _log_epochs(search, training)
    last_report = training.last_reports()[1]
    trial = Trial(
        1,
        _build_run_params(DEFAULT_SETTINGS, data_version),
        last_report.metrics(),
        training.model(last_report),
    )
    search.save([trial])
    search.log([trial], "dense")

    totals_df = data.images.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.sum(pixel_sum("pixels").cast("bigint")).alias("pixel_sum"),
    )
    totals_by_label = {row.label: row.asDict() for row in totals_df.collect()}
    rows = [
        {"label": label, "data_version": data_version, "n_train": 0, "pixel_sum": 0}
        | {
            "n_valid": last_report.n_images[label],
            "n_correct": last_report.n_correct[label],
        }
        | totals_by_label.get(label, {})
        for label in range(NUM_DIGIT_CLASSES)
    ]
    return create_local_df(spark, rows, _CSV_REPORT)


def resume_digit_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
    stop_after: int = 5,
    epochs: int = 10,
    averaging: Sequence[int] = AVERAGING,
) -> DataFrame:
    """Train for ``stop_after`` epochs, then resume from the checkpoints in a second attempt.

    The attempts share only the data and checkpoints. The second attempt reports the restored
    model's validation metrics before continuing, to show that no state was lost.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    search_options = {"stop_after": stop_after, "epochs": epochs}
    search, data = _prepare_search(
        tables, experiment, data_version, averaging, **search_options
    )

    first_attempt = _create_training(search, data, {1: DEFAULT_SETTINGS})
    first_attempt.run(stop_after)
    second_attempt = _create_training(search, data, {1: DEFAULT_SETTINGS})
    restored_reports = second_attempt.validate(stop_after)
    second_attempt.run(epochs)

    reports_by_attempt = {
        1: first_attempt.reports[:stop_after],
        2: restored_reports + second_attempt.reports[stop_after:],
    }
    split_sizes = {"n_train": data.n_train, "n_valid": data.n_valid}
    rows = [
        {"attempt": attempt, "epoch": report.epoch, **split_sizes, **report.metrics()}
        for attempt, reports in reports_by_attempt.items()
        for report in reports
    ]
    return create_local_df(spark, rows, _RESUME_REPORT)


def tune_classifier_halving(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
    trials: int = 8,
    space: SearchSpace | None = None,
    seed: int = 42,
    averaging: Sequence[int] = AVERAGING,
) -> DataFrame:
    """Tune hyperparameters with successive halving, keeping the top half of trials at each rung.

    Every trial is logged as a run with its final metrics. Returns the trial ranking at each rung.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    settings = _sample_trial_settings(spark, experiment, space, trials, seed)
    search, data = _prepare_search(
        tables, experiment, data_version, averaging, trials=settings
    )
    training = _create_training(search, data, settings)
    training.run(RUNGS[-1], RUNGS)
    finished_trials = [
        Trial(trial, _build_run_params(settings[trial], data_version), report.metrics())
        for trial, report in training.last_reports().items()
    ]
    search.log(finished_trials, "dense")

    rows = []
    for rung in RUNGS:
        ranked_reports = network.rank_reports(training.reports, rung)
        rows += [
            {
                "rung": rung,
                "place": rank,
                "trial": report.trial,
                "n_valid": data.n_valid,
            }
            | {"survives": report in network.select_top_half(ranked_reports)}
            | vars(settings[report.trial])
            | report.metrics()
            for rank, report in enumerate(ranked_reports, 1)
        ]
    return create_local_df(spark, rows, _HALVING_REPORT)


def digit_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
    trials: int = 1,
    max_epochs: int = 1,
    space: SearchSpace | None = None,
    seed: int = 42,
    averaging: Sequence[int] = AVERAGING,
) -> DataFrame:
    """Tune the digit classifier on a data version and publish it only if the loss improves.

    On improvement, log the run with the per-class mean pixel intensity, save the model, merge it
    into the champion registry and rebuild the neighbour index. Otherwise none of these change.
    A restarted job resumes from the last completed epoch. Returns one row per class.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    return tune(
        tables, experiment, data_version, trials, max_epochs, space, seed, averaging
    )[1]


def tune(
    tables: Warehouse,
    experiment: str,
    data_version: int,
    trials: int,
    max_epochs: int,
    space: SearchSpace | None = None,
    seed: int = 42,
    averaging: Sequence[int] = AVERAGING,
) -> tuple[HyperparameterSearch, DataFrame]:
    """Implement :func:`digit_training_job`, returning both the search and the per-class report."""
    spark = tables.spark
    settings = _sample_trial_settings(spark, experiment, space, trials, seed)
    search_options = {"trials": settings, "epochs": max_epochs}
    search, data = _prepare_search(
        tables, experiment, data_version, averaging, **search_options
    )
    datasets.quarantine_malformed(tables, data.lines)
    training = _create_training(search, data, settings)
    training.run(max_epochs, RUNGS)
    best_report = min(
        training.last_reports().values(), key=lambda report: nulls_last_key(report.loss)
    )

    intensity_df = metrics.mean_intensity(
        metrics.with_brightness(data.images), ["split", "label"]
    )
    class_stats = intensity_df.collect()
    previous_loss = search.previous_best()
    improved = nulls_last_key(best_report.loss) < nulls_last_key(previous_loss)
    action = None
    if improved:
        intensity_params = {
            f"{row.split}_color_avg_{row.label}": row.color_avg for row in class_stats
        }
        params = (
            _build_run_params(settings[best_report.trial], data_version)
            | intensity_params
        )
        action = search.record(
            [
                Trial(
                    best_report.trial,
                    params,
                    best_report.metrics(),
                    training.model(best_report),
                )
            ]
        )
        classifier = registry.load_models(tables, search.run_id(best_report.trial))
        train = data.images.where(F.col("split") == "train")
        similarity.publish_index(tables, classifier, train, experiment, data_version)

    outcome = {
        "previous_loss": previous_loss,
        "improved": improved,
        "index_rows": data.n_train if improved else 0,
        "promoted": action in ("inserted", "updated"),
    }
    n_train = {row.label: row.n_images for row in class_stats if row.split == "train"}
    rows = [
        _build_class_report_row(best_report, label, n_train) | outcome
        for label in range(NUM_DIGIT_CLASSES)
    ]
    return search, create_local_df(spark, rows, _JOB_REPORT)


def _build_class_report_row(
    report: EpochReport, label: int, n_train: Mapping[int, int]
) -> dict[str, Any]:
    return {
        "label": label,
        "n_train": n_train.get(label, 0),
        "n_valid": report.n_images[label],
        "acc_percentage": report.class_percentage(label),
        "loss": report.loss,
        "accuracy": report.accuracy,
    }


def digit_search_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the digit training job with a full search budget: four trials of up to ten epochs."""
    return digit_training_job(spark, data_dir, output_dir, trials=4, max_epochs=10)
