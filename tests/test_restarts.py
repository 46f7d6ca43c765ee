"""Test that stateful jobs neither lose nor duplicate data when interrupted or rerun."""

import pytest

from modelyard.operators.ingest import Baseline
from modelyard.plans import digits, experiments, forecasting, ingest, ingest_sql
from modelyard.sources import history
from modelyard.sources.warehouse import Warehouse
from tests import odd_tables as odd
from tests.support import (
    read_added_rows,
    assert_table_equal,
    write_source_table,
    run,
    run_duckdb_query,
    values,
)


def test_ingest_loads_and_quarantines_exactly_once(warehouse, stopping_at):
    malformed_page = odd.page(
        5,
        3,
        odd.START_TIME.date(),
        odd.make_page_body([odd.item(odd.START_TIME, "warm")] * 2),
    )
    tables = warehouse(
        weather_obs=[
            odd.make_observation(station, odd.hours_after_start(-1), 10.0)
            for station in (1, 2, 3)
        ],
        weather_pages=[
            *(
                odd.make_daily_page(day, 1, day, status=503 if day == 1 else 200)
                for day in range(3)
            ),
            odd.make_daily_page(4, 2, 0, ta="50.0"),
            malformed_page,
        ],
    )
    with stopping_at("weather_obs"):
        run(ingest.weather_ingest_job, tables)
    report = run(ingest.weather_ingest_job, tables)
    assert values(report, *report.columns) == [
        (1, 24, "loaded", odd.hours_after_start(23)),
        (2, 24, "drifted", odd.hours_after_start(-1)),
        (3, 0, "no_data", odd.hours_after_start(-1)),
    ]
    assert "loaded" not in values(run(ingest.weather_ingest_job, tables), "outcome")
    assert tables.read("weather_obs").count() == 3 + 24
    reasons = values(tables.read("quarantined_items"), "reason")
    assert reasons == ["drifted:tmp"] * 24 + ["unparsable:tmp"] * 2


@pytest.mark.parametrize("loads_per_refresh", [1, 2])
def test_condensed_history_matches_full_history_watermarks_and_drift(
    warehouse, odd_dir, monkeypatch, loads_per_refresh
):
    monkeypatch.setattr(history, "LOADS_PER_REFRESH", loads_per_refresh)
    tables = warehouse(odd_dir)
    report = run(ingest.weather_ingest_job, tables, incremental=True)
    assert_table_equal(
        report.toArrow(), run_duckdb_query(odd_dir, ingest_sql.WEATHER_INGEST_JOB)
    )

    batch_df = tables.read("weather_obs").where("hour(obs_time) < 6")
    full_baseline = Baseline(tables.read("weather_obs"))
    condensed_baseline = Baseline(history.condensed_history(tables))
    assert condensed_baseline.history.count() < full_baseline.history.count() / 5
    assert_table_equal(
        condensed_baseline.marks.toArrow(), full_baseline.marks.toArrow()
    )
    assert_table_equal(
        condensed_baseline.drift(batch_df, 0.1).toArrow(),
        full_baseline.drift(batch_df, 0.1).toArrow(),
    )


def test_item_after_failed_day_is_quarantined_and_later_loads_skip_source_history(
    warehouse, monkeypatch
):
    misdated_body = odd.make_page_body(
        [odd.item(odd.hours_after_start(23)), odd.item(odd.hours_after_start(60))]
    )
    tables = warehouse(
        weather_obs=[odd.make_observation(1, odd.hours_after_start(-1), 10.0)],
        weather_pages=[
            odd.page(0, 1, odd.START_TIME.date(), misdated_body),
            odd.make_daily_page(1, 1, 1, status=503),
        ],
    )
    assert values(run(ingest.weather_ingest_job, tables), "new_mark") == [
        odd.hours_after_start(23)
    ]
    assert values(tables.read("quarantined_items"), "reason") == ["beyond_failed_day"]
    assert (
        values(run(ingest.pending_days, tables), "req_day")[0]
        == odd.hours_after_start(24).date()
    )

    write_source_table(tables, "weather_pages", [odd.make_daily_page(2, 1, 1)])
    original_source = Warehouse.source
    opened_tables = []
    monkeypatch.setattr(
        Warehouse,
        "source",
        lambda *args: opened_tables.append(args[1]) or original_source(*args),
    )
    assert values(run(ingest.weather_ingest_job, tables), "new_mark") == [
        odd.hours_after_start(47)
    ]
    assert opened_tables == ["weather_pages"]


def test_forecast_job_trains_only_after_it_loads_new_data(warehouse, stopping_at):
    observations = [
        odd.make_observation(1, odd.hours_after_start(-1 - hour), 10.0)
        for hour in range(200)
    ]
    tables = warehouse(
        weather_obs=observations, weather_pages=[odd.make_daily_page(0, 1, 0)]
    )
    run(ingest.weather_ingest_job, tables)
    assert run(forecasting.weather_forecast_job, tables, trials=2).isEmpty()

    write_source_table(tables, "weather_pages", [odd.make_daily_page(1, 1, 1)])
    with stopping_at("best_model_data"):
        run(forecasting.weather_forecast_job, tables, trials=2)
    assert values(run(forecasting.weather_forecast_job, tables, trials=2), "trial") == [
        1,
        2,
    ]
    assert run(forecasting.weather_forecast_job, tables, trials=2).isEmpty()
    assert (
        tables.read("experiment_runs").count(),
        tables.read("weather_obs").count(),
    ) == (2, 248)

    for _ in range(2):
        run(forecasting.station_forecast_job, tables)
    (forecast_row,) = tables.read("station_forecasts").collect()
    assert (forecast_row.mark, forecast_row.forecast) == (
        odd.hours_after_start(47),
        pytest.approx([10.0] * 24),
    )


def test_late_arriving_better_trial_updates_saved_model(warehouse):
    trials = [odd.make_staged_trial(1, "a", 9.0), odd.make_staged_trial(2, "a", 1.0)]
    tables = warehouse(staged_trials=trials[:1])
    run(experiments.finalize_experiments, tables)
    write_source_table(tables, "staged_trials", trials)
    report = run(experiments.finalize_experiments, tables)
    assert values(report, "action", "val_mae", "purged") == [("updated", 1.0, 1)]


def test_append_observations_is_idempotent(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    first_report, second_report = (
        run(ingest.append_observations, tables) for _ in range(2)
    )
    assert set(values(second_report, "rows_appended")) == {0}
    assert values(first_report, "station_id", "rows_after") == values(
        second_report, "station_id", "rows_after"
    )


def test_gate_batch_routes_each_item_to_exactly_one_table(
    warehouse, odd_dir, stopping_at
):
    tables = warehouse(odd_dir)
    with stopping_at("accepted_items"):
        run(ingest.gate_batch, tables)
    verdicts_df = run(ingest.gate_batch, tables)
    for verdict in ("accepted", "quarantined"):
        routed_keys = values(
            verdicts_df.where(verdicts_df.verdict == verdict), "page_id", "item_pos"
        )
        assert (
            routed_keys
            == values(tables.read(f"{verdict}_items"), "page_id", "item_pos")
            != []
        )


def test_upload_is_registered_in_catalog_only_after_images_are_written(
    warehouse, odd_dir, stopping_at
):
    tables = warehouse(odd_dir)
    for table in ("dataset_images", "data_info"):
        with stopping_at(table):
            run(digits.register_dataset, tables)
        assert read_added_rows(tables, "data_info", "file_path").isEmpty()
    assert run(digits.register_dataset, tables).where("is_new").count() == 2
    assert run(digits.register_dataset, tables).where("is_new").isEmpty()
    published_df = tables.read("dataset_images")
    assert values(published_df, "file_path", "data_version", "label") == [
        ("new/train.csv", 4, 2)
    ]
    assert (
        "/exp_name=digits/data_version=4/split=train/" in published_df.inputFiles()[0]
    )
    assert values(tables.read("quarantined_lines"), "csv_line") == ["oops"]

    loaded_df = run(digits.load_dataset_version, tables, data_version=4)
    assert values(loaded_df, "split", "label", "pixels") == [("train", 2, [0] * 784)]
    assert loaded_df.inputFiles() == published_df.inputFiles()


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (experiments.promote_champions, "best_model_data"),
        (experiments.retain_top_k, "staged_trials"),
        (experiments.upsert_saved_models, "saved_models"),
        (experiments.finalize_experiments, "saved_models"),
    ],
)
def test_merge_matches_its_report_and_is_idempotent(warehouse, odd_dir, plan, table):
    tables = warehouse(odd_dir)
    report = run(plan, tables).toArrow()
    written = tables.read(table).toArrow()
    common_columns = [
        name for name in report.column_names if name in written.column_names
    ]
    assert_table_equal(written.select(common_columns), report.select(common_columns))
    run(plan, tables)
    assert_table_equal(tables.read(table).toArrow(), written)


@pytest.mark.parametrize("table", ["saved_models", "staged_trials"])
def test_interrupted_finalize_does_not_lose_best_trial(warehouse, stopping_at, table):
    tables = warehouse(
        staged_trials=[
            odd.make_staged_trial(1, "a", 9.0),
            odd.make_staged_trial(2, "a", 3.0),
        ]
    )
    with stopping_at(table):
        run(experiments.finalize_experiments, tables)
    assert tables.read("staged_trials").count() == 2
    run(experiments.finalize_experiments, tables)
    assert values(tables.read("saved_models"), "model_name", "val_mae") == [
        ("model-2", 3.0)
    ]
    assert tables.read("staged_trials").isEmpty()


def test_log_trial_runs_is_idempotent(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    for _ in range(2):
        run(experiments.log_trial_runs, tables)
    assert (
        tables.read("experiment_runs").count()
        == tables.source("experiment_runs").count() + 18
    )


def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir):
    windows_df = forecasting.multi_step_windows(spark, odd_dir)
    expected = windows_df.toArrow()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_table_equal(windows_df.toArrow(), expected)
