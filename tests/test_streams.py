"""Test that streams produce the same tables regardless of arrival order and restarts."""

import pytest
from pyspark.sql import functions as F

from modelyard.plans import ingest, streams, streams_sql
from modelyard.streaming import landing
from tests import odd_tables as odd
from tests.support import (
    assert_table_equal,
    write_source_table,
    run,
    run_duckdb_query,
    values,
)

LAST_WRITTEN_TABLES = {
    "weather_ingest_stream": "streamed_history",
    "weather_profile_stream": "weather_profile",
    "score_request_stream": "answers",
    "model_swap_stream": "answers",
    "champion_stream": "best_model_data",
    "staged_top_k_stream": "top_trials",
    "trial_progress_stream": "streamed_reports",
}


def _make_out_of_order_schedule(rows, _arrival, count):
    row_hash = F.xxhash64(F.to_json(F.struct(*rows.columns)))
    return landing.ArrivalSchedule(count, F.pmod(row_hash, F.lit(count)))


@pytest.mark.parametrize("name", LAST_WRITTEN_TABLES)
def test_stream_matches_sql_after_out_of_order_arrival_and_restart(
    warehouse, odd_dir, stopping_at, monkeypatch, name
):
    monkeypatch.setattr(landing, "arrival_waves", _make_out_of_order_schedule)
    tables = warehouse(odd_dir)
    plan = getattr(streams, name)
    with stopping_at(LAST_WRITTEN_TABLES[name], after_writes=1):
        run(plan, tables)
    expected = run_duckdb_query(odd_dir, getattr(streams_sql, name.upper()))
    assert_table_equal(run(plan, tables).toArrow(), expected)


@pytest.mark.parametrize(
    "name", ["weather_ingest_stream", "score_request_stream", "staged_top_k_stream"]
)
def test_micro_batch_replay_is_idempotent(warehouse, odd_dir, monkeypatch, name):
    original_foreach_batch = landing.DataStreamWriter.foreachBatch

    def foreach_batch_twice(writer, handler):
        return original_foreach_batch(
            writer, lambda *args: [handler(*args), handler(*args)]
        )

    monkeypatch.setattr(landing.DataStreamWriter, "foreachBatch", foreach_batch_twice)
    result_df = run(getattr(streams, name), warehouse(odd_dir), batches=1)
    assert_table_equal(
        result_df.toArrow(),
        run_duckdb_query(odd_dir, getattr(streams_sql, name.upper())),
    )


@pytest.mark.parametrize("layout", ["folder", "file"])
def test_late_arriving_pages_are_streamed_into_shared_history(
    warehouse, tmp_path, layout
):
    tables = warehouse(str(tmp_path / "data"))
    write_source_table(
        tables, "weather_obs", [odd.make_observation(1, odd.hours_after_start(-1), 0.0)]
    )
    pages = [
        odd.make_daily_page(5, 1, 0, "5"),
        odd.make_daily_page(6, 1, 1, "6"),
        odd.make_daily_page(4, 1, 0, "4"),
    ]
    for start, stop in ((0, 1), (1, 3)):
        if layout == "folder":
            write_source_table(
                tables, "weather_pages", pages[start:stop], f"part-{start}.parquet"
            )
        else:
            write_source_table(tables, "weather_pages", pages[:stop])
        added_df = run(streams.weather_ingest_stream, tables, batches=1)
    assert values(added_df, "tmp") == [4.0] * 24 + [6.0] * 24
    assert values(tables.read("weather_obs"), "tmp") == [0.0, *values(added_df, "tmp")]
    assert values(run(ingest.high_water_marks, tables), "mark") == [
        odd.hours_after_start(47)
    ]
    assert (tmp_path / "output" / "landing").exists() == (layout == "file")


def test_directory_source_is_streamed_in_multiple_micro_batches(warehouse, tmp_path):
    tables = warehouse(str(tmp_path / "data"))
    for n in range(4):
        write_source_table(
            tables,
            "staged_trials",
            [odd.make_staged_trial(n, "a", -n)],
            f"part-{n}.parquet",
        )
    assert values(run(streams.staged_top_k_stream, tables, batches=2), "staged_id") == [
        1,
        2,
        3,
    ]
    assert tables.table("top_trials").version() >= 2


def test_unreadable_pages_and_invalid_items_are_quarantined(warehouse):
    day = odd.START_TIME.date()
    malformed_body = odd.make_page_body([odd.item(odd.START_TIME, hm="wet")])
    responses = [
        (None, None),
        (malformed_body, 500),
        ("<html>", 200),
        (malformed_body, 200),
    ]
    pages = [odd.page(n, 1, day, *response) for n, response in enumerate(responses)]
    tables = warehouse(weather_pages=pages)
    assert run(streams.weather_ingest_stream, tables, batches=1).isEmpty()
    reasons = values(tables.read("quarantined_pages"), "page_id", "reason")
    assert reasons == [(0, "no_reply"), (1, "error_status"), (2, "bad_body")]
    assert values(tables.read("quarantined_items"), "page_id", "reason") == [
        (3, "unparsable:rh")
    ]


def test_gated_stream_retries_deferred_days(warehouse, stopping_at):
    first_batch = [
        odd.make_daily_page(0, 1, 0, status=503),
        odd.make_daily_page(1, 1, 1),
        odd.make_daily_page(2, 2, 0, "50"),
    ]
    second_batch = [odd.make_daily_page(100, 1, 0)]
    third_batch = [
        odd.make_daily_page(200, 2, 0),
        odd.make_daily_page(201, 1, 2, "-40.0"),
    ]
    tables = warehouse(
        weather_obs=[
            odd.make_observation(station, odd.hours_after_start(-1), 10.0)
            for station in (1, 2)
        ],
        weather_pages=first_batch + second_batch + third_batch,
    )
    with stopping_at("weather_obs", after_writes=1):
        run(streams.weather_gated_stream, tables)
    log_df = run(streams.weather_gated_stream, tables)
    assert values(log_df, "batch_id", "station_id", "batch_rows", "outcome") == [
        (0, 1, 0, "no_data"),
        (0, 2, 24, "drifted"),
        (1, 1, 48, "loaded"),
        (1, 2, 24, "drifted"),
        (2, 1, 24, "drifted"),
        (2, 2, 24, "loaded"),
    ]
    assert values(tables.read("weather_obs"), "tmp") == [10.0] * (2 + 48 + 24)
    assert tables.read("quarantined_items").count() == 48
