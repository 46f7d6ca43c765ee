"""Tests for CSV directories, user-supplied SQL, partitioned JDBC reads, API pages and the CLI."""

import json
import random
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from modelyard import cli
from modelyard.plans import digits, forecasting, ingest, policies, quality, serving
from modelyard.sources import database
from tests import odd_tables as odd
from tests.support import get_physical_plan, run, values


def test_csv_directory_is_read_in_order(warehouse, tmp_path):
    pixels = odd.image(random.Random(0), 3)
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        f"label,px0\r\n{odd.csv_line(3, *pixels)}\r\n1,2\r\n"
    )
    (csv_dir / "b.csv").write_text(f"label,px0\n\n{odd.csv_line(4, *pixels)}")
    tables = warehouse()
    for _ in range(2):
        rows = (
            run(digits.read_digit_csv, tables, csv_dir=str(csv_dir))
            .orderBy("line_id")
            .collect()
        )
    assert [(row.file_path[-5:], row.label, row.error) for row in rows] == [
        ("a.csv", 3, None),
        ("a.csv", None, "bad_width"),
        ("b.csv", None, "empty"),
        ("b.csv", 4, None),
    ]
    assert rows[0].pixels == pixels
    quarantined_df = tables.read("quarantined_lines")
    assert values(quarantined_df, "csv_line", "reason") == [
        ("", "empty"),
        ("1,2", "bad_width"),
    ]


def test_query_parameters_prevent_sql_injection(spark, odd_dir):
    # Synthetic SQL injection payload.
    assert policies.extract_by_query(spark, odd_dir, smoker="no' OR '1' = '1").isEmpty()


def test_extract_runs_custom_query_and_leaves_no_temp_view(spark, odd_dir):
    statement = """WITH old AS (SELECT * FROM insurance_policies WHERE age > :age)
        SELECT age, '{x}' AS braces FROM old -- a comment"""
    extracted_df = policies.extract_policies(
        spark, odd_dir, statement=statement, parameters={"age": 100}
    )
    assert values(extracted_df, "age", "braces") == [(999, "{x}")]
    assert not spark.catalog.tableExists("insurance_policies")


def test_filters_and_projections_are_pushed_down(spark, odd_dir):
    assert "GreaterThanOrEqual(age,30)" in get_physical_plan(
        policies.extract_by_query(spark, odd_dir)
    )
    assert "In(file_path" in get_physical_plan(
        digits.load_dataset_version(spark, odd_dir)
    )
    time_slice_plan = get_physical_plan(
        ingest.time_slice(spark, odd_dir, before="2021-09-01")
    )
    assert (
        "GreaterThan(obs_time,2020-12-31T23:00), LessThan(obs_time,2021-09-01T00:00)"
        in time_slice_plan
    )
    assert (
        "struct<station_id:bigint,obs_time:timestamp_ntz,tmp:double>" in time_slice_plan
    )


def test_jdbc_append_reads_in_range_partitions_and_skips_existing_keys(spark):
    existing_df = spark.createDataFrame(
        [(n,) for n in (None, -3, 0, 4, 5, 96)], "id bigint"
    )
    write_calls = []

    # Replace the JDBC calls with fakes backed by a DataFrame.
    def fake_read(_url, _table, predicates=(), **_):
        if not predicates:
            return existing_df.agg(F.min("id"), F.max("id"))
        assert [existing_df.where(predicate).count() for predicate in predicates] == [
            5,
            0,
            0,
            1,
        ]
        return existing_df

    def fake_write(writer, *_, **options):
        write_calls.append((values(writer._df, "id"), options["mode"]))

    with (
        mock.patch.object(DataFrameReader, "jdbc", side_effect=fake_read),
        mock.patch.object(DataFrameWriter, "jdbc", fake_write),
    ):
        database.append_jdbc(
            spark.range(3, 7), "jdbc:unused", "history", ["id"], connections=4
        )
    assert write_calls == [([3, 6], "append")]


def test_failed_fetches_are_recorded_and_retried(warehouse, tmp_path):
    tables = warehouse(
        weather_obs=[odd.make_observation(1, odd.hours_after_start(-1), 10.0)]
    )
    options = {
        "now": "2021-09-22 00:00",
        "source": tmp_path.as_uri() + "/{station_id}-{start_dt}",
    }

    (tmp_path / "1-20210921").write_text(odd.make_daily_page(0, 1, 1)["body"])
    landed_df = run(ingest.fetch_pending_pages, tables, **options).orderBy("req_day")
    assert [row.status for row in landed_df.collect()] == [None, 200]

    (tmp_path / "1-20210920").write_text(odd.make_daily_page(0, 1, 0)["body"])
    assert values(run(ingest.fetch_pending_pages, tables, **options), "status") == [
        200,
        200,
    ]
    report = run(ingest.weather_ingest_job, tables, pages_table="landed_pages")
    assert values(report, "batch_rows", "outcome") == [(48, "loaded")]
    assert run(ingest.pending_days, tables, now=options["now"]).isEmpty()
    assert run(forecasting.forward_fill, tables).count() == 49


def test_duplicate_item_keys_use_last_value(warehouse):
    # Synthetic pages: one with duplicate keys, and one with NaN, which is not valid JSON.
    item = '{"ta": "x", "ta": "1.5", "tm": "", "tm": "2021-09-20 05:00"}'
    bodies = [odd.make_page_body(f"[{item}]"), odd.make_page_body('[{"ta": NaN}]')]
    pages = [
        odd.page(n, 1, odd.START_TIME.date(), body) for n, body in enumerate(bodies)
    ]
    tables = warehouse(weather_pages=pages)
    conformed_df = run(ingest.conform_observations, tables)
    assert values(conformed_df, "obs_time", "tmp", "precip", "error") == [
        (odd.hours_after_start(5), 1.5, 0, None)
    ]
    assert set(values(run(quality.schema_anomalies, tables), "kind")) == {
        "missing_field"
    }


# Synthetic suffixes that try to break out of the JSON envelope a body is wrapped in for parsing.
JSON_INJECTION_PAYLOADS = [
    '],"closed":true} junk',
    '],"other":[{}',
    ",{}]} junk",
    ',null],"a":[1',
    ', "a": 1',
]


def test_page_parsing_rejects_json_injection_and_uses_last_duplicate_envelope_key(
    warehouse,
):
    valid_body = odd.make_page_body([odd.item(odd.START_TIME, 'say "hi" \\')])
    readable_bodies = [
        '{"response": 1, ' + valid_body[1:],
        valid_body.replace('"item": ', '"item": "x", "item": '),
    ]
    double_encoded = json.dumps(
        {"response": json.dumps(json.loads(valid_body)["response"])}
    )
    bodies = [
        *readable_bodies,
        valid_body[:-1] + ', "response": 1}',
        double_encoded,
        *(valid_body + suffix for suffix in JSON_INJECTION_PAYLOADS),
    ]
    pages = [
        odd.page(n, n, odd.START_TIME.date(), body) for n, body in enumerate(bodies)
    ]
    tables = warehouse(weather_pages=pages)
    assert values(
        run(ingest.successful_prefix, tables).where("readable"), "page_id"
    ) == [0, 1]
    assert values(run(ingest.flatten_pages, tables), "ta") == ['say "hi" \\'] * 2


def test_request_validation_rejects_json_injection_and_resolves_duplicate_keys_first(
    warehouse,
):
    valid_body = odd.make_insurance_request(0)["body"]
    duplicate_key_json = '{"a": 1, "a": 2}'
    cases = [
        (f'{{"age": {duplicate_key_json}, "bmi": "1.5", {valid_body[1:]}', None),
        (valid_body.replace("40", duplicate_key_json), "bad_value"),
        (f'{{"age": {duplicate_key_json}}}', "missing_field"),
        *((valid_body + suffix, "unreadable") for suffix in JSON_INJECTION_PAYLOADS),
    ]
    requests = [
        odd.make_insurance_request(n, body=body) for n, (body, _) in enumerate(cases)
    ]
    requests.append(
        odd.make_insurance_request(99, body=f"[{duplicate_key_json}]")
        | {"endpoint": "atmos_tmp"}
    )
    tables = warehouse(predict_requests=requests)
    validated_df = run(serving.validate_requests, tables).orderBy("request_id")
    assert [row.error for row in validated_df.collect()] == [
        *(error for _, error in cases),
        "bad_value",
    ]


def test_cli_forwards_options_to_plan(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    result_path = str(tmp_path / "result")
    options = ["--metrics", '["mae"]', "--params", "[]"]
    cli.main(["search_runs", "--data", odd_dir, "--result", result_path, *options])
    assert spark.read.parquet(result_path).columns[3:] == ["metric_mae"]


def test_cli_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_plans()) <= set(capsys.readouterr().out.split())
