"""Tests for column expressions against hand-computed values."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from modelyard.functions import numbers, text, vectors


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(expression(F.col("x"))).collect()]

    return evaluate_expression


def test_non_finite_values_become_null(evaluate):
    inputs = [1.5, 0.0, None, math.nan, math.inf, -math.inf]
    expected = [1.5, 0.0, None, None, None, None]
    assert evaluate(numbers.finite, "double", inputs) == expected
    assert evaluate(lambda _: numbers.finite("x"), "double", inputs) == expected


def test_truncate_rounds_toward_zero_without_overflow(evaluate):
    assert evaluate(numbers.truncate, "double", [2.9, -2.9, 1e300]) == [
        2.0,
        -2.0,
        1e300,
    ]


def test_rounded_ratio_rounds_half_to_even(evaluate):
    rounded = evaluate(
        lambda x: numbers.rounded_ratio(x, F.lit(1000)), "int", [125, 1015, 1025]
    )
    assert rounded == [0.12, 1.02, 1.02]


def test_bucket_handles_underflow_and_overflow(spark):
    cases = {
        (-0.1, 0.0, 5.0): -1,
        (0.0, 0.0, 5.0): 0,
        (2.5, 0.0, 5.0): 5,
        (5.0, 0.0, 5.0): 9,
        (5.1, 0.0, 5.0): 10,
        (3.0, 3.0, 3.0): 0,
        (3.0, None, None): 0,
        (math.inf, 0.0, 5.0): None,
    }
    df = spark.createDataFrame(list(cases), "x double, lo double, hi double")
    bucketed_rows = df.select(numbers.bucket("x", "lo", "hi", 10)).collect()
    assert [row[0] for row in bucketed_rows] == list(cases.values())


def test_parse_decimal_accepts_only_plain_ascii_decimals(evaluate):
    inputs = ["-12.50", "7", "1e3", "+1", "1.", ".5", "NaN", "1\n", "١"]
    assert evaluate(text.parse_decimal, "string", inputs) == [-12.5, 7.0] + [None] * 7


def test_parse_minute_rejects_invalid_timestamps_and_ignores_dst(evaluate):
    inputs = [
        "2021-03-14 02:30",
        "2021-02-29 00:00",
        "2021-03-14 24:00",
        "2021-03-14 2:30",
    ]
    expected = [datetime(2021, 3, 14, 2, 30), None, None, None]
    assert evaluate(text.parse_minute, "string", inputs) == expected


def test_parse_json_requires_single_document_matching_schema(evaluate):
    invalid = [
        "[1] 2",
        "[1]]",
        "[1],[2]",
        "[1,]",
        "[NaN]",
        "['1']",
        '["1"]',
        "{}",
        "",
        None,
    ]
    parsed = evaluate(
        lambda x: text.parse_json(x, "array<double>"), "string", [" [1e1] ", *invalid]
    )
    assert parsed == [[10.0]] + [None] * len(invalid)


def test_duplicate_json_key_uses_last_value(evaluate):
    inputs = [
        '{"a": 1, "a": "2"}',
        '{"a": 1, "a": null}',
        '{"a": "1e3"}',
        '{"a": true}',
    ]

    def extract_number(x):
        return text.json_number(text.parse_json(x, "struct<a: variant>")["a"])

    assert evaluate(extract_number, "string", inputs) == [2.0, None, None, None]


def test_argmax_breaks_rounding_ties_by_lowest_class(evaluate):
    logits = [[0.0, 0.00001], [5000.0, -5000.0]]
    assert evaluate(vectors.percentages, "array<double>", logits) == [
        [50.0, 50.0],
        [100.0, 0.0],
    ]
    predictions = evaluate(
        lambda x: vectors.argmax(vectors.percentages(x)), "array<double>", logits
    )
    assert predictions == [0, 0]


def test_cross_entropy_is_numerically_stable(evaluate):
    logits = [[3.0] * 10, [5000.0, -5000.0]]
    losses = evaluate(
        lambda x: vectors.cross_entropy(x, F.lit(1)), "array<double>", logits
    )
    assert losses == pytest.approx([math.log(10), 10_000])


def test_normalize_pixels_uses_fixed_constants(evaluate):
    (normalized,) = evaluate(vectors.normalize_pixels, "array<smallint>", [[0, 255]])
    assert normalized == pytest.approx([-0.424213, 2.821487], abs=1e-6)


def test_to_byte_truncates_and_wraps_modulo_256(evaluate):
    inputs = [255.6, 300.0, -1.0, -2.5, -0.5, 1e30]
    assert evaluate(vectors.to_byte, "double", inputs) == [255, 44, 255, 254, 0, 0]
