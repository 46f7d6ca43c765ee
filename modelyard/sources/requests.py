"""Parse the JSON bodies of scoring requests into model inputs or validation errors."""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import let, with_struct_fields
from modelyard.functions.numbers import finite, truncate
from modelyard.functions.text import (
    json_number,
    last_member_value,
    prefix_json_strings,
    parse_prefixed_members,
    marked_scalar,
    parse_json,
)
from modelyard.functions.vectors import to_byte
from modelyard.runtime import ensure_min_partitions
from modelyard.schemas import FORECAST_INPUT_LENGTH, IMAGE_PIXELS, POLICY_FEATURES

INSURANCE_ENDPOINT = "insurance"
FORECAST_ENDPOINT = "atmos_tmp"
DIGITS_ENDPOINT = "digits"

_BMI_INDEX = POLICY_FEATURES.index("bmi")


def _valid_result(values: Column) -> Column:
    return F.struct(values.alias("input"), F.lit(None).cast("string").alias("fault"))


@functools.cache
def _error_result(fault: str) -> Column:
    return F.struct(
        F.lit(None).cast("array<double>").alias("input"), F.lit(fault).alias("fault")
    )


def _validate_vector(
    numbers: Column, length: int, convert: Callable[[Column], Column]
) -> Column:
    """Require exactly ``length`` finite numbers and apply ``convert`` to build the model input."""
    all_finite = F.forall(numbers, lambda number: finite(number).isNotNull())
    return (
        F.when(numbers.isNull() | ~all_finite, _error_result("bad_value"))
        .when(F.size(numbers) != length, _error_result("bad_length"))
        .otherwise(_valid_result(convert(numbers)))
    )


def _validate_json_object(
    fields: Sequence[str], validate_values: Callable[[Column], Column]
) -> Column:
    """Require a JSON object with all ``fields`` and pass their values to ``validate_values``.

    A variant cannot hold an object with duplicate keys, so a body that fails is reparsed as text.
    """
    fields_ddl = ", ".join(f"{name}: variant" for name in fields)
    record = parse_json(F.col("body"), f"struct<{fields_ddl}>")

    def extract_values(
        parsed: Column, get_value: Callable[[Column, str], Column]
    ) -> Column:
        return let(
            parsed,
            lambda obj: F.when(
                obj.isNotNull(), F.array(*(get_value(obj, f) for f in fields))
            ),
        )

    field_values = F.coalesce(
        extract_values(record, lambda obj, name: obj[name]),
        extract_values(
            parse_prefixed_members(prefix_json_strings(F.col("body"))),
            lambda members, name: let(last_member_value(members, name), marked_scalar),
        ),
    )

    def build_result(values: Column) -> Column:
        has_missing_field = F.exists(
            values, lambda value: value.isNull() | F.is_variant_null(value)
        )
        return (
            F.when(values.isNull(), _error_result("unreadable"))
            .when(has_missing_field, _error_result("missing_field"))
            .otherwise(validate_values(values))
        )

    return let(field_values, build_result)


@functools.cache
def _parse_policy() -> Column:
    """Parse an object with the six features as numbers, truncating all but ``bmi`` to integers."""

    def truncate_integer_features(numbers: Column) -> Column:
        return F.transform(
            numbers,
            lambda number, i: F.when(i == _BMI_INDEX, number).otherwise(
                truncate(number)
            ),
        )

    def validate_values(values: Column) -> Column:
        numbers = F.transform(values, json_number)
        return let(
            numbers,
            lambda vector: _validate_vector(
                vector, len(POLICY_FEATURES), truncate_integer_features
            ),
        )

    return _validate_json_object(POLICY_FEATURES, validate_values)


@functools.cache
def _parse_temperatures() -> Column:
    """Parse an array of 72 numbers. Only arrays with quoted or invalid elements are parsed twice."""
    numbers = F.coalesce(
        parse_json(F.col("body"), "array<double>"),
        F.transform(
            parse_json(prefix_json_strings(F.col("body")), "array<string>"),
            lambda value: let(marked_scalar(value), json_number),
        ),
    )

    def build_result(vector: Column) -> Column:
        validated = _validate_vector(
            vector, FORECAST_INPUT_LENGTH, lambda values: values
        )
        return F.when(vector.isNull(), _error_result("unreadable")).otherwise(validated)

    return let(numbers, build_result)


@functools.cache
def _parse_image() -> Column:
    """Parse an object whose ``pixels`` string encodes a flat or rectangular array of 784 numbers."""

    def flatten_if_rectangular(rows: Column) -> Column:
        width = F.size(F.get(rows, 0))
        return F.when(F.forall(rows, lambda row: F.size(row) == width), F.flatten(rows))

    def to_byte_values(numbers: Column) -> Column:
        return F.transform(numbers, lambda number: to_byte(number).cast("double"))

    def validate_values(values: Column) -> Column:
        pixels_json = F.when(
            F.schema_of_variant(values[0]) == "STRING", values[0].cast("string")
        )
        numbers = F.coalesce(
            parse_json(pixels_json, "array<double>"),
            let(
                parse_json(pixels_json, "array<array<double>>"), flatten_if_rectangular
            ),
        )
        return let(
            numbers,
            lambda vector: _validate_vector(vector, IMAGE_PIXELS, to_byte_values),
        )

    return _validate_json_object(["pixels"], validate_values)


# The parser expressions are large, so they are cached rather than rebuilt for every micro-batch.
_PARSERS = {
    INSURANCE_ENDPOINT: _parse_policy,
    FORECAST_ENDPOINT: _parse_temperatures,
    DIGITS_ENDPOINT: _parse_image,
}


def parse_requests(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Parse the requests for ``endpoints`` (default: all), populating either ``input`` or ``fault``.

    The ``fault`` codes, in order of precedence, are ``unknown_endpoint``, ``unreadable``,
    ``missing_field``, ``bad_value`` and ``bad_length``. Duplicate requests are kept; see
    :func:`deduplicate_requests`.
    """
    endpoint = F.col("endpoint")
    filtered_df = (
        requests_df.where(endpoint.isin(*endpoints)) if endpoints else requests_df
    )
    parse_exprs = (
        F.when(endpoint == name, _PARSERS[name]()) for name in endpoints or _PARSERS
    )
    return with_struct_fields(
        ensure_min_partitions(filtered_df),
        F.coalesce(*parse_exprs, _error_result("unknown_endpoint")),
    )


def parse_valid_requests(requests_df: DataFrame, *endpoints: str) -> DataFrame:
    """Parse requests and return only those with a valid ``input``."""
    return parse_requests(requests_df, *endpoints).where(F.col("fault").isNull())


def deduplicate_requests(df: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``.

    Redelivered requests are exact copies, so apply this at the stage where rows are narrowest.
    """
    return df.dropDuplicates(["request_id"])
