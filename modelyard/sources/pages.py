"""Parse JSON response pages from the weather API into typed observations.

A page is *readable* if its status is below 400 and its body contains an array of objects at
``response.body.items.item``. An item is *valid* if its timestamp and all its measures parse.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.expressions import let, named, with_struct_fields
from modelyard.functions.text import (
    is_blank,
    last_member_value,
    prefix_json_strings,
    parse_prefixed_members,
    parse_decimal,
    parse_json,
    parse_minute,
    unprefix_json_strings,
)
from modelyard.functions.vectors import has_null

# API item keys: the timestamp, the station, and each measure mapped to its history column.
TIME_KEY = "tm"
STATION_KEY = "stn"
MEASURE_COLUMN_MAP = {
    "ta": "tmp",
    "rn": "precip",
    "wd": "wd",
    "ws": "ws",
    "pa": "p",
    "ps": "mslp",
    "hm": "rh",
}
# The API returns a blank value for hours with no precipitation.
BLANK_DEFAULTS = {"rn": 0.0}

ITEM_STRUCT_TYPE = (
    "struct<"
    + ", ".join(f"{key}: string" for key in (TIME_KEY, *MEASURE_COLUMN_MAP))
    + ">"
)
ITEM_MAP_TYPE = "map<string, string>"

_MIN_HTTP_ERROR_STATUS = 400


@functools.cache
def _items(item_type: str) -> Column:
    envelope_schema = f"struct<response: struct<body: struct<items: struct<item: array<{item_type}>>>>>"
    parsed = parse_json(F.col("body"), envelope_schema)
    prefixed_json = prefix_json_strings(F.col("body"))
    for key in ("response", "body", "items", "item"):
        parsed = parsed[key]
        prefixed_json = last_member_value(parse_prefixed_members(prefixed_json), key)
    fallback_json = F.concat(
        F.lit('{"item":'), unprefix_json_strings(prefixed_json), F.lit("}")
    )
    parsed_items = F.coalesce(
        parsed, parse_json(fallback_json, f"struct<item: array<{item_type}>>")["item"]
    )
    validated_items = let(parsed_items, lambda items: F.when(~has_null(items), items))
    return F.struct(
        F.when(F.col("status") < _MIN_HTTP_ERROR_STATUS, validated_items).alias("items")
    )


def with_items(pages_df: DataFrame, item_type: str = ITEM_STRUCT_TYPE) -> DataFrame:
    """Add a ``readable`` flag and the parsed ``items`` array, which is null for unreadable pages."""
    return with_struct_fields(pages_df, _items(item_type)).selectExpr(
        "*", "items IS NOT NULL AS readable"
    )


def unreadable(parsed_df: DataFrame) -> DataFrame:
    """Return the unreadable pages from :func:`with_items` output, with a ``reason``."""
    status = F.col("status")
    reason = (
        F.when(status.isNull(), "no_reply")
        .when(status >= _MIN_HTTP_ERROR_STATUS, "error_status")
        .otherwise("bad_body")
    )
    return parsed_df.where("NOT readable").withColumn("reason", reason)


def flatten(parsed_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode :func:`with_items` output into one row per ``item``, with its 0-based ``item_pos``.

    With ``keep_empty``, a page with no items produces one row in which both columns are null.
    """
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    return parsed_df.select("*", explode_fn("items").alias("item_pos", "item")).drop(
        "body", "items"
    )


def parse_measure(text: Column) -> Column:
    """Parse a measure string as a number, ignoring surrounding spaces."""
    return parse_decimal(F.trim(text))


@functools.cache
def _build_conversion_exprs() -> tuple[Column, dict[str, Column]]:
    """Build a struct of an item's parsed values and the derived default and ``error`` columns."""
    item = F.col("item")
    values = {"obs_time": parse_minute(item[TIME_KEY])}
    errors = [F.when(F.col("obs_time").isNull(), "obs_time")]
    defaults = {}
    for key, name in MEASURE_COLUMN_MAP.items():
        text = item[key]
        values[name], blank = parse_measure(text), is_blank(text)
        errors.append(F.when(F.col(name).isNull() & ~blank, name))
        if key in BLANK_DEFAULTS:
            defaults[name] = F.when(blank, BLANK_DEFAULTS[key]).otherwise(F.col(name))
    return F.struct(*named(values)), {"error": F.coalesce(*errors), **defaults}


def conform_items(items_df: DataFrame) -> DataFrame:
    """Rename and cast flattened item fields. ``error`` names the first column that fails to parse."""
    values, derived_columns = _build_conversion_exprs()
    return (
        with_struct_fields(items_df, values).withColumns(derived_columns).drop("item")
    )


def parse_observations(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per item of each readable page, including invalid items."""
    return conform_items(flatten(with_items(pages_df)))


def filter_valid_items(items_df: DataFrame) -> DataFrame:
    """Return the items that parsed without errors."""
    return items_df.where(F.col("error").isNull()).drop("error")


def filter_invalid_items(items_df: DataFrame) -> DataFrame:
    """Return the items that failed to parse, with the error as their ``reason``."""
    invalid_df = items_df.where(F.col("error").isNotNull())
    return invalid_df.withColumn(
        "reason", F.concat(F.lit("unparsable:"), "error")
    ).drop("error")
