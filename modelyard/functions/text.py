"""Strict parsers for numbers, timestamps and JSON. Each returns null for invalid input."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import let

_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_MINUTE_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# The sentinel is unguessable, so input text cannot forge the end of the JSON envelope around it.
_SENTINEL = secrets.randbits(52)
_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)"'


def is_blank(text: Column) -> Column:
    """Return true for null, empty and space-only strings."""
    return text.isNull() | (F.trim(text) == "")


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fractional part as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_minute(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm`` string as a ``timestamp_ntz``."""
    return F.when(text.rlike(_MINUTE_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _type_with_sentinel(data_type: str) -> tuple[str, str]:
    """Return the type extended to hold the sentinel, and the sentinel as JSON of that type."""
    if data_type.startswith("struct<"):
        return (
            f"{data_type[:-1]}, seal{_SENTINEL}: bigint>",
            f'{{"seal{_SENTINEL}": {_SENTINEL}}}',
        )
    if data_type.startswith("map<"):
        return data_type, f'{{"{_SENTINEL}": null}}'
    if data_type.startswith("array<"):
        element_type, element_json = _type_with_sentinel(
            data_type.removeprefix("array<")[:-1]
        )
        return f"array<{element_type}>", f"[{element_json}]"
    return data_type, str(_SENTINEL)


def parse_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` if it is exactly one valid JSON document of type ``data_type``.

    Plain ``from_json`` ignores trailing text and returns partial results. To detect both, the text
    is wrapped in a two-element array with a random sentinel, and is accepted only if the corrupt
    record column is null and the sentinel is parsed intact. As a side effect, an outermost struct
    has one extra field, which is always null.
    """
    extended_type, sentinel_json = _type_with_sentinel(data_type)
    envelope = F.from_json(
        F.concat(F.lit(f'{{"list{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")),
        f"list{_SENTINEL} array<{extended_type}>, fault string",
        _STRICT_JSON_OPTIONS,
    )
    expected_sentinel = F.to_json(F.from_json(F.lit(sentinel_json), extended_type))

    def unwrap(parsed: Column) -> Column:
        items = parsed[f"list{_SENTINEL}"]
        has_sentinel = (F.size(items) == 2) & (
            F.to_json(F.get(items, 1)) == expected_sentinel
        )
        return F.when(parsed["fault"].isNull() & has_sentinel, F.get(items, 0))

    return let(envelope, unwrap)


def prefix_json_strings(json_text: Column) -> Column:
    """Prefix every string value and key in JSON text with ``s``.

    Spark's typed parsing fails on a duplicate key whose earlier value has a different type. Such a
    document can instead be parsed as strings, one nesting level at a time. The prefix then
    distinguishes a string that contains JSON from actual nested JSON.
    """
    return F.regexp_replace(json_text, f'"{_STRING_CONTENT_PATTERN}', '"s$1"')


def unprefix_json_strings(prefixed_json: Column) -> Column:
    """Remove the prefixes added by :func:`prefix_json_strings`."""
    return F.regexp_replace(prefixed_json, f'"s{_STRING_CONTENT_PATTERN}', '"$1"')


def parse_prefixed_members(prefixed_json: Column) -> Column:
    """Return a prefixed JSON object's keys and raw values, with duplicates; null if not one."""
    return F.map_entries(parse_json(prefixed_json, "map<string, string>"))


def last_member_value(members: Column, key: str) -> Column:
    """Return the last value for ``key`` in the output of :func:`parse_prefixed_members`."""
    return F.try_element_at(
        F.filter(members, lambda m: m["key"] == f"s{key}"), F.lit(-1)
    )["value"]


def marked_scalar(value: Column) -> Column:
    """Convert a raw prefixed value to a variant. Objects and arrays become an empty array."""
    return F.when(
        value.startswith("s"), F.substr(value, F.lit(2)).cast("variant")
    ).otherwise(
        F.try_parse_json(F.when(value.rlike(r"\A[\[{]"), "[]").otherwise(value))
    )


def json_number(value: Column) -> Column:
    """Convert a variant holding a JSON number or a plain decimal string to a double."""
    variant_type = F.schema_of_variant(value)
    return F.when(variant_type == "STRING", parse_decimal(value.cast("string"))).when(
        variant_type != "BOOLEAN", value.try_cast("double")
    )
