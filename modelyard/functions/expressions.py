"""Small building blocks for other expressions."""

import functools
import json
import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """The column itself, or the column of that name."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """A column name as it is written in SQL text."""
    return "`" + name.replace("`", "``") + "`"


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Each column under its key."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """True where every one of at least one condition holds."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """True where any of at least one condition holds."""
    return functools.reduce(operator.or_, conditions)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` evaluated once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def with_struct_fields(df: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns, evaluating it once per row.

    After a plain projection Catalyst would copy the expression into later filters, or postpone it
    and carry its bulky inputs along in the meantime.
    """
    return df.select("*", F.inline(F.array(record)))


def literal_array(values: Sequence, element_type: str) -> Column:
    """A constant array of any length, sent to the JVM in one piece rather than value by value."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def timestamp_ntz_literal(moment: datetime | str) -> Column:
    """A wall-clock time as a literal that no time zone setting can shift."""
    return F.lit(str(moment)).cast("timestamp_ntz")
