"""Numeric expressions for missing values, rounding and histogram bucketing."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, quoted


def _is_finite_sql(name: str) -> str:
    return f"abs(double({quoted(name)})) < double('Infinity')"


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null in a double, or in a named column cast to double."""
    if isinstance(value, Column):
        return F.when(F.abs(value) < math.inf, value)
    return F.expr(f"if({_is_finite_sql(value)}, double({quoted(value)}), NULL)")


def truncate(value: Column) -> Column:
    """Truncate a double toward zero. Safe for values that would overflow an integer type."""
    return value - value % 1


def rounded_ratio(numerator: Column, denominator: Column, decimals: int = 2) -> Column:
    """Divide two integers and round half to even, returning null for a zero denominator.

    Scaling before the division keeps ties exactly representable in floating point.
    """
    scale = 10.0**decimals
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale


def population_std(value: Column) -> Column:
    """Aggregate to the population standard deviation, which is exactly 0 for constant input."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.stddev_pop(value))


def bucket(value: str, min_col: str, max_col: str, n_buckets: int) -> Column:
    """Return the equal-width bucket index of a value, given value and bound column names.

    Values below the range get -1, values above it get ``n_buckets``, and null or non-finite values
    get null. A zero-width or unknown range has only bucket 0.
    """
    x, lo, hi = map(quoted, (value, min_col, max_col))
    return F.expr(f"""
        CASE WHEN ({_is_finite_sql(value)}) IS NOT TRUE THEN NULL
            WHEN {x} < {lo} THEN -1
            WHEN {x} > {hi} THEN {n_buckets}
            WHEN {lo} < {hi}
            THEN int(least({n_buckets - 1}, {n_buckets} * ({x} - {lo}) / ({hi} - {lo})))
            ELSE 0 END""")


def bin_index(value: str, bin_edges: Iterable[float]) -> Column:
    """Return the named column's bin index: the count of edges at or below it. Use few edges."""
    return F.expr(
        " + ".join(f"int({quoted(value)} >= double('{edge}'))" for edge in bin_edges)
    )
