"""Deterministic random splits of exact sizes, without shuffling the input rows.

Rows are ordered by a seeded hash of their unique id. The split boundaries are found from a few
successively finer hash histograms, after which each row is assigned by a simple comparison. The
result depends only on the seed and the set of ids.
"""

import itertools
import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.runtime import materialize

_HASH_BITS = 63
_BITS_PER_PASS = 12


class _SplitBoundary(NamedTuple):
    """A split boundary located ``offset`` rows into the bucket of hashes with ``prefix``."""

    prefix: int
    offset: int


def _hash_prefix_histogram(hashes: DataFrame, shift: int) -> list[tuple[int, int]]:
    """Return sorted ``(prefix, count)`` pairs, where the prefix is ``hash >> shift``."""
    return sorted(
        map(tuple, hashes.groupBy(F.shiftright("hash", shift)).count().collect())
    )


def _refine_boundary(
    boundary: _SplitBoundary, counts: Sequence[tuple[int, int]], bits: int
) -> _SplitBoundary:
    """Extend a boundary's prefix by ``bits`` bits, using the finer histogram ``counts``."""
    if not boundary.offset:
        return _SplitBoundary(boundary.prefix << bits, 0)
    remaining = boundary.offset
    for prefix, count in counts:
        if prefix >> bits == boundary.prefix:
            if remaining < count:
                return _SplitBoundary(prefix, remaining)
            remaining -= count
    return _SplitBoundary((boundary.prefix + 1) << bits, 0)


def random_split_index(
    df: DataFrame,
    id_column: str,
    split_sizes: Callable[[int], Sequence[int]],
    seed: int,
) -> Column:
    """Return each row's 0-based split index, with ``n`` rows divided as in ``split_sizes(n)``."""
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 1)
    shift = _HASH_BITS - _BITS_PER_PASS
    hashes = df.select(row_hash.alias("hash"))
    counts = _hash_prefix_histogram(hashes, shift)
    offsets = itertools.accumulate(split_sizes(sum(count for _, count in counts))[:-1])
    boundaries = [
        _refine_boundary(_SplitBoundary(0, offset), counts, _BITS_PER_PASS)
        for offset in offsets
    ]
    while shift and any(boundary.offset for boundary in boundaries):
        bits = min(_BITS_PER_PASS, shift)
        unresolved_prefixes = [
            boundary.prefix for boundary in boundaries if boundary.offset
        ]
        hashes = hashes.where(F.shiftright("hash", shift).isin(unresolved_prefixes))
        if max(count for _, count in counts) > 1 << bits:
            # More passes will follow, so materialize the filtered hashes to avoid table rescans.
            hashes = materialize(hashes)
        counts = _hash_prefix_histogram(hashes, shift - bits)
        boundaries = [
            _refine_boundary(boundary, counts, bits) for boundary in boundaries
        ]
        shift -= bits
    boundary_flags = (
        (row_hash > (boundary.prefix << shift) - 1).cast("int")
        for boundary in boundaries
    )
    return sum(boundary_flags, F.lit(0))


def holdout_split_label(
    df: DataFrame, id_column: str, fraction: float = 0.2, seed: int = 42
) -> Column:
    """Label exactly ``ceil(fraction * n)`` random rows ``holdout`` and the rest ``train``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, not {fraction}")

    def split_sizes(n: int) -> list[int]:
        n_holdout = math.ceil(Fraction(str(fraction)) * n)
        return [n_holdout, n - n_holdout]

    split_index = random_split_index(df, id_column, split_sizes, seed)
    return F.when(split_index == 0, "holdout").otherwise("train")


def with_holdout(
    df: DataFrame, id_column: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a ``split`` column computed by :func:`holdout_split_label`."""
    return df.withColumn("split", holdout_split_label(df, id_column, fraction, seed))


def with_folds(
    df: DataFrame, id_column: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a random ``fold`` column. Folds are equal, but the first ``n % folds`` get an extra row."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")

    def fold_sizes(n: int) -> list[int]:
        return [n // folds + (fold < n % folds) for fold in range(folds)]

    return df.withColumn("fold", random_split_index(df, id_column, fold_sizes, seed))
