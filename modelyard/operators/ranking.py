"""Top-k selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order_by``, with their 1-based rank.

    Spark also applies the limit before the shuffle (for ``k`` up to 1,000), so each input task
    shuffles at most ``k`` rows per group, regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).where(
        F.col(rank_column) <= k
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")
