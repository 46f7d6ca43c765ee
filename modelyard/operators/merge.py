"""Keyed upserts implemented as joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    update: Sequence[str] | None = None,
    when: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result with an ``action`` column.

    Both sides must have one row per key. New keys are ``inserted``. A target row is ``updated`` if
    it matches a source row and ``when(target_row, source_row)`` holds (always, by default); only
    its ``update`` columns change (all, by default). Every other row is ``kept``.
    """
    value_cols = [name for name in target.columns if name not in keys]
    target_row = F.col("_stored")
    source_row = F.col("_incoming")
    joined = target.select(*keys, F.struct(*value_cols).alias("_stored")).join(
        source.select(*keys, F.struct(*value_cols).alias("_incoming")),
        list(keys),
        "full_outer",
    )
    is_insert = target_row.isNull()
    is_update = (
        source_row.isNotNull()
        if when is None
        else source_row.isNotNull() & when(target_row, source_row)
    )
    is_changed = is_insert | is_update

    def merge_column(name: str) -> Column:
        use_source = is_changed if update is None or name in update else is_insert
        return (
            F.when(use_source, source_row[name]).otherwise(target_row[name]).alias(name)
        )

    action = F.when(is_insert, "inserted").when(is_update, "updated").otherwise("kept")
    return joined.select(*keys, *map(merge_column, value_cols), action.alias("action"))
