"""Parameterized SQL queries and JDBC reads and writes."""

import itertools
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import materialize


def run_query(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query against the named ``tables``, binding ``:name`` parameter markers.

    Parameters are bound as literals and never parsed as SQL. The table names are scoped to this
    statement, so existing session views are unaffected.
    """
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({escaped_sql}\n)", args=dict(parameters or {}), **tables
    )


def build_range_predicates(column: str, split_points: Sequence[int]) -> list[str]:
    """Build predicates that range-partition a table at ``split_points``.

    Every row matches exactly one predicate, including rows where ``column`` is null.
    """
    bounds = sorted({int(point) for point in split_points})
    if not bounds:
        return ["1 = 1"]
    inner_ranges = (
        f"{column} >= {lo} AND {column} < {hi}" for lo, hi in itertools.pairwise(bounds)
    )
    return [
        f"{column} < {bounds[0]} OR {column} IS NULL",
        *inner_ranges,
        f"{column} >= {bounds[-1]}",
    ]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    connections: int,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or aliased subquery in parallel, by ranges of the integer ``partition_column``.

    Downstream filters and projections are pushed down to the database.
    """
    jdbc_properties = dict(properties or {})
    bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) extent"
    lo, hi = spark.read.jdbc(url, bounds_query, properties=jdbc_properties).first()
    split_indices = range(1, connections) if lo is not None else ()
    split_points = [lo + (hi - lo + 1) * i // connections for i in split_indices]
    return spark.read.jdbc(
        url,
        table,
        predicates=build_range_predicates(partition_column, split_points),
        properties=jdbc_properties,
    )


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    connections: int,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Insert rows whose keys are not yet in an existing table. The first key must be an integer.

    Each task commits independently; retrying after a failure inserts only the missing rows.
    """
    existing_df = read_jdbc(
        df.sparkSession, url, table, keys[0], connections, properties
    )
    new_df = df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")
    writer = materialize(new_df).write.option("numPartitions", connections)
    writer.jdbc(url, table, mode="append", properties=dict(properties or {}))
