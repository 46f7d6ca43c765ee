"""Helpers for building and comparing test tables."""

import contextlib
import os
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import arrow_schema
from modelyard.schemas import SOURCE_SCHEMAS
from modelyard.sources.warehouse import Warehouse


def get_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with each source table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted fields are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def write_source_table(
    tables: Warehouse, name: str, rows: Iterable[Mapping], part: str = ""
) -> None:
    """Overwrite a source table, or write one ``part`` file if the table is a directory."""
    path = Path(tables.source_path(name), part)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(SOURCE_SCHEMAS[name])), path
    )


@contextlib.contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def read_source_rows(data_dir: str, name: str) -> list[dict]:
    """Read a source table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def _is_list(data_type: pa.DataType) -> bool:
    return pa.types.is_list(data_type) or pa.types.is_large_list(data_type)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [field for field in table.schema if not _is_list(field.type)]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls in {name}"
    )
    if _is_list(actual.type):
        lengths = (
            pc.list_value_length(column).drop_null() for column in (actual, expected)
        )
        np.testing.assert_array_equal(*lengths, f"lengths in {name}")
        _assert_column_equal(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9, err_msg=name)
    else:
        np.testing.assert_array_equal(actual.drop_null(), expected.drop_null(), name)


def assert_table_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_column_equal(name, actual[name], expected[name])


def run(plan: Callable[..., DataFrame], tables: Warehouse, **options) -> DataFrame:
    """Run a plan against a warehouse's data and output directories."""
    return plan(tables.spark, tables.data_dir, tables.path(), **options)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or multiple columns as sorted tuples."""
    rows = df.select(*columns).collect()
    return sorted(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def read_added_rows(tables: Warehouse, name: str, *keys: str) -> DataFrame:
    """Return the rows of a table whose keys are not in its source table."""
    return tables.read(name).join(tables.source(name), list(keys), "left_anti")


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def count_shuffled_rows(df: DataFrame) -> tuple[int, int]:
    """Execute ``df`` and return the number of shuffle records written and read."""
    df.collect()
    records_written = 0
    records_read = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
            records_read += node.metrics().apply("recordsRead").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return records_written, records_read


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
