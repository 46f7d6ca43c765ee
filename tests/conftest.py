"""Shared fixtures for the Spark session and test data directories."""

import contextlib
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from modelyard.session import get_session
from modelyard.sources import files
from modelyard.sources.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a non-UTC time zone and multiple partitions even for tiny tables.

    It starts outside the repository so that workers cannot import the package from the working
    directory.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with contextlib.chdir(work_dir):
        session = get_session(spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Provide a data directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Callable[..., Warehouse]:
    """Provide a factory for a warehouse over a data directory or given rows, with empty output."""

    def make_warehouse(data_dir: str | None = None, **tables: list[dict]) -> Warehouse:
        data_dir = data_dir or write_tables(tmp_path / "data", **tables)
        return Warehouse(spark, data_dir, str(tmp_path / "output"))

    return make_warehouse


@pytest.fixture
def stopping_at(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Inject a failure between a table write and its commit, and expect the job to raise it."""

    @contextlib.contextmanager
    def inject_failure(table: str, after_writes: int = 0) -> Iterator[None]:
        create_marker = files.create_marker
        allowed_writes = iter(range(after_writes))

        def failing_create_marker(spark: SparkSession, path: str) -> None:
            if f"/{table}/" in path and next(allowed_writes, None) is None:
                raise OSError("stopped on purpose")
            create_marker(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(files, "create_marker", failing_create_marker)
            yield

    return inject_failure
