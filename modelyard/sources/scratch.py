"""Temporary tables for iterative jobs, cleaned up so they do not accumulate in shared storage."""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import releasing_shuffles, get_shared_dir
from modelyard.sources.files import OwnedDirectory

# Rows with megabytes of packed numbers need small row groups so readers buffer only a few at once.
PACKED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class ScratchTable:
    """A temporary table that keeps only its latest version and deletes its directory on context exit."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str] | None = None):
        self._spark = spark
        self._options = options or {}
        self._version = 0
        self._folder = OwnedDirectory(spark, get_shared_dir(spark), "modelyard")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return it read back from storage.

        The previous version is deleted only after the write, so ``df`` may depend on it.
        """
        path = f"{self._folder.path}/{self._version + 1}"
        with releasing_shuffles(self._spark):
            df.write.options(**self._options).parquet(path)
        self._folder.remove(str(self._version))
        self._version += 1
        return self._spark.read.schema(df.schema).parquet(path)
