"""Catalog of a deployment's tables, accessed by name."""

import functools
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import new_scratch_path
from modelyard.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS
from modelyard.sources import files
from modelyard.sources.tables import (
    AppendTable,
    RetractableTable,
    SourceMergeSpec,
    SavedModelTable,
    SnapshotTable,
)

# Tables that support updates or deletes. All others are append-only.
_TABLE_CLASSES = {
    "best_model_data": SnapshotTable,
    "condensed_history": SnapshotTable,
    "held_pages": SnapshotTable,
    "landed_pages": SnapshotTable,
    "model_versions": SnapshotTable,
    "saved_models": SavedModelTable,
    "staged_trials": SnapshotTable,
    "station_forecasters": SnapshotTable,
    "station_scores": SnapshotTable,
    "top_trials": SnapshotTable,
    "weather_obs": RetractableTable,
    "weather_profile": SnapshotTable,
}
# Keys used to upsert later source updates into the snapshots written by jobs.
_MERGE_KEYS = {
    "best_model_data": "model_name",
    "model_versions": "run_id",
    "saved_models": "experiment_name",
    "staged_trials": "staged_id",
}


class Warehouse:
    """The source tables in ``data_dir``, overlaid with the changes jobs write to ``output_dir``.

    The data directory is never modified or copied. Jobs that share an output directory see each
    other's results. If none is given, a new scratch directory in shared storage is used.
    Tables listed in ``ignoring`` exclude their source data and contain only job output.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        ignoring: Collection[str] = (),
    ):
        self.spark = spark
        self._sources = SOURCE_SCHEMAS.keys() - set(ignoring)
        self.data_dir = str(data_dir)
        self._output_dir = output_dir and str(output_dir)

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        self._output_dir = self._output_dir or new_scratch_path(self.spark)
        return "/".join([self._output_dir.rstrip("/"), *parts])

    def source(self, name: str) -> DataFrame:
        """Read a source table without any changes made by jobs."""
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            self.source_path(name)
        )

    def as_stored(self, name: str) -> DataFrame:
        """Read any table in the data directory using its stored schema."""
        return self.spark.read.parquet(self.source_path(name))

    def growing_table(self, name: str) -> AppendTable:
        """Open any table in the data directory as an append-only table with its stored schema."""
        source_df = self.as_stored(name)
        return AppendTable(
            self.spark, self.path(name), source_df.schema.toDDL(), lambda: source_df
        )

    def source_path(self, name: str) -> str:
        """Return the path of a source table's file or directory."""
        return f"{self.data_dir}/{name}.parquet"

    def source_stamp(self, name: str) -> str:
        """Return a fingerprint that changes whenever a source table's files are updated."""
        return files.stamp(self.spark, self.source_path(name))

    def edition(self, name: str) -> tuple[str, int]:
        """Return a table's source fingerprint and commit version.

        Jobs use these to distinguish a restart on the same data from a run on new data.
        """
        return self.source_stamp(name), self.table(name).version()

    def table(self, name: str) -> AppendTable | SnapshotTable:
        """Open a table for reading and writing."""
        table_cls = _TABLE_CLASSES.get(name, AppendTable)
        args = (self.spark, self.path(name), TABLE_SCHEMAS[name])
        if name not in self._sources:
            return table_cls(*args)
        read_source = functools.partial(self.source, name)
        if name not in _MERGE_KEYS:
            return table_cls(*args, read_source)
        fingerprint_fn = functools.partial(self.source_stamp, name)
        return table_cls(
            *args,
            read_source,
            delivery=SourceMergeSpec(fingerprint_fn, _MERGE_KEYS[name]),
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        if self._output_dir is None and name in self._sources:
            return self.source(name)
        return self.table(name).read()
