"""Parquet tables with atomic commits.

Each write goes to a new subdirectory and is committed by creating an empty marker file, so readers
never see partial output from a failed job. Nothing is overwritten or deleted. A write may carry a
*tag* (an idempotency key, such as a streaming batch ID); a second write with the same tag is
skipped, which makes restarts safe. Concurrent writers are not supported.

Commit markers are grouped into pages and tags are indexed by page, so reads and writes never list
the full commit log.
"""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from modelyard.functions.expressions import any_of
from modelyard.runtime import create_local_df, materialize_with_metrics
from modelyard.sources import files

logger = logging.getLogger(__name__)

MARKERS_PER_PAGE = 1024
# Compaction fan-in: the number of directories in one tier that are merged into one in the next.
MERGE_FACTOR = 16
PROBED_RANGES = 32
# Maximum number of groups that can be patched individually before a full snapshot rewrite.
MAX_PATCHES = 16

_MARKER = re.compile(r"(?P<name>(?P<number>[0-9]+)-[0-9a-f]+)\.(?P<digest>[0-9a-f]+)")


class _Commit(NamedTuple):
    folder: str
    tag_digest: str


def _digest(tag: str) -> str:
    return hashlib.sha256(tag.encode()).hexdigest()[:24]


def _generate_commit_name(number: int) -> str:
    return f"{number:010d}-{uuid.uuid4().hex[:8]}"


def hash_row(df: DataFrame) -> Column:
    """Return a hash of all columns, used to detect redelivered rows."""
    return F.md5(F.to_json(F.struct(*df.columns)))


class Table:
    """A directory of commits layered over optional initial data loaded by ``base``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        base: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._base = base

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._number_of(tag) is not None

    def version(self, before: str | None = None) -> int:
        """Return the latest version, or the version preceding the commit tagged ``before``."""
        if before is not None and (version := self._number_of(before)):
            return version - 1
        pages = reversed(self._pages_in("_commits"))
        return next(
            (max(commits) for page in pages if (commits := self._markers(page))), 0
        )

    def _pages_in(self, folder: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return [f"_commits/{name}" for name in names if name.isdigit()]

    def _markers(self, folder: str) -> dict[int, _Commit]:
        markers = map(
            _MARKER.fullmatch, files.list_names(self.spark, f"{self.path}/{folder}")
        )
        return {
            int(marker["number"]): _Commit(
                f"{self.path}/commit={marker['name']}", marker["digest"]
            )
            for marker in filter(None, markers)
        }

    def _number_of(self, tag: str) -> int | None:
        for page in self._pages_in(f"_tags/{_digest(tag)}"):
            for version, commit in self._markers(page).items():
                if commit.tag_digest == _digest(tag):
                    return version
        return None

    def _folder_of(self, version: int) -> str:
        return self._markers(f"_commits/{version // MARKERS_PER_PAGE:08d}")[
            version
        ].folder

    def _commit(self, write_fn: Callable[[str], bool], tag: str | None) -> None:
        """Call ``write_fn`` with a new directory and commit it if the call returns true."""
        if tag is not None and self.has(tag):
            logger.info("%s already has the write %s", self.path, tag)
            return
        version = self.version() + 1
        name = _generate_commit_name(version)
        page = f"{version // MARKERS_PER_PAGE:08d}"
        if write_fn(f"{self.path}/commit={name}"):
            digest = _digest(tag or name)
            if tag is not None:
                files.make_dir(self.spark, f"{self.path}/_tags/{digest}/{page}")
            files.create_marker(
                self.spark, f"{self.path}/_commits/{page}/{name}.{digest}"
            )
            logger.info("committed %s to %s", name, self.path)

    def _empty(self) -> DataFrame:
        return create_local_df(self.spark, [], self.schema)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))


class AppendTable(Table):
    """An append-only table.

    Tiered compaction keeps both the number of directories per read and the write amplification
    logarithmic in the number of appends.
    """

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows, or only those that predate the commit tagged ``before``."""
        version = self.version(before)
        if self._base is None:
            return self.appended(0, version)
        return (
            self._base().unionByName(self.appended(0, version))
            if version
            else self._base()
        )

    def appended(self, start: int, stop: int) -> DataFrame:
        """Return the rows appended between two versions."""
        return self._written(start, stop)

    def folders(self, start: int, stop: int) -> list[str]:
        """Return the fewest directories that cover exactly the appends between two versions."""
        folders = []
        while stop > start:
            compacted = (
                self._markers(f"_merged/{stop}") if stop % MERGE_FACTOR == 0 else {}
            )
            size = max((size for size in compacted if size <= stop - start), default=1)
            folders.append(
                compacted[size].folder if size > 1 else self._folder_of(stop)
            )
            stop -= size
        return folders[::-1]

    def _written(self, start: int, stop: int) -> DataFrame:
        if stop <= start:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self._conform(reader.parquet(*self.folders(start, stop)))

    def append(
        self,
        df: DataFrame,
        tag: str | None = None,
        partition_by: Sequence[str] = (),
        skip_empty: bool = False,
    ) -> None:
        """Append ``df``. An empty write is committed only if tagged and ``skip_empty`` is false."""

        def write_data(folder: str) -> bool:
            observation = Observation()
            observed_df = self._conform(df).observe(
                observation, F.count("*").alias("rows")
            )
            observed_df.write.parquet(folder, partitionBy=list(partition_by))
            return (tag is not None and not skip_empty) or observation.get["rows"] > 0

        self._commit(write_data, tag)
        self._merge_last(partition_by)

    def _merge_last(self, partition_by: Sequence[str]) -> None:
        version, size = self.version(), 1
        while version and version % (size * MERGE_FACTOR) == 0:
            size *= MERGE_FACTOR
        if size > 1 and size not in self._markers(f"_merged/{version}"):
            name = _generate_commit_name(size)
            df = self._written(version - size, version)
            df.write.parquet(
                f"{self.path}/commit={name}", partitionBy=list(partition_by)
            )
            files.create_marker(
                self.spark, f"{self.path}/_merged/{version}/{name}.{_digest(name)}"
            )

    def alongside(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Return ``df``, materialized, and the stored rows within its ``column`` value ranges.

        For a timestamp or increasing ID, the filter lets Parquet statistics skip older files.
        Multiple ranges are used so that one late row does not force a scan of all newer data.
        """
        col = F.col(column)
        data_type = df.schema[column].dataType
        bound_exprs = {"lo": F.min(col).cast("string"), "hi": F.max(col).cast("string")}
        df, bounds = materialize_with_metrics(df, **bound_exprs)
        ranges = [(bounds["lo"], bounds["hi"])]
        if self.version() >= MERGE_FACTOR and not isinstance(data_type, StringType):
            lo, hi = (F.lit(bound).cast(data_type) for bound in ranges[0])
            fraction = F.try_divide(
                *(F.try_subtract(x, lo).cast("bigint") for x in (col, hi))
            )
            ranges_df = df.groupBy(F.floor(fraction * PROBED_RANGES)).agg(
                *bound_exprs.values()
            )
            ranges = [row[1:] for row in ranges_df.collect()] or ranges
        in_range = any_of(
            col.between(*(F.lit(x).cast(data_type) for x in pair)) for pair in ranges
        )
        return df, self.read().where(in_range)

    def absent(
        self, df: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose keys are not already in the table.

        The scan is pruned on the key column ``rising``, which defaults to the first key.
        """
        if self._base is None and not self.version():
            return df
        df, existing_df = self.alongside(df, rising or keys[0])
        return df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")

    def append_absent(
        self, df: DataFrame, keys: Sequence[str], rising: str | None = None
    ) -> None:
        """Append only rows with new keys (see :meth:`absent`), making the write idempotent."""
        self.append(self.absent(df, keys, rising))


class RetractableTable(AppendTable):
    """An append-only table that supports occasional row retractions."""

    def withdrawn(self) -> AppendTable:
        """Return the table of retractions. Each one cancels one identical appended row."""
        return AppendTable(self.spark, f"{self.path}_withdrawn", self.schema)

    def appended(self, start: int, stop: int) -> DataFrame:
        """Return the rows appended between two versions, excluding retracted rows."""
        df = self._written(start, stop)
        retractions = self.withdrawn()
        return df.exceptAll(retractions.read()) if retractions.version() else df


class SourceMergeSpec(NamedTuple):
    """The fingerprint function that detects source changes, and the key used to upsert them."""

    stamp: Callable[[], str]
    key: str


class SnapshotTable(Table):
    """A mutable table with atomic updates. Readers see the old snapshot or the new, never a mix.

    If ``delivery`` is set, each write records which source rows it has consumed. Source rows added
    or changed afterwards are merged on read, replacing any rows with the same key.
    """

    def __init__(self, *table: Any, delivery: SourceMergeSpec | None = None):
        super().__init__(*table)
        self._delivery = delivery
        self._last_read: tuple[str, DataFrame] | None = None

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit tagged ``before``."""
        self._last_read = fingerprint, source = self._source()
        state = self._state(before)
        if not state:
            return source
        df = self._load(f"{self.path}/{state['whole']}") if state["whole"] else source
        for column, value, name in state["patches"]:
            patch_df = self._load(f"{self.path}/{name}")
            df = df.where(~F.col(column).eqNullSafe(value)).unionByName(patch_df)
        if self._delivery is None or fingerprint == state["stamp"]:
            return df
        target, updates = source, df
        if state["consumed"]:
            reader = self.spark.read.schema("digest string")
            consumed = reader.parquet(f"{self.path}/{state['consumed']}")
            target = df
            updates = source.join(consumed, hash_row(source) == consumed[0], "anti")
        return self._conform(
            target.join(updates, self._delivery.key, "anti").unionByName(updates)
        )

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Replace the table contents with ``df``, which may derive from this object's last read."""
        self._publish(df, tag, lambda name: {"whole": name, "patches": []})

    def replace_group(
        self, column: str, value: str, df: DataFrame, tag: str | None
    ) -> None:
        """Replace rows where ``column`` is ``value`` with ``df``, usually with no full rewrite."""
        state = self._state() or {"whole": None, "patches": []}
        patches = [patch for patch in state["patches"] if patch[:2] != [column, value]]
        unchanged_df = self.read().where(~F.col(column).eqNullSafe(value))
        fingerprint, _ = self._last_read
        if (
            len(patches) >= MAX_PATCHES
            or state.get("stamp", fingerprint) != fingerprint
        ):
            self.replace(unchanged_df.unionByName(self._conform(df)), tag)
            return

        def build_manifest(name: str) -> dict:
            return {
                "whole": state["whole"],
                "patches": [*patches, [column, value, name]],
            }

        self._publish(df, tag, build_manifest)

    def _source(self) -> tuple[str, DataFrame]:
        fingerprint = self._delivery.stamp() if self._delivery else ""
        return fingerprint, self._empty() if self._base is None else self._base()

    def _state(self, before: str | None = None) -> dict | None:
        """Load a version's manifest, which lists its directories relative to the table path."""
        version = self.version(before)
        if not version:
            return None
        return json.loads(
            files.read_text(self.spark, f"{self._folder_of(version)}/_state.json")
        )

    def _publish(
        self, df: DataFrame, tag: str | None, manifest_fn: Callable[[str], dict]
    ) -> None:
        def write_snapshot(folder: str) -> bool:
            self._store(self._conform(df), folder)
            name = folder.rpartition("/")[2]
            state = self._state() or {"stamp": "", "consumed": None}
            fingerprint, source = self._last_read or self._source()
            if self._delivery and fingerprint != state["stamp"]:
                state = {"stamp": fingerprint, "consumed": f"{name}-source"}
                source.select(hash_row(source).alias("digest")).write.parquet(
                    f"{folder}-source"
                )
            files.write_text(
                self.spark,
                f"{folder}/_state.json",
                json.dumps(state | manifest_fn(name)),
            )
            return True

        self._commit(write_snapshot, tag)

    def _load(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _store(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)


class SavedModelTable(SnapshotTable):
    """Saved models, stored as separate model and metadata tables that are committed atomically."""

    KEY = "experiment_name"

    def _parts(self) -> Mapping[str, StructType]:
        schema = StructType.fromDDL(self.schema)
        return {
            "models": StructType([schema[self.KEY], schema["model_file"]]),
            "metadata": StructType(
                [field for field in schema if field.name != "model_file"]
            ),
        }

    def _load(self, folder: str) -> DataFrame:
        models_df, metadata_df = (
            self.spark.read.schema(schema).parquet(f"{folder}/{part}")
            for part, schema in self._parts().items()
        )
        return self._conform(metadata_df.join(models_df, self.KEY))

    def _store(self, df: DataFrame, folder: str) -> None:
        for part, schema in self._parts().items():
            df.select(*schema.names).write.parquet(f"{folder}/{part}")
