"""An incremental suffix array index using the logarithmic method (Bentley and Saxe, 1980).

Level ``k`` is the sparse suffix array of ``2**k`` batches, stored as Parquet. Each new batch gets
its own array, which is merge-scanned against all levels to find repeated suffixes. It is then
merged with levels of equal size, like a carry in a binary counter. There are therefore at most
``log2(batches) + 1`` levels, and no entry is rewritten more than that many times.

Arrays are hash-partitioned by prefix into as many shards as their current size requires, and each
task merges one shard. Both the levels and each task's output are deduplicated by prefix, so a
passage shared by millions of documents does not skew a shard.
"""

import dataclasses
import json
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import suffix_array
from modelyard.llm.frames import (
    group_by_shard,
    releasing_shuffles,
    compute_shard_count,
    iter_text_slices,
)
from modelyard.llm.segments import pack_segments, mix64, unpack_segments
from modelyard.llm.suffix_array import ENTRY_DTYPE, hash_prefixes
from modelyard.llm.texts import TextBuffer
from modelyard.runtime import arrow_schema
from modelyard.sources.files import OwnedDirectory

SHARD_ENTRIES = 1 << 19
_PAGE_ENTRIES = 128
_SLICE_BYTES = 16 << 20

# Roles of a sorted run: merged into the new level, only scanned, or reported as repeats.
_MERGING, _STAYING, _REPEATS = range(3)
_SORTED_RUNS_SCHEMA = "shard int, role int, entries binary"
_BATCH_OUTPUT_SCHEMA = (
    "page binary, head_hash long, doc_id long, start int, n_windows int, part string"
)


def _partition_entries(
    entries: np.ndarray, hashes: np.ndarray, n_shards: int, role: int
) -> pa.RecordBatch:
    """Hash-partition a suffix array into one sorted run per shard."""
    shards = (hashes % np.uint64(n_shards)).astype(np.int32)
    shard_ids, lengths = np.unique(shards, return_counts=True)
    runs = pack_segments(entries.take(np.argsort(shards, kind="stable")), lengths)
    return pa.record_batch(
        {"shard": shard_ids, "role": np.full_like(shard_ids, role), "entries": runs}
    )


def _build_batch_runs(docs: DataFrame, window: int, n_shards: int) -> DataFrame:
    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["text"], _SLICE_BYTES):
                texts = TextBuffer(batch["text"][rows])
                doc_ids = batch["doc_id"][rows].to_numpy()
                entries, repeats = suffix_array.mark_repeats(
                    suffix_array.build_sparse_suffix_array(texts, doc_ids, window)
                )
                entries = suffix_array.deduplicate_by_prefix(entries)
                yield _partition_entries(
                    entries, hash_prefixes(entries), n_shards, _MERGING
                )
                doc_id_hashes = mix64(repeats["doc_id"].astype(np.uint64))
                yield _partition_entries(repeats, doc_id_hashes, n_shards, _REPEATS)

    return docs.mapInArrow(index_batches, _SORTED_RUNS_SCHEMA)


def _build_level_runs(pages: DataFrame, n_shards: int, role: int) -> DataFrame:
    def partition_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, _ = unpack_segments(batch["page"], ENTRY_DTYPE)
            yield _partition_entries(entries, hash_prefixes(entries), n_shards, role)

    return pages.select("page").mapInArrow(partition_pages, _SORTED_RUNS_SCHEMA)


def _merge_and_scan_shard(runs: pa.Table, schema: pa.Schema) -> pa.Table:
    """Return one shard of the new level, along with the window runs whose prefix repeats."""
    entries, lengths = unpack_segments(runs["entries"], ENTRY_DTYPE)
    roles = np.repeat(runs["role"].to_numpy(), lengths)
    batch_repeats = entries.compress(roles == _REPEATS)
    entries = entries.compress(roles != _REPEATS)
    roles = roles[roles != _REPEATS]

    order = suffix_array.merge_order(entries)
    merged, repeats = suffix_array.mark_repeats(entries.take(order))
    level = suffix_array.deduplicate_by_prefix(
        merged.compress(roles[order] == _MERGING)
    )
    repeats = np.concatenate([repeats, batch_repeats])

    page_sizes = np.diff(np.arange(0, len(level), _PAGE_ENTRIES), append=len(level))
    pages = {
        "page": pack_segments(level, page_sizes),
        "part": pa.repeat("level", len(page_sizes)),
    }
    window_runs = {
        name: repeats[name].copy() for name in ("doc_id", "start", "n_windows")
    }
    window_runs["head_hash"] = hash_prefixes(repeats).view(np.int64)
    window_runs["part"] = pa.repeat("repeats", len(repeats))
    combined = pa.concat_tables(
        [pa.table(pages), pa.table(window_runs)], promote_options="default"
    )
    return combined.select(schema.names).cast(schema)


def _read_part(spark: SparkSession, paths: Sequence[str], part: str) -> DataFrame:
    """Read one ``part`` partition from several batch outputs, any of which may lack it."""
    df = spark.createDataFrame(arrow_schema(_BATCH_OUTPUT_SCHEMA).empty_table())
    for path in paths:
        df = df.unionByName(spark.read.schema(_BATCH_OUTPUT_SCHEMA).parquet(path))
    return df.where(F.col("part") == part)


@dataclasses.dataclass(frozen=True)
class SuffixIndex:
    """An index in ``folder`` for repeats of ``window`` bytes, covering ids up to ``last_doc_id``.

    ``written`` lists the output path of each batch. Extending an index returns a new one and leaves
    the old one valid, so a failed job can restart from the last index it saved.
    """

    folder: str
    window: int = 100
    last_doc_id: int | None = None
    n_bytes: int = 0
    written: Sequence[str] = ()
    closed: bool = False

    def to_json(self) -> str:
        """Serialize the index metadata so it can be saved between incremental runs."""
        return json.dumps(dataclasses.asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Restore an index from the output of :meth:`to_json`."""
        return cls(**json.loads(text))

    def levels(self) -> dict[int, str]:
        """Map each level's size in batches to its path, one per set bit of the batch count."""
        n_batches = len(self.written)
        sizes = (1 << bit for bit in range(n_batches.bit_length()))
        return {
            s: self.written[n_batches - n_batches % s - 1]
            for s in sizes
            if n_batches & s
        }

    def repeats(self, spark: SparkSession, first_batch: int = 0) -> DataFrame:
        """Return the window runs with a repeated prefix reported from ``first_batch`` onward.

        A run in a level that was scanned but not rewritten may be reported more than once.
        """
        return _read_part(spark, self.written[first_batch:], "repeats").drop(
            "page", "part"
        )

    def extended(
        self,
        batches: Sequence[DataFrame],
        close: bool = False,
        shard_entries: int = SHARD_ENTRIES,
    ) -> Self:
        """Return the index extended with batches of ``(doc_id, text)`` with new, increasing ids.

        Levels written by this call are deleted once they are merged. If ``close`` is true, the rest
        of them are deleted at the end, and the index retains only its repeats.
        """
        if self.closed:
            raise ValueError("a closed index has no levels to extend")
        index, created_dirs = self, []
        for batch in batches:
            last_doc_id, n_bytes = batch.agg(
                F.max("doc_id"), F.sum(F.octet_length("text"))
            ).first()
            if last_doc_id is None:
                continue
            created_dirs.append(
                OwnedDirectory(batch.sparkSession, self.folder, "batch")
            )
            next_index = dataclasses.replace(
                index,
                last_doc_id=last_doc_id,
                n_bytes=index.n_bytes + (n_bytes or 0),
                written=(*index.written, created_dirs[-1].path),
            )
            index._write_next(batch, next_index, shard_entries)
            for directory in created_dirs:
                if directory.path not in next_index.levels().values():
                    directory.remove("part=level")
            index = next_index
        for directory in created_dirs if close else ():
            directory.remove("part=level")
        return dataclasses.replace(index, closed=close)

    def _write_next(
        self, batch: DataFrame, next_index: Self, shard_entries: int
    ) -> None:
        spark = batch.sparkSession
        schema = arrow_schema(_BATCH_OUTPUT_SCHEMA)
        n_entries = next_index.n_bytes / suffix_array.bytes_per_entry(self.window)
        n_shards = compute_shard_count(spark, n_entries, shard_entries)
        runs = _build_batch_runs(batch, self.window, n_shards)
        for size, path in self.levels().items():
            role = _STAYING if size in next_index.levels() else _MERGING
            runs = runs.union(
                _build_level_runs(_read_part(spark, [path], "level"), n_shards, role)
            )
        shards = group_by_shard(runs, "shard", n_shards)
        merged = shards.applyInArrow(
            lambda shard: _merge_and_scan_shard(shard, schema), _BATCH_OUTPUT_SCHEMA
        )
        with releasing_shuffles(spark):
            merged.write.parquet(
                next_index.written[-1], "append", "part", compression="zstd"
            )
