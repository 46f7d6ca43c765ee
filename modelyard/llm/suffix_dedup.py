"""Exact substring deduplication: remove long repeated byte strings, keeping the first occurrence.

Documents are added to a :class:`SuffixIndex` in batches, and its merge-scans report every run of
windows that may repeat. Only these candidate runs are then read from the texts and compared byte
by byte to find the first occurrence of each window. All other candidate windows are duplicates,
and the bytes they cover are removed.

Finding first occurrences instead of matching pairs makes each step a minimum per key, which Spark
aggregates before the shuffle. Even a passage found in a third of all documents causes no skew.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm import suffix_array
from modelyard.llm.frames import (
    with_text_annotations,
    group_by_shard,
    deduplicate_by_id,
    create_session_dir,
    compute_shard_count,
    stored,
    iter_text_slices,
)
from modelyard.llm.segments import (
    to_list_array,
    iter_bounded_slices,
    merge_spans,
    segment_ids,
    pack_segments,
    concat_ranges,
    unpack_segments,
)
from modelyard.llm.suffix_index import SHARD_ENTRIES, SuffixIndex
from modelyard.llm.texts import TextBuffer, replace_spans
from modelyard.operators.joins import join_lookup

GROUP_WINDOWS = 1 << 17

_GROUPS_PER_TASK = 16
_LOCATION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])
_WINDOW_RUNS_SCHEMA = "doc_id long, start long, n_windows long"
_RESULT_SCHEMA = "n_removed long, spans array<struct<start long, end long>>, kept binary, text string"


def _split_by_id_range(docs: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split the documents into id ranges with roughly equal row counts."""
    quantiles = [i / n_batches for i in range(1, n_batches + 1)]
    boundaries = docs.agg(F.percentile_approx("doc_id", quantiles)).first()[0] or []
    doc_id, batches = F.col("doc_id"), []
    for low, high in pairwise([None, *sorted(set(boundaries[:-1])), None]):
        batch = docs if low is None else docs.where(doc_id > low)
        batches.append(batch if high is None else batch.where(doc_id <= high))
    return batches


def _extract_distinct_passages(
    docs: DataFrame, window_runs: DataFrame, window: int
) -> DataFrame:
    """Return the distinct passages covered by the window runs, each with its earliest location."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = TextBuffer(batch["text"])
            rows = segment_ids(batch["wanted"].value_lengths().to_numpy())
            prefix_hash, start, n_windows = batch["wanted"].flatten().flatten()
            offsets = texts.offsets[rows] + start.to_numpy()
            lengths = n_windows.to_numpy() + window - 1
            for chunk in iter_bounded_slices(lengths, 1 << 20):
                passage = pack_segments(
                    texts.pieces(offsets[chunk], lengths[chunk]), lengths[chunk]
                )
                columns = [
                    prefix_hash[chunk],
                    passage,
                    batch["doc_id"].take(rows[chunk]),
                    start[chunk],
                ]
                yield pa.record_batch(
                    columns, ["head_hash", "passage", "doc_id", "start"]
                )

    runs_per_doc = F.collect_set(F.struct("head_hash", "start", "n_windows")).alias(
        "wanted"
    )
    return (
        docs.join(window_runs.groupBy("doc_id").agg(runs_per_doc), "doc_id")
        .mapInArrow(
            extract_passages, "head_hash long, passage binary, doc_id long, start int"
        )
        .groupBy("head_hash", "passage")
        .agg(F.min(F.struct("doc_id", "start")).alias("place"))
        .selectExpr(
            "head_hash",
            "passage",
            "place.*",
            f"len(passage) - {window - 1} AS n_windows",
        )
    )


def _partition_passages(
    passages: pa.RecordBatch, window: int, n_groups: int, singly: bool
) -> pa.RecordBatch:
    """Partition passages by prefix hash or, if ``singly``, their distinct windows by window hash."""
    passages = passages.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    texts = TextBuffer(passages["passage"])
    if singly:
        rows, relative_starts, counts = suffix_array.find_first_occurrences(
            texts, window
        )
        rows = np.repeat(rows, counts)
        relative_starts = concat_ranges(relative_starts, counts)
        hashes = suffix_array.hash_windows(
            texts, texts.offsets[rows] + relative_starts, window
        )
    else:
        rows = np.arange(len(texts))
        relative_starts = np.zeros(len(texts), np.int64)
        hashes = passages["head_hash"].to_numpy().view(np.uint64)
    groups = (hashes % np.uint64(n_groups)).astype(np.int32)
    order = np.argsort(groups)
    rows = rows[order]
    relative_starts = relative_starts[order]
    locations = np.empty(len(order), _LOCATION_DTYPE)
    locations["doc_id"] = passages["doc_id"].to_numpy()[rows]
    locations["start"] = passages["start"].to_numpy()[rows] + relative_starts
    locations["length"] = window if singly else texts.lengths[rows]
    group_ids, group_starts, counts = np.unique(
        groups[order], return_index=True, return_counts=True
    )
    content = texts.pieces(texts.offsets[rows] + relative_starts, locations["length"])
    group_bytes = np.add.reduceat(locations["length"], group_starts)
    columns = [
        group_ids,
        pack_segments(locations, counts),
        pack_segments(content, group_bytes),
    ]
    return pa.record_batch(columns, ["group", "places", "content"])


def _find_group_first_occurrences(group: pa.Table, window: int) -> pa.Table:
    """Return the runs of windows that are first occurrences within one group."""
    (locations, _), (content, _) = unpack_segments(
        group["places"], _LOCATION_DTYPE
    ), unpack_segments(group["content"], "u1")
    order = np.lexsort((locations["start"], locations["doc_id"]))
    passages = TextBuffer(pack_segments(content, locations["length"]).take(order))
    locations = locations[order]
    rows, relative_starts, counts = suffix_array.find_first_occurrences(
        passages, window
    )
    columns = [
        locations["doc_id"][rows],
        locations["start"][rows] + relative_starts,
        counts,
    ]
    return pa.table(columns, ["doc_id", "start", "n_windows"])


def _find_first_occurrence_runs(
    passages: DataFrame, window: int, group_windows: int
) -> DataFrame:
    """Return the runs of windows in the materialized passages that have no earlier occurrence.

    Equal windows share a prefix, so passages are partitioned by prefix into groups of bounded size.
    A skewed prefix (``crowded``) has too many windows for one group, so its passages are
    partitioned by individual window instead.
    """
    spark = passages.sparkSession
    n_windows = F.sum("n_windows")
    prefixes = passages.groupBy("head_hash").agg(
        (n_windows > group_windows).alias("crowded")
    )
    n_groups = compute_shard_count(
        spark, passages.agg(n_windows).first()[0] or 0, group_windows
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            skewed = batch.drop_null()
            non_skewed = batch.filter(batch["crowded"].is_null())
            if len(non_skewed):
                yield _partition_passages(non_skewed, window, n_groups, singly=False)
            for rows in iter_text_slices(skewed["passage"], 1 << 19):
                yield _partition_passages(skewed[rows], window, n_groups, singly=True)

    flagged = join_lookup(passages, prefixes.where("crowded"), ["head_hash"])
    partitioned = flagged.mapInArrow(
        partition_batches, "group int, places binary, content binary"
    )
    groups = group_by_shard(
        partitioned, "group", compute_shard_count(spark, n_groups, _GROUPS_PER_TASK)
    )
    return groups.applyInArrow(
        lambda group: _find_group_first_occurrences(group, window), _WINDOW_RUNS_SCHEMA
    )


def _remove_marked_windows(column: pa.Array, marks: pa.ListArray, window: int) -> dict:
    """Remove the bytes of windows marked as candidates (+1) but not as first occurrences (-1)."""
    texts = TextBuffer(column)
    rows = segment_ids(marks.value_lengths().fill_null(0).to_numpy())
    start, n_windows, sign = (field.to_numpy() for field in marks.flatten().flatten())
    endpoints = np.append(start, start + n_windows) + np.tile(texts.offsets[rows], 2)
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    depth = np.cumsum(np.append(sign, -sign)[order])
    repeated = np.flatnonzero((depth[:-1] > 0) & (endpoints[1:] > endpoints[:-1]))

    # Shift each text by its row number so that spans in adjacent texts are not merged.
    row_shifts = texts.row_at(endpoints[repeated])
    starts, ends = merge_spans(
        endpoints[repeated] + row_shifts,
        endpoints[repeated + 1] + window - 1 + row_shifts,
    )
    rows = (
        np.searchsorted(texts.offsets + np.arange(len(texts) + 1), starts, "right") - 1
    )
    starts, ends = starts - rows, ends - rows

    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    remaining = np.frombuffer(replace_spans(texts.data, zip(starts, ends)), np.uint8)
    deduplicated = pack_segments(remaining, texts.lengths - n_removed)
    relative_bounds = [starts - texts.offsets[rows], ends - texts.offsets[rows]]
    spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    return {
        "n_removed": n_removed,
        "spans": to_list_array(spans, np.bincount(rows, minlength=len(texts))),
        "kept": deduplicated,
        "text": [text.decode(errors="ignore") for text in deduplicated.to_pylist()],
    }


def remove_repeats_incremental(
    docs: DataFrame,
    index: SuffixIndex,
    *,
    n_batches: int = 1,
    last: bool = False,
    shard_entries: int = SHARD_ENTRIES,
    group_windows: int = GROUP_WINDOWS,
) -> tuple[DataFrame, SuffixIndex]:
    """Apply :func:`remove_repeats` to unindexed documents; return the result and the updated index.

    ``docs`` is the entire corpus so far. Older texts are not reindexed; they are read only to
    compare passages that the new texts may repeat. If ``last`` is true, the new levels are deleted
    once they have been scanned, and the index cannot be extended.
    """
    if n_batches < 1 or index.window < 1:
        raise ValueError("the number of batches and the window must be positive")
    spark, window = docs.sparkSession, index.window
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = deduplicate_by_id(texts, "doc_id", "text")
    new_docs = (
        texts
        if index.last_doc_id is None
        else texts.where(F.col("doc_id") > index.last_doc_id)
    )
    updated_index = index.extended(
        _split_by_id_range(new_docs, n_batches), last, shard_entries
    )

    candidates = runs_to_compare = updated_index.repeats(spark, len(index.written))
    if index.written:
        runs_to_compare = updated_index.repeats(spark).join(
            candidates.select("head_hash").distinct(), "head_hash"
        )
    first_occurrences = _find_first_occurrence_runs(
        stored(_extract_distinct_passages(texts, runs_to_compare, window)),
        window,
        group_windows,
    )
    marks = (
        candidates.selectExpr(*first_occurrences.columns, "1 AS sign")
        .unionByName(first_occurrences.withColumn("sign", F.lit(-1)))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "n_windows", "sign")).alias("marks"))
    )
    marked = new_docs.join(stored(marks), "doc_id", "left")
    deduplicated = with_text_annotations(
        marked,
        "text",
        lambda *columns: _remove_marked_windows(*columns, window),
        _RESULT_SCHEMA,
        along=["marks"],
    )
    return deduplicated.drop("marks"), updated_index


def remove_repeats(
    docs: DataFrame, window: int = 100, *, n_batches: int = 4
) -> DataFrame:
    """Remove every byte of ``text`` within a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same one.
    Substrings may overlap, never span documents, and are matched against the original input.
    Returns ``doc_id``, ``n_removed``, the maximal removed ``spans`` as byte offsets, the remaining
    bytes as ``kept``, and those bytes decoded as ``text``, dropping any partially removed character.

    A null text is treated as empty, and a text shorter than the window is unchanged. Among
    identical texts, the one with the smallest id is kept. Rows with a null id are dropped, and rows
    sharing an id are deduplicated to the greatest text. Empty input gives empty output; other
    columns are ignored.
    """
    index = SuffixIndex(create_session_dir(docs.sparkSession), window)
    return remove_repeats_incremental(docs, index, n_batches=n_batches, last=True)[0]
