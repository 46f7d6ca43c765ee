"""Find and remove passages of training documents that also occur in a benchmark.

Each task splits its documents into shards of a few megabytes and builds an FM-index over each
shard's words. Benchmark n-grams are located by backward search, and overlapping matches are merged
into removal spans. Words are compared exactly rather than by hash, and the documents are not
shuffled.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.fm_index import PADDING, FMIndex
from modelyard.llm.frames import (
    with_text_annotations,
    stored,
    temp_column_name,
    with_struct_fields,
    replace_text,
)
from modelyard.llm.segments import (
    to_list_array,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from modelyard.llm.texts import (
    TextBuffer,
    Words,
    byte_complement,
    to_code_point_offsets,
    replace_spans,
)
from modelyard.operators.joins import join_lookup

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = byte_complement(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
NGRAM_SIZE = 10
BLOCK_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = """n_words long, n_hit long, item_ids array<string>,
    spans array<struct<start int, end int>>, clean_text string"""
_BETWEEN_DOCUMENTS, _FIRST_WORD, _ABSENT = 1, 2, 0


class NgramIndex(NamedTuple):
    """Inverted index from distinct n-grams, stored as rows of word codes, to benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]


def _build_ngram_index(items: pa.Table, window: int) -> NgramIndex:
    words = TextBuffer(items["text"]).words(SEPARATORS)
    lengths = np.minimum(words.counts, window)
    n_ngrams = np.where(lengths, words.counts - lengths + 1, 0)
    item_idx = segment_ids(n_ngrams)
    item_starts = lengths_to_offsets(words.counts)[:-1]
    positions = concat_ranges(item_starts + lengths, n_ngrams)[:, None] + np.arange(
        -window, 0
    )
    ngrams = np.where(
        positions >= item_starts[item_idx, None],
        words.codes[np.maximum(positions, 0)],
        PADDING,
    )
    unique_ngrams, ngram_idx = np.unique(ngrams, axis=0, return_inverse=True)
    ngram_idx, item_idx = np.unique(np.stack([ngram_idx, item_idx]), axis=1)
    offsets = lengths_to_offsets(np.bincount(ngram_idx, minlength=len(unique_ngrams)))
    return NgramIndex(
        words.vocabulary, unique_ngrams, offsets, item_idx, items["item_id"].to_pylist()
    )


def _find_ngram_matches(
    words: Words, ngrams: NgramIndex
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram index, document index and starting word of every match in one shard."""
    sequence = np.insert(
        words.codes + _FIRST_WORD, np.cumsum(words.counts), _BETWEEN_DOCUMENTS
    )
    fm_index = FMIndex(sequence)
    codes = pc.index_in(ngrams.vocabulary, words.vocabulary)
    symbols = pc.add(codes, _FIRST_WORD).fill_null(_ABSENT).to_numpy().astype(np.int32)
    patterns = np.where(ngrams.words == PADDING, PADDING, symbols[ngrams.words])
    candidates = np.flatnonzero((patterns != _ABSENT).all(axis=1))
    first_rows, counts = fm_index.search(patterns[candidates])
    positions = fm_index.locate(concat_ranges(first_rows, counts))
    doc_idx = np.searchsorted(np.cumsum(words.counts + 1), positions, "right")
    return np.repeat(candidates, counts), doc_idx, positions - doc_idx


def _collect_matches_by_document(words: Words, ngrams: NgramIndex) -> dict[int, dict]:
    """Return the merged word ranges and benchmark item ids for each document with a match."""
    ngram_idx, doc_idx, shard_positions = _find_ngram_matches(words, ngrams)
    starts = shard_positions - lengths_to_offsets(words.counts)[doc_idx]
    ends = starts + (ngrams.words[ngram_idx] != PADDING).sum(axis=1)
    order = np.argsort(doc_idx)
    rows, group_starts = np.unique(doc_idx[order], return_index=True)
    matches = {}
    for row, match_idx in zip(rows.tolist(), np.split(order, group_starts[1:])):
        matched_ngrams = np.unique(ngram_idx[match_idx])
        low = ngrams.item_offsets[matched_ngrams]
        high = ngrams.item_offsets[matched_ngrams + 1]
        items = np.unique(ngrams.items[concat_ranges(low, high - low)])
        matches[row] = {
            "edges": np.column_stack(merge_spans(starts[match_idx], ends[match_idx]))
            .ravel()
            .tolist(),
            "item_ids": [ngrams.item_ids[item] for item in items],
        }
    return matches


def _scan_shard(
    column: pa.Array, prior_matches: pa.Array, ngrams: NgramIndex
) -> pa.StructArray:
    """Search one shard and merge its matches with those from previous benchmark blocks."""
    texts = TextBuffer(column)
    words = texts.words(SEPARATORS)
    matches = {
        row: [match]
        for row, match in _collect_matches_by_document(words, ngrams).items()
    }
    for row in pc.indices_nonzero(prior_matches.is_valid()).to_pylist():
        matches.setdefault(row, []).extend(prior_matches[row].as_py())

    word_offsets = lengths_to_offsets(words.counts)
    n_hit, n_spans = np.zeros((2, len(texts)), np.int64)
    item_ids = [[]] * len(texts)
    clean_texts = [None] * len(texts)
    spans = [np.empty((0, 2), np.int64)]
    for row, doc_matches in sorted(matches.items()):
        bounds = (
            np.concatenate([match["edges"] for match in doc_matches])
            + word_offsets[row]
        )
        starts, ends = merge_spans(bounds[::2], bounds[1::2])
        byte_spans = (
            np.column_stack([words.starts[starts], words.ends[ends - 1]])
            - texts.offsets[row]
        )
        n_hit[row], n_spans[row] = (ends - starts).sum(), len(byte_spans)
        item_ids[row] = sorted(
            {item for match in doc_matches for item in match["item_ids"]} - {None}
        )
        clean_texts[row] = replace_spans(texts[row], byte_spans.tolist())
        spans.append(to_code_point_offsets(texts[row], byte_spans))
    bounds = np.concatenate(spans).astype(np.int32).T.copy()
    columns = {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), n_spans
        ),
        "clean_text": pa.array(clean_texts, pa.string()),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_matches_by_digest(docs: DataFrame, ngrams: NgramIndex) -> DataFrame:
    """Materialize the matches for one benchmark block, with one row per distinct matching text."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(ngrams))

    def search_shard(column: pa.Array) -> dict:
        matches = _collect_matches_by_document(
            TextBuffer(column).words(SEPARATORS), NgramIndex(*broadcast_index.value)
        )
        return {"hit": [matches.get(row) for row in range(len(column))]}

    schema = "hit struct<edges array<long>, item_ids array<string>>"
    matched_docs = with_text_annotations(
        docs.select("text"), "text", search_shard, schema
    ).where("hit IS NOT NULL")
    matches = stored(
        matched_docs.select(F.sha2("text", 256).alias("digest"), "hit").distinct()
    )
    broadcast_index.unpersist()
    return matches


def _with_contamination_struct(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_bytes: int,
    result_col: str,
) -> DataFrame:
    """Add the contamination results as a single struct column named ``result_col``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    def build_block_index(block_id: int) -> NgramIndex:
        block_items = items.where((item_block == block_id) & (F.col("text") != ""))
        return _build_ngram_index(block_items.distinct().toArrow(), window)

    prior_matches_col = temp_column_name()
    digest_col = temp_column_name()
    if n_blocks == 1:
        docs = docs.withColumn(prior_matches_col, F.lit(None).cast("array<int>"))
    else:
        matches = _find_matches_by_digest(docs, build_block_index(1))
        for block_id in range(2, n_blocks):
            matches = matches.union(
                _find_matches_by_digest(docs, build_block_index(block_id))
            )
        matches_by_digest = (
            matches.groupBy("digest")
            .agg(F.collect_list("hit"))
            .toDF(digest_col, prior_matches_col)
        )
        docs = join_lookup(
            docs.withColumn(digest_col, F.sha2("text", 256)),
            matches_by_digest,
            [digest_col],
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        tuple(build_block_index(0))
    )
    annotated = with_text_annotations(
        docs,
        "text",
        lambda column, prior: {
            result_col: _scan_shard(column, prior, NgramIndex(*broadcast_index.value))
        },
        f"{result_col} struct<{_CONTAMINATION_SCHEMA}>",
        along=[prior_matches_col],
    )
    return annotated.drop(prior_matches_col, digest_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag every word of ``text`` covered by an n-gram from a ``benchmark`` (item_id, text) item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``window`` consecutive words of an item, or all the words of a shorter item. Adds the
    columns ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), ``spans`` (merged removal spans
    in code points) and ``clean_text`` (the text with those spans removed). N-grams are matched
    against the input text only.

    The benchmark is measured and then broadcast in blocks of about ``block_bytes``. Each additional
    block costs another pass over the documents but does not change the result.

    Every row is searched in full and independently, including duplicates and rows with nulls. Null
    and empty texts in either table have no words. Items that share an id count once, and an item
    with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches
    nothing, and empty input returns no rows. Other columns are preserved unless their names collide
    with the added ones.
    """
    result_col = temp_column_name()
    annotated = with_struct_fields(
        _with_contamination_struct(docs, benchmark, window, block_bytes, result_col),
        F.col(result_col),
    )
    return annotated.withColumn("clean_text", F.coalesce("clean_text", "text")).drop(
        result_col
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from ``text``, keeping all columns.

    ``n_chars`` is updated to match the new text. Documents that lose all their words are dropped,
    and documents without matches are unchanged.
    """
    result_col = temp_column_name()
    contamination = F.col(result_col)
    annotated = _with_contamination_struct(
        docs, benchmark, window, block_bytes, result_col
    )
    remaining = annotated.where(
        (contamination.n_hit == 0) | (contamination.n_hit < contamination.n_words)
    )
    return replace_text(remaining, contamination.clean_text).drop(result_col)
