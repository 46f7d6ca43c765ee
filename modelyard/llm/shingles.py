"""Build each document's set of word shingles, sorted by ascending document frequency.

Shuffling one row per shingle would move many times the size of the corpus. Instead, documents are
hash-partitioned into blocks, each block sends its distinct shingles to counting buckets as packed
four-byte keys, and the buckets return only the keys that occur in more than one document. A shingle
that appears in every document costs one entry per block.

Keys can collide. A collision can only overestimate a shingle's frequency, which changes the order
consistently across all documents and so never affects which pairs a prefix filter finds.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.llm.frames import group_by_shard, compute_shard_count
from modelyard.llm.prefix_filter import prefix_lengths
from modelyard.llm.segments import (
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    segment_ids,
    pack_segments,
    concat_ranges,
    mix64,
    unpack_segments,
)
from modelyard.llm.texts import TextBuffer

BLOCK_BYTES = 8 << 20

_BUCKET_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, tokens array<long>, profile binary, family long"
)
_HALF_WORD_BITS = np.uint64(32)


def hash_shingles(texts: TextBuffer, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit hashes of each text's distinct shingles, and counts per text."""
    words = texts.words()
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that one with fewer than `width` words still produces a single shingle.
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = word_hashes[words.codes]
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])

    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_distinct = is_run_start(hashes)
    is_distinct[offsets[:-1][counts > 0]] = True
    return hashes[is_distinct], np.diff(lengths_to_offsets(is_distinct)[offsets])


def _to_bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle's bucket in the upper 32 bits and its key in the lower 32 bits."""
    return (
        (hashes >> _HALF_WORD_BITS) * np.uint64(n_buckets)
    ) >> _HALF_WORD_BITS << _HALF_WORD_BITS | hashes.astype(np.uint32)


def _count_block_shingles(docs: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count each key's document frequency within a block, returning one row per bucket."""
    hashes, _ = hash_shingles(TextBuffer(docs["text"]), width)
    bucketed_keys, counts = np.unique(
        _to_bucketed_keys(hashes, n_buckets), return_counts=True
    )
    buckets, lengths = np.unique(bucketed_keys >> _HALF_WORD_BITS, return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int32),
            "keys": pack_segments(bucketed_keys.astype(np.uint32), lengths),
            "counts": pack_segments(counts.astype(np.uint32), lengths),
        }
    )


def _find_shared_keys(messages: pa.Table) -> pa.Table:
    """Return each block's shared keys, with total counts quantised to ``floor(3 * log2(count))``."""
    keys, lengths = unpack_segments(messages["keys"], np.uint32)
    counts, _ = unpack_segments(messages["counts"], np.uint32)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts)[codes]
    is_shared = totals > 1
    lengths = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(lengths)])
    columns = {
        "block": messages["block"],
        "bucket": messages["bucket"],
        "keys": pack_segments(keys[is_shared], lengths),
        "counts": pack_segments(
            (3 * np.log2(totals[is_shared])).astype(np.uint8), lengths
        ),
    }
    return pa.table(columns).filter(lengths > 0)


def _order_block_shingles(
    docs: pa.Table,
    shared_keys: pa.Table,
    width: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    hashes, sizes = hash_shingles(TextBuffer(docs["text"]), width)
    keys, lengths = unpack_segments(shared_keys["keys"], np.uint32)
    log_counts, _ = unpack_segments(shared_keys["counts"], np.uint8)
    bucketed_keys = (
        np.repeat(shared_keys["bucket"].to_numpy().astype(np.uint64), lengths)
        << _HALF_WORD_BITS
        | keys
    )
    key_indices = (
        pc.index_in(_to_bucketed_keys(hashes, n_buckets), pa.array(bucketed_keys))
        .fill_null(-1)
        .to_numpy()
    )
    is_shared = key_indices >= 0
    shingle_ids = (hashes[is_shared] >> np.uint64(8)).view(np.int64)
    tokens = log_counts[key_indices[is_shared]].astype(np.int64) << 56 | shingle_ids

    n_shared = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
    n_shared_in_prefix = prefix_lengths(sizes, threshold) - (sizes - n_shared)
    is_joinable = (n_shared_in_prefix > 0) & (sizes > 0)
    tokens = tokens[is_joinable[segment_ids(n_shared)]]
    n_shared = n_shared * is_joinable
    offsets = lengths_to_offsets(n_shared)
    digests = [None] * len(sizes)
    min_hashes = np.zeros(len(sizes), np.uint64)
    for row in np.flatnonzero(is_joinable):
        doc_tokens = tokens[offsets[row] : offsets[row + 1]]
        doc_tokens.sort()
        digests[row] = xxhash.xxh3_128_digest(
            doc_tokens.tobytes(), seed=int(sizes[row])
        )
        min_hashes[row] = mix64(
            doc_tokens[n_shared_in_prefix[row] - 1 :].view(np.uint64)
        ).min()
    columns = {
        "doc_id": docs["doc_id"],
        "n_shingles": sizes,
        "tokens": to_list_array(tokens, n_shared),
        "profile": pa.array(digests, pa.binary()),
        "family": min_hashes.view(np.int64),
    }
    return pa.table(columns)


def build_frequency_ordered_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``n_shingles`` per document, plus the similarity join inputs if it can have a match.

    Shingles unique to one document would sort first and can never match, so only their count is
    kept. If they fill the document's entire prefix, its ``profile`` is null. Otherwise ``tokens``
    holds the sorted shared shingles, ``profile`` is a digest of those shingles and the set size,
    and ``family`` is a MinHash of the most frequent ones, which near duplicates tend to share.
    """
    spark = docs.sparkSession
    n_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 0
    )
    n_blocks = compute_shard_count(spark, n_bytes, block_bytes)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block")

    def group_by_block():
        return group_by_shard(docs.select("doc_id", "text", block), "block", n_blocks)

    counts = group_by_block().applyInArrow(
        lambda block_docs: _count_block_shingles(block_docs, width, n_blocks),
        _BUCKET_COUNTS_SCHEMA,
    )
    shared_keys = group_by_shard(counts, "bucket", n_blocks).applyInArrow(
        _find_shared_keys, _BUCKET_COUNTS_SCHEMA
    )
    cogrouped = group_by_block().cogroup(group_by_shard(shared_keys, "block", n_blocks))
    return cogrouped.applyInArrow(
        lambda block_docs, block_keys: _order_block_shingles(
            block_docs, block_keys, width, n_blocks, threshold
        ),
        _SHINGLE_SETS_SCHEMA,
    )
