"""Candidate filters for an exact Jaccard join (PPJoin+, Xiao et al., 2008) of two batches of sets.

All sets use the same global token order. Two sets can only be similar if their prefixes share a
token (prefix filter), their sizes are close (length filter), and enough tokens remain after the
last prefix match (positional filter), even when those suffixes are split at common pivots (suffix
filter). Pairs that pass every filter are verified by computing their exact overlap.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from modelyard.llm.segments import lengths_to_offsets, segment_ids, concat_ranges

SUFFIX_PARTS = 4
_BITSET_BATCH_WORDS = 1 << 21


class TokenSets(NamedTuple):
    """Sets stored as full ``sizes`` and the last ``lengths`` tokens; omitted tokens never match."""

    sizes: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray


class Candidates(NamedTuple):
    """Candidate pairs with their prefix match counts and suffix start offsets in ``tokens``."""

    a: np.ndarray
    b: np.ndarray
    matched: np.ndarray
    next_a: np.ndarray
    next_b: np.ndarray

    def where(self, mask: np.ndarray) -> "Candidates":
        """Return the pairs selected by ``mask``."""
        return self._make(column[mask] for column in self)


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the prefix length of each set that guarantees a shared token with any similar set."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def _find_prefix_candidates(
    sets: TokenSets, split_index: int, threshold: Fraction
) -> Candidates:
    """Join the prefixes on token and aggregate the matches to one row per pair."""
    n_sets = len(sets.sizes)
    lengths = prefix_lengths(sets.sizes, threshold) - (sets.sizes - sets.lengths)
    positions = concat_ranges(lengths_to_offsets(sets.lengths)[:-1], lengths)
    set_ids = segment_ids(lengths)
    postings = sets.tokens[positions] * n_sets + set_ids
    order = np.argsort(postings)
    postings = postings[order]
    positions = positions[order]
    set_ids = set_ids[order]

    min_match_ids = (
        np.where(set_ids < split_index, split_index, n_sets)
        if split_index
        else set_ids + 1
    )
    match_starts = np.searchsorted(postings, postings - set_ids + min_match_ids)
    counts = np.searchsorted(postings, postings - set_ids + n_sets) - match_starts
    left = segment_ids(counts)
    right = concat_ranges(match_starts, counts)
    pair_keys = set_ids[left] * n_sets + set_ids[right]
    match_counts = np.bincount(pair_keys)
    last_match = np.zeros(n_sets * n_sets, np.int64)
    np.maximum.at(last_match, pair_keys, np.arange(len(pair_keys)))
    pairs = np.flatnonzero(match_counts)
    left = left[last_match[pairs]]
    right = right[last_match[pairs]]
    return Candidates(
        set_ids[left],
        set_ids[right],
        match_counts[pairs],
        positions[left] + 1,
        positions[right] + 1,
    )


def _suffix_overlap_bounds(sets: TokenSets, pairs: Candidates) -> np.ndarray:
    """Return an upper bound on suffix overlap by summing the shorter segment between pivots."""
    ends = np.cumsum(sets.lengths)
    stride = len(sets.tokens)
    search_keys = segment_ids(sets.lengths) * stride + sets.tokens
    bounds = 0
    start_a = pairs.next_a
    start_b = pairs.next_b
    for part in range(1, SUFFIX_PARTS):
        end_a = pairs.next_a + (ends[pairs.a] - pairs.next_a) * part // SUFFIX_PARTS
        end_b = np.searchsorted(
            search_keys, pairs.b * stride + sets.tokens[end_a - 1], "right"
        )
        bounds = bounds + np.minimum(end_a - start_a, end_b - start_b)
        start_a = end_a
        start_b = end_b
    return bounds + np.minimum(ends[pairs.a] - start_a, ends[pairs.b] - start_b)


def _intersection_sizes(sets: TokenSets, pairs: Candidates) -> np.ndarray:
    """Return the exact intersection size of each pair, using one bitset per set."""
    n_words = sets.tokens.max() // 64 + 1
    bitsets = np.zeros(len(sets.sizes) * n_words, np.uint64)
    masks = np.uint64(1) << (sets.tokens % 64).astype(np.uint64)
    np.add.at(bitsets, segment_ids(sets.lengths) * n_words + sets.tokens // 64, masks)
    bitsets = bitsets.reshape(-1, n_words)
    batch_size = max(1, _BITSET_BATCH_WORDS // n_words)
    counts = np.zeros(len(pairs.a), np.int64)
    for start in range(0, len(counts), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            bitsets[pairs.a[batch]] & bitsets[pairs.b[batch]]
        ).sum(axis=1)
    return counts


def find_similar_pairs(
    sets: TokenSets, split_index: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Jaccard similarity of at least ``threshold``, each verified once.

    Sets before ``split_index`` are compared with the remaining sets. If it is 0, this is a
    self-join over all sets.
    """
    sets = sets._replace(tokens=np.unique(sets.tokens, return_inverse=True)[1])
    ends, (numerator, denominator) = (
        np.cumsum(sets.lengths),
        threshold.as_integer_ratio(),
    )

    def filter_by_overlap(pairs: Candidates, overlap: np.ndarray) -> Candidates:
        union = sets.sizes[pairs.a] + sets.sizes[pairs.b] - overlap
        return pairs.where(overlap * denominator >= union * numerator)

    pairs = _find_prefix_candidates(sets, split_index, threshold)
    length_bound = np.minimum(sets.sizes[pairs.a], sets.sizes[pairs.b])
    pairs = filter_by_overlap(pairs, length_bound)
    positional_bound = np.minimum(
        ends[pairs.a] - pairs.next_a, ends[pairs.b] - pairs.next_b
    )
    pairs = filter_by_overlap(pairs, pairs.matched + positional_bound)
    pairs = filter_by_overlap(
        pairs, pairs.matched + _suffix_overlap_bounds(sets, pairs)
    )
    pairs = filter_by_overlap(pairs, _intersection_sizes(sets, pairs))
    return pairs.a, pairs.b
