"""Sparse suffix arrays that detect every repeat of a given minimum length.

A *window* is a substring of the minimum repeat length. Each window selects its *minimizer*, the
suffix within it whose leading bytes have the lowest hash. Equal windows select the same minimizer,
so every repeat appears as two sampled suffixes with the same *prefix*, although only about one
suffix in forty is sampled (Grabowski and Raniszewski, 2015). An entry stores a suffix's prefix (the
``head`` field) and the *run* of consecutive windows that selected it. Arrays are sorted by prefix.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.llm.segments import (
    is_run_start,
    segment_ids,
    concat_ranges,
    mix64,
    is_singleton_run,
)
from modelyard.llm.texts import TextBuffer

PREFIX_BYTES = 24
ENTRY_DTYPE = np.dtype(
    [
        ("head", f"S{PREFIX_BYTES}"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("n_windows", "<i2"),
        ("state", "u1"),
    ]
)
# Entry states: the prefix was seen once, is known to repeat, or was already reported as a repeat.
SINGLE, REPEATED, REPORTED = range(3)

_CHUNK_WINDOWS = 1 << 16
_MAX_RUN_WINDOWS = 1 << 12


def entry_prefix_length(window: int) -> int:
    """Return the number of leading suffix bytes stored in an entry."""
    return min(PREFIX_BYTES, (window + 1) // 2)


def bytes_per_entry(window: int) -> float:
    """Return the average distance in bytes between sampled suffixes."""
    return (window - entry_prefix_length(window) + 2) / 2


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each row of bytes."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, [(0, 0), (0, -rows.shape[1] % 8)]).view("<u8").T:
        hashes = mix64(hashes + word)
    return mix64(hashes)


def hash_prefixes(entries: np.ndarray) -> np.ndarray:
    """Hash the prefix of each entry."""
    return _hash_rows(
        np.frombuffer(entries["head"].tobytes(), np.uint8).reshape(-1, PREFIX_BYTES)
    )


def hash_windows(texts: TextBuffer, offsets: np.ndarray, window: int) -> np.ndarray:
    """Hash the window starting at each byte offset."""
    return _hash_rows(
        sliding_window_view(np.frombuffer(texts.data, np.uint8), window)[offsets]
    )


def _select_minimizers(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the minimizer changes, and of each new minimizer."""
    prefix_length = entry_prefix_length(window)
    n_windows = len(data) - window + 1
    n_candidates = window - prefix_length + 1
    leading_bytes = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    unused_bits = np.uint64(8 * max(0, 8 - prefix_length))
    windows, suffixes = [], []
    for chunk_start in range(0, n_windows, _CHUNK_WINDOWS):
        chunk_end = min(chunk_start + _CHUNK_WINDOWS, n_windows) + n_candidates - 1
        min_hashes = mix64(
            leading_bytes[chunk_start:chunk_end] << unused_bits >> unused_bits
        )
        min_hashes.view("<u4")[::2] = np.arange(len(min_hashes), dtype=np.uint32)
        covered = 1
        while step := min(covered, n_candidates - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        change_points = np.flatnonzero(is_run_start(min_hashes))
        windows.append(chunk_start + change_points)
        suffixes.append(
            chunk_start + min_hashes[change_points].astype(np.uint32).astype(np.int64)
        )
    windows = np.concatenate(windows)
    suffixes = np.concatenate(suffixes)
    return windows[is_run_start(suffixes)], suffixes[is_run_start(suffixes)]


def build_sparse_suffix_array(
    texts: TextBuffer, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Build the suffix array of a batch. Its runs cover every window of every text exactly once."""
    eligible_rows = np.flatnonzero(texts.lengths >= window)
    if not len(eligible_rows):
        return np.empty(0, ENTRY_DTYPE)
    change_points, suffixes = _select_minimizers(texts.data, window)
    text_bounds = np.append(
        texts.offsets[eligible_rows], texts.offsets[eligible_rows + 1] - window + 1
    )
    boundaries = np.sort(np.append(change_points, text_bounds))
    boundaries = boundaries[is_run_start(boundaries)]
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    rows = texts.row_at(boundaries[:-1])
    in_bounds = starts + window <= texts.offsets[rows + 1]
    starts = starts[in_bounds]
    counts = counts[in_bounds]
    rows = rows[in_bounds]

    prefix_length = entry_prefix_length(window)
    minimizers = suffixes[np.searchsorted(change_points, starts, "right") - 1]
    prefixes = sliding_window_view(np.frombuffer(texts.data, np.uint8), prefix_length)[
        minimizers
    ]
    prefixes = prefixes.view(f"S{prefix_length}")[:, 0]
    starts = starts - texts.offsets[rows]
    # Periodic text selects the same prefix repeatedly, so collapse those runs into a longer one.
    is_new_entry = (
        is_run_start(prefixes)
        | is_run_start(rows)
        | is_run_start(starts // _MAX_RUN_WINDOWS)
    )
    entries = np.empty(np.count_nonzero(is_new_entry), ENTRY_DTYPE)
    entries["head"], entries["doc_id"] = (
        prefixes[is_new_entry],
        doc_ids[rows[is_new_entry]],
    )
    entries["start"] = starts[is_new_entry]
    entries["n_windows"] = np.add.reduceat(counts, np.flatnonzero(is_new_entry))
    entries["state"] = np.where(
        is_singleton_run(is_new_entry)[is_new_entry], SINGLE, REPEATED
    )
    return merge(entries)


def merge(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated suffix arrays. The stable sort detects and merges presorted runs."""
    return entries.take(merge_order(entries))


def merge_order(entries: np.ndarray) -> np.ndarray:
    """Return the permutation that :func:`merge` applies."""
    return np.argsort(entries["head"], kind="stable")


def mark_repeats(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated prefixes by comparing adjacent entries of a suffix array.

    Returns a copy with all repeated entries marked as reported, and the newly reported entries.
    """
    is_repeated = ~is_singleton_run(is_run_start(entries["head"])) | (
        entries["state"] != SINGLE
    )
    marked = entries.copy()
    marked["state"][is_repeated] = REPORTED
    return marked, entries.compress(is_repeated & (entries["state"] != REPORTED))


def deduplicate_by_prefix(entries: np.ndarray) -> np.ndarray:
    """Keep the first entry per prefix, which is all that later batches need of a scanned array."""
    return entries.compress(is_run_start(entries["head"]))


def find_first_occurrences(
    passages: TextBuffer, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, start and length of each run of windows that occur for the first time.

    This sorts all suffixes of the passages, using a full window as the sort key.
    """
    counts = passages.lengths - window + 1
    offsets = concat_ranges(passages.offsets[:-1], counts)
    rows = segment_ids(counts)
    windows = sliding_window_view(np.frombuffer(passages.data, np.uint8), window)[
        offsets
    ]
    first_indices = np.sort(
        np.unique(windows.view(f"S{window}")[:, 0], return_index=True)[1]
    )
    run_starts = np.flatnonzero(
        is_run_start(first_indices - np.arange(len(first_indices)))
        | is_run_start(rows[first_indices])
    )
    start_indices = first_indices[run_starts]
    starts = offsets[start_indices] - passages.offsets[rows[start_indices]]
    return rows[start_indices], starts, np.diff(run_starts, append=len(first_indices))
