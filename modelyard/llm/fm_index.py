"""An FM-index over a sequence of integer symbols (Ferragina and Manzini, 2000).

The index stores the Burrows-Wheeler transform in a wavelet tree, along with a sampled suffix array.
All query methods are vectorised: they take arrays and process the queries as one batch.
"""

import numpy as np

from modelyard.llm.segments import lengths_to_offsets, is_run_start, is_singleton_run

# Sentinel used to left-pad patterns to a common length.
PADDING = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum."""
    last_index = len(symbols) - 1
    suffix_array = np.arange(len(symbols))
    ranks = symbols.astype(np.int64)
    tied_rows, prefix_length = suffix_array.copy(), 1
    while len(tied_rows):
        suffixes = suffix_array[tied_rows]
        keys = (
            ranks[suffixes] << 32
            | ranks[np.minimum(suffixes + prefix_length, last_index)]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied_rows] = suffixes = suffixes[sort_order]
        run_starts = is_run_start(keys[sort_order])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * run_starts)
        tied_rows = tied_rows[~is_singleton_run(run_starts)]
        prefix_length = 2 * prefix_length
    return suffix_array


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        word_index = positions >> 6
        shift = (positions & 63).astype(np.uint64)
        high_bits = self._words[word_index] >> shift
        return (high_bits & 1).astype(bool), self._before[
            word_index + 1
        ] - np.bitwise_count(high_bits)


class WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, zeros before ones."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self._levels = []
        for shift in reversed(range((n_symbols - 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            self._levels.append((shift, BitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        run_starts = np.flatnonzero(is_run_start(symbols))
        self._leaf_start = np.zeros(n_symbols, np.int64)
        self._leaf_start[symbols[run_starts]] = run_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for shift, level in self._levels:
            _, ones = level.probe(positions)
            positions = np.where(
                symbols >> shift & 1, level.zeros + ones, positions - ones
            )
        return positions - self._leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for _, level in self._levels:
            bits, ones = level.probe(positions)
            symbols = 2 * symbols + bits
            positions = np.where(bits, level.zeros + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """Counts and locates patterns in a sequence containing every symbol from 1 to its maximum."""

    def __init__(self, sequence: np.ndarray, sample_rate: int = 16):
        symbols = np.append(sequence, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self._n_rows = len(symbols)
        self._smaller = lengths_to_offsets(np.bincount(symbols))
        self._transform = WaveletTree(symbols[suffix_array - 1], len(self._smaller) - 1)
        is_sampled = suffix_array % sample_rate == 0
        self._sampled = BitVector(is_sampled)
        self._positions = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pattern's first suffix array row and match count, using backward search."""
        bounds = np.tile([[0], [self._n_rows]], len(patterns))
        for symbols in patterns.T[::-1]:
            active = np.flatnonzero((symbols != PADDING) & (bounds[0] < bounds[1]))
            ranks = self._transform.rank(symbols[active], bounds[:, active])
            bounds[:, active] = self._smaller[symbols[active]] + ranks
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled, sample_index = self._sampled.probe(rows)
            positions[pending[is_sampled]] = (
                self._positions[sample_index[is_sampled]] + steps
            )
            symbols, ranks = self._transform.access(rows[~is_sampled])
            rows = self._smaller[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
