"""Batches of texts as byte arrays, for vectorized scans over many documents."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelyard.llm.segments import lengths_to_offsets, concat_ranges, unpack_segments

WHITE_SPACE = b" \t\n\v\f\r"


def byte_complement(excluded: bytes) -> bytes:
    """Return all byte values that are not in ``excluded``."""
    return bytes(range(256)).translate(None, excluded)


def replace_spans(
    text: bytes, spans: Iterable[tuple[int, int]], replacement: bytes = b""
) -> bytes:
    """Replace each span of ``text`` with ``replacement``. Spans must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return replacement.join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def to_code_point_offsets(text: bytes, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 text to code point offsets."""
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)


class Words(NamedTuple):
    """The dictionary-encoded words of a batch in order, with byte spans and counts per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBuffer:
    """A text column concatenated into one UTF-8 buffer. Null texts are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        data, self.lengths = unpack_segments(column, np.uint8)
        self.data = data.tobytes()
        self.offsets = lengths_to_offsets(self.lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]]

    def row_at(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each byte offset."""
        return np.searchsorted(self.offsets, byte_offsets, "right") - 1

    def pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the concatenated bytes of the given spans."""
        return np.frombuffer(self.data, np.uint8)[concat_ranges(starts, lengths)]

    def runs(self, alphabet: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of ``alphabet`` bytes within each text."""
        table = bytes(byte in alphabet for byte in range(256))
        in_alphabet = np.frombuffer(self.data.translate(table), bool)
        continues_run = np.zeros(len(in_alphabet) + 1, bool)
        continues_run[1:-1] = in_alphabet[1:] & in_alphabet[:-1]
        continues_run[self.offsets] = False
        return (
            np.flatnonzero(in_alphabet & ~continues_run[:-1]),
            np.flatnonzero(in_alphabet & ~continues_run[1:]) + 1,
        )

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split on ``separators``, lowercase ASCII letters and dictionary-encode the words."""
        starts, ends = self.runs(byte_complement(separators))
        word_bytes = self.data.translate(bytes(range(256)).lower(), separators)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Words(
            encoded.indices.to_numpy(), encoded.dictionary, starts, ends, counts
        )
