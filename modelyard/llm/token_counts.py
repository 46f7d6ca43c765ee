"""Exact per-document token counts, with memory use independent of the number of tokens.

A tokenizer needs hundreds of bytes per token, so large documents are encoded in overlapping chunks.
Chunking changes the tokens near both edges of a chunk. However, tokenizers first split text into
words and encode each word independently, so once two chunks start a word at the same offset, away
from their edges, the later chunk matches the tokenization of the full text. The chunks are joined
at that boundary. If an overlap contains no such boundary, it is doubled until it does.
"""

import base64
import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame

from modelyard.llm.frames import with_text_annotations, iter_text_slices
from modelyard.llm.segments import lengths_to_offsets

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 512
# A chunk edge only affects words within this distance, plus the length of a special token.
EDGE_MARGIN_CHARS = 8
# Number of whole words after a boundary that both chunks must encode identically.
MIN_MATCHING_WORDS = 2

# A split pattern whose matches contain no whitespace and use no lookaround.
_SPACE_FREE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The byte-level BPE pre-tokenization pattern. Rank files do not include their pattern.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# With that pattern, a word always starts where whitespace follows a non-whitespace character.
_WORD_BREAK_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]")
# Normalizers that map whitespace to whitespace and use no context across it.
_SPACE_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


class Tokens(NamedTuple):
    """Token ids, their offsets in code points, and the indices of the tokens that start a word."""

    ids: np.ndarray
    starts: np.ndarray
    word_firsts: np.ndarray


class JsonEncoder:
    """Encoder for a tokenizer in the JSON format of the ``tokenizers`` library."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        # Spark gives a task one core; the library would otherwise start a thread for every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._specials = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self.edge = EDGE_MARGIN_CHARS + max(map(len, self._specials), default=0)

    @staticmethod
    def read(path: Path) -> tokenizers.Tokenizer:
        """Load a tokenizer, disabling the steps that add tokens, drop tokens or trim offsets."""
        tokenizer = tokenizers.Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.post_processor = None
        return tokenizer

    def _drops_spaces(self) -> bool:
        def get_step_configs(stage: object, steps_key: str) -> list[dict]:
            if stage is None:
                return []
            config = json.loads(stage.__getstate__())
            return config.get(steps_key, [config])

        normalizers = get_step_configs(self._tokenizer.normalizer, "normalizers")
        pre_tokenizers = get_step_configs(
            self._tokenizer.pre_tokenizer, "pretokenizers"
        )
        return (
            pre_tokenizers[:1] == [_SPACE_FREE_SPLIT]
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and all(step in _SPACE_SAFE_NORMALIZERS for step in normalizers)
            and not any(re.search(r"\s", token) for token in self._specials)
        )

    def encode(self, text: str) -> Tokens:
        """Tokenize a single text."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts = np.array([start for start, _ in encoding.offsets], np.int64)
        word_start_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        return Tokens(np.array(encoding.ids, np.int64), starts, word_start_indices)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text.

        If the tokenizer drops whitespace, each distinct word in the batch is encoded only once.
        """
        if not self._drops_spaces():
            return self._count_each(texts, 1 << 18)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        cumulative_counts = lengths_to_offsets(
            self._count_each(words.dictionary, 1 << 15)[words.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()])

    def _count_each(self, texts: pa.Array, slice_bytes: int) -> np.ndarray:
        encodings = itertools.chain.from_iterable(
            self._tokenizer.encode_batch_fast(
                texts[rows].to_pylist(), add_special_tokens=False
            )
            for rows in iter_text_slices(texts, slice_bytes)
        )
        return np.fromiter(map(len, encodings), np.int32, len(texts))


class SentencePieceEncoder:
    """Encoder for a SentencePiece model whose pieces do not span words (the default)."""

    edge = EDGE_MARGIN_CHARS

    def __init__(self, processor: sentencepiece.SentencePieceProcessor):
        self._processor = processor
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        self._opens_with_space = np.array([piece.startswith("▁") for piece in pieces])
        self._ends_in_space = np.array([piece.endswith("▁") for piece in pieces])

    @staticmethod
    def read(path: Path) -> sentencepiece.SentencePieceProcessor:
        """Load a SentencePiece model file."""
        return sentencepiece.SentencePieceProcessor(model_file=str(path))

    def encode(self, text: str) -> Tokens:
        """Tokenize a single text."""
        encoding = self._processor.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        starts = np.array([start for start, _ in encoding["offsets"]], np.int64)
        is_word_start = self._opens_with_space[ids]
        is_word_start[1:] &= ~self._ends_in_space[ids[:-1]]
        return Tokens(ids, starts, np.flatnonzero(is_word_start))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array(
            [len(self._processor.encode(text.as_py())) for text in texts], np.int64
        )


class TiktokenEncoder:
    """Encoder for a byte-level BPE vocabulary in a ``tiktoken`` rank file, without special tokens."""

    edge = EDGE_MARGIN_CHARS

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding

    @staticmethod
    def read(path: Path) -> tiktoken.Encoding:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            path.name,
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> Tokens:
        """Tokenize a single text."""
        ids = self._encoding.encode_ordinary(text)
        starts = np.array(self._encoding.decode_with_offsets(ids)[1], np.int64)
        word_breaks = [match.start() for match in _WORD_BREAK_PATTERN.finditer(text)]
        return Tokens(
            np.array(ids, np.int64), starts, np.searchsorted(starts, word_breaks)
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = (len(self._encoding.encode_ordinary(text.as_py())) for text in texts)
        return np.fromiter(counts, np.int64, len(texts))


Encoder = JsonEncoder | SentencePieceEncoder | TiktokenEncoder
ENCODERS_BY_EXTENSION = {
    ".json": JsonEncoder,
    ".model": SentencePieceEncoder,
    ".tiktoken": TiktokenEncoder,
}


def _find_stable_boundary(
    left: Tokens, right: Tokens, low: int, high: int
) -> tuple[int, int] | None:
    """Return each chunk's token index of the first word in ``[low, high]`` where they agree, if any."""

    def get_candidate_slices(tokens: Tokens) -> dict[int, slice]:
        starts = tokens.starts[tokens.word_firsts]
        word_start_indices = tokens.word_firsts[(starts >= low) & (starts <= high)]
        return {
            tokens.starts[a]: slice(a, b + 1)
            for a, b in zip(word_start_indices, word_start_indices[MIN_MATCHING_WORDS:])
        }

    right_slices = get_candidate_slices(right)
    for offset, left_slice in get_candidate_slices(left).items():
        right_slice = right_slices.get(offset)
        if (
            right_slice is not None
            and np.array_equal(left.ids[left_slice], right.ids[right_slice])
            and np.array_equal(left.starts[left_slice], right.starts[right_slice])
        ):
            return left_slice.start, right_slice.start
    return None


def encode_in_chunks(
    encoder: Encoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[np.ndarray]:
    """Yield the token ids of the full text, one chunk at a time."""

    def encode_chunk(start: int, end: int) -> Tokens:
        tokens = encoder.encode(text[start:end])
        return tokens._replace(starts=tokens.starts + start)

    start, end, overlap = 0, chunk_chars, overlap_chars
    left = encode_chunk(start, end)
    emitted_tokens = 0
    emitted_chars = 0
    while end < len(text):
        next_start = end - overlap
        next_end = end + chunk_chars - overlap_chars
        right = encode_chunk(next_start, next_end)
        low = max(emitted_chars, next_start + encoder.edge)
        boundary = _find_stable_boundary(left, right, low, end - encoder.edge)
        if boundary is None:
            end, overlap = end + overlap, 2 * overlap
            left = encode_chunk(start, end)
            continue
        yield left.ids[emitted_tokens : boundary[0]]
        start, end, overlap = next_start, next_end, overlap_chars
        left = right
        emitted_tokens = boundary[1]
        emitted_chars = right.starts[boundary[1]]
    yield left.ids[emitted_tokens:]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add an ``n_tokens`` column with the number of tokens in each ``text``.

    BOS, EOS and padding tokens are not counted, and nothing is truncated. The ``.json``, ``.model``
    or ``.tiktoken`` file, whose size is bounded by its vocabulary, is read on the driver and
    broadcast to the executors.

    Each row is counted independently, including duplicate rows and rows with nulls. A null or empty
    text has zero tokens, a text longer than ``chunk_chars`` is encoded in chunks, and empty input
    gives empty output. Other columns are preserved, but an existing ``n_tokens`` is replaced.
    """
    path = Path(tokenizer_path)
    if path.suffix not in ENCODERS_BY_EXTENSION:
        raise ValueError(
            f"expected a {' or '.join(ENCODERS_BY_EXTENSION)} tokenizer, not {path.name}"
        )
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    encoder_type = ENCODERS_BY_EXTENSION[path.suffix]
    # Broadcast the tokenizer so it is deserialized once per worker rather than once per task.
    tokenizer = docs.sparkSession.sparkContext.broadcast(encoder_type.read(path))

    def count_batch(texts: pa.Array) -> dict:
        encoder = encoder_type(tokenizer.value)
        fits_in_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars
        counts = np.zeros(len(texts), np.int64)
        counts[fits_in_chunk] = encoder.count(texts.filter(fits_in_chunk))
        for row in np.flatnonzero(~fits_in_chunk):
            chunks = encode_in_chunks(
                encoder, texts[row].as_py(), chunk_chars, overlap_chars
            )
            counts[row] = sum(map(len, chunks))
        return {"n_tokens": counts}

    return with_text_annotations(
        docs, "text", count_batch, "n_tokens long", slice_bytes=32 << 20
    )
