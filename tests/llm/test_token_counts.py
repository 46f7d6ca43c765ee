"""Tests that chunked encoding produces the same tokens as encoding the full text."""

import functools
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.token_counts import (
    ENCODERS_BY_EXTENSION,
    count_tokens,
    encode_in_chunks,
)
from tests.llm.samples import generate_text

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
]
TEXT_FRAGMENTS = [
    *[
        "the",
        " cat",
        "'s",
        "'",
        "re",
        "12",
        "!",
        "?!",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\xa0",
        "\x1c",
    ],
    *["é", "́", "İ", "ΟΣ", "ᄀ", "ᅡ", "漢字", "\U0001f3d4", "\U00010348"],
    *["<|endoftext|>", "<|", "|>", "a" * 70, " " * 70, "=" * 70, "'s" * 30],
]


def _get_tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _load_encoder(name):
    encoder_type = ENCODERS_BY_EXTENSION[_get_tokenizer_path(name).suffix]
    return encoder_type(encoder_type.read(_get_tokenizer_path(name)))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 10**6), overlap=st.integers(1, 79))
def test_chunked_encoding_and_token_count_match_full_encoding(name, seed, overlap):
    encoder = _load_encoder(name)
    text = "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=150))
    expected_ids = encoder.encode(text).ids
    np.testing.assert_array_equal(
        np.concatenate([*encode_in_chunks(encoder, text, 80, overlap)]), expected_ids
    )
    assert encoder.count(pa.array(["", text])).tolist() == [0, len(expected_ids)]


def test_tiktoken_ranks_match_equivalent_json_tokenizer():
    text = generate_text(random.Random(0), 300) + " it's  12 漢字!\n\n é"
    tiktoken_ids = np.concatenate(
        [*encode_in_chunks(_load_encoder("byte_bpe_50k.tiktoken"), text, 200, 60)]
    )
    np.testing.assert_array_equal(
        tiktoken_ids, _load_encoder("byte_bpe_50k.json").encode(text).ids
    )


def test_chunk_size_grows_only_when_no_boundary_is_found(monkeypatch):
    encoder = _load_encoder(TOKENIZER_FILES[0])
    rng = random.Random(0)
    chunk_lengths = []
    original_encode = encoder.encode
    monkeypatch.setattr(
        encoder,
        "encode",
        lambda text: chunk_lengths.append(len(text)) or original_encode(text),
    )
    list(encode_in_chunks(encoder, generate_text(rng, 2000), 400, 100))
    assert max(chunk_lengths) == 400
    list(
        encode_in_chunks(
            encoder,
            generate_text(rng, 2000) + "z" * 900 + generate_text(rng, 2000),
            400,
            100,
        )
    )
    assert 900 < max(chunk_lengths) < 3000


@pytest.mark.parametrize("name", TOKENIZER_FILES[::2])
def test_handles_edge_case_rows(awkward, name):
    counts_df = count_tokens(awkward, str(_get_tokenizer_path(name)))
    rows = counts_df.collect()
    assert (counts_df.columns, len(rows)) == (awkward.columns, awkward.count())
    for row in rows:
        assert row.n_tokens == len(_load_encoder(name).encode(row.text or "").ids)
    assert count_tokens(awkward.limit(0), str(_get_tokenizer_path(name))).isEmpty()
