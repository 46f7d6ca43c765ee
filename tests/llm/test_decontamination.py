"""Tests that FM-index search matches a brute-force scan and contaminated spans are removed."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm.decontamination import BLOCK_BYTES, decontaminate, find_contamination
from modelyard.llm.fm_index import PADDING, FMIndex, build_suffix_array
from tests.llm import brute_force
from tests.llm.samples import edge_case_texts, documents, words
from tests.support import values

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.integers(1, 5)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(sequence, pattern):
    sequence = [*sequence, 1, 2, 3, 4, 5]
    expected_suffix_array = sorted(
        range(len(sequence) + 1), key=lambda start: sequence[start:]
    )
    assert (
        build_suffix_array(np.array([*sequence, 0])).tolist() == expected_suffix_array
    )

    index = FMIndex(np.array(sequence), sample_rate=7)
    (first,), (count,) = index.search(np.array([[PADDING, *pattern]]))
    expected = [
        pos
        for pos in range(len(sequence))
        if sequence[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def _assert_matches_brute_force(result_df, items):
    rows = result_df.collect()
    expected = brute_force.measure_contamination([row.text for row in rows], items)
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    return rows


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 300])
def test_hits_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(3)
    questions = [words(rng, count) for count in (30, 25, 12, 10, 9, 2)]
    items = [
        (8 + n, " ".join(question))
        for n, question in enumerate([*questions, questions[0][5:20]])
    ]
    items += [(8, "ba"), (None, "ki"), (20, None), (21, "?!")]
    texts = [" ".join(questions[3][:5]), " ".join(questions[3][5:])]
    for _ in range(60):
        excerpt = rng.choice(questions)[rng.randrange(3) :][: rng.randint(8, 30)]
        texts.append(
            rng.choice([" ", ",\n", "_"]).join(words(rng, 20) + excerpt * 2).title()
        )
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    rows = _assert_matches_brute_force(
        find_contamination(docs_df, benchmark_df, block_bytes=block_bytes), items
    )
    assert any(row.n_hit for row in rows)


def test_spans_are_merged_and_removed(spark):
    benchmark_df = spark.createDataFrame([(1, "a b c d"), (2, "d é f")], ITEM_SCHEMA)
    docs_df = documents(
        spark, {1: "Ü: A, b c-d é f; stays", 2: "a b c!", 3: "a b x c d", 4: None}
    )
    row = (
        find_contamination(docs_df, benchmark_df, window=3).where("doc_id = 1").first()
    )
    assert (row.spans, row.clean_text) == ([(3, 15)], "Ü: ; stays")
    cleaned_df = decontaminate(
        docs_df.selectExpr("*", "-1L AS n_chars"), benchmark_df, window=3
    )
    expected = [(1, "Ü: ; stays", 10), (3, "a b x c d", -1), (4, None, -1)]
    assert values(cleaned_df, "doc_id", "text", "n_chars") == expected


def test_handles_edge_case_rows(spark, awkward):
    items = [(1, edge_case_texts()[1])] * 2
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    assert (
        len(
            _assert_matches_brute_force(
                find_contamination(awkward, benchmark_df), items
            )
        )
        == awkward.count()
    )
    _assert_matches_brute_force(find_contamination(awkward, benchmark_df.limit(0)), [])
    _assert_matches_brute_force(
        find_contamination(awkward.where("doc_id = 3"), benchmark_df), items
    )
    assert find_contamination(awkward.limit(0), benchmark_df).isEmpty()
