"""Tests that full and incremental substring deduplication match a brute-force window scan."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from modelyard.llm import suffix_array
from modelyard.llm.suffix_dedup import remove_repeats_incremental, remove_repeats
from modelyard.llm.suffix_index import SuffixIndex
from modelyard.llm.texts import TextBuffer
from tests.llm import brute_force
from tests.llm.samples import edge_case_texts, documents, generate_text


def _collect_results(deduped_df):
    return {
        row.doc_id: (list(map(tuple, row.spans)), bytes(row.kept))
        for row in deduped_df.collect()
    }


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab\0é", max_size=90), max_size=5), st.integers(1, 30))
def test_entries_cover_each_window_once_and_report_all_repeats(texts, window):
    batch = TextBuffer(pa.array(texts, pa.string()))
    entries, _ = suffix_array.mark_repeats(
        suffix_array.build_sparse_suffix_array(batch, np.arange(len(texts)), window)
    )
    assert entries["head"].tolist() == sorted(entries["head"].tolist())
    positions, occurrences_by_window = [], {}
    for head, row, first, count, state in entries.tolist():
        for start in range(first, first + count):
            positions.append((row, start))
            occurrences_by_window.setdefault(
                batch[row][start : start + window], []
            ).append((head, state))
    expected = [
        (row, pos)
        for row, n in enumerate(batch.lengths)
        for pos in range(n - window + 1)
    ]
    assert sorted(positions) == expected
    for occurrences in occurrences_by_window.values():
        if len(occurrences) > 1:
            assert set(occurrences) == {(occurrences[0][0], suffix_array.REPORTED)}


def _make_repetitive_corpus():
    rng = random.Random(1)
    passage, texts = generate_text(rng, 40), {}
    for doc_id in range(-20, 100):
        source_text = rng.choice(list(texts.values()) or [""])
        excerpt = source_text[rng.randrange(1 + len(source_text)) :][
            : rng.choice([80, 99, 100, 101, 300])
        ]
        middle = rng.choice([passage, passage, excerpt, "la " * rng.randrange(90), ""])
        texts[doc_id] = (
            generate_text(rng, rng.randrange(30))
            + middle
            + generate_text(rng, rng.randrange(30))
        )
    texts |= {100: "x" * 100, 101: "x" * 99, 102: "x" * 9000}
    return texts | {103: passage[:60], 104: passage[60:]}


def test_removes_passage_repeated_in_many_contexts(spark, tmp_path):
    texts = _make_repetitive_corpus()
    small_limits = {"shard_entries": 300, "group_windows": 500}
    index = SuffixIndex(str(tmp_path))
    deduped_df, _ = remove_repeats_incremental(
        documents(spark, texts), index, n_batches=3, **small_limits
    )
    assert _collect_results(deduped_df) == brute_force.remove_repeated_spans(texts, 100)


def test_new_batches_are_deduplicated_against_persisted_levels(spark, tmp_path):
    texts, results = _make_repetitive_corpus(), {}
    docs_df = documents(spark, texts)
    index_json = SuffixIndex(str(tmp_path), window=40).to_json()
    for last_id, n_batches, level_sizes in ((30, 3, [1, 2]), (104, 2, [1, 4])):
        snapshot_df = docs_df.where(docs_df.doc_id <= last_id)
        previous_index = SuffixIndex.from_json(index_json)
        deduped_df, index = remove_repeats_incremental(
            snapshot_df, previous_index, n_batches=n_batches
        )
        new_results = _collect_results(deduped_df)
        index_json = index.to_json()
        assert list(index.levels()) == level_sizes
        assert not new_results.keys() & results.keys()
        results |= new_results
    assert results == brute_force.remove_repeated_spans(texts, 40)
    persisted_paths = {
        str(level.parent) for level in Path(tmp_path).glob("*/part=level")
    }
    assert persisted_paths == {
        *previous_index.levels().values(),
        *index.levels().values(),
    }


def test_handles_edge_case_rows(awkward):
    assert _collect_results(
        remove_repeats(awkward)
    ) == brute_force.remove_repeated_spans(edge_case_texts(), 100)
    assert remove_repeats(awkward.limit(0)).isEmpty()
    assert _collect_results(remove_repeats(awkward.where("doc_id = 3"))) == {
        3: ([], b"")
    }


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    deduped_df = remove_repeats(
        documents(spark, {1: "abcdé", 2: "abcdè!"}), window=5, n_batches=1
    )
    assert deduped_df.where("doc_id = 2").select("kept", "text").first() == (
        b"\xa8!",
        "!",
    )


def test_extending_closed_index_raises(awkward, tmp_path):
    with pytest.raises(ValueError, match="closed"):
        SuffixIndex(str(tmp_path), closed=True).extended([awkward])
