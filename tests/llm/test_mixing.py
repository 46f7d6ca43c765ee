"""Tests that source mixing meets per-source size targets and follows the weight schedules."""

import random

import numpy as np
import pytest

from modelyard.llm.mixing import assign_schedules_round_robin, mix_sources, plan_mix
from modelyard.runtime import create_local_df
from tests.llm.samples import documents
from tests.support import values


def _make_schedules_df(spark, **weights):
    rows = (
        {"source": source, "weights": schedule} for source, schedule in weights.items()
    )
    return create_local_df(spark, rows, "source string, weights array<double>")


def _make_corpus_df(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    random.Random(0).shuffle(sources)
    return documents(
        spark, [(n, "ten words " * 5, source) for n, source in enumerate(sources)]
    )


def test_budget_above_source_cap_is_redistributed(spark):
    docs_df = _make_corpus_df(spark, a=10, b=30, c=150, d=5, e=5)
    sizes_df, samples_df = plan_mix(
        docs_df, _make_schedules_df(spark, a=[6, 0], b=[1], c=[2, 4, 2], d=[1, None])
    )
    totals_df = samples_df.join(docs_df, "doc_id").groupBy("source").sum("size")
    targets_df = (
        sizes_df.join(docs_df, "doc_id")
        .select("source", "source_size", "target")
        .distinct()
    )
    assert values(targets_df, *targets_df.columns) == [
        ("a", 100, 200),
        ("b", 300, 600),
        ("c", 1500, pytest.approx(2200)),
        ("d", 50, 0),
        ("e", 50, 0),
    ]
    assert values(totals_df, *totals_df.columns) == [
        ("a", 200),
        ("b", 600),
        ("c", 2200),
    ]
    assert set(values(samples_df.groupBy("doc_id").count(), "count")) == {1, 2}


def test_order_follows_schedules_regardless_of_partitioning(spark):
    docs_df = _make_corpus_df(spark, fading=300, rising=300, late=150)
    schedules_df = _make_schedules_df(
        spark, fading=[2, 0], rising=[0, 2], late=[0, 0, 2]
    )
    mix_pdf = mix_sources(docs_df, schedules_df, budget=1.0).toPandas()
    assert mix_pdf.position.tolist() == list(range(750))
    assert mix_pdf.words_before.tolist() == list(range(0, 7500, 10))
    t = mix_pdf.progress
    cumulative_weights = {
        "fading": 2 * t - t**2,
        "rising": t**2,
        "late": np.maximum(2 * t - 1, 0) ** 2 / 2,
    }
    for source, weight in cumulative_weights.items():
        assert np.abs((mix_pdf.source == source).cumsum() - 300 * weight).max() <= 0.51

    repartitioned_mix_df = mix_sources(docs_df.repartition(5), schedules_df, budget=1.0)
    assert [
        row.doc_id for row in repartitioned_mix_df.collect()
    ] == mix_pdf.doc_id.tolist()


def test_handles_edge_case_rows(awkward):
    schedules_df = assign_schedules_round_robin(awkward, [[3], [1], [2]])
    assert dict(schedules_df.collect()) == {"a": [3], "b": [1], None: [2]}
    mix_df = mix_sources(awkward, schedules_df)
    assert set(mix_df.columns) == {*awkward.columns, "progress", "words_before"}
    assert values(mix_df, "doc_id", "size") == sorted(
        [(1, 60), (2, 60), (7, 4)] * 2 + [(6, 60_060)]
    )
    assert mix_sources(awkward.where("doc_id IN (3, 4)"), schedules_df).isEmpty()
    assert mix_sources(
        awkward.limit(0), assign_schedules_round_robin(awkward.limit(0), [[1]])
    ).isEmpty()
