"""Tests that the pipeline applies each stage, retains clean documents and resumes after failure."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import documents, generate_text, words
from tests.support import values

RNG = random.Random(5)
CLEAN_DOCS = {doc_id: generate_text(RNG, 100 + doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {doc_id: "### ".join(words(RNG, doc_id)) for doc_id in range(60, 80)}
BENCHMARK_QUESTION = generate_text(RNG, 20)
# The credential below is a dummy test value.
INJECTED_DOCS = {
    80: CLEAN_DOCS[0],
    81: CLEAN_DOCS[1] + " One more.",
    82: f"{generate_text(RNG, 80)} {BENCHMARK_QUESTION}",
    83: f"{generate_text(RNG, 200)} password: made-up-for-a-test",
    84: BENCHMARK_QUESTION,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "web")
        for doc_id, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    labels = [(doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in range(30, 75)]
    tables = {
        "documents": documents(spark, rows).withColumn("n_chars", F.length("text")),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_resumes_after_failure_and_cleans_injected_docs(
    spark, data_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(corpus_pipeline.secret_scan, "redact_secrets", None)
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(corpus_pipeline.quality, "fit_from_labels", None)
    mix_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    assert dict(values(mix_df, "doc_id", "text")) == CLEAN_DOCS | {
        82: INJECTED_DOCS[82].replace(BENCHMARK_QUESTION, "."),
        83: INJECTED_DOCS[83].replace("made-up-for-a-test", "[REDACTED]"),
    }
    assert mix_df.where("n_chars != length(text)").isEmpty()
    assert values(mix_df, "position") == list(range(mix_df.count()))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, awkward, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, awkward, data_dir)
    assert set(values(result_df, "`odd.name`", "score")) == {("mine", "mine")}
    assert result_df.dtypes == awkward.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert stage(spark, awkward.limit(0), data_dir).isEmpty()
