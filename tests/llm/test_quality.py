"""Tests for quality ranking from pairwise preferences and the corpus-wide quantile threshold."""

import random

import numpy as np
import pytest

from modelyard.llm import quality
from tests.llm.samples import documents, generate_text, words
from tests.support import values

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which every fourth document is low-quality text of a random type."""
    rng = random.Random(4)

    def generate_low_quality_text(n_words):
        menu_text = " | ".join(words(rng, n_words))
        uppercase_text = generate_text(rng, n_words).upper()
        return rng.choice([menu_text, "buy " * n_words, uppercase_text])

    texts = (
        (generate_text(rng, n + 20) if n % 4 else generate_low_quality_text(n + 20))
        for n in range(200)
    )
    return documents(spark, enumerate(texts))


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    first_wins = rng.random(40_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = quality.fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_model_generalises_to_unlabelled_documents(spark, docs):
    labels_df = spark.createDataFrame(
        [(n, min(n % 4, 1)) for n in range(0, 200, 3)], LABEL_SCHEMA
    )
    model = quality.fit_from_labels(docs, labels_df)
    assert model.quantile == 0.25
    assert values(quality.filter_accepted(docs, model), "doc_id") == [
        n for n in range(200) if n % 4
    ]


def test_preference_model_rejects_lowest_quality_fraction(spark, docs):
    pairs = [(n + 1, n) for n in range(0, 120, 4)] + [(None, 0), (1, 999)]
    preferences_df = spark.createDataFrame(pairs, "winner_id long, loser_id long")
    model = quality.fit_from_preferences(docs, preferences_df, reject_share=0.1)
    rejected_ids = values(
        quality.score_quality(docs, model).where("score < 0.7"), "doc_id"
    )
    assert 18 <= len(rejected_ids) == round(200 * model.quantile) <= 20
    assert {doc_id % 4 for doc_id in rejected_ids} == {0}


def test_handles_edge_case_rows(spark, awkward):
    rows = [(1, 1), (1, 0), (2, 1), (3, 0), (6, None), (7, 5), (None, 1), (99, 0)]
    labels_df = spark.createDataFrame(rows, LABEL_SCHEMA)
    model = quality.fit_from_labels(awkward, labels_df)
    scored_rows = quality.score_quality(awkward, model).collect()
    assert len(scored_rows) == awkward.count()
    assert all(0 <= row.score <= 1 for row in scored_rows)
    score_by_text = {row.text or "": row.score for row in scored_rows}
    assert all(row.score == score_by_text[row.text or ""] for row in scored_rows)
    assert set(values(quality.filter_accepted(awkward, model), "score")) == {"mine"}

    model_without_labels = quality.fit_from_labels(awkward, labels_df.limit(0))
    assert (
        quality.filter_accepted(awkward, model_without_labels).count()
        == awkward.count()
    )
    empty_df = awkward.limit(0)
    assert quality.score_quality(
        empty_df, quality.fit_from_labels(empty_df, labels_df)
    ).isEmpty()
