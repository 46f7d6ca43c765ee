"""Tests that queries on the sample tables match reference SQL, brute force or held-out labels."""

import hashlib
import html
import os
import re

import duckdb
import pytest
from tokenizers import Tokenizer

from modelyard.llm import queries, queries_sql
from tests.llm import brute_force
from tests.support import assert_table_equal, get_data_dir, read_source_rows, values


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_source_rows(folder, "documents")
    }


@pytest.mark.parametrize(
    "name", ["embedding_groups", "document_groups", "document_contamination"]
)
def test_query_matches_reference_sql(spark, folder, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_table_equal(getattr(queries, name)(spark, folder).toArrow(), expected)


def test_page_texts_match_article_content(spark, folder):
    expected = []
    for page in read_source_rows(folder, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = re.split("</?(?:p|h1|br)>", article)
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = queries.page_texts(spark, folder)
    assert values(result_df, *result_df.columns) == sorted(expected)


def test_token_counts_match_tokenizers_library(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    counts = map(
        len, tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    )
    result_df = queries.document_token_counts(spark, folder)
    assert values(result_df, *result_df.columns) == sorted(
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(texts.items(), counts)
    )


def test_secret_spans_and_hashes_match_brute_force(spark, folder, texts):
    for row in queries.document_secrets(spark, folder).collect():
        spans = brute_force.find_secrets_by_rule(texts[row.doc_id])
        serialised_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [serialised_spans.count(kind) for kind in ("assign", "access", "hex")]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            serialised_spans,
        )


def test_repeat_counts_and_deduplicated_text_hashes_match_brute_force(
    spark, folder, texts
):
    expected = brute_force.remove_repeated_spans(texts, 100)
    for row in queries.document_repeats(spark, folder).collect():
        (spans, deduped_bytes), size = expected.pop(row.doc_id), len(
            texts[row.doc_id].encode()
        )
        assert row[1:] == (
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
    assert not expected


def test_quality_model_predicts_held_out_labels(spark):
    folder = get_data_dir("sf0.01")
    labels_df = queries.read_table(spark, folder, "labels")
    held_out_df = (
        queries.document_quality(spark, folder)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.join(queries.training_labels(spark, folder), "doc_id").isEmpty()
    positive_rate_by_label = dict(
        held_out_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] <= 0.1
    assert positive_rate_by_label[1] >= 0.98


def test_source_totals_are_within_half_a_document_of_target(spark, folder, texts):
    docs_df = queries.read_table(spark, folder, "documents").select("doc_id", "source")
    mix_pdf = queries.document_mix(spark, folder).join(docs_df, "doc_id").toPandas()
    sizes = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == sizes
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
