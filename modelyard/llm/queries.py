"""Queries that run the corpus operators on a data directory, with one report row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import (
    decontamination,
    embedding_dedup,
    jaccard_join,
    mixing,
    quality,
    secret_scan,
    suffix_dedup,
    token_counts,
)
from modelyard.llm.html import extraction
from modelyard.runtime import ensure_min_partitions

# Weight schedules over training, assigned to sources round-robin: decreasing, increasing and
# constant, with mean weights of 3, 1 and 2.
CURRICULUM = [[4, 3, 2], [0.5, 1, 1.5], [2]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, holding out a quarter for evaluation by a checksum of the id."""
    return read_table(spark, data_dir, "labels").where(~_is_holdout())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_min_partitions(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extraction.extract_main_text(pages).select("page_id", "url", "text", n_chars)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer = tokenizer or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    counts_df = token_counts.count_tokens(
        ensure_min_partitions(_read_documents(spark, data_dir)), tokenizer
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    secrets_df = secret_scan.find_secrets(
        ensure_min_partitions(_read_documents(spark, data_dir)), whole_matches=True
    )
    return secrets_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    contamination_df = decontamination.find_contamination(
        ensure_min_partitions(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score and prediction, and whether it is in the holdout set."""
    docs = ensure_min_partitions(_read_documents(spark, data_dir))
    model = quality.fit_from_labels(docs, training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the one to keep per cluster."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, and a digest of the rest."""
    return suffix_dedup.remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.cluster_by_jaccard(_read_documents(spark, data_dir))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words the curriculum samples from each document and its first training position."""
    docs = read_table(spark, data_dir, "documents")
    documents, uses = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM)
    )
    usage_totals = uses.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return documents.join(usage_totals, "doc_id", "left").fillna({"taken": 0})
