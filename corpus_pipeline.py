"""Five-stage pipeline that turns raw documents into a training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents``, ``labels`` and ``benchmark`` tables. Each stage's output is written as Parquet and
read back as the next stage's input. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import decontamination, jaccard_join, mixing, quality, secret_scan
from modelyard.llm.frames import releasing_shuffles, create_session_dir
from modelyard.llm.queries import CURRICULUM, read_table, training_labels
from modelyard.runtime import ensure_min_partitions
from modelyard.session import get_session
from modelyard.sources.files import list_names


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects."""
    docs = ensure_min_partitions(docs)
    model = quality.fit_from_labels(docs, training_labels(spark, sf_dir))
    return quality.filter_accepted(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in the benchmark and drop fully contaminated documents."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(ensure_min_partitions(docs), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secret_scan.redact_secrets(ensure_min_partitions(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target and sort the result into training order."""
    return mixing.mix_sources(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM)
    )


STAGES = [
    ("quality classifier", filter_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("secret scans", redact_secrets),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents`` and return the training mix.

    If ``output_dir`` is set, each stage's output is persisted there and an interrupted run resumes
    after the last completed stage, so new input data needs a new directory. Otherwise the outputs
    only last for the lifetime of the application.
    """
    base_dir = output_dir or create_session_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (_, stage) in enumerate(STAGES, 1):
        stage_dir = f"{base_dir}/{stage_number}-{stage.__name__}"
        attempt_dirs = [f"{stage_dir}/{name}" for name in list_names(spark, stage_dir)]
        completed_dirs = [
            path for path in attempt_dirs if "_SUCCESS" in list_names(spark, path)
        ]
        if not completed_dirs:
            completed_dirs = [f"{stage_dir}/attempt-{len(attempt_dirs) + 1}"]
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result.write.parquet(completed_dirs[0])
        docs = spark.read.parquet(completed_dirs[0])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    arguments = parser.parse_args()
    mix = run(get_session(), arguments.data, arguments.output)
    mix.groupBy("source").agg(F.sum("size").alias("words")).orderBy("source").show()
