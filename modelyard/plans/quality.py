"""Plans for profiling stored data and validating new data against those profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.vectors import argmax, percentages
from modelyard.models import registry, regressor
from modelyard.models.scoring import ModelSet
from modelyard.models.tracking import stable_id
from modelyard.operators import drift, ingest, metrics, profiling, splits
from modelyard.operators.deliveries import build_delivery_report
from modelyard.plans.ingest import DRIFT_REPORT_THRESHOLD
from modelyard.runtime import (
    materialize,
    materialize_with_metrics,
    ensure_min_partitions,
)
from modelyard.schemas import (
    MEASURE_COLUMNS,
    POLICY_CATEGORICAL_FEATURES,
    POLICY_FEATURES,
    STATION_COLUMN,
)
from modelyard.sources.datasets import DATA_VERSION, version_images
from modelyard.sources.requests import (
    DIGITS_ENDPOINT,
    INSURANCE_ENDPOINT,
    deduplicate_requests,
    parse_valid_requests,
)
from modelyard.sources.tables import AppendTable
from modelyard.sources.warehouse import Warehouse


def profile_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute counts, zero count, mean, stddev, min, max and exact median per station and measure."""
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    summary = profiling.summarize_measures(history, [STATION_COLUMN], MEASURE_COLUMNS)
    medians = profiling.exact_medians(history, [STATION_COLUMN], MEASURE_COLUMNS)
    return summary.join(medians, [STATION_COLUMN, "measure"], "left").select(
        *summary.drop("max_value").columns, "median", "max_value"
    )


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = drift.DEFAULT_BUCKETS,
) -> DataFrame:
    """Compute a histogram per station and measure, used as the baseline for drift checks."""
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    return drift.histograms(history, [STATION_COLUMN], MEASURE_COLUMNS, buckets)


def profile_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate deciles and distinct counts per measure in one pass over all history."""
    history = Warehouse(spark, data_dir, output_dir).read("weather_obs")
    return profiling.approximate_deciles(
        ensure_min_partitions(history.select(*MEASURE_COLUMNS)), MEASURE_COLUMNS
    )


def profile_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, top: int = 20
) -> DataFrame:
    """Return each categorical policy column's most frequent values and null and distinct counts."""
    policies = Warehouse(spark, data_dir, output_dir).read("insurance_policies")
    return profiling.profile_categories(policies, POLICY_CATEGORICAL_FEATURES, top)


def infer_expectations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_domain: int = 100,
) -> DataFrame:
    """Infer each policy column's expected type, completeness and allowed values."""
    policies = (
        Warehouse(spark, data_dir, output_dir)
        .read("insurance_policies")
        .drop("policy_id")
    )
    return profiling.infer_expectations(policies, policies.columns, max_domain)


def expectation_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_domain: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Validate holdout policies against expectations inferred from complete training rows."""
    policies = Warehouse(spark, data_dir, output_dir).read("insurance_policies")
    columns = policies.drop("policy_id").columns
    split_df = splits.with_holdout(policies, "policy_id", seed=seed)
    train_df = regressor.filter_complete(split_df.where("split = 'train'"))
    expectations = profiling.infer_expectations(train_df, columns, max_domain)
    holdout_df = split_df.where("split = 'holdout'").select(*columns)
    return profiling.expectation_anomalies(holdout_df, expectations)


def schema_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count new and missing fields, wrong types and unexpected nulls in each station's pages."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return ingest.schema_anomalies(
        ensure_min_partitions(warehouse.read("weather_pages")),
        warehouse.read("weather_obs"),
    )


def _encoded_category_counts(policies: DataFrame, model: DataFrame) -> DataFrame:
    """Count policies per category and add the category's ``code`` in the model's vocabulary.

    Unseen categories get code -1. Returns no rows if ``model`` is empty.
    """
    vocabularies = model.select("vocabulary.*").unpivot(
        [], None, "column_name", "words"
    )
    counts = profiling.category_counts(
        policies, POLICY_CATEGORICAL_FEATURES, first_policy_id=F.min("policy_id")
    )
    code = F.coalesce(F.array_position("words", F.col("category")), F.lit(0)) - 1
    non_null_counts = counts.where(F.col("category").isNotNull())
    return non_null_counts.join(vocabularies, "column_name").withColumn("code", code)


def domain_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = INSURANCE_ENDPOINT,
) -> DataFrame:
    """Return categories missing from the production model's vocabulary and their policy shares."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    policies = warehouse.read("insurance_policies")
    model = registry.get_production_model(warehouse, model_name)
    unseen_categories = _encoded_category_counts(policies, model).where("code < 0")
    return unseen_categories.select(
        "column_name",
        "category",
        F.col("n").alias("n_policies"),
        (F.col("n") / policies.agg(F.count("*")).scalar()).alias("share"),
        "first_policy_id",
    )


def serving_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DRIFT_REPORT_THRESHOLD,
) -> DataFrame:
    """Measure daily categorical feature drift between insurance requests and the training data."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    model = registry.get_production_model(warehouse, INSURANCE_ENDPOINT)
    training_counts = (
        _encoded_category_counts(warehouse.read("insurance_policies"), model)
        .where("code >= 0")
        .select(
            F.col("column_name").alias("feature"), F.col("code").cast("double"), "n"
        )
    )
    requests = parse_valid_requests(
        warehouse.read("predict_requests"), INSURANCE_ENDPOINT
    ).select(
        "request_id",
        F.to_date("received_at").alias("log_date"),
        *(
            F.get("input", POLICY_FEATURES.index(name)).alias(name)
            for name in POLICY_CATEGORICAL_FEATURES
        ),
    )
    serving_counts = (
        deduplicate_requests(requests)
        .unpivot(["log_date"], list(POLICY_CATEGORICAL_FEATURES), "feature", "code")
        .groupBy("log_date", "feature", "code")
        .agg(F.count("*").alias("n"))
    )
    distances = drift.categorical_drift(
        training_counts, serving_counts, ["log_date"], threshold
    )
    return distances.withColumnRenamed("n_batch", "n_requests")


def intensity_skew(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
) -> DataFrame:
    """Measure training-serving skew in mean pixel intensity per day and predicted digit."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    classifier = ModelSet(registry.get_production_model(warehouse, DIGITS_ENDPOINT))
    requests = classifier.each(
        parse_valid_requests(warehouse.read("predict_requests"), DIGITS_ENDPOINT)
    )
    # Request pixels are integers in 0-255, so casting to smallint cuts batch memory to a quarter.
    requests = requests.withColumn("input", F.col("input").cast("array<smallint>"))
    predictions = classifier.score(requests).select(
        "request_id",
        F.to_date("received_at").alias("log_date"),
        argmax(percentages("output")).alias("answer"),
        "input",
    )
    serving_means = metrics.mean_intensity(
        deduplicate_requests(metrics.with_brightness(predictions, "input")),
        ["log_date", "answer"],
    ).withColumnsRenamed({"n_images": "n_requests", "mean_pixel": "served_mean"})
    train_images = metrics.with_brightness(
        version_images(warehouse, DIGITS_ENDPOINT, data_version, ["train"])
    )
    train_means = metrics.mean_intensity(train_images, ["label"]).select(
        F.col("label").alias("answer"), F.col("mean_pixel").alias("train_mean")
    )
    return serving_means.join(train_means, "answer", "left").select(
        "log_date",
        "answer",
        "n_requests",
        "served_mean",
        "train_mean",
        F.try_divide("served_mean", "train_mean").alias("ratio"),
    )


def policy_delivery_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    training: str = "insurance_policies",
    delivery: str = "policy_delivery",
    row_id: str = "policy_id",
    threshold: float = DRIFT_REPORT_THRESHOLD,
    max_domain: int = 100,
) -> DataFrame:
    """Check a delivery for schema changes and drift, then append or quarantine it.

    ``training`` and ``delivery`` name tables in the data directory, read with their stored schemas.
    A delivery with no new, missing, retyped or drifted column is appended to the training table.
    Otherwise it is written to ``quarantined_deliveries`` with the rejection reasons. The job is
    idempotent: resubmitting the same delivery adds no rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    delivery_id = stable_id(training, delivery, warehouse.source_stamp(delivery))
    target_table = warehouse.growing_table(training)
    delivery_df = warehouse.as_stored(delivery)
    baseline_df = target_table.read(before=delivery_id).drop(row_id)
    expectations = materialize(
        profiling.infer_expectations(baseline_df, baseline_df.columns, max_domain)
    )
    report = build_delivery_report(
        baseline_df, delivery_df.drop(row_id), expectations, threshold
    )
    reason = F.coalesce("anomaly", F.when(F.col("drifted"), "drifted"))
    reasons = F.sort_array(F.collect_list(F.concat(reason, F.lit(":"), "column_name")))
    report, report_metrics = materialize_with_metrics(
        report, reasons=F.array_join(reasons, ",")
    )
    report = report.withColumn("accepted", F.lit(not report_metrics["reasons"]))

    validation_id = stable_id(delivery_id, threshold, max_domain)
    for table_name, df in (
        ("delivery_expectations", expectations),
        ("delivery_reports", report),
    ):
        warehouse.table(table_name).append(
            df.withColumn("delivery_id", F.lit(delivery_id)), validation_id
        )
    if report_metrics["reasons"]:
        delivery_df = delivery_df.withColumn(
            "rejected_for", F.lit(report_metrics["reasons"])
        )
        quarantine_path = warehouse.path("quarantined_deliveries", delivery_id)
        target_table = AppendTable(
            spark, quarantine_path, delivery_df.schema.toNullable().toDDL()
        )
    target_table.append(delivery_df, delivery_id)
    return report
