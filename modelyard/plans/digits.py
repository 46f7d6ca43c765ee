"""Plans to read, publish and summarise digit datasets, and to evaluate stored classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions import vectors
from modelyard.models import registry
from modelyard.models.scoring import ModelSet
from modelyard.operators import metrics
from modelyard.operators.ordering import with_batches
from modelyard.runtime import materialize, ensure_min_partitions
from modelyard.schemas import NUM_DIGIT_CLASSES
from modelyard.sources import datasets, images
from modelyard.sources.datasets import DATA_VERSION, version_images
from modelyard.sources.requests import DIGITS_ENDPOINT
from modelyard.sources.warehouse import Warehouse

BATCH_SIZE = 64


def _read_all_images(tables: Warehouse) -> DataFrame:
    return images.parse_all_images(tables.read("digit_lines"))


def read_digit_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse CSV lines into typed image rows, quarantining malformed lines.

    Reads the files in ``csv_dir`` if given, otherwise the ``digit_lines`` table.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    lines_df = (
        images.read_csv_lines(spark, csv_dir)
        if csv_dir
        else ensure_min_partitions(tables.read("digit_lines"))
    )
    parsed_df = materialize(images.parse_lines(lines_df))
    datasets.quarantine_malformed(tables, parsed_df)
    return parsed_df.drop("csv_line", "location")


def load_dataset_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
) -> DataFrame:
    """Load the training and validation images that the catalog lists for a data version."""
    return version_images(
        Warehouse(spark, data_dir, output_dir), experiment, data_version
    )


def register_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    origin: str = "upload",
) -> DataFrame:
    """Publish files not yet in the catalog as the experiment's next data version.

    Images are written, partitioned by experiment, version and split, before the catalog is updated.
    Returns the full catalog with an image count per file.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    uploads_df = datasets.publish_uploads(tables, experiment, origin)
    counts_df = (
        _read_all_images(tables)
        .groupBy("file_path")
        .agg(F.count("*").alias("n_images"))
    )
    return (
        tables.read("data_info")
        .join(
            uploads_df.select("file_path", F.lit(True).alias("is_new")),
            "file_path",
            "left",
        )
        .join(counts_df, "file_path", "left")
        .fillna({"is_new": False, "n_images": 0})
    )


def image_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Assign consecutive row numbers and mini-batch numbers to the images in each file."""
    images_df = _read_all_images(Warehouse(spark, data_dir, output_dir)).select(
        "line_id", "file_path"
    )
    return with_batches(images_df, ["file_path"], ["line_id"], batch_size)


def normalize_pixels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the pixel values of every image for classifier training."""
    return _read_all_images(Warehouse(spark, data_dir, output_dir)).select(
        "line_id", "label", vectors.normalize_pixels("pixels").alias("normalized")
    )


def class_mean_intensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean pixel intensity by split and class for each data version in the catalog."""
    tables = Warehouse(spark, data_dir, output_dir)
    parsed_df = images.parse_cataloged_lines(
        tables.read("digit_lines"), tables.read("data_info")
    )
    brightness_df = metrics.with_brightness(images.filter_valid_images(parsed_df))
    group_keys = ["exp_name", "data_version", "split", "label"]
    return metrics.mean_intensity(brightness_df, group_keys).drop("mean_pixel")


def class_percentages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DIGITS_ENDPOINT,
) -> DataFrame:
    """Return the production model's class percentages and prediction for every stored image."""
    tables = Warehouse(spark, data_dir, output_dir)
    classifier = ModelSet(registry.get_production_model(tables, model_name))
    scored_df = classifier.score(classifier.each(_read_all_images(tables)), "pixels")
    return scored_df.select(
        "line_id", "label", vectors.percentages("output").alias("percentages")
    ).withColumn("answer", vectors.argmax("percentages"))


def _score_with_all_versions(models: ModelSet, images_df: DataFrame) -> DataFrame:
    return models.describe(
        models.score(models.each(images_df), "pixels"), "model_version"
    )


def classifier_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = DIGITS_ENDPOINT,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Compute validation accuracy and cross-entropy for each model version and data version."""
    tables = Warehouse(spark, data_dir, output_dir)
    models = ModelSet(
        registry.get_model_versions(tables.read("model_versions"), model_name)
    )
    dataset_keys = ["exp_name", "data_version"]
    catalog_df = (
        tables.read("data_info").where("split = 'valid'").dropna(subset=dataset_keys)
    )
    validation_df = images.filter_valid_images(
        images.parse_cataloged_lines(tables.read("digit_lines"), catalog_df)
    )
    scored_df = _score_with_all_versions(models, validation_df)
    return metrics.classification_metrics(
        scored_df, ["model_version", *dataset_keys], "output", "line_id", batch_size
    )


def per_class_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
) -> DataFrame:
    """Compute the per-class accuracy of every stored classifier on the validation set."""
    tables = Warehouse(spark, data_dir, output_dir)
    models = ModelSet(
        registry.get_model_versions(tables.read("model_versions"), experiment)
    )
    validation_df = version_images(tables, experiment, data_version, ["valid"])
    accuracy_df = metrics.class_accuracy(
        _score_with_all_versions(models, validation_df),
        models.table.select("model_version"),
        "output",
        NUM_DIGIT_CLASSES,
    )
    metric_name = F.format_string("%d_acc_percentage", "label").alias("metric")
    return accuracy_df.select(
        "model_version", "label", metric_name, "n_images", "n_correct", "acc_percentage"
    )
