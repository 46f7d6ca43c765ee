"""Plans that explain predictions using the nearest training images in feature space."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.models import registry, similarity
from modelyard.models.gallery import N_NEIGHBORS, Gallery
from modelyard.models.scoring import ModelSet
from modelyard.operators import neighbors
from modelyard.sources.datasets import DATA_VERSION, version_images
from modelyard.sources.requests import DIGITS_ENDPOINT
from modelyard.sources.warehouse import Warehouse


def rebuild_neighbor_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    experiment: str = DIGITS_ENDPOINT,
    data_version: int = DATA_VERSION,
) -> DataFrame:
    """Compute a feature vector for every training image and publish them as the current index."""
    tables = Warehouse(spark, data_dir, output_dir)
    classifier = ModelSet(registry.get_production_model(tables, experiment))
    train_df = version_images(tables, experiment, data_version, ["train"])
    return similarity.publish_index(
        tables, classifier, train_df, experiment, data_version
    )


def knn_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
    k: int = N_NEIGHBORS,
) -> DataFrame:
    """Find the exact ``k`` nearest training images for each validation image."""
    gallery = Gallery.of_version(Warehouse(spark, data_dir, output_dir), data_version)
    neighbors_df = gallery.with_labels(gallery.nearest(gallery.valid_queries(), k))
    return neighbors_df.select(
        "query_id", "place", "neighbor_id", "neighbor_label", "distance"
    )


def knn_join_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
    k: int = N_NEIGHBORS,
    reach: float = neighbors.APPROXIMATE_REACH,
) -> DataFrame:
    """Find the approximate ``k`` nearest training images for each validation image.

    Only the index cells most likely to contain a neighbour are probed.
    """
    gallery = Gallery.of_version(Warehouse(spark, data_dir, output_dir), data_version)
    neighbors_df = gallery.nearest(gallery.valid_queries(), k, reach)
    return neighbors_df.select("query_id", "place", "neighbor_id", "distance")


def nearest_exemplar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
    k: int = N_NEIGHBORS,
) -> DataFrame:
    """Return each validation image's nearest training image and the exemplar chosen by kNN vote."""
    gallery = Gallery.of_version(Warehouse(spark, data_dir, output_dir), data_version)
    return gallery.explain(gallery.valid_queries(), k)


def classify_and_explain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    data_version: int = DATA_VERSION,
    k: int = N_NEIGHBORS,
) -> DataFrame:
    """Return class percentages, the prediction and a similar training image for each digit request.

    Requests and training images are embedded by the same model, so their features are comparable.
    """
    tables = Warehouse(spark, data_dir, output_dir)
    gallery = Gallery.of_version(tables, data_version)
    return gallery.answer(tables.read("predict_requests"), k).drop("exemplar_label")
