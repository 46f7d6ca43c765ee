"""Digit classification with example-based explanations from the nearest training images."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.vectors import argmax, percentages
from modelyard.models import registry, similarity
from modelyard.models.scoring import ModelSet
from modelyard.operators import neighbors
from modelyard.operators.joins import join_lookup
from modelyard.operators.neighbors import CellIndex
from modelyard.runtime import materialize
from modelyard.sources.datasets import read_images_by_id, version_images
from modelyard.sources.requests import (
    DIGITS_ENDPOINT,
    deduplicate_requests,
    parse_requests,
)
from modelyard.sources.warehouse import Warehouse

N_NEIGHBORS = 3


class Gallery:
    """A classifier and a nearest-neighbour index of its embeddings of the training images."""

    def __init__(
        self,
        tables: Warehouse,
        classifier: ModelSet,
        data_version: int,
        index: CellIndex,
    ):
        self.classifier = classifier
        self._tables = tables
        self._data_version = data_version
        self._index = index

    @classmethod
    def of_version(cls, tables: Warehouse, data_version: int) -> Self:
        """Create a gallery for the production model and a data version.

        Reuses the registered index if it matches both; otherwise builds one for this run.
        """
        classifier = ModelSet(registry.get_production_model(tables, DIGITS_ENDPOINT))
        index_entry = similarity.get_registered_index(tables, DIGITS_ENDPOINT)
        index_args = (tables, classifier, DIGITS_ENDPOINT, data_version)
        if index_entry and index_entry.index_run == similarity.compute_index_run_id(
            *index_args
        ):
            index = similarity.load_index(tables, index_entry.index_run)
            return cls(tables, classifier, data_version, index)
        train_df = version_images(tables, DIGITS_ENDPOINT, data_version, ["train"])
        return cls(
            tables,
            classifier,
            data_version,
            similarity.build_index(classifier, train_df),
        )

    @classmethod
    def registered(cls, tables: Warehouse) -> Self:
        """Load a gallery from the registered index, without building a new one.

        Raises ``ValueError`` if the index was not built with the production model. If no index is
        registered, the gallery has no model.
        """
        production_df = registry.get_production_model(tables, DIGITS_ENDPOINT)
        index_entry = similarity.get_registered_index(tables, DIGITS_ENDPOINT)
        if index_entry is None:
            return cls(
                tables,
                ModelSet(production_df.limit(0)),
                0,
                similarity.load_index(tables, ""),
            )
        classifier = ModelSet(production_df)
        if index_entry.run_id != classifier.only_run():
            raise ValueError(
                f"the index was made with run {index_entry.run_id}, but {classifier.only_run()} serves"
            )
        index = similarity.load_index(tables, index_entry.index_run)
        return cls(tables, classifier, index_entry.data_version, index)

    def valid_queries(self) -> DataFrame:
        """Return the feature vectors of the data version's validation images as queries."""
        validation_df = version_images(
            self._tables, DIGITS_ENDPOINT, self._data_version, ["valid"]
        )
        features_df = similarity.with_features(
            self.classifier, self.classifier.each(validation_df)
        )
        return materialize(
            features_df.select(F.col("line_id").alias("query_id"), "features")
        )

    def nearest(self, queries: DataFrame, k: int, reach: float = 1.0) -> DataFrame:
        """Return the ``k`` nearest training images for each query."""
        return neighbors.search(queries, self._index, k, reach)

    def with_labels(self, neighbors_df: DataFrame) -> DataFrame:
        """Add ``neighbor_label`` to each row. Any number of rows may share a neighbour."""
        labels = self._index.rows.select(
            "neighbor_id", F.col("label").alias("neighbor_label")
        )
        return join_lookup(neighbors_df, labels, ["neighbor_id"])

    def explain(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's exemplar with its label and pixels, parsing only those images."""
        exemplars = materialize(neighbors.select_exemplars(self.nearest(queries, k)))
        exemplar_ids = exemplars.select(
            F.col("exemplar_id").alias("line_id")
        ).distinct()
        images = read_images_by_id(
            self._tables, DIGITS_ENDPOINT, self._data_version, exemplar_ids
        ).selectExpr(
            "line_id AS exemplar_id",
            "label AS exemplar_label",
            "pixels AS exemplar_pixels",
        )
        return join_lookup(exemplars, images, ["exemplar_id"]).select(
            *exemplars.columns, *images.columns[1:]
        )

    def answer(self, requests: DataFrame, k: int) -> DataFrame:
        """Return each request's class percentages, predicted digit and exemplar, or ``error``."""
        run_id = self.classifier.only_run_id()
        parsed = parse_requests(requests, DIGITS_ENDPOINT).withColumn("run_id", run_id)
        error = F.when(F.col("fault").isNotNull(), "invalid_request").when(
            run_id.isNull(), "unknown_model"
        )
        classified = similarity.with_features(self.classifier, parsed, "input").select(
            "request_id",
            percentages("output").alias("percentages"),
            "features",
            error.alias("error"),
        )
        classified = materialize(deduplicate_requests(classified))

        queries = classified.where("error IS NULL").withColumnRenamed(
            "request_id", "query_id"
        )
        explanations = self.explain(queries, k).withColumnRenamed(
            "query_id", "request_id"
        )
        return classified.join(explanations, "request_id", "left").select(
            "request_id",
            "percentages",
            argmax("percentages").alias("answer"),
            "exemplar_id",
            "exemplar_label",
            "exemplar_pixels",
            "error",
        )
