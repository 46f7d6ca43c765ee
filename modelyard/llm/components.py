"""Connected components over rows, without materializing the full edge list.

A task that compares two blocks of rows emits one summary row per matched row, with its edge count
and the smallest id in its local component. A cluster of thousands of near duplicates therefore
shuffles thousands of rows instead of millions of pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.joins import LookupTable
from modelyard.runtime import materialize_with_metrics

EDGE_SUMMARY_SCHEMA = "id long, leader long, n_links long"


class EdgeAccumulator:
    """Union-find over one task's rows, each representing ``row_counts`` identical rows."""

    def __init__(self, ids: np.ndarray, row_counts: np.ndarray):
        self._ids, self._copies = ids, row_counts
        self._roots = np.arange(len(ids))
        self._n_links = np.zeros(len(ids), np.int64)

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Add edges between rows, given by index. Each edge must be added only once."""
        np.add.at(self._n_links, src, self._copies[dst])
        np.add.at(self._n_links, dst, self._copies[src])
        while (unmerged := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[unmerged]]
            dst = self._roots[dst[unmerged]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def summary(self) -> pa.RecordBatch:
        """Return one ``EDGE_SUMMARY_SCHEMA`` record for each row that has an edge."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._roots, self._ids)
        connected = np.flatnonzero(self._n_links)
        columns = [
            self._ids[connected],
            min_ids[self._roots[connected]],
            self._n_links[connected],
        ]
        return pa.record_batch(columns, ["id", "leader", "n_links"])


def connected_components(summaries: DataFrame) -> DataFrame:
    """Return ``(id, leader)`` for every id except the leaders, the smallest id of each component.

    Each iteration reattaches a node's other neighbors to its smallest one and applies pointer
    jumping, so the iteration count grows with the log of the component size, not its diameter.
    """
    edges = summaries.where("leader < id").select("id", "leader")
    while True:
        min_neighbors = edges.groupBy(F.col("id").alias("node")).agg(
            F.min("leader").alias("lowest")
        )
        parents = LookupTable(min_neighbors, ["node"])
        with_parent = parents.join(edges.withColumn("node", F.col("id")))
        with_both_parents = parents.join(
            with_parent.selectExpr("id", "leader AS node", "lowest AS parent")
        )
        src = F.when(F.col("node") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("lowest", "node")
        changed = (src != F.col("id")) | (dst != F.col("node"))
        endpoints = (
            F.greatest(src, dst).alias("id"),
            F.least(src, dst).alias("leader"),
        )
        edges, metrics = materialize_with_metrics(
            with_both_parents.where(src != dst)
            .groupBy(*endpoints)
            .agg(F.bool_or(changed).alias("moved")),
            moved=F.bool_or("moved"),
        )
        if not metrics["moved"]:
            return edges.drop("moved")


def aggregate_edge_summaries(summaries: DataFrame) -> DataFrame:
    """Return ``(id, n_links, component_id)`` for every id in the materialized ``summaries``."""
    components = connected_components(summaries)
    return (
        summaries.unionByName(components, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_links"), F.min("leader").alias("component_id"))
    )
