"""Nearest-neighbor index over the feature vectors that a classifier extracts from training images."""

from datetime import UTC

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from modelyard.arrays import matrix_to_list_array, list_array_to_matrix
from modelyard.functions.vectors import similarity_features
from modelyard.models.scoring import ModelSet
from modelyard.models.tracking import stable_id, utc_now
from modelyard.operators import neighbors
from modelyard.operators.neighbors import CellIndex
from modelyard.operators.runs import INDEX_SCORE, INDEX_SUFFIX
from modelyard.runtime import create_local_df
from modelyard.schemas import TABLE_SCHEMAS
from modelyard.sources.datasets import get_version_fingerprint
from modelyard.sources.warehouse import Warehouse


def with_features(
    classifier: ModelSet, images: DataFrame, pixels_col: str = "pixels"
) -> DataFrame:
    """Score each row with its run's model, adding ``output`` (logits) and ``features`` columns."""
    scored = classifier.score(images, pixels_col, trace=True)
    return scored.withColumn("features", similarity_features("trace", "output")).drop(
        "trace"
    )


def compute_index_run_id(
    tables: Warehouse, classifier: ModelSet, experiment: str, data_version: int
) -> str:
    """Derive the index run ID from the model and the data version's current fingerprint."""
    fingerprint = get_version_fingerprint(tables, experiment, data_version)
    return stable_id(experiment, data_version, fingerprint, classifier.only_run())


def _read_index_table(
    tables: Warehouse, table_name: str, index_run_id: str
) -> DataFrame:
    return (
        tables.read(table_name)
        .where(F.col("index_run") == index_run_id)
        .drop("index_run")
    )


def build_index(classifier: ModelSet, images: DataFrame) -> CellIndex:
    """Extract features from labeled images and cluster them into cells for neighbor search."""
    featurized = with_features(classifier, classifier.each(images))
    index_rows = featurized.selectExpr("line_id AS neighbor_id", "label", "features")
    return neighbors.build_index(index_rows)


def get_registered_index(tables: Warehouse, experiment: str) -> Row | None:
    """Return the champion index's ``index_run``, model ``run_id`` and ``data_version``, if any."""
    if not tables.table("neighbor_cells").version():
        return None
    champion = tables.read("best_model_data").where(
        F.col("model_name") == experiment + INDEX_SUFFIX
    )
    cells = tables.read("neighbor_cells").join(
        champion.selectExpr("run_id AS index_run"), "index_run"
    )
    return cells.select("index_run", "run_id", "data_version").first()


def load_index(tables: Warehouse, index_run_id: str) -> CellIndex:
    """Load a published index for searching, without re-clustering."""
    cells = (
        _read_index_table(tables, "neighbor_cells", index_run_id)
        .toArrow()
        .sort_by("cell")
    )
    index_rows = _read_index_table(
        tables, "neighbor_index", index_run_id
    ).withColumnRenamed("line_id", "neighbor_id")
    return CellIndex(
        index_rows, list_array_to_matrix(cells["pivot"]), cells["radius"].to_numpy()
    )


def publish_index(
    tables: Warehouse,
    classifier: ModelSet,
    images: DataFrame,
    experiment: str,
    data_version: int,
) -> DataFrame:
    """Write the index of ``images``, log it as a run, register it as champion and return its rows.

    Readers resolve the index through the champion registry, which is written last, so a partially
    written index never becomes current. The same model and data are indexed only once. Nothing is
    published if there is no model.
    """
    index_run_id = compute_index_run_id(tables, classifier, experiment, data_version)
    index_tables = {
        name: tables.table(name) for name in ("neighbor_index", "neighbor_cells")
    }
    if classifier.only_run() and not index_tables["neighbor_cells"].has(index_run_id):
        index_rows, pivots, radii = build_index(classifier, images)
        cells = {
            "cell": pa.array(range(len(radii)), pa.int32()),
            "pivot": matrix_to_list_array(pivots),
        }
        index_dfs = (
            index_rows.withColumnRenamed("neighbor_id", "line_id"),
            tables.spark.createDataFrame(pa.table(cells | {"radius": radii})),
        )
        lineage_cols = {
            "run_id": classifier.only_run_id(),
            "data_version": F.lit(data_version),
            "index_run": F.lit(index_run_id),
        }
        for table, df in zip(index_tables.values(), index_dfs, strict=True):
            table.append(
                df.withColumns(lineage_cols), index_run_id, partition_by=["index_run"]
            )
    if classifier.only_run():
        _register_index(tables, experiment, data_version, index_run_id)
    return _read_index_table(tables, "neighbor_index", index_run_id).drop("cell")


def _register_index(
    tables: Warehouse, experiment: str, data_version: int, index_run_id: str
) -> None:
    now = utc_now()
    run = {
        "run_id": index_run_id,
        "experiment": experiment,
        "model_type": "knn",
        "target_metric": "loss",
        "started_at": now,
        "metrics": {},
        "params": {
            "time": str(now.replace(tzinfo=UTC).timestamp()),
            "data_version": str(data_version),
        },
    }
    champion = {
        "model_name": experiment + INDEX_SUFFIX,
        "run_id": index_run_id,
        "model_type": run["model_type"],
        "metric": run["target_metric"],
        "metric_score": INDEX_SCORE,
    }
    run_df = create_local_df(tables.spark, [run], TABLE_SCHEMAS["experiment_runs"])
    tables.table("experiment_runs").append(run_df, index_run_id)
    champion_table = tables.table("best_model_data")
    champion_df = create_local_df(tables.spark, [champion], champion_table.schema)
    champion_table.replace_group(
        "model_name", champion["model_name"], champion_df, None
    )
