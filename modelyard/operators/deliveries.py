"""Schema, data quality and drift checks for an incoming delivery against its target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from modelyard.operators import drift, profiling
from modelyard.operators.joins import join_lookup
from modelyard.runtime import create_local_df, materialize

_SCHEMA_DIFF_SCHEMA = "column_name string, expected_type string, found_type string"


def _numeric_distances(
    stored: DataFrame, delivery: DataFrame, columns: Sequence[str]
) -> DataFrame:
    keyed_dfs = (
        df.select(*columns, F.lit(True).alias("_table")) for df in (stored, delivery)
    )
    distances = drift.numeric_drift(*keyed_dfs, ["_table"], columns, threshold=0)
    return distances.select(F.col("measure").alias("column_name"), "distance")


def _categorical_distances(
    stored: DataFrame, delivery: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the L-infinity distance between the two tables' category proportions, per column."""
    string_cols = [F.col(name).cast("string") for name in columns]
    baseline = stored.select(*string_cols, F.lit(False).alias("_new"))
    combined = baseline.union(delivery.select(*string_cols, F.lit(True)))
    counts = profiling.category_counts(combined, columns, new=F.count_if("_new"))
    counts = materialize(
        counts.where("category IS NOT NULL").selectExpr("*", "n - new AS old")
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new")
    )
    share_diff = F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))
    counts_with_totals = join_lookup(counts, totals, ["column_name"])
    return counts_with_totals.groupBy("column_name").agg(
        F.max(share_diff).alias("distance")
    )


def build_delivery_report(
    stored: DataFrame, delivery: DataFrame, expectations: DataFrame, threshold: float
) -> DataFrame:
    """Report schema changes, expectation violations and drift, one row per column of either table.

    A new, missing or mistyped column is flagged in ``anomaly`` and has null statistics. Numeric
    columns are compared using buckets over the stored range; all others are treated as categorical.
    """
    expected_types = dict(stored.dtypes)
    found_types = dict(delivery.dtypes)
    schema_diff = [
        {
            "column_name": name,
            "expected_type": expected_types.get(name),
            "found_type": found_types.get(name),
        }
        for name in expected_types | found_types
    ]
    matching_cols = [
        name for name in expected_types if expected_types[name] == found_types.get(name)
    ]
    numeric_cols = [
        name
        for name in matching_cols
        if isinstance(stored.schema[name].dataType, NumericType)
    ]
    categorical_cols = [name for name in matching_cols if name not in numeric_cols]

    check_results = [profiling.expectation_anomalies(delivery, expectations)]
    for distance_fn, columns in (
        (_numeric_distances, numeric_cols),
        (_categorical_distances, categorical_cols),
    ):
        if columns:
            check_results.append(distance_fn(stored, delivery, columns))
    combined = create_local_df(stored.sparkSession, schema_diff, _SCHEMA_DIFF_SCHEMA)
    for result in check_results:
        combined = combined.unionByName(result, allowMissingColumns=True)

    expected_type = F.max("expected_type")
    found_type = F.max("found_type")
    anomaly = (
        F.when(expected_type.isNull(), "new_column")
        .when(found_type.isNull(), "missing_column")
        .when(expected_type != found_type, "wrong_type")
    )
    violation_counts = {
        f"n_{kind}": F.sum(F.when(F.col("kind") == kind, F.col("n_rows")).otherwise(0))
        for kind in ("unexpected_null", "out_of_domain")
    }
    return combined.groupBy("column_name").agg(
        expected_type.alias("expected_type"),
        found_type.alias("found_type"),
        anomaly.alias("anomaly"),
        *(
            F.when(anomaly.isNull(), count).alias(name)
            for name, count in violation_counts.items()
        ),
        F.max("distance").alias("distance"),
        F.coalesce(F.max("distance") > threshold, F.lit(False)).alias("drifted"),
    )
