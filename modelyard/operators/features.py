"""Feature preprocessing: label encoding, standard scaling and pipelines that combine them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.expressions import ColumnOrName, as_column
from modelyard.functions.numbers import finite, population_std
from modelyard.operators.joins import LookupTable
from modelyard.operators.ordering import with_ordinal
from modelyard.operators.profiling import aggregate_per_column, nullify_missing_values
from modelyard.runtime import create_local_df
from modelyard.sources.tables import SnapshotTable


def first_missing_column(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the name of the first of ``columns`` that is null, NaN or infinite, else null."""
    values = nullify_missing_values(df, columns)
    return F.coalesce(*(F.when(value.isNull(), name) for name, value in values.items()))


def assemble_features(columns: Sequence[ColumnOrName]) -> Column:
    """Assemble numeric columns into an array of doubles, preserving their order."""
    return F.array(*(as_column(column).cast("double") for column in columns))


class LabelEncoder:
    """Encodes each value as its 0-based rank among its column's sorted distinct values.

    The vocabulary is kept as a ``(*by, column_name, category, code)`` DataFrame, so it supports any
    cardinality. With ``by``, each group has its own vocabulary. All columns must have the same type.
    """

    def __init__(
        self, columns: Sequence[str], state: DataFrame, by: Sequence[str] = ()
    ):
        self.columns = list(columns)
        join_keys = [*by, "column_name", "category"]
        self._vocabulary = LookupTable(state.select(*join_keys, "code"), join_keys)
        self.state = self._vocabulary.table

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> Self:
        """Learn the vocabularies of ``columns`` from ``df``."""
        unpivoted = df.unpivot(list(by), list(columns), "column_name", "category")
        categories = unpivoted.where(F.col("category").isNotNull()).distinct()
        ranked = with_ordinal(categories, [*by, "column_name"], ["category"], "code")
        return cls(columns, ranked.withColumn("code", F.col("code").cast("int")), by)

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write the codes to ``<column><suffix>``. Null and unseen values are encoded as null."""
        for name in self.columns:
            keyed = df.withColumns(
                {"column_name": F.lit(name), "category": F.col(name)}
            )
            encoded = self._vocabulary.join(keyed).withColumn(
                name + suffix, F.col("code")
            )
            df = encoded.drop("column_name", "category", "code")
        return df


class StandardScaler:
    """Standardizes numeric columns using their mean and population standard deviation."""

    def __init__(self, columns: Sequence[str], state: DataFrame):
        moments = state.select("column_name", "mean", "std").collect()
        self.columns = list(columns)
        self.moments = {name: (mean, std) for name, mean, std in moments}
        self.state = create_local_df(
            state.sparkSession,
            (row.asDict() for row in moments),
            "column_name string, mean double, std double",
        )

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Compute each column's mean and standard deviation from its finite values."""

        def compute_moments(value: Column) -> dict[str, Column]:
            return {"mean": F.avg(value), "std": population_std(value)}

        return cls(
            columns,
            aggregate_per_column(
                df,
                [],
                nullify_missing_values(df, columns),
                compute_moments,
                "column_name",
            ),
        )

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Write z-scores to ``<column><suffix>``: 0 for constant columns, null for missing values."""

        def standardize(name: str) -> Column:
            mean, std = self.moments[name]
            value = finite(name)
            return (value - mean) / std if std else F.when(value.isNotNull(), 0.0)

        return df.withColumns(
            {name + suffix: standardize(name) for name in self.columns}
        )


_TRANSFORMERS = {"encode": LabelEncoder, "scale": StandardScaler}
_PIPELINE_STATE_SCHEMA = """step int, kind string, columns array<string>, column_name string,
    category string, code int, mean double, std double"""


@dataclass(frozen=True)
class FeaturePipeline:
    """A sequence of fitted transformers that is applied in order and can be saved for scoring."""

    stages: Sequence[tuple[str, LabelEncoder | StandardScaler]]

    @classmethod
    def fit(cls, df: DataFrame, steps: Sequence[tuple[str, Sequence[str]]]) -> Self:
        """Fit each ``(kind, columns)`` step on the output of the previous step."""
        unknown_kinds = [kind for kind, _ in steps if kind not in _TRANSFORMERS]
        if unknown_kinds:
            raise ValueError(
                f"unknown transformations {unknown_kinds}; known are {list(_TRANSFORMERS)}"
            )
        stages = []
        for kind, columns in steps:
            stages.append(
                (kind, _TRANSFORMERS[kind].fit(cls(stages).transform(df), columns))
            )
        return cls(stages)

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply each stage in order, replacing its input columns with the transformed values."""
        for _, stage in self.stages:
            df = stage.transform(df)
        return df

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the stages and their fitted state (vocabularies and moments) to a single table."""
        stage_metadata = [
            {"step": step, "kind": kind, "columns": stage.columns}
            for step, (kind, stage) in enumerate(self.stages)
        ]
        pipeline_df = create_local_df(spark, stage_metadata, _PIPELINE_STATE_SCHEMA)
        for step, (_, stage) in enumerate(self.stages):
            state = stage.state.withColumn("step", F.lit(step))
            pipeline_df = pipeline_df.unionByName(state, allowMissingColumns=True)
        SnapshotTable(spark, path, _PIPELINE_STATE_SCHEMA).replace(pipeline_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the pipeline most recently saved at ``path``."""
        table = SnapshotTable(spark, path, _PIPELINE_STATE_SCHEMA)
        if not table.version():
            raise FileNotFoundError(f"no feature chain is saved at {path}")
        pipeline_df = table.read()
        stage_metadata = (
            pipeline_df.where("kind IS NOT NULL")
            .select("step", "kind", "columns")
            .collect()
        )
        states = pipeline_df.where("kind IS NULL")
        return cls(
            [
                (
                    kind,
                    _TRANSFORMERS[kind](columns, states.where(F.col("step") == step)),
                )
                for step, kind, columns in sorted(stage_metadata)
            ]
        )
