"""Shared document fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import edge_case_rows, documents


@pytest.fixture(scope="session")
def awkward(spark: SparkSession) -> DataFrame:
    """Provide null, empty, very long, tied and duplicate rows, plus colliding column names."""
    colliding_names = "score size spans secrets kept marks place count block epoch n_tokens n_hit".split()
    extra_cols = [
        f"'mine' AS `{name}`"
        for name in [*colliding_names, "odd.name", "position", "n_links"]
    ]
    return documents(spark, edge_case_rows()).selectExpr("*", *extra_cols)
