"""Test that every plan with a SQL definition returns the same result as that SQL."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from modelyard.cli import discover_plans
from modelyard.models import scoring
from modelyard.operators import joins
from modelyard.sources import images
from tests.support import (
    assert_table_equal,
    get_data_dir,
    get_physical_plan,
    run_duckdb_query,
)

PLANS = discover_plans()


def _get_sql_definition(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    spec = importlib.util.find_spec(module_name)
    return (
        getattr(importlib.import_module(module_name), name.upper(), None)
        if spec
        else None
    )


SQL_DEFINITIONS = {
    name: statement for name in PLANS if (statement := _get_sql_definition(name))
}


def _validate_plan(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    return df


def _assert_matches_sql(spark, folder: str, name: str) -> None:
    result_df = _validate_plan(PLANS[name](spark, folder))
    assert_table_equal(
        result_df.toArrow(), run_duckdb_query(folder, SQL_DEFINITIONS[name])
    )


@pytest.fixture(scope="module", autouse=True)
def vetting_every_step(spark):
    """Apply the physical plan checks to every DataFrame that a plan checkpoints or writes."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda df: original_checkpoint(_validate_plan(df)),
        )
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(_validate_plan(df))),
        )
        yield


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, request):
    """Run the selected comparisons in a thread pool, since small plans leave most cores idle."""
    data_dirs = {"awkward": odd_dir, "sample": get_data_dir("sf0.001")}
    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(_assert_matches_sql, spark, data_dirs[case[0]], case[1])
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_plan_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize(
    "name",
    ["time_slice", "label_encode", "score_insurance_requests", "per_class_accuracy"],
)
def test_plan_matches_sql_with_broadcast_disabled(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(images, "MAX_FILTERED_FILES", 0)
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", 0)
    _assert_matches_sql(spark, odd_dir, name)
