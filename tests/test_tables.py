"""Test that table writes are atomic and that shared storage follows the session config."""

from types import SimpleNamespace

import pytest

from modelyard import runtime
from modelyard.sources import files, tables
from modelyard.sources.tables import AppendTable, SnapshotTable
from tests import odd_tables as odd
from tests.support import write_source_table, get_physical_plan, values


@pytest.fixture
def table_of(spark, tmp_path):
    return lambda table_cls, base=None: table_cls(
        spark, f"{tmp_path}/numbers", "id bigint", base
    )


def test_append_extends_base_and_is_idempotent_per_tag(spark, table_of):
    table = table_of(AppendTable, lambda: spark.range(2))
    table.append(spark.range(2, 4), "first")
    table.append(spark.range(90, 99), "first")
    table.append(spark.range(4, 5), "second")
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert values(table.read(before="second"), "id") == [0, 1, 2, 3]


def test_append_absent_skips_existing_keys(spark, table_of):
    table = table_of(AppendTable)
    for start in (0, 2, 2):
        table.append_absent(spark.range(start, start + 3), ["id"])
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]
    assert table.version() == 2
    assert "GreaterThanOrEqual(id,3)" in get_physical_plan(
        table.absent(spark.range(3, 9), ["id"])
    )


@pytest.mark.parametrize(
    ("kind", "write"), [(AppendTable, "append"), (SnapshotTable, "replace")]
)
def test_uncommitted_write_is_not_visible(spark, table_of, stopping_at, kind, write):
    table = table_of(kind)
    with stopping_at("numbers"):
        getattr(table, write)(spark.range(50), "batch")
    assert table.read().isEmpty()
    getattr(table, write)(spark.range(2), "batch")
    assert values(table.read(), "id") == [0, 1]


def test_previous_snapshot_stays_readable_during_and_after_replace(spark, table_of):
    table = table_of(SnapshotTable)
    table.replace(spark.range(3))
    previous_df = table.read()
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert values(previous_df, "id") == [0, 1, 2]
    assert values(table.read(), "id") == [10, 11, 12]


def test_read_after_many_appends_limits_file_scans_and_listings(
    spark, table_of, monkeypatch
):
    monkeypatch.setattr(tables, "MARKERS_PER_PAGE", 32)
    table = table_of(AppendTable)
    for batch_id in range(200):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch {batch_id}")
    original_list_names = files.list_names
    list_calls = []
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: list_calls.append(args) or original_list_names(*args),
    )

    assert values(table.read(), "id") == list(range(200))
    assert (
        len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 12 + 8
    )
    assert values(table.read(before="batch 40"), "id") == list(range(40))
    assert values(table.appended(15, 49), "id") == list(range(15, 49))
    assert max(len(original_list_names(*args)) for args in list_calls) == 32
    batch_with_late_key_df = spark.createDataFrame([(3,), (198,), (201,)], "id bigint")
    assert values(table.alongside(batch_with_late_key_df, "id")[1], "id") == [3, 198]


def test_snapshot_rewrites_only_replaced_group_and_merges_source_updates(
    spark, warehouse
):
    source_trials = [odd.make_staged_trial(n, "ab"[n % 2], 1.0) for n in range(4)]
    store = warehouse(staged_trials=source_trials)
    table = store.table("staged_trials")
    table.replace_group(
        "experiment_name", "a", table.read().where("staged_id = 0"), "pruned"
    )
    assert values(table.read(), "staged_id") == [0, 1, 3]
    written_files = [path for path in table.read().inputFiles() if table.path in path]
    assert spark.read.parquet(*written_files).count() == 1

    changed_trials = [
        odd.make_staged_trial(3, "b", 7.0),
        odd.make_staged_trial(4, "a", 1.0),
    ]
    write_source_table(store, "staged_trials", source_trials[:3] + changed_trials)
    assert values(table.read(), "staged_id", "val_mae") == [
        (0, 1),
        (1, 1),
        (3, 7),
        (4, 1),
    ]
    table.replace(table.read().where("staged_id < 4"))
    assert values(table.read(), "staged_id") == [0, 1, 3]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_repartitions_only_scans_with_too_few_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 4)
    assert runtime.ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        runtime.ensure_min_partitions(spark.range(0, 100, 1, 1)).rdd.getNumPartitions()
        == 4
    )
