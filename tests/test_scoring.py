"""Tests for model scoring, storage and promotion."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from modelyard.arrays import matrix_to_list_array, list_array_to_matrix
from modelyard.models import registry, scoring
from modelyard.models.format import (
    LEAF,
    Layer,
    Model,
    Tree,
    from_model_file,
    models_to_dataframe,
    to_model_file,
)
from modelyard.models.scoring import ModelSet
from modelyard.plans import quality, serving
from tests.support import measure_peak_memory, run, values

STUMP = Tree(
    *map(np.array, ([1, LEAF, LEAF], [0.5, 0, 0], [1, 0, 0], [2, 0, 0], [0, -1.0, 1.0]))
)
MODELS = {
    "trees": Model(
        np.array([0.0, 1.0]), np.array([1.0, 2.0]), trees=[Tree.constant(10), STUMP]
    ),
    "dense": Model(
        np.zeros(2),
        np.ones(2),
        layers=[
            Layer(np.array([[1.0, -1.0], [0.0, 0.0]]), np.zeros(2), relu=True),
            Layer(np.array([[2.0], [3.0]]), np.array([1 / 3]), relu=False),
        ],
    ),
}
INPUT_SCHEMA = "id int, run_id string, input array<double>"


@pytest.mark.parametrize("limit", [0, scoring.BROADCAST_BYTES])
def test_each_row_is_scored_by_its_own_model(spark, monkeypatch, limit):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(scoring, "TILE_ROWS", 1)
    cases = [
        ("trees", [0.0, 1.9], [9.0], [10.0, 9.0]),
        ("dense", [-2.0, 5.0], [6 + 1 / 3], [0.0, 2.0]),
        (None, [0.0, 0.0], None, None),
        ("trees", [0.0, 2.0], [11.0], [10.0, 11.0]),
        ("dense", None, None, None),
    ] * 3
    input_df = spark.createDataFrame(
        [(n, *case[:2]) for n, case in enumerate(cases)], INPUT_SCHEMA
    )
    model_files_df = models_to_dataframe(spark, MODELS).select(
        "run_id", to_model_file().alias("model_file")
    )
    scored_df = (
        ModelSet(from_model_file(model_files_df))
        .score(input_df, trace=True)
        .orderBy("id")
    )
    assert [row[1:] for row in scored_df.collect()] == cases


def test_rejects_input_that_does_not_match_model_signature(spark, warehouse):
    tables = warehouse()
    registry.save_models(tables, models_to_dataframe(spark, MODELS))
    input_df = spark.createDataFrame([(1, "dense", [1.0, 2.0, 3.0])], INPUT_SCHEMA)
    with pytest.raises(PythonException, match="takes exactly 2 inputs"):
        registry.load_models(tables, "dense").score(input_df).collect()


def test_outputs_are_independent_of_batch_size():
    rng = np.random.default_rng(0)
    layer = Layer(rng.normal(size=(72, 24)), np.zeros(24), relu=False)
    model = Model(np.zeros(72), np.ones(72), layers=[layer])
    row = rng.normal(size=72)
    outputs = np.vstack([model.apply(np.tile(row, (n, 1)))[0] for n in (1, 7, 200)])
    assert len(np.unique(outputs, axis=0)) == 1


def test_wide_batch_is_scored_without_a_full_copy():
    rng = np.random.default_rng(0)
    layer = Layer(rng.normal(size=(784, 10)), np.zeros(10), relu=False)
    model = Model(np.zeros(784), np.ones(784), [layer])
    inputs = rng.normal(size=(5000, 784))
    batch_args = (
        lambda _: model,
        pa.array(["run"] * len(inputs)),
        matrix_to_list_array(inputs),
        False,
    )
    outputs = list_array_to_matrix(scoring._score_batch(*batch_args).field("output"))
    np.testing.assert_array_equal(outputs, model.apply(inputs)[0])
    assert (
        measure_peak_memory(lambda: scoring._score_batch(*batch_args)) < inputs.nbytes
    )


def test_intensity_skew_scores_images_as_smallint_arrays(spark, odd_dir, monkeypatch):
    input_types, original_score = [], ModelSet.score

    def score_spy(models, df):
        input_types.append(dict(df.dtypes)["input"])
        return original_score(models, df)

    monkeypatch.setattr(ModelSet, "score", score_spy)
    assert not quality.intensity_skew(spark, odd_dir).isEmpty()
    assert input_types == ["array<smallint>"]


def _make_random_tree(rng, depth, thresholds):
    n_internal = 2**depth - 1
    nodes = np.arange(2 ** (depth + 1) - 1)
    is_split = (nodes < n_internal) & (rng.random(len(nodes)) < 0.85)
    features = np.where(is_split, rng.integers(3, size=len(nodes)), LEAF)
    children = (2 * nodes + 1, 2 * nodes + 2)
    return Tree(
        features, rng.choice(thresholds, len(nodes)), *children, rng.random(len(nodes))
    )


def _traverse_tree(tree, row):
    node = 0
    while tree.feature[node] != LEAF:
        is_below_threshold = row[tree.feature[node]] < tree.threshold[node]
        node = tree.below[node] if is_below_threshold else tree.above[node]
    return tree.leaf[node]


@pytest.mark.parametrize(("depth", "steps"), [(0, 1), (4, 1), (7, 4)])
def test_skipping_top_tree_levels_matches_naive_traversal(depth, steps):
    rng = np.random.default_rng(depth)
    edge_values = [-np.inf, -1.5, -0.0, 0, 1, 2, np.inf, np.nan]
    trees = [_make_random_tree(rng, depth, edge_values) for _ in range(150)]
    model = Model(np.zeros(3), np.ones(3), trees=trees)
    inputs = rng.choice(edge_values, (200, 3))
    model._forest._longest_path = steps
    expected = np.cumsum(
        [[_traverse_tree(tree, row) for tree in trees] for row in inputs], axis=1
    )
    np.testing.assert_array_equal(model.apply(inputs)[1], expected)


def test_rejects_tree_with_cycle():
    cyclic_model = Model(
        np.zeros(2), np.ones(2), trees=[STUMP._replace(below=np.zeros(3, int))]
    )
    with pytest.raises(ValueError, match="cycle"):
        cyclic_model.apply(np.zeros((1, 2)))


def test_five_thousand_models_score_the_same_rows(spark):
    single_model_df = models_to_dataframe(spark, {"": MODELS["dense"]})
    models_df = single_model_df.withColumn(
        "run_id", F.explode(F.expr("cast(sequence(1, 5000) AS array<string>)"))
    )
    models = ModelSet(models_df)
    input_df = spark.createDataFrame(
        [(1, None, [1.0, 0.0]), (2, None, [1.0, 0.0])], INPUT_SCHEMA
    )
    scored_df = models.score(models.each(input_df.drop("run_id")))
    assert (
        scored_df.where("output[0] = 2 + 1D / 3").distinct().count()
        == scored_df.count()
        == 10_000
    )


def test_corrupt_model_files_are_not_loadable(spark):
    valid_files = [
        row[0]
        for row in models_to_dataframe(spark, MODELS).select(to_model_file()).collect()
    ]
    # Deliberately corrupted files: a cycle, a missing node, an unknown feature and a missing weight.
    edits = [(b'"below":1', b'"below":0'), (b'"above":2', b'"above":9')]
    edits += [(b'"feature":1', b'"feature":2')]
    corrupt_files = [valid_files[0].replace(*edit) for edit in edits] + [
        valid_files[1].replace(b"[1.0,-1.0,", b"[")
    ]
    corrupt_files += [
        b"\xff\x00",
        b"",
        b"{}",
        b'{"flavor": "dense"}',
        valid_files[1][:-9],
        None,
    ]
    model_files_df = spark.createDataFrame(
        enumerate(valid_files + corrupt_files), "n int, model_file binary"
    )
    assert values(from_model_file(model_files_df).where("loadable"), "n") == [0, 1]


def test_external_model_errors_are_isolated_per_row(spark):
    def load_model():
        def predict(inputs):
            if (inputs < 0).any():
                raise ValueError("negative")
            return inputs.sum(axis=1)

        return predict

    inputs = [[1.0, 2.0], [-1.0, 0.0], [1.0], None, [None, 1.0], [3.0, 4.0]]
    input_df = spark.createDataFrame(
        [(n, None, x) for n, x in enumerate(inputs)], INPUT_SCHEMA
    ).coalesce(1)
    scored_rows = scoring.score_with_external_model(
        input_df, load_model, n_inputs=2
    ).collect()
    assert [(row.output, row.error) for row in scored_rows] == [
        ([3.0], None),
        (None, "ValueError: negative"),
        *[(None, "invalid_input")] * 3,
        ([7.0], None),
    ]


def test_promotion_leaves_one_production_version(warehouse, odd_dir):
    promoted_df = registry.promote_staging(warehouse(odd_dir).read("model_versions"))
    assert values(
        registry.get_model_versions(promoted_df, "insurance"), "model_version", "stage"
    ) == [
        (1, "Archived"),
        (2, "Production"),
        (10, "Archived"),
    ]


def test_models_are_saved_once_and_partitioned_by_run(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    versions_df = tables.read("model_versions")
    registry.save_models(tables, versions_df.where("stage = 'Staging'"))
    registry.save_models(tables, versions_df)
    stored_df = tables.read("model_store")
    assert values(stored_df, "run_id") == values(versions_df, "run_id")
    assert any("/run=digits-1/" in path for path in stored_df.inputFiles())


def test_requests_are_logged_once_with_their_bodies(warehouse, odd_dir):
    tables = warehouse(odd_dir)
    first_ids, second_ids = (
        values(run(serving.prediction_log, tables), "request_id") for _ in range(2)
    )
    assert (
        first_ids
        == second_ids
        == values(tables.read("prediction_log").where("body > ''"), "request_id")
    )
