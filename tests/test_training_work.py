"""Tests that training and scoring avoid unnecessary conversions, scans and data transfer without changing results."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.helpers import core_count, get_executed_plan
from timbrel.functions import dense, vectors
from timbrel.models import binning, classifier, forest, network_training
from timbrel.models.dataset import held_for_fitting

CLASSES = ["rock", "jazz", "disco"]


@pytest.fixture(scope="module")
def rows(spark):
    """Yield a DataFrame of random inputs that are weakly correlated with the label."""
    rng = np.random.default_rng(0)
    labels = rng.integers(len(CLASSES), size=400)
    inputs = rng.normal(size=(len(labels), 27)) + labels[:, None] / 3
    records = [
        (str(n), CLASSES[y], float(y), n % 2, Vectors.dense(x))
        for n, (x, y) in enumerate(zip(inputs, labels))
    ]
    with held_for_fitting(
        spark.createDataFrame(records, ["filename", "genre", "label", "fold", "inputs"])
    ) as train_df:
        yield train_df


def test_each_fold_is_scored_once_for_entire_param_grid(rows, monkeypatch):
    calls = []
    original_transform = StandardScalerModel.transform
    monkeypatch.setattr(
        StandardScalerModel,
        "transform",
        lambda *args: calls.append(1) or original_transform(*args),
    )
    metrics_df = forest.tune_forest(
        rows, CLASSES, forest.forest_grid((2, 5), (1, 3)), folds=2
    ).validation
    # Two calls per fold (training and validation rows), plus one on all rows to refit the best model.
    assert len(calls) == 5

    settings_by_depth = {depth: forest.ForestSetting(1, depth) for depth in (1, 3)}
    models = forest._fit_forests(
        rows.filter("fold = 0"),
        CLASSES,
        dict.fromkeys(settings_by_depth.values(), {2, 5}),
        forest.SEED,
    )
    for row in metrics_df.filter("fold = 1 AND feature_subset = 'sqrt'").collect():
        scored_df = models[settings_by_depth[row.max_depth]].transform(
            rows.filter("fold = 1")
        )
        predictions_df = classifier.VoteAggregator(
            {2: 1, 5: 2}[row.num_trees]
        ).transform(scored_df)
        assert (
            row.accuracy
            == predictions_df.selectExpr("avg(int(prediction = label))").first()[0]
        )


def test_input_assembler_rebuilds_only_out_of_range_vectors(spark):
    limit = classifier.INPUT_LIMIT
    in_range = [Vectors.dense(1, -2), Vectors.sparse(2, {1: 3})]
    out_of_range = [
        Vectors.dense(1e200, 1),
        Vectors.dense(1, -np.inf),
        Vectors.dense(np.nan, 1),
    ]
    input_df = spark.createDataFrame(
        [(vector,) for vector in in_range + out_of_range], ["inputs"]
    )
    clamped = [
        row.inputs for row in classifier.InputAssembler().transform(input_df).collect()
    ]
    assert list(map(repr, clamped[:2])) == list(map(repr, in_range))
    assert list(map(list, clamped[2:])) == [[limit, 1], [1, -limit], [limit, 1]]


def test_votes_are_aggregated_without_arrays_zip(spark):
    votes = [[(1, 0), (0, 2), (1, 4)], [(0, 0)] * 3]
    votes_df = spark.createDataFrame(
        [tuple(map(Vectors.dense, row)) for row in votes], ["vote0", "vote1", "vote2"]
    )
    predictions_df = (
        classifier.VoteAggregator(3, CLASSES[:2])
        .transform(votes_df)
        .select("probability", "predicted_genre")
    )
    assert list(map(tuple, predictions_df.collect())) == [
        ([0.25, 0.75], "jazz"),
        ([0.5, 0.5], "rock"),
    ]
    assert "arrays_zip" not in get_executed_plan(predictions_df)


def test_forest_fits_and_scores_without_converting_dense_vectors(rows, monkeypatch):
    def fit_and_score() -> list:
        scored_df = forest.fit_forest(
            rows, CLASSES, forest.ForestSetting(2, 2)
        ).transform(rows)
        return sorted(scored_df.select("filename", "confidence").collect())

    expected, column_names = fit_and_score(), []
    error_expr = F.raise_error(F.lit("converted")).cast("array<double>")
    monkeypatch.setattr(
        vectors, "vector_to_array", lambda name: column_names.append(name) or error_expr
    )
    assert fit_and_score() == expected
    assert column_names.count("features") == 2


@pytest.mark.parametrize("cores", [1, 8, 12])
def test_task_count_per_tree_level_is_multiple_of_core_count(cores):
    for n_full_shards in range(1, 40):
        n_shards, tasks_per_shard = binning.compute_task_layout(
            n_full_shards * binning.SHARD_ROWS, cores
        )
        assert n_shards * tasks_per_shard % cores == 0
        assert n_full_shards / 2 < n_shards < n_full_shards * 2
    assert binning.compute_task_layout(10, cores) == (1, 1)


def test_epoch_reads_packed_shards_in_one_task_per_core(spark, monkeypatch):
    split_expr = "IF(id % 4 = 0, 'validation', 'fit') AS split"
    pairs_df = spark.range(400).selectExpr(
        "id AS row_id",
        "id % 3 AS label",
        "array(sin(id), id % 3) AS features",
        split_expr,
    )
    layouts = []
    original_run = network_training._run_and_average

    def record_layout_and_run(job, shards_df, n_shards):
        layouts.append((n_shards, shards_df.count(), shards_df.rdd.getNumPartitions()))
        return original_run(job, shards_df, n_shards)

    monkeypatch.setattr(network_training, "_run_and_average", record_layout_and_run)
    with core_count(spark, 2):
        network_training.NetworkClassifier(
            dense.NetworkSettings((4,), epochs=1, shard_balance=3)
        ).fit(pairs_df)
    assert layouts == [(10, 20, 2)] * 2


def test_shard_state_is_serialized_losslessly_as_float32():
    settings = dense.NetworkSettings((4,))
    shapes = dense.tensor_shapes([2, 4, 3])
    initial_state = dense.init_training_state(dense.init_weights(shapes, 0))
    inputs = np.random.default_rng(0).normal(size=(40, 2))
    labels = np.arange(40, dtype=np.int32) % 3
    shard = {
        "shard": [7],
        "split": ["fit"],
        "inputs": [inputs.tobytes()],
        "labels": [labels.tobytes()],
    }
    _, report = network_training.ShardJob(settings, [2, 4, 3], 0, initial_state).run(
        [pa.record_batch(shard)]
    )
    assert len(report["mean"][0].as_py()) == 4 * len(initial_state)
    (merged,) = network_training._average_shard_reports(pa.table(report)).to_pylist()
    expected = dense.train_epoch(
        initial_state,
        shapes,
        inputs,
        labels,
        settings,
        np.random.default_rng([settings.seed, 1, 7]),
    )
    np.testing.assert_array_equal(np.frombuffer(merged["mean"]), expected)
