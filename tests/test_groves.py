"""Tests for level-wise random forest training: splits and the number of passes over the data."""

import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors

from tests.helpers import feature_row, create_dataframe
from timbrel.functions.gini import BinnedBlock, draw_bootstrap_counts
from timbrel.models import binning, grove
from timbrel.models.boosting import BoostingParams
from timbrel.models.classifier import (
    load_classifier,
    get_ensemble_members,
    publish_classifier,
)
from timbrel.models.dataset import Dataset, held_for_fitting
from timbrel.models.forest import ForestSetting, fit_forest, forest_grid, tune_forest
from timbrel.models.grove import GroveClassifier, feature_subset_size
from timbrel.plans.detection import detect_weakest_genre

CLASSES = [f"genre{i}" for i in range(12)]


@pytest.fixture(scope="module")
def rows(spark):
    """Yield training data with weakly predictive features that have more distinct values than bins."""
    rng = np.random.default_rng(0)
    labels = rng.integers(len(CLASSES), size=1500)
    inputs = (
        rng.normal(size=(len(labels), 27))
        + rng.normal(size=(len(CLASSES), 27))[labels] / 2
    )
    records = [
        (str(n), CLASSES[y], float(y), n % 2, Vectors.dense(x))
        for n, (x, y) in enumerate(zip(inputs, labels))
    ]
    with held_for_fitting(
        spark.createDataFrame(records, ["filename", "genre", "label", "fold", "inputs"])
    ) as train_df:
        yield train_df


@pytest.fixture(scope="module")
def twins(spark):
    """Return data with one bin per value, a tree using all features, and an MLlib tree fit on the same bootstrap sample."""
    rng = np.random.default_rng(1)
    inputs = rng.integers(12, size=(3000, 5))
    labels = (inputs @ [3, 2, 1, 1, 0] + rng.integers(20, size=len(inputs))) // 25
    records = [(Vectors.dense(x), float(y)) for x, y in zip(inputs, labels)]
    train_df = spark.createDataFrame(records, ["features", "label"]).coalesce(1)
    with binning.binned(train_df, 4, 32) as binned_data:
        model = GroveClassifier(1, 4, "all", 7, "vote0").fit(binned_data)
    sample = [
        row
        for row, count in zip(
            records, draw_bootstrap_counts(7, 0, BinnedBlock(0, inputs, labels))
        )
        for _ in range(count)
    ]
    return (
        train_df,
        model,
        DecisionTreeClassifier(maxDepth=4).fit(
            spark.createDataFrame(sample, train_df.columns)
        ),
    )


def get_trees(forest):
    return [
        tuple(tree) for member in get_ensemble_members(forest) for tree in member.trees
    ]


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def test_tree_probabilities_match_mllib_on_same_sample(twins):
    train_df, model, mllib_model = twins
    probabilities = np.array(
        mllib_model.transform(model.transform(train_df))
        .select("vote0", "probability")
        .collect()
    )
    np.testing.assert_allclose(probabilities[:, 0], probabilities[:, 1])


def test_spark_job_count_is_independent_of_tree_count(spark, rows):
    small_forest_jobs, large_forest_jobs = (
        count_spark_jobs(
            spark, lambda: fit_forest(rows, CLASSES, ForestSetting(n, 4, 32, "all"))
        )
        for n in (2, 120)
    )
    assert small_forest_jobs == large_forest_jobs


def test_bootstrap_counts_follow_poisson_distribution():
    counts = draw_bootstrap_counts(1, 0, BinnedBlock(0, None, np.zeros(200_001)))
    np.testing.assert_allclose(
        [counts.mean(), counts.var(), (counts == 0).mean()],
        [1, 1, np.exp(-1)],
        atol=0.02,
    )


def test_feature_subset_sizes():
    assert [
        feature_subset_size(strategy, 27)
        for strategy in ("sqrt", "log2", "onethird", "all", "4", "0.5")
    ] == [6, 5, 9, 27, 4, 14]


def test_grid_search_shares_tree_levels_and_matches_separate_fit(rows, monkeypatch):
    depths = []
    original_grow_level = grove._grow_level
    monkeypatch.setattr(
        grove,
        "_grow_level",
        lambda *args: depths.append(args[1].depth) or original_grow_level(*args),
    )
    tuning_result = tune_forest(
        rows, CLASSES, forest_grid((5,), (1, 3), feature_subset=("sqrt",)), folds=2
    )
    assert Counter(depths) == {0: 3, 1: 3, 2: 3}
    baseline_df = fit_forest(
        rows.filter("fold = 0"), CLASSES, ForestSetting(5, 3)
    ).transform(rows.filter("fold = 1"))
    reported_accuracy = (
        tuning_result.validation.filter("max_depth = 3 AND fold = 1").first().accuracy
    )
    assert (
        reported_accuracy
        == baseline_df.selectExpr("avg(int(prediction = label))").first()[0]
    )


def test_trees_are_independent_of_sharding(rows, monkeypatch):
    monkeypatch.setattr(binning, "BLOCK_ROWS", 400)
    baseline_forest = fit_forest(rows, CLASSES, ForestSetting(5, 3))
    monkeypatch.setattr(binning, "SHARD_ROWS", 500)
    np.testing.assert_equal(
        get_trees(fit_forest(rows, CLASSES, ForestSetting(5, 3))),
        get_trees(baseline_forest),
    )


def test_forest_is_saved_as_one_row_per_tree(spark, rows, tmp_path):
    forest = fit_forest(rows, CLASSES, ForestSetting(11, 2))
    publish_classifier(spark, forest, str(tmp_path))
    (trees_path,) = tmp_path.rglob("trees")
    assert spark.read.parquet(str(trees_path)).count() == 11
    np.testing.assert_equal(
        get_trees(load_classifier(spark, str(tmp_path))), get_trees(forest)
    )


def test_feature_importances_match_mllib_on_same_sample(twins):
    _, model, mllib_model = twins
    np.testing.assert_allclose(
        model.featureImportances.toArray(), mllib_model.featureImportances.toArray()
    )


def test_weakest_genre_search_makes_one_pass_per_level(spark, monkeypatch):
    clips = [feature_row(n, "rock" if n % 10 else "jazz") for n in range(300)]
    depths = []
    original_grow_level = grove._grow_level
    monkeypatch.setattr(
        grove,
        "_grow_level",
        lambda *args: depths.append(args[1].depth) or original_grow_level(*args),
    )
    dataset = Dataset(create_dataframe(spark, "clip_features", clips))
    predictions_df = detect_weakest_genre(
        dataset, ForestSetting(100, 2), BoostingParams(1)
    )
    assert [row.target_genre for row in predictions_df.collect()] == ["jazz"] * len(
        clips
    )
    assert depths == [0, 1]
