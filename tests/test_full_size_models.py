"""Tests that evaluate the tuned models on held-out data, using the default grids, folds and epochs."""

import math
import os
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import read_rows
from timbrel.queries import audio, preparation, trees
from timbrel.runtime import run_concurrently


@pytest.fixture(scope="module")
def audio_data():
    """Return a data directory with over 800 clips; fewer cannot reliably evaluate a ten-genre classifier."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def results(spark, small_data, audio_data):
    """Run the model queries concurrently, since they spend much of their time waiting for the scheduler."""
    data_dirs = {
        trees.forest_genre_classifier: small_data,
        trees.forest_grid_search: small_data,
        trees.train_tree_models: small_data,
        trees.audio_to_model_comparison: audio_data,
        trees.classify_uploaded_audio: audio_data,
    }
    result_dfs = run_concurrently(
        spark,
        (partial(query, spark, data_dir) for query, data_dir in data_dirs.items()),
    )
    return {query: df.toPandas() for query, df in zip(data_dirs, result_dfs)}


def test_tuned_forest_is_accurate_and_uses_best_grid_params(results):
    predictions = results[trees.forest_genre_classifier]
    grid = results[trees.forest_grid_search]
    assert (predictions.label == predictions.prediction)[
        predictions.split == "test"
    ].mean() >= 0.65
    assert predictions.confidence.between(0, 1, inclusive="right").all()
    best = grid[grid.is_best]
    assert set(zip(predictions.num_trees, predictions.max_depth)) == set(
        zip(best.num_trees, best.max_depth)
    )


def test_default_grid_uses_five_fold_cross_validation(spark, small_data, results):
    grid = results[trees.forest_grid_search]
    fold_sizes = (
        preparation.train_test_split(spark, small_data)
        .toPandas()
        .groupby("fold")
        .size()
    )
    assert len(grid) == 40
    for _, folds in grid.sort_values("fold").groupby(
        ["num_trees", "max_depth", "feature_subset"]
    ):
        assert list(folds.n_rows) == list(fold_sizes)
        np.testing.assert_allclose(folds.mean_accuracy, folds.accuracy.mean())
    assert list(grid[grid.is_best].mean_accuracy) == [grid.mean_accuracy.max()] * 5
    assert grid.mean_accuracy.min() >= 0.55 and grid.mean_accuracy.max() >= 0.65


def test_tree_job_scores_match_confusion_matrices(results):
    report = results[trees.train_tree_models]
    (detector, detector_matrix), (forest, forest_matrix) = (
        (
            model_report,
            model_report.pivot(
                index="actual", columns="predicted", values="n"
            ).to_numpy(),
        )
        for _, model_report in report.groupby("model")
    )
    actual_counts = detector_matrix.sum(axis=1)
    predicted_counts = detector_matrix.sum(axis=0)
    weighted_f1 = np.average(
        2 * detector_matrix.diagonal() / (actual_counts + predicted_counts),
        weights=actual_counts,
    )
    accuracy = forest_matrix.trace() / forest_matrix.sum()
    assert set(zip(detector.metric, detector.score)) == {
        ("weighted_f1", round(weighted_f1, 3))
    }
    assert set(zip(forest.metric, forest.score)) == {("accuracy", round(accuracy, 3))}
    assert report.input_rows.min() >= 800 and accuracy >= 0.65 and weighted_f1 >= 0.83


def test_three_models_learn_genres_from_raw_audio(spark, audio_data, results):
    scores = results[trees.audio_to_model_comparison].set_index("model")
    n_clips = audio.audio_duration(spark, audio_data).count()
    assert n_clips >= 800 and set(scores.n_clips) == {n_clips}
    assert scores.n_test["neural_network"] == math.ceil(n_clips / 5)
    assert (
        scores.score[["random_forest", "neural_network"]].min() >= 0.65
        and scores.score["boosted_trees"] >= 0.85
    )


def test_every_readable_upload_is_classified_once(audio_data, results):
    uploads = read_rows(audio_data, "audio_uploads")
    readable_ids = {
        row["upload_id"]
        for row in uploads
        if brute_force.is_clip_path(row["path"])
        and brute_force.read_wav(row["content"])
    }
    predictions = results[trees.classify_uploaded_audio]
    assert sorted(predictions.upload_id) == sorted(readable_ids)
    assert (predictions.genre == predictions.predicted_genre).mean() >= 0.6
