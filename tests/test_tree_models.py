"""Tests for the random forest, boosted detectors and logistic baseline, evaluated on the test split."""

from collections import Counter
from functools import partial

import numpy as np
import pytest
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows_equal,
    core_count,
    feature_row,
    create_dataframe,
    collect_rows,
    round_trip_parquet,
)
from timbrel.models.boosting import (
    BoostingParams,
    boosting_history,
    fit_detector,
    tune_detector,
)
from timbrel.models.classifier import load_classifier, get_ensemble_members, get_scaler
from timbrel.models.dataset import FOREST_BALANCE_FACTOR, Dataset, held_for_fitting
from timbrel.models.forest import ForestSetting, fit_forest, forest_grid, tune_forest
from timbrel.models.tuning import select_best_params
from timbrel.operators.inputs import fit_scaler
from timbrel.operators.labels import one_vs_rest
from timbrel.plans.training import export_training_set, train_forest
from timbrel.queries import features, preparation, trees
from timbrel.runtime import run_concurrently
from timbrel.schema import MFCC_COLUMNS
from timbrel.sources.storage import resolve_latest_path
from timbrel.sources.tables import load

SMALL_GRID = forest_grid(num_trees=(4, 16), max_depth=(2, 8))


@pytest.fixture(scope="module")
def dataset(spark, small_data):
    return Dataset(load(spark, small_data, "clip_features"), folds=3)


@pytest.fixture(scope="module")
def forest_output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("forest"))


@pytest.fixture(scope="module")
def forest_run(dataset, forest_output):
    return train_forest(dataset, forest_output, SMALL_GRID)


@pytest.fixture(scope="module")
def full_size(spark, small_data):
    """Run the queries that train full-size models concurrently, since they mostly wait on the scheduler."""
    queries = [
        trees.forest_feature_importance,
        trees.score_with_saved_forest,
        trees.logistic_baseline,
        trees.boosted_disco_detector,
        trees.boosted_cross_validation,
        trees.boosting_round_history,
        trees.weakest_genre_detector,
        trees.boosted_all_genres,
    ]
    return dict(
        zip(
            queries,
            run_concurrently(
                spark, (partial(query, spark, small_data) for query in queries)
            ),
        )
    )


def area_under_curve(scores, is_positive):
    differences = np.subtract.outer(
        scores[is_positive].to_numpy(), scores[~is_positive].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_forest_reports_test_accuracy(dataset, forest_run):
    predictions_pdf = forest_run.predictions.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert len(predictions_pdf) == dataset.rows.count()
    assert forest_run.test_scores.first().accuracy == pytest.approx(
        (test_pdf.genre == test_pdf.predicted_genre).mean()
    )
    assert forest_run.test_scores.first().accuracy >= 0.65
    assert forest_run.confusion.agg(F.count("*"), F.sum("n")).first() == (
        len(dataset.classes) ** 2,
        len(test_pdf),
    )
    np.testing.assert_allclose(predictions_pdf.probability.map(sum), 1)
    assert predictions_pdf.confidence.equals(predictions_pdf.probability.map(max))
    assert list(predictions_pdf.predicted_genre) == [
        dataset.classes[int(idx)] for idx in predictions_pdf.prediction
    ]


def test_grid_search_scores_every_param_combination_on_every_fold(dataset, forest_run):
    report = forest_run.tuned.validation.toPandas()
    assert len(report) == len(SMALL_GRID) * 3
    for _, folds in report.groupby(["num_trees", "max_depth", "feature_subset"]):
        assert folds.n_rows.sum() == dataset.rows.where("split = 'train'").count()
        np.testing.assert_allclose(folds.mean_accuracy, folds.accuracy.mean())
    accuracy_by_subset = report.groupby("feature_subset").accuracy.agg(list)
    assert accuracy_by_subset["auto"] == accuracy_by_subset["sqrt"]
    assert report.mean_accuracy.nunique() == 4
    assert (
        list(report[report.is_best].mean_accuracy) == [report.mean_accuracy.max()] * 3
    )
    assert forest_run.tuned.setting == ForestSetting(16, 8, 32, "auto")
    assert [
        forest.getNumTrees for forest in get_ensemble_members(forest_run.tuned.model)
    ] == [16]


def test_ties_prefer_fewer_trees_then_lower_depth():
    scores = dict.fromkeys(reversed(forest_grid()), 0.5)
    assert select_best_params(scores) == ForestSetting(100, 5, 32, "auto")
    assert select_best_params(
        {**scores, ForestSetting(150, 5): 0.6, ForestSetting(100, 10): 0.6}
    ) == ForestSetting(100, 10)


def test_scaler_is_fit_on_train_split_only(dataset, forest_run):
    expected = fit_scaler(dataset.rows.where("split = 'train'"))
    np.testing.assert_allclose(get_scaler(forest_run.tuned.model).mean, expected.mean)


def test_saved_forest_reproduces_predictions_from_raw_features(
    spark, dataset, forest_run, forest_output
):
    columns = ["filename", "genre", "predicted_genre", "confidence"]
    raw_df = dataset.rows.select(*dataset.features.columns)
    mllib_model = PipelineModel.load(
        f"{resolve_latest_path(spark, forest_output)}/model"
    )
    for reloaded in (load_classifier(spark, forest_output), mllib_model):
        assert_rows_equal(
            reloaded.transform(raw_df).select(*columns),
            forest_run.predictions.select(*columns),
        )


def test_seeded_forest_is_deterministic_across_file_and_core_counts(
    spark, dataset, tmp_path
):
    def fit_and_predict(n_files: int, n_cores: int, seed: int) -> list[dict]:
        stored_df = round_trip_parquet(dataset.features, tmp_path / str(seed), n_files)
        with core_count(spark, n_cores), held_for_fitting(
            Dataset(stored_df).labelled, FOREST_BALANCE_FACTOR / 8
        ) as train_df:
            assert train_df.rdd.getNumPartitions() > 4
            forest = fit_forest(train_df, dataset.classes, ForestSetting(2, 6), seed)
        return collect_rows(
            forest.transform(dataset.rows).select(
                "filename", "genre", "prediction", "confidence"
            )
        )

    assert (
        fit_and_predict(1, 2, seed=1)
        == fit_and_predict(5, 13, seed=1)
        != fit_and_predict(1, 2, seed=2)
    )


def test_grid_search_reuses_scalers_and_trees(dataset, monkeypatch):
    fit_calls, fit = [], Estimator.fit
    monkeypatch.setattr(
        Estimator,
        "fit",
        lambda self, df: fit_calls.append(type(self).__name__) or fit(self, df),
    )
    with held_for_fitting(
        Dataset(dataset.features).labelled.where("split = 'train'")
    ) as train_df:
        assert (
            tune_forest(
                train_df, dataset.classes, forest_grid((2, 3), (1, 2))
            ).validation.count()
            == 40
        )
    assert Counter(fit_calls) == {"GroveClassifier": 21, "StandardScaler": 6}


def test_export_does_not_clip_extreme_values(spark, tmp_path):
    rows = [feature_row(i, tempo=(1e110, 1e120)[i % 2]) for i in range(20)]
    export = export_training_set(
        Dataset(create_dataframe(spark, "clip_features", rows)), str(tmp_path)
    )
    exported = (
        export.features()
        .join(export.clips(), "row_id")
        .selectExpr("split", "features[0] AS tempo")
        .toPandas()
    )
    assert exported.tempo.nunique() == 2
    assert exported[exported.split == "train"].tempo.std() == pytest.approx(1)


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_tuning_handles_empty_folds_and_overflowing_ratios(spark, n_rows):
    subnormal_mfccs = dict.fromkeys(MFCC_COLUMNS, 1e-320)
    tiny_dataset = Dataset(
        create_dataframe(
            spark,
            "clip_features",
            [feature_row(i, **subnormal_mfccs) for i in range(n_rows)],
        )
    )
    with held_for_fitting(
        tiny_dataset.labelled.withColumn("fold", F.expr("int(left(filename, 1))"))
    ) as train_df:
        forest = tune_forest(train_df, tiny_dataset.classes, [ForestSetting(2, 2)])
        detector = tune_detector(
            train_df, "disco", [BoostingParams(2), BoostingParams(1)]
        )
    assert [row.n_rows for row in forest.validation.collect()] == [1] * n_rows + [0] * (
        5 - n_rows
    )
    assert forest.validation.where("n_rows = 0 AND accuracy IS NOT NULL").isEmpty()
    assert [
        row.predicted_genre
        for row in forest.model.transform(tiny_dataset.rows).collect()
    ] == ["rock"] * n_rows
    assert detector.setting == BoostingParams(1)
    assert detector.validation.where("is_best").agg(F.sum("tn")).first()[0] == n_rows


def test_feature_importance_correlates_with_genre_separation(
    full_size, spark, small_data
):
    importance = full_size[trees.forest_feature_importance].orderBy("slot").toPandas()
    separation = (
        features.feature_genre_separation(spark, small_data).orderBy("slot").toPandas()
    )
    assert importance.importance.sum() == pytest.approx(1)
    assert list(importance.position) == list(
        importance.importance.rank(ascending=False)
    )
    assert importance.position.corr(separation.position) >= 0.6


def test_saved_forest_classifies_feature_files(full_size, spark, small_data):
    predictions_pdf = full_size[trees.score_with_saved_forest].toPandas()
    parsed_pdf = features.scan_feature_csv(spark, small_data).toPandas()
    assert len(predictions_pdf) == np.isfinite(parsed_pdf.iloc[:, 4:]).all(axis=1).sum()
    assert (predictions_pdf.genre == predictions_pdf.predicted_genre)[
        predictions_pdf.genre.notna()
    ].mean() >= 0.7


def test_logistic_baseline(full_size):
    test_pdf = full_size[trees.logistic_baseline].where("split = 'test'").toPandas()
    assert (test_pdf.label == test_pdf.prediction).mean() >= 0.8


def test_disco_detector(full_size):
    predictions_pdf = full_size[trees.boosted_disco_detector].toPandas()
    assert (predictions_pdf.label_disco == (predictions_pdf.genre == "disco")).all()
    assert (predictions_pdf.prediction == (predictions_pdf.p_disco > 0.5)).all()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert area_under_curve(test_pdf.p_disco, test_pdf.label_disco == 1) >= 0.9


def test_detector_folds_cover_every_training_row_once(full_size, spark, small_data):
    folds = full_size[trees.boosted_cross_validation].orderBy("fold").toPandas()
    train_by_fold = (
        preparation.train_test_split(spark, small_data).toPandas().groupby("fold")
    )
    assert list(folds.tp + folds.fp + folds.fn + folds.tn) == list(train_by_fold.size())
    assert list(folds.tp + folds.fn) == list(
        train_by_fold.genre.agg(lambda genres: (genres == "disco").sum())
    )
    np.testing.assert_allclose(folds.mean_weighted_f1, folds.weighted_f1.mean())
    assert folds.weighted_f1.mean() >= 0.88


def test_boosting_history_matches_models_with_same_tree_count(dataset):
    df = one_vs_rest(dataset.rows, "jazz")
    with held_for_fitting(dataset.rows.where("split = 'train'")) as train_df:
        detectors = {
            n_trees: fit_detector(train_df, "jazz", BoostingParams(n_trees))
            for n_trees in (2, 4)
        }
    history = boosting_history(detectors[4], df, BoostingParams(4))
    for n_trees, detector in detectors.items():
        expected = (
            detector.transform(df)
            .groupBy("split")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("avg(-ln(probability[label])) AS loss"),
                F.expr("avg(int(prediction = label)) AS accuracy"),
            )
        )
        assert_rows_equal(
            history.where(f"round_no = {n_trees}").drop("round_no"), expected
        )
    test_history = boosting_history(
        detectors[2], df.where("split = 'train'"), BoostingParams(2)
    ).where("split = 'test'")
    assert [row[2:] for row in test_history.collect()] == [(0, None, None)] * 2


def test_boosting_history_without_training_rows_has_counts_but_no_scores(dataset):
    test_df = one_vs_rest(dataset.rows.where("split = 'test'"))
    history = boosting_history(
        fit_detector(test_df.where("split = 'train'"), "disco"), test_df
    )
    sizes = {"test": test_df.count(), "train": 0}
    expected = [
        (round_no, split, size, None, None)
        for round_no in range(1, 51)
        for split, size in sizes.items()
    ]
    assert sorted(map(tuple, history.collect())) == expected


def test_detector_loss_decreases_with_more_trees(full_size):
    loss = {
        (row.round_no, row.split): row.loss
        for row in full_size[trees.boosting_round_history].collect()
    }
    assert len(loss) == 100
    assert all(loss[50, split] < loss[1, split] for split in ("train", "test"))


def test_detector_targets_genre_with_lowest_recall(full_size, dataset):
    predictions_pdf = full_size[trees.weakest_genre_detector].toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    recall = (test_pdf.forest_genre == test_pdf.genre).groupby(test_pdf.genre).mean()
    assert set(predictions_pdf.target_genre) == {recall[dataset.main_genres].idxmin()}
    assert (predictions_pdf.detected == (predictions_pdf.p_target > 0.5)).all()
    assert (
        area_under_curve(test_pdf.p_target, test_pdf.genre == test_pdf.target_genre)
        >= 0.85
    )


def test_detectors_for_all_main_genres(full_size, dataset):
    report = (
        full_size[trees.boosted_all_genres]
        .toPandas()
        .set_index("target_genre")
        .loc[dataset.main_genres]
    )
    labels_pdf = dataset.rows.select("genre", "split").toPandas()
    test_pdf = labels_pdf[labels_pdf.split == "test"]
    assert list(report.n_positive) == list(
        labels_pdf.genre.value_counts()[report.index]
    )
    assert list(report.tp + report.fn) == list(
        test_pdf.genre.value_counts()[report.index]
    )
    assert set(report.tp + report.fp + report.fn + report.tn) == {len(test_pdf)}
    assert report.roc_auc.min() >= 0.85
