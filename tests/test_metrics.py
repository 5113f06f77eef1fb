"""Tests for metrics on a known confusion matrix, and for approximations that have no exact SQL reference."""

from collections import defaultdict

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tests.helpers import create_dataframe, collect_rows
from timbrel.operators import metrics
from timbrel.queries import evaluation

GENRES = [
    "blues",
    "classical",
    "country",
    "disco",
    "hiphop",
    "metal",
    "pop",
    "reggae",
    "rock",
    "jazz",
]
# Confusion matrix recorded from a random forest on 161 test clips (rows: actual genre, columns: predicted genre).
CONFUSION_COUNTS = [
    [16, 0, 0, 0, 0, 0, 0, 0, 1, 0],
    [0, 12, 1, 0, 0, 0, 0, 0, 1, 0],
    [2, 0, 12, 0, 0, 0, 0, 1, 0, 1],
    [0, 0, 1, 6, 2, 0, 1, 0, 1, 0],
    [0, 0, 0, 0, 14, 0, 2, 0, 0, 0],
    [0, 0, 0, 0, 0, 17, 0, 0, 0, 0],
    [0, 1, 1, 0, 0, 0, 12, 1, 0, 2],
    [1, 1, 1, 2, 1, 0, 0, 10, 0, 1],
    [1, 0, 2, 1, 1, 2, 0, 0, 8, 0],
    [0, 1, 2, 0, 0, 0, 0, 0, 1, 17],
]


@pytest.fixture(scope="module")
def predictions(spark):
    cells = [
        (label, prediction, n)
        for label, row in enumerate(CONFUSION_COUNTS)
        for prediction, n in enumerate(row)
    ]
    rows = [
        ("a/b.wav", "forest", "genre", label, prediction)
        for label, prediction, n in cells
        for _ in range(n)
    ]
    return create_dataframe(spark, "prediction_log", rows).drop("probability")


def test_scores_match_mllib_evaluator(predictions):
    scores = metrics.compare_models(metrics.count_confusions(predictions)).first()
    assert (scores.n_rows, scores.n_correct) == (161, 124)
    assert (scores.accuracy, scores.weighted_f1) == pytest.approx(
        (0.770186, 0.764911), abs=1e-6
    )
    assert scores.weighted_f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions)
    )


def test_detector_confusion_counts_and_f1(predictions):
    binary_df = predictions.selectExpr(
        "double(label = 3) AS label", "double(prediction = 3) AS prediction"
    )
    *confusion_counts, f1 = binary_df.agg(*metrics.detection_aggregates()).first()
    assert confusion_counts == [6, 3, 5, 147]
    assert f1 == pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(binary_df)
    )
    assert tuple(binary_df.limit(0).agg(*metrics.detection_aggregates()).first()) == (
        0,
        0,
        0,
        0,
        None,
    )


def test_square_matrix_is_ordered_by_label_and_includes_empty_classes(
    spark, predictions
):
    label_names_df = create_dataframe(
        spark,
        "label_names",
        [("genre", *entry) for entry in enumerate([*GENRES, "unheard"])],
    )
    matrix_df = metrics.square_confusion_matrix(
        metrics.full_confusion_matrix(predictions, label_names_df), "genre"
    )
    assert matrix_df.columns == ["model", "label", "actual_name", *GENRES, "unheard"]
    expected = [[genre, *row, 0] for genre, row in zip(GENRES, CONFUSION_COUNTS)] + [
        ["unheard"] + [0] * 11
    ]
    assert [list(row[2:]) for row in matrix_df.collect()] == expected


def test_pivoted_confusion_table_matches_long_format_for_every_genre_model(
    spark, odd_data
):
    pivoted_rows = {
        (row["model"], row["actual_name"]): row
        for row in collect_rows(evaluation.genre_confusion_table(spark, odd_data))
    }
    cells = (
        evaluation.confusion_matrix(spark, odd_data).filter("task = 'genre'").collect()
    )
    assert len(cells) == 10 * len(pivoted_rows)
    assert all(
        pivoted_rows[cell.model, cell.actual_name][cell.predicted_name] == cell.n
        for cell in cells
    )


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_approx_distinct_clip_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clip_ids_by_group = defaultdict(list)
    for row in (
        evaluation.decode_labels(spark, data_dir)
        .filter("predicted_name IS NOT NULL")
        .collect()
    ):
        clip_ids_by_group[
            row.model, row.task, row.prediction, row.predicted_name
        ].append(row.clip_id)
    estimates = evaluation.approx_scored_clips(spark, data_dir).collect()
    assert sorted((row[:4], row.n_rows) for row in estimates) == sorted(
        (key, len(ids)) for key, ids in clip_ids_by_group.items()
    )
    for row in estimates:
        assert row.approx_clips == pytest.approx(
            len(set(clip_ids_by_group[row[:4]])), rel=0.03, abs=1
        )
