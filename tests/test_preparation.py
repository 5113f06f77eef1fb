"""Tests for label dictionaries, splits, scaling and the training set export."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import StandardScalerModel

from tests.helpers import (
    assert_rows_equal,
    feature_row,
    create_dataframe,
    get_executed_plan,
    collect_rows,
)
from timbrel.models.dataset import Dataset
from timbrel.operators.inputs import (
    INPUT_COLUMNS,
    assemble_inputs,
    fit_scaler,
    with_input_columns,
)
from timbrel.operators.labels import class_names, build_label_dictionary
from timbrel.operators.pairs import validate_pairs
from timbrel.operators.splits import split_clips, split_exactly
from timbrel.plans.neural import load_export
from timbrel.plans.training import export_training_set
from timbrel.queries import preparation
from timbrel.sources.tables import load


def test_least_frequent_genre_gets_last_label_index(spark):
    genres = "blues classical country disco hiphop jazz metal pop reggae rock".split()
    rows = [
        feature_row(0, genre)
        for genre in genres
        for _ in range(99 if genre == "jazz" else 100)
    ]
    expected = "blues classical country disco hiphop metal pop reggae rock jazz".split()
    assert (
        class_names(
            build_label_dictionary(create_dataframe(spark, "clip_features", rows))
        )
        == expected
    )


def test_label_indices_are_unchanged_above_max_classes(spark, odd_data):
    features_df = load(spark, odd_data, "clip_features")
    assert_rows_equal(
        build_label_dictionary(features_df, max_classes=2),
        build_label_dictionary(features_df),
    )


def test_target_genre_is_configurable(spark, odd_data):
    rows = collect_rows(preparation.one_vs_rest_label(spark, odd_data, "disco "))
    assert {
        (row["genre"] == "disco ", row["label_disco "], row["class_name"])
        for row in rows
    } == {
        (True, 1, "disco "),
        (False, 0, "not_disco "),
    }


def test_input_vector_matches_input_columns(spark):
    row = with_input_columns(
        assemble_inputs(create_dataframe(spark, "clip_features", [feature_row(1)]))
    ).first()
    assert list(row.inputs) == [row[name] for name in INPUT_COLUMNS]


def test_saved_scaler_applies_fitted_statistics_to_new_rows(spark, tmp_path):
    def build_inputs(*tempos):
        return assemble_inputs(
            create_dataframe(
                spark,
                "clip_features",
                [feature_row(0, tempo=tempo) for tempo in tempos],
            )
        )

    fit_scaler(build_inputs(0.0, 1.0, 2.0)).save(str(tmp_path / "scaler"))
    scaled = (
        StandardScalerModel.load(str(tmp_path / "scaler"))
        .transform(build_inputs(5.0))
        .first()
        .features
    )
    assert (scaled[0], scaled[1]) == (4, 0)
    assert (
        not fit_scaler(build_inputs(1.0))
        .transform(build_inputs(5.0))
        .first()
        .features.numNonzeros()
    )


def test_clip_split_has_expected_proportions_and_ignores_partitioning(
    spark, small_data
):
    split_df = preparation.train_test_split(spark, small_data)
    clips = split_df.distinct().collect()
    n_clips = len(clips)
    fold_counts = Counter(clip.fold for clip in clips)
    assert n_clips == len({(clip.genre, clip.filename) for clip in clips})
    assert all((clip.split == "test") == (clip.fold is None) for clip in clips)
    for fold, fraction in {None: 0.2, **dict.fromkeys(range(5), 0.16)}.items():
        assert abs(fold_counts[fold] - fraction * n_clips) <= 2 * math.sqrt(n_clips)
    assert_rows_equal(
        split_clips(split_df.select("filename", "genre").repartition(7)), split_df
    )
    assert "Exchange" not in get_executed_plan(split_df)


@pytest.mark.parametrize(
    "n, sizes",
    [(999, (639, 160, 200)), (35, (22, 6, 7)), (2, (0, 1, 1)), (0, (0, 0, 0))],
)
def test_exact_split_sizes(spark, n, sizes):
    rows = split_exactly(spark.range(n).toDF("row_id")).orderBy("position").collect()
    assert [row.position for row in rows] == list(range(1, n + 1))
    assert [row.split for row in rows] == ["fit"] * sizes[0] + ["validation"] * sizes[
        1
    ] + ["test"] * sizes[2]


def test_exact_split_permutes_all_pairs_and_ignores_partitioning(spark, small_data):
    split_df = preparation.exact_holdout_split(spark, small_data)
    pairs_df = preparation.pair_features_labels(spark, small_data).select(
        "row_id", "label"
    )
    assert_rows_equal(split_exactly(pairs_df.repartition(5)), split_df)
    positions = [row.position for row in split_df.orderBy("row_id").collect()]
    assert abs(np.corrcoef(positions, range(len(positions)))[0, 1]) < 5 / math.sqrt(
        len(positions)
    )


def test_pair_validation_width_and_class_count_are_configurable(spark):
    features_df = create_dataframe(
        spark, "training_features", [(1, [1.0, 2.0]), (2, [1.0] * 27), (3, [1.0, 2.0])]
    )
    labels_df = create_dataframe(
        spark, "training_labels", [(1, 11.0), (2, 0.0), (3, 12.0)]
    )
    reasons_df = validate_pairs(features_df, labels_df, width=2, classes=12).select(
        "row_id", "reason"
    )
    assert dict(reasons_df.collect()) == {1: None, 2: "bad_width", 3: "bad_label"}


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_export_scaler_is_fitted_on_training_split_only(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    unscaled_rows = collect_rows(
        split_clips(preparation.assemble_features(spark, data_dir)).drop("fold")
    )
    train_inputs = np.array(
        [
            [row[name] for name in INPUT_COLUMNS]
            for row in unscaled_rows
            if row["split"] == "train"
        ]
    )
    means = train_inputs.mean(axis=0)
    stds = train_inputs.std(axis=0, ddof=1) * (np.ptp(train_inputs, axis=0) > 0)
    stats = list(zip(INPUT_COLUMNS, means, stds))
    expected = [
        {
            **row,
            **{
                name: (row[name] - mean) / std if std else 0.0
                for name, mean, std in stats
            },
        }
        for row in unscaled_rows
    ]

    exported_df = preparation.export_training_set(spark, data_dir)

    assert_rows_equal(exported_df.drop("row_id"), expected)
    assert exported_df.select("row_id").distinct().count() == len(expected)
    fitted_stats = (
        preparation.training_scaling(spark, data_dir)
        .orderBy("slot")
        .select("mean", "deviation")
        .collect()
    )
    np.testing.assert_allclose(fitted_stats, np.column_stack([means, stds]))


def test_loaded_training_set_contains_all_exported_rows(spark, odd_data):
    exported_df = preparation.export_training_set(spark, odd_data).select(
        "label", *INPUT_COLUMNS
    )
    assert_rows_equal(
        preparation.load_training_set(spark, odd_data).drop("row_id"), exported_df
    )


def test_new_export_replaces_previous_and_loads_as_training_set(spark, tmp_path):
    export_training_set(
        Dataset(create_dataframe(spark, "clip_features", [feature_row(1)])),
        str(tmp_path),
    )
    rows = [feature_row(i, f"genre {i % 12}") for i in range(30)]
    export = export_training_set(
        Dataset(create_dataframe(spark, "clip_features", rows)), str(tmp_path)
    )

    def read_headers(subdir):
        return {
            file.read_text().split("\n")[0]
            for file in Path(export.folder, subdir).glob("*.csv")
        }

    assert read_headers("features") == {",".join(["row_id", *map(str, range(27))])}
    assert read_headers("labels") == {"row_id,label"}
    training_set = load_export(spark, str(tmp_path))
    assert (
        training_set.pairs.count(),
        training_set.n_faults,
        export.dictionary().count(),
    ) == (30, 0, 12)
