"""End-to-end tests for the jobs and the CLI, using small models."""

from pathlib import Path

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    make_music,
    read_rows,
    collect_rows,
    wav,
)
from timbrel import cli
from timbrel.functions.dense import NetworkSettings
from timbrel.models.boosting import BoostingParams
from timbrel.models.forest import ForestSetting
from timbrel.operators.features import filter_complete_rows
from timbrel.plans import comparison
from timbrel.plans.neural import load_export
from timbrel.plans.profiling import profile_csv
from timbrel.plans.training import analyse_feature_files
from timbrel.queries import audio, features, features_sql, streams_sql
from timbrel.sources.corpus import load_corpus
from timbrel.sources.feature_csv import read_feature_csv
from timbrel.sources.storage import resolve_latest_path
from timbrel.sources.tables import load, get_table_path
from timbrel.streaming.reports import STREAMING_REPORTS

SMALL_MODELS = {
    "forest_grid": [ForestSetting(16, 7)],
    "boosting_grid": [BoostingParams(3)],
}


def read_published_table(spark, output, table=""):
    return spark.read.parquet(f"{resolve_latest_path(spark, str(output))}/{table}")


def test_profile_job_accounts_for_every_line(spark, odd_data, tmp_path):
    lines_df = load(spark, odd_data, "feature_csv_lines")
    parsed_df = features.scan_feature_csv(spark, odd_data)
    result = profile_csv(lines_df, str(tmp_path))
    assert (
        result.n_incomplete
        == parsed_df.count() - filter_complete_rows(parsed_df).count()
    )
    n_profiled = result.profile.groupBy().sum("num_tracks").first()[0]
    assert (
        n_profiled + result.n_incomplete + result.quarantine.count()
        == lines_df.where("line_no > 1").count()
    )


def test_tree_job_publishes_models_reports_and_export(spark, small_data, tmp_path):
    lines_df = load(spark, small_data, "feature_csv_lines")
    report = analyse_feature_files(lines_df, str(tmp_path), **SMALL_MODELS).toPandas()

    forest = report[report.model == "random_forest"]
    detector = report[report.model == "boosted_trees"]
    assert len(forest) == read_published_table(spark, tmp_path, "profile").count() ** 2
    assert sorted(detector.actual) == ["disco", "disco", "not_disco", "not_disco"]
    assert forest.n.sum() == detector.n.sum()
    accuracy = forest[forest.actual == forest.predicted].n.sum() / forest.n.sum()
    assert set(zip(forest.metric, forest.score)) == {("accuracy", round(accuracy, 3))}
    assert accuracy >= 0.55
    assert set(detector.metric) == {"weighted_f1"}
    n_usable = (
        read_published_table(spark, tmp_path, "features").count()
        - read_published_table(spark, tmp_path, "unusable").count()
    )
    exported = load_export(spark, f"{tmp_path}/export")
    assert set(report.input_rows) == {n_usable} == {exported.pairs.count()}


def test_comparison_resumes_without_rerunning_completed_stages(
    spark, small_data, tmp_path, monkeypatch
):
    def run_comparison():
        corpus = load_corpus(spark, small_data)
        settings = NetworkSettings(epochs=20)
        return collect_rows(
            comparison.compare_from_audio(
                spark, corpus, str(tmp_path), network_settings=settings, **SMALL_MODELS
            )
        )

    def raise_interrupted(*_):
        raise InterruptedError

    def get_published_versions():
        return {marker.parent for marker in tmp_path.rglob("_PUBLISHED")}

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(comparison, "train_and_test", raise_interrupted)
        run_comparison()
    versions_before = get_published_versions()
    scores = {row["model"]: row for row in run_comparison()}

    assert sorted(
        version.parent.name for version in get_published_versions() - versions_before
    ) == ["comparison", "neural_network"]
    n_clips = audio.audio_duration(spark, small_data).count()
    assert {row["n_clips"] for row in scores.values()} == {n_clips}
    assert scores["neural_network"]["n_test"] == -(-n_clips // 5)
    assert scores["random_forest"]["n_test"] == scores["boosted_trees"]["n_test"]
    for model in ("random_forest", "neural_network"):
        assert scores[model]["score"] == pytest.approx(
            scores[model]["n_correct"] / scores[model]["n_test"], abs=0.00051
        )
        assert scores[model]["score"] >= 0.4


def test_cli_pipeline_from_wav_folder_to_predictions(spark, tmp_path):
    for i in range(6):
        folder = tmp_path / "corpus" / ("rock", "pop")[i % 2]
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i}.wav").write_bytes(wav(make_music(i)))
    csv_path = f"{tmp_path}/extracted/features"

    cli.main(["extract", f"{tmp_path}/corpus", f"{tmp_path}/extracted"])
    cli.main(
        [
            "sql",
            csv_path,
            "SELECT genre, count(*) AS n FROM audio_raw GROUP BY genre",
            f"{tmp_path}/counts",
        ]
    )
    cli.main(["fit-forest", csv_path, f"{tmp_path}/forest"])
    cli.main(["classify-csv", csv_path, f"{tmp_path}/forest", f"{tmp_path}/labelled"])

    assert dict(read_published_table(spark, tmp_path / "counts").collect()) == {
        "rock": 3,
        "pop": 3,
    }
    predictions_df = read_published_table(spark, tmp_path / "labelled").selectExpr(
        "filename", "predicted_genre AS genre"
    )
    assert_rows_equal(
        predictions_df, read_feature_csv(spark, csv_path).select("filename", "genre")
    )


def test_profile_command_reads_folder_of_csv_files(spark, small_data, tmp_path, caplog):
    (tmp_path / "csv").mkdir()
    for row in sorted(
        read_rows(small_data, "feature_csv_lines"), key=lambda row: row["line_no"]
    ):
        with open(
            tmp_path / "csv" / Path(row["source_file"]).name, "a", encoding="utf-8"
        ) as file:
            print(row["line"], file=file)
    cli.main(["profile", f"{tmp_path}/csv", f"{tmp_path}/out"])
    assert_matches_sql(
        read_published_table(spark, tmp_path / "out", "profile"),
        features_sql.PROFILE_FEATURE_CSV,
        small_data,
    )
    assert "incomplete rows" in caplog.text


def test_train_and_resume_network_commands(spark, tiny_data, tmp_path):
    features_path = get_table_path(tiny_data, "training_features")
    input_args = ["--table", "--labels", get_table_path(tiny_data, "training_labels")]
    cli.main(
        [
            "train-network",
            features_path,
            f"{tmp_path}/first",
            *input_args,
            "--epochs",
            "2",
        ]
    )
    weights_path = f"{tmp_path}/first/weights"
    cli.main(
        [
            "resume-network",
            features_path,
            weights_path,
            f"{tmp_path}/second",
            *input_args,
            "--epochs",
            "1",
        ]
    )
    assert read_published_table(spark, tmp_path / "first", "history").count() == 4
    assert read_published_table(spark, tmp_path / "second" / "weights").count() == 10


def test_network_trains_on_csv_files_without_ids(spark, tmp_path):
    # The malformed rows are synthetic test data.
    (tmp_path / "x.csv").write_text(
        "0,1\n" + "0.5,-1\n-2e0,3\n" * 5 + "1,oops\n1\n1,2\n"
    )
    (tmp_path / "y.csv").write_text("label\n" + "0.0\n11.0\n" * 6)
    input_args = ["--labels", f"{tmp_path}/y.csv", "--width", "2", "--classes", "12"]

    cli.main(
        [
            "train-network",
            f"{tmp_path}/x.csv",
            f"{tmp_path}/out",
            *input_args,
            "--epochs",
            "1",
        ]
    )

    labels_df = read_published_table(spark, tmp_path / "out", "predictions").select(
        "row_id", "label"
    )
    assert dict(labels_df.collect()) == dict(enumerate([0, 11] * 5))
    rejected_df = read_published_table(spark, tmp_path / "out", "faults").select(
        "row_id", "reason"
    )
    assert dict(rejected_df.collect()) == {
        10: "bad_value",
        11: "bad_width",
        12: "no_label",
    }


def test_stream_report_command(spark, tiny_data, tmp_path):
    cli.main(
        [
            "stream-report",
            "daily-accuracy",
            get_table_path(tiny_data, "prediction_log"),
            str(tmp_path),
        ]
    )
    report_df = STREAMING_REPORTS["daily-accuracy"].read(spark, str(tmp_path))
    assert_matches_sql(report_df, streams_sql.STREAM_DAILY_ACCURACY, tiny_data)
