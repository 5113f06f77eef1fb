"""Tests that streaming queries count each row exactly once across restarts and batch replays."""

from collections import defaultdict
from functools import partial
from pathlib import Path

import pytest

from tests import brute_force
from tests.helpers import (
    append_parquet_file,
    assert_matches_sql,
    assert_rows_equal,
    read_rows,
)
from timbrel.models.network import NetworkModel
from timbrel.queries import streams, streams_sql
from timbrel.sources.tables import load, read_stream, get_table_path
from timbrel.streaming.reports import STREAMING_REPORTS
from timbrel.streaming.scoring import (
    read_rejected_vectors,
    start_scoring,
    read_predictions,
)


def run_with_restarts(base_dir: Path, table: str, rows: list, start_query) -> str:
    """Stream rows in three runs, deleting the second commit to simulate a crash so the third run replays that batch."""
    output_dir = base_dir / "out"
    for run in range(3):
        source_path = get_table_path(
            append_parquet_file(base_dir, table, rows[::-1][run::3]), table
        )
        start_query(source_path, str(output_dir)).awaitTermination()
        if run == 1:
            for filename in ("1", ".1.crc"):
                (output_dir / "checkpoint" / "commits" / filename).unlink()
    return str(output_dir)


def read_report_after_restarts(spark, base_dir, report, rows):
    return report.read(
        spark,
        run_with_restarts(base_dir, report.table, rows, partial(report.start, spark)),
    )


@pytest.mark.parametrize(
    "name, sql",
    [
        pytest.param("genre-profile", streams_sql.STREAM_GENRE_PROFILE, id="profile"),
        pytest.param(
            "daily-accuracy", streams_sql.STREAM_DAILY_ACCURACY, id="accuracy"
        ),
        pytest.param("pooled-frames", streams_sql.STREAM_POOL_FRAMES, id="frames"),
    ],
)
def test_streaming_report_matches_sql_after_restarts(
    spark, odd_data, tmp_path, name, sql
):
    report = STREAMING_REPORTS[name]
    assert_matches_sql(
        read_report_after_restarts(
            spark, tmp_path, report, read_rows(odd_data, report.table)
        ),
        sql,
        odd_data,
    )


def test_network_scoring(spark, odd_data, tmp_path):
    model = NetworkModel.from_table(load(spark, odd_data, "network_weights"))
    label_names_df = load(spark, odd_data, "label_names")
    rows = read_rows(odd_data, "training_features")

    def start_query(source_path, output_dir):
        return start_scoring(
            read_stream(spark, source_path, "training_features"),
            model,
            label_names_df,
            output_dir,
        )

    output_dir = run_with_restarts(tmp_path, "training_features", rows, start_query)
    predictions_df = read_predictions(spark, output_dir)
    rejected_df = read_rejected_vectors(spark, output_dir)
    assert_matches_sql(predictions_df, streams_sql.STREAM_NETWORK_SCORE, odd_data)
    assert dict(rejected_df.groupBy("reason").count().collect()) == {
        "bad_width": 5,
        "bad_value": 4,
    }
    assert predictions_df.count() + rejected_df.count() == len(rows)


def test_upload_counts(spark, small_data, tmp_path):
    rows = read_rows(small_data, "audio_uploads")
    groups = defaultdict(dict)
    for row in rows:
        if brute_force.is_clip_path(row["path"]):
            groups[row["modification_time"].date(), row["path"].split("/")[0]][
                row["upload_id"]
            ] = row["content"]
    expected = []
    for (day, genre), contents in groups.items():
        durations = [
            clip["duration"]
            for clip in map(brute_force.describe, contents.values())
            if clip
        ]
        n_removed = list(contents.values()).count(None)
        counts = {
            "n_removed": n_removed,
            "n_readable": len(durations),
            "n_rejected": len(contents) - n_removed - len(durations),
        }
        expected.append(
            {
                "day": day,
                "genre": genre,
                "n_uploads": len(contents),
                **counts,
                "total_seconds": sum(durations, 0.0),
            }
        )

    assert_rows_equal(streams.stream_upload_counts(spark, small_data), expected)
    rows_with_duplicates = rows + rows[1:]
    assert_rows_equal(
        read_report_after_restarts(
            spark, tmp_path, STREAMING_REPORTS["upload-counts"], rows_with_duplicates
        ),
        expected,
    )
