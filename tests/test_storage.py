"""Tests for versioned publishing, keyed tables and CSV files."""

from pathlib import Path

import pytest

from tests import odd_tables
from tests.helpers import (
    assert_rows_equal,
    feature_row,
    create_dataframe,
    get_executed_plan,
    read_rows,
    collect_rows,
    run_duckdb,
)
from timbrel.queries.features_sql import WRITE_FEATURE_CSV
from timbrel.runtime import create_local_dataframe
from timbrel.schema import FEATURE_COLUMNS
from timbrel.sources.feature_csv import (
    find_malformed_lines,
    parse_lines,
    publish_feature_csv,
    read_feature_csv,
    read_lines,
)
from timbrel.sources.keyed_table import KeyedTable
from timbrel.sources.storage import (
    get_checkpoint_dir,
    resolve_latest_path,
    is_published,
    publish_table,
    publishing,
    create_scratch_dir,
)
from timbrel.sources.tables import load


def test_failed_run_preserves_published_version(spark, tmp_path):
    output_dir = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    assert not is_published(spark, output_dir)
    publish_table(spark.range(3), output_dir)
    with pytest.raises(InterruptedError), publishing(spark, output_dir) as version_dir:
        spark.range(5).write.parquet(version_dir)
        raise InterruptedError
    assert spark.read.parquet(resolve_latest_path(spark, output_dir)).count() == 3
    publish_table(spark.range(7), output_dir)
    assert spark.read.parquet(resolve_latest_path(spark, output_dir)).count() == 7
    assert unrelated_file.read_text() == "keep me"


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = Path(create_scratch_dir(spark, "job"))
    second = Path(create_scratch_dir(spark, "job"))
    assert first != second
    assert first.parent == Path(get_checkpoint_dir(spark))


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=3)
    expected = {}
    with pytest.raises(FileNotFoundError):
        table.read()
    for step in range(7):
        changes = {step: step, step % 2: step}
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value int")
        )
        expected |= changes
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(list(tmp_path.glob("*/snapshot"))) == 3


def test_small_upserts_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_layers=4)
    expected = dict.fromkeys(range(500), -1)
    table.upsert(create_local_dataframe(spark, expected.items(), "key int, value int"))
    for step in range(12):
        changes = {step: step, step % 3: step}
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, value int")
        )
        expected |= changes
    assert dict(table.read().collect()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert len(list(tmp_path.glob("*/snapshot"))) == 1

    matched_df = table.look_up(
        create_local_dataframe(spark, [(1,), (400,), (999,)], "key int")
    )
    plan = get_executed_plan(matched_df)
    assert plan.rindex("Window") < plan.index("LeftSemi") and plan.count(
        "LeftSemi"
    ) == plan.count("FileScan")
    assert dict(matched_df.collect()) == {1: 10, 400: -1}


def test_published_csv_dir_contains_only_latest_rows(spark, tmp_path):
    for n_rows in (9, 3):
        version_dir = publish_feature_csv(
            create_dataframe(spark, "clip_features", map(feature_row, range(n_rows))),
            str(tmp_path),
        )
        csv_df = spark.read.csv(version_dir, header=True)
        assert (csv_df.columns, csv_df.count()) == (FEATURE_COLUMNS, n_rows)


def test_csv_round_trip_is_lossless_and_rerun_replaces_output(
    spark, odd_data, tmp_path
):
    publish_feature_csv(
        create_dataframe(spark, "clip_features", [feature_row(1)] * 9), str(tmp_path)
    )
    publish_feature_csv(load(spark, odd_data, "clip_features"), str(tmp_path))
    expected = run_duckdb(WRITE_FEATURE_CSV, odd_data).to_pylist()
    assert_rows_equal(read_feature_csv(spark, str(tmp_path)), expected, tolerance=0)


def test_published_csv_passes_strict_parsing(spark, tmp_path):
    single_line_rows = [
        row
        for row in odd_tables.clip_features()
        if not {"\n", "\r"} & set(row.get("filename") or "")
    ]
    publish_feature_csv(
        create_dataframe(spark, "clip_features", single_line_rows), str(tmp_path)
    )
    lines_df = read_lines(spark, str(tmp_path))
    assert find_malformed_lines(lines_df).isEmpty()
    assert_rows_equal(
        parse_lines(lines_df).select(*FEATURE_COLUMNS),
        read_feature_csv(spark, str(tmp_path)),
        tolerance=0,
    )


def test_line_numbers_are_preserved_across_file_splits(spark, small_data, tmp_path):
    lines = [row["line"] for row in read_rows(small_data, "feature_csv_lines")]
    (tmp_path / "long.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "windows 100%.csv").write_bytes("\r\n".join(lines[:5]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")

    rows = collect_rows(read_lines(session, str(tmp_path)))

    for filename, expected_lines in {
        "long.csv": lines,
        "windows 100%.csv": lines[:5],
    }.items():
        actual = sorted(
            (row["line_no"], row["line"])
            for row in rows
            if row["source_file"].endswith(f"/{filename}")
        )
        assert actual == list(enumerate(expected_lines, 1))
