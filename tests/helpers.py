"""Helpers for building test tables and comparing results."""

import math
import struct
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from timbrel.runtime import arrow_schema
from timbrel.schema import DESCRIPTORS, TABLE_SCHEMAS

NAN, INF = math.nan, math.inf
SAMPLE_RATE = 22050


def at(hours: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def to_arrow_table(table_name: str, rows) -> pa.Table:
    """Convert tuples or dicts to an Arrow table with the named input table's schema. Missing columns are null."""
    schema = arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def create_dataframe(spark, table_name: str, rows):
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def append_parquet_file(data_dir, table_name: str, rows) -> str:
    """Append one Parquet file to a table's directory and return the data directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )
    return str(data_dir)


def read_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: dict) -> list:
    non_float_keys = [
        repr(row[name]) for name in sorted(row) if not isinstance(row[name], float)
    ]
    return non_float_keys + [
        f"{row[name] + 0.0:.5e}" for name in sorted(row) if isinstance(row[name], float)
    ]


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with a tolerance for doubles. Accepts DataFrames or lists of dicts."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, (mismatches, actual_row)


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(actual.to_pylist(), expected.to_pylist())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def core_count(spark, cores: int):
    """Temporarily override the default parallelism reported by a local session."""
    conf = spark.sparkContext._jsc.sc().conf()
    conf.set("spark.default.parallelism", str(cores))
    try:
        assert spark.sparkContext.defaultParallelism == cores
        yield
    finally:
        conf.remove("spark.default.parallelism")


def round_trip_parquet(df, output_dir, n_files: int):
    """Write the DataFrame as ``n_files`` Parquet files and read it back."""
    df.repartition(n_files).write.parquet(f"{output_dir}/{n_files}")
    return df.sparkSession.read.parquet(f"{output_dir}/{n_files}")


def make_chunk(tag: bytes, body: bytes) -> bytes:
    return tag + struct.pack("<I", len(body)) + body + b"\0" * (len(body) % 2)


def make_riff(*chunks: bytes) -> bytes:
    return make_chunk(b"RIFF", b"WAVE" + b"".join(chunks))


def make_format_chunk(
    rate: int = SAMPLE_RATE, channels: int = 1, bits: int = 16, codec: int = 1
) -> bytes:
    block_align = channels * bits // 8
    return make_chunk(
        b"fmt ",
        struct.pack(
            "<HHIIHH", codec, channels, rate, rate * block_align, block_align, bits
        ),
    )


def make_data_chunk(samples, bits: int = 16) -> bytes:
    """Build a PCM data chunk from samples in [-1, 1], with one column per channel."""
    quantised = np.round(np.ravel(samples) * (2 ** (bits - 1) - 1)).astype("<i4") + (
        128 if bits == 8 else 0
    )
    return make_chunk(
        b"data", quantised.view(np.uint8).reshape(-1, 4)[:, : bits // 8].tobytes()
    )


def wav(samples, rate: int = SAMPLE_RATE, bits: int = 16) -> bytes:
    channels = 1 if np.ndim(samples) == 1 else np.shape(samples)[1]
    return make_riff(
        make_format_chunk(rate, channels, bits), make_data_chunk(samples, bits)
    )


def make_tone(
    hz: float, seconds: float = 1.0, level: float = 0.5, rate: int = SAMPLE_RATE
) -> np.ndarray:
    return level * np.sin(2 * np.pi * hz * np.arange(round(seconds * rate)) / rate)


def make_music(seed: int, seconds: float = 0.6, rate: int = SAMPLE_RATE) -> np.ndarray:
    """Generate a pulsing tone with added noise. Each seed produces a different signal."""
    rng = np.random.default_rng(seed)
    tone = make_tone(rng.uniform(200, 900), seconds, 0.6, rate)
    envelope = np.exp(-8 * (np.arange(len(tone)) / rate * rng.uniform(2, 5) % 1))
    return (tone + rng.uniform(-0.2, 0.2, len(tone))) * envelope


def make_corpus_rows(files: dict[str, bytes], hours: float = 0) -> list[tuple]:
    return [(path, at(hours), len(content), content) for path, content in files.items()]


def feature_row(number: int, genre: str | None = "rock", **values) -> dict:
    """Build a feature row with reproducible random descriptors."""
    descriptors = (
        np.random.default_rng(number).uniform(0.5, 9, len(DESCRIPTORS)).tolist()
    )
    return {
        "filename": f"{number}.wav",
        "genre": genre,
        **dict(zip(DESCRIPTORS, descriptors)),
        **values,
    }
