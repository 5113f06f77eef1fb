"""Batch and streaming readers for Parquet input tables with declared schemas."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from timbrel.schema import TABLE_SCHEMAS
from timbrel.sources.storage import is_file

AUDIO_TABLES = ("audio_files", "audio_uploads")

# Audio rows are megabytes in size and cost far more to analyse than to read. Unless the session overrides these
# settings, audio scans read one row per batch, use small splits, and distribute even small files across all cores.
AUDIO_SCAN_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "64k",
}

STREAM_BYTES_PER_CORE = 256 * 2**20


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path in the data directory. It may be a single Parquet file or a directory of them."""
    return posixpath.join(data_dir, f"{table_name}.parquet")


def scan_with_defaults(
    spark: SparkSession,
    defaults: dict[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Create a file scan pinned to the session's current config, using ``defaults`` for unset keys."""
    scan_session = spark.newSession()
    for key, value in (
        defaults | spark.conf.getAll
    ).items() - scan_session.conf.getAll.items():
        # Copy SQL and file system settings; application-level settings cannot be changed at runtime.
        if scan_session.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    view_name = f"scan_{uuid.uuid4().hex}"
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _scan_table(
    spark: SparkSession, table_name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return (
        scan_with_defaults(spark, AUDIO_SCAN_SETTINGS, read_fn)
        if table_name in AUDIO_TABLES
        else read_fn(spark)
    )


def read_table(
    spark: SparkSession, path: str, table_name: str, *extra_exprs: str
) -> DataFrame:
    """Read Parquet data with the named table's schema, appending any extra select expressions."""

    def read_parquet(session: SparkSession) -> DataFrame:
        df = session.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
        return df.selectExpr("*", *extra_exprs) if extra_exprs else df

    return _scan_table(spark, table_name, read_parquet)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_table(spark, get_table_path(data_dir, table_name), table_name)


def load_training_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the training feature matrix and labels from a data directory."""
    return load(spark, data_dir, "training_features"), load(
        spark, data_dir, "training_labels"
    )


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a directory of incoming Parquet files, or a single file, in micro-batches of bounded size."""
    max_batch_bytes = (
        max_batch_bytes or STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    if is_file(spark, path):
        # File stream sources accept only directories and glob patterns.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, f"{{{filename}}}")

    def read_parquet_stream(session: SparkSession) -> DataFrame:
        return (
            session.readStream.schema(TABLE_SCHEMAS[table_name])
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(path)
        )

    return _scan_table(spark, table_name, read_parquet_stream)


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream ``<data_dir>/<table_name>.parquet``."""
    return read_stream(spark, get_table_path(data_dir, table_name), table_name)
