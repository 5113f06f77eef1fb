"""Scratch directories and versioned outputs on any Hadoop file system.

Jobs never delete or overwrite existing output. Each run writes a new numbered version and marks
it as published once the write completes, after which it supersedes earlier versions for all
readers. A run that fails partway therefore leaves the previous result intact.
"""

import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from timbrel.runtime import run_concurrently

PUBLISHED_MARKER = "_PUBLISHED"
VERSION_NAME_PATTERN = re.compile(r"v(\d{6,})")

# Writer options for megabyte-sized rows: by default Parquet checks its buffer size only every 100 rows.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint directory. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not configured_dir and not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="timbrel-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = posixpath.join(
        get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def write_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write rows to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write tables concurrently, each to a subdirectory with its name, and return the written tables by name."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize rows to shared storage, so they are computed once and survive executor loss."""
    return write_table(rows, f"{create_scratch_dir(rows.sparkSession, prefix)}/rows")


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    return sorted(
        int(match[1])
        for match in map(VERSION_NAME_PATTERN.fullmatch, list_entry_names(spark, path))
        if match
    )


def _get_version_dir(path: str, version: int) -> str:
    return posixpath.join(path, f"v{version:06d}")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the directory for the next version of an output, and publish it if the block succeeds."""
    version_dir = _get_version_dir(
        path, max(_list_version_numbers(spark, path), default=0) + 1
    )
    yield version_dir
    fs, marker_path = _get_filesystem_and_path(
        spark, f"{version_dir}/{PUBLISHED_MARKER}"
    )
    fs.create(marker_path, False).close()


def iter_published_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over an output's published version directories, newest first."""
    version_dirs = (
        _get_version_dir(path, version)
        for version in reversed(_list_version_numbers(spark, path))
    )
    return (
        version_dir
        for version_dir in version_dirs
        if exists(spark, f"{version_dir}/{PUBLISHED_MARKER}")
    )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether an output has a published version."""
    return any(iter_published_versions(spark, path))


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Return the directory of an output's latest published version, or the path itself if it has none.

    Subpaths of a job's output may omit the version: ``out/export`` resolves to ``out/v000002/export``.
    """
    parent, name = posixpath.split(path)
    if parent and name and not exists(spark, path):
        path = posixpath.join(resolve_latest_path(spark, parent), name)
    return next(iter_published_versions(spark, path), path)


def publish_table(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Publish rows as the next version of a Parquet table and return a DataFrame that reads from it."""
    with publishing(rows.sparkSession, path) as version_dir:
        return write_table(rows, version_dir, **options)
