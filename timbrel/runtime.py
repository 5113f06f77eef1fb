"""Helpers for working inside the caller's Spark session."""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 10
PREVIEW_ROWS = 20
# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
ROW_NUMBER_MASK = 2**33 - 1
# Use Kryo because Java serialization is slow for the JVM objects that MLlib shuffles and checkpoints.
SESSION_SETTINGS = {
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
}


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model metrics, with a size known to the optimizer."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def cpu_partition_count(spark: SparkSession) -> int:
    """Return a partition count for small shuffles before CPU-heavy stages, which AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def balanced_partition_count(n_rows: int, balance_factor: float) -> int:
    """Return the partition count for model fitting: ``sqrt(n_rows / balance_factor)``, regardless of cluster size.

    Each partition sends fixed-size statistics, so partition count and rows per partition are scaled at the same rate.
    """
    return max(1, math.ceil(math.sqrt(n_rows / balance_factor)))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition before an expensive stage if most cores would otherwise be idle. Large tables are unchanged.

    The partition count alone is misleading: a Parquet file with one row group puts all its rows into a single
    split. Instead, count non-empty partitions by their first rows, stopping once the minimum is reached.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = cores // 2 + 1
    first_rows = rows.selectExpr("monotonically_increasing_id() AS serial").where(
        f"serial & {ROW_NUMBER_MASK} = 0"
    )
    return (
        rows
        if len(first_rows.take(min_partitions)) == min_partitions
        else rows.repartition(cores)
    )


def log_table(logger: logging.Logger, title: str, report: DataFrame) -> None:
    """Log the first rows of a report if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "%s:\n%s",
            title,
            report.limit(PREVIEW_ROWS).toPandas().to_string(index=False),
        )
