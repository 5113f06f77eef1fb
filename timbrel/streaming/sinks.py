"""Streaming sinks and query startup helpers. Each output directory holds a query's checkpoint and tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from timbrel.runtime import SHUFFLE_PARTITIONS
from timbrel.sources.keyed_table import KeyedTable

ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query from its checkpoint. Without a ``trigger_interval``, it processes the available data and stops."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def get_result_table(
    spark: SparkSession, output_dir: str, keys: list[str]
) -> KeyedTable:
    """Return the table that `start_upserts` writes to."""
    return KeyedTable(spark, f"{output_dir}/table", keys)


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    """Temporarily override session settings. A streaming query retains the settings in effect when it starts."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_upserts(
    updates: DataFrame,
    output_dir: str,
    keys: list[str],
    trigger_interval: str | None = None,
    growing_state: bool = False,
) -> StreamingQuery:
    """Upsert running aggregates into a table. Batches write full values, not increments, so replays are idempotent.

    Unless the session overrides it, there is one state partition per core, since each costs a commit per batch,
    and ``growing_state`` selects the on-disk RocksDB store. The first run fixes both for the life of the checkpoint.
    """
    spark = updates.sparkSession
    defaults = {
        SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism,
        **(ROCKSDB_STATE_STORE_SETTINGS if growing_state else {}),
    }
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        get_result_table(batch_df.sparkSession, output_dir, keys).upsert(batch_df)

    with _override_session_settings(spark, missing_settings):
        return start(
            updates.writeStream.outputMode("update").foreachBatch(upsert_batch),
            output_dir,
            trigger_interval,
        )
