"""Incrementally update the feature table as audio files are added, replaced and removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from timbrel.operators.clips import (
    REJECT_COLUMNS,
    inspect_clips,
    filter_rejected_clips,
    select_uploaded_clips,
)
from timbrel.plans.extraction import FeatureStore
from timbrel.runtime import cached
from timbrel.settings import DEFAULT_AUDIO, AudioSettings
from timbrel.sources.keyed_table import KeyedTable
from timbrel.streaming.sinks import start


def rejected_uploads(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of all unreadable uploads, including those superseded by a newer upload to the same path."""
    return KeyedTable(spark, f"{output_dir}/rejected_uploads", ["upload_id"])


def start_feature_updates(
    uploads: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    settings: AudioSettings = DEFAULT_AUDIO,
) -> StreamingQuery:
    """Merge each batch into the `FeatureStore` at ``output_dir``. Only newer versions apply, so replays are idempotent."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        # Every action on the batch rereads all its audio, so read the headers once and cache them.
        headers = inspect_clips(select_uploaded_clips(batch_df), settings)
        with cached(
            headers.select("upload_id", "modification_time", *REJECT_COLUMNS)
        ) as metadata_df:
            rejected_uploads(spark, output_dir).upsert(
                filter_rejected_clips(metadata_df).distinct()
            )
            FeatureStore(spark, output_dir, settings).merge_uploads(
                batch_df, metadata_df
            )

    return start(
        uploads.writeStream.foreachBatch(merge_batch), output_dir, trigger_interval
    )
