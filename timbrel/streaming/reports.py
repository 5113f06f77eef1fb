"""Streaming reports over feature rows, predictions, uploads and frames.

Late data is always included, so no watermarks are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from timbrel.functions.expressions import utc_date
from timbrel.operators.clips import inspect_clips, select_uploaded_clips
from timbrel.operators.metrics import IS_EVALUABLE
from timbrel.operators.profile import profile_genres
from timbrel.settings import DEFAULT_AUDIO, AudioSettings
from timbrel.sources.tables import read_stream
from timbrel.streaming.frames import BLOCK_KEYS, block_summaries, pool_blocks
from timbrel.streaming.sinks import get_result_table, start_upserts

ACCURACY_KEYS = ["model", "task", "day"]
UPLOAD_COUNT_KEYS = ["day", "genre"]


@dataclass(frozen=True)
class StreamingReport:
    """A report maintained incrementally by a streaming query.

    ``update`` turns a stream with the schema of ``table`` into running aggregates, which are upserted by ``keys``.
    ``present``, if given, transforms the stored rows into the final report. Set ``growing_state`` for reports
    that deduplicate their input, as their state is unbounded.
    """

    table: str
    update: Callable[[DataFrame], DataFrame]
    keys: list[str]
    present: Callable[[DataFrame], DataFrame] | None = None
    growing_state: bool = False

    def start(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream the Parquet files at ``source_path``, resuming from the checkpoint in ``output_dir``."""
        updates = self.update(read_stream(spark, source_path, self.table))
        return start_upserts(
            updates, output_dir, self.keys, trigger_interval, self.growing_state
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the report as of the last completed micro-batch."""
        results_df = get_result_table(spark, output_dir, self.keys).read()
        return self.present(results_df) if self.present else results_df


def daily_accuracy(predictions: DataFrame) -> DataFrame:
    """Count logged, evaluable and correct predictions and compute accuracy per model, task and UTC day."""
    evaluable_count = f"count_if({IS_EVALUABLE})"
    correct_count = f"count_if({IS_EVALUABLE} AND label = prediction)"
    return (
        predictions.selectExpr("*", f"{utc_date('scored_at')} AS day")
        .groupBy(*ACCURACY_KEYS)
        .agg(
            F.expr("count(*) AS n_logged"),
            F.expr(f"{evaluable_count} AS n_rows"),
            F.expr(f"{correct_count} AS n_correct"),
            F.expr(f"try_divide({correct_count}, {evaluable_count}) AS accuracy"),
        )
    )


def upload_counts(
    uploads: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Count removed, readable and rejected uploads per UTC day and genre, deduplicated by ``upload_id``.

    Audio is reduced to its header metadata before the shuffle; the deduplication state stores only the ids.
    """
    return (
        inspect_clips(select_uploaded_clips(uploads), settings)
        .selectExpr(
            "upload_id",
            f"{utc_date('modification_time')} AS day",
            "genre",
            "length",
            "n_samples",
        )
        .dropDuplicates(["upload_id"])
        .groupBy(*UPLOAD_COUNT_KEYS)
        .agg(
            F.expr("count(*) AS n_uploads"),
            F.expr("count(*) - count(length) AS n_removed"),
            F.expr("count(n_samples) AS n_readable"),
            F.expr("count(length) - count(n_samples) AS n_rejected"),
            F.expr(
                f"coalesce(sum(n_samples), 0) / {settings.sample_rate} AS total_seconds"
            ),
        )
    )


STREAMING_REPORTS = {
    "genre-profile": StreamingReport("clip_features", profile_genres, ["genre"]),
    "daily-accuracy": StreamingReport("prediction_log", daily_accuracy, ACCURACY_KEYS),
    "upload-counts": StreamingReport(
        "audio_uploads", upload_counts, UPLOAD_COUNT_KEYS, growing_state=True
    ),
    "pooled-frames": StreamingReport(
        "clip_frames", block_summaries, BLOCK_KEYS, pool_blocks, growing_state=True
    ),
}
