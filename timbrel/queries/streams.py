"""Queries that run a streaming job over a table and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.models.network import NetworkModel
from timbrel.plans.extraction import FeatureStore
from timbrel.sources.storage import create_scratch_dir
from timbrel.sources.tables import load, load_stream, get_table_path
from timbrel.streaming.reports import STREAMING_REPORTS
from timbrel.streaming.scoring import start_scoring, read_predictions
from timbrel.streaming.uploads import start_feature_updates


def _final_report(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    report = STREAMING_REPORTS[report_name]
    output_dir = create_scratch_dir(spark, "stream")
    report.start(
        spark, get_table_path(data_dir, report.table), output_dir
    ).awaitTermination()
    return report.read(spark, output_dir)


def stream_extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the upload stream only."""
    output_dir = create_scratch_dir(spark, "stream")
    start_feature_updates(
        load_stream(spark, data_dir, "audio_uploads"), output_dir
    ).awaitTermination()
    return FeatureStore(spark, output_dir).features()


def stream_upload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readable, rejected and removed uploads by day and genre."""
    return _final_report(spark, data_dir, "upload-counts")


def stream_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the genre profile incrementally from streamed feature rows."""
    return _final_report(spark, data_dir, "genre-profile")


def stream_pool_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recording's descriptors incrementally from streamed frames."""
    return _final_report(spark, data_dir, "pooled-frames")


def stream_network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid feature vector in the stream with the stored network."""
    network = NetworkModel.from_table(load(spark, data_dir, "network_weights"))
    output_dir = create_scratch_dir(spark, "stream")
    vectors = load_stream(spark, data_dir, "training_features")
    start_scoring(
        vectors, network, load(spark, data_dir, "label_names"), output_dir
    ).awaitTermination()
    return read_predictions(spark, output_dir)


def stream_daily_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily accuracy incrementally from the prediction log."""
    return _final_report(spark, data_dir, "daily-accuracy")
