"""Queries on the frame-level measurements in the ``clip_frames`` table."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.operators.frames import frame_quantiles, pool_recordings, pool_segments
from timbrel.operators.rhythm import estimate_tempo, find_onsets
from timbrel.sources.tables import load


def pool_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate frames into one row of descriptors per recording."""
    return pool_recordings(load(spark, data_dir, "clip_frames"))


def pool_frame_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each recording's frames into descriptors per three-second segment."""
    return pool_segments(load(spark, data_dir, "clip_frames"))


def frame_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect onsets in each stored onset envelope."""
    return find_onsets(load(spark, data_dir, "clip_frames"))


def frame_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tempo and rhythmic variation from each stored onset envelope."""
    return estimate_tempo(load(spark, data_dir, "clip_frames"))


def approx_frame_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of loudness, brightness and onset strength per recording."""
    return frame_quantiles(load(spark, data_dir, "clip_frames"))
