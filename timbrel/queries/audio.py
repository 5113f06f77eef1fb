"""Queries on raw audio: the ``audio_files`` corpus and the ``audio_uploads`` feed."""

from pyspark.sql import DataFrame, SparkSession

from timbrel.operators.clips import (
    REJECT_COLUMNS,
    inspect_clips,
    filter_readable_clips,
    filter_rejected_clips,
    select_clips,
    summarize_corpus,
)
from timbrel.operators.descriptors import (
    PITCH_COLUMNS,
    clip_onsets,
    describe_clips,
    frame_series,
    mean_log_mel,
)
from timbrel.operators.frames import pool_segments
from timbrel.operators.profile import profile_genres
from timbrel.operators.waveforms import waveform_levels, waveform_segments
from timbrel.plans.extraction import FeatureStore, extract_corpus, refresh_features
from timbrel.runtime import ensure_parallelism
from timbrel.schema import MFCC_COLUMNS
from timbrel.settings import DEFAULT_AUDIO
from timbrel.sources.corpus import load_corpus
from timbrel.sources.storage import (
    WIDE_ROW_WRITE_OPTIONS,
    publish_table,
    create_scratch_dir,
)
from timbrel.sources.tables import load


def _clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_clips(load(spark, data_dir, "audio_files"))


def _load_readable_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_readable_clips(
        ensure_parallelism(load(spark, data_dir, "audio_files"))
    )


def scan_audio_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corpus's WAV clips, labelled by parent directory, without reading any audio."""
    return _clips(spark, data_dir).select(
        "clip_id", "genre", "filename", "length", "modification_time"
    )


def decode_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each readable clip as a 22,050 Hz mono waveform and return its length and levels."""
    segments = waveform_segments(_load_readable_clips(spark, data_dir))
    return waveform_levels(
        publish_table(
            segments, create_scratch_dir(spark, "waveforms"), **WIDE_ROW_WRITE_OPTIONS
        )
    )


def quarantine_bad_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clips that cannot be decoded to a quarantine table, with their error type."""
    rejected = filter_rejected_clips(inspect_clips(_clips(spark, data_dir)))
    return publish_table(
        rejected.select(*REJECT_COLUMNS), create_scratch_dir(spark, "quarantine")
    )


def audio_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable clip's native format and duration in seconds."""
    return filter_readable_clips(load(spark, data_dir, "audio_files")).selectExpr(
        "clip_id",
        "bigint(native_rate) AS native_rate",
        "channels",
        "bits",
        "native_samples",
        "duration",
    )


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, readable and rejected clip counts per genre, with size in bytes and duration."""
    return summarize_corpus(inspect_clips(_clips(spark, data_dir)))


def audio_rms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's loudness as the mean root-mean-square (RMS) amplitude of its frames."""
    loudness = describe_clips(
        _load_readable_clips(spark, data_dir), ["rmse"], ["clip_id", "n_samples"]
    )
    return loudness.selectExpr(
        "clip_id", f"n_samples DIV {DEFAULT_AUDIO.hop_length} + 1 AS n_frames", "rmse"
    )


def audio_zero_crossing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's zero-crossing rate, a measure of noisiness."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["zero_crossing_rate"])


def audio_spectral_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's spectral centroid (magnitude-weighted mean frequency), a measure of brightness."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["spectral_centroid"])


def audio_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's spectral bandwidth, the spread of its spectrum around the centroid."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["bandwidth"])


def audio_log_mel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's mean log-mel spectrum with 128 mel bands."""
    return mean_log_mel(_load_readable_clips(spark, data_dir))


def audio_mfcc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's 13 mean mel-frequency cepstral coefficients (MFCCs), which describe timbre."""
    return describe_clips(_load_readable_clips(spark, data_dir), MFCC_COLUMNS)


def audio_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clip's tuning offset from concert pitch, in semitones."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["tuning"])


def audio_chroma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's chroma features, its energy distribution over the 12 pitch classes."""
    return describe_clips(
        _load_readable_clips(spark, data_dir), ["chroma", *PITCH_COLUMNS]
    )


def audio_frame_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame-level features for time series analysis of each clip."""
    return frame_series(_load_readable_clips(spark, data_dir))


def audio_segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptors per three-second segment to show how each clip changes over time."""
    return pool_segments(
        frame_series(_load_readable_clips(spark, data_dir)), copies=False
    )


def audio_beat_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's beat strength as the mean of its onset envelope."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["beat_strength"])


def audio_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clip's tempo in beats per minute."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["tempo"])


def audio_tempo_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clip's rhythmic variation as the dispersion of its tempogram."""
    return describe_clips(_load_readable_clips(spark, data_dir), ["tempo_variation"])


def audio_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the onset times in each clip."""
    return clip_onsets(_load_readable_clips(spark, data_dir))


def audio_onset_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of onsets per second in each clip."""
    density = describe_clips(
        _load_readable_clips(spark, data_dir),
        ["n_onsets", "onset_density"],
        ["clip_id", "duration"],
    )
    return density.select("clip_id", "n_onsets", "duration", "onset_density")


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable extraction job on the corpus and return the 24-column feature table it writes to CSV."""
    return extract_corpus(
        spark, load_corpus(spark, data_dir), create_scratch_dir(spark, "extraction")
    )


def audio_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre profile from raw audio, quarantining unreadable clips."""
    store = FeatureStore(spark, create_scratch_dir(spark, "audio-profile"))
    store.sync_corpus(load_corpus(spark, data_dir))
    store.publish_quarantine()
    return profile_genres(store.features())


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus's feature table, merge the uploads into it, and return the result."""
    output = create_scratch_dir(spark, "refresh")
    FeatureStore(spark, output).sync_corpus(load_corpus(spark, data_dir))
    return refresh_features(spark, load(spark, data_dir, "audio_uploads"), output)
