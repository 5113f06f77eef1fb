"""Aggregate stored frame measurements, ignoring duplicate frames and non-finite values.

Frames are deduplicated by recording and frame number, and every aggregate supports map-side partial aggregation,
so neither a very long recording nor a heavily duplicated frame causes task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import array_sum, finite_or_null, is_finite
from timbrel.operators.quantiles import approximate_quantiles
from timbrel.schema import FRAME_MEANS, FRAME_MEASURES, MFCC_COLUMNS
from timbrel.settings import DEFAULT_AUDIO, AudioSettings


def select_finite_measures(frames: DataFrame, *extra_columns: str) -> DataFrame:
    """Select frame keys and scalar measures, replacing NaN and infinity with null."""
    measures = (f"{finite_or_null(measure)} AS {measure}" for measure in FRAME_MEASURES)
    return frames.selectExpr("clip_id", "frame_no", *measures, *extra_columns)


def _deduplicate_frames(frames: DataFrame, *extra_columns: str) -> DataFrame:
    return select_finite_measures(frames, *extra_columns).dropDuplicates(
        ["clip_id", "frame_no"]
    )


def _pooling_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS n_frames"),
        *(F.expr(f"avg({measure}) AS {name}") for name, measure in FRAME_MEANS.items()),
        F.expr("stddev_pop(onset_strength) AS onset_spread"),
    ]


def pool_recordings(frames: DataFrame) -> DataFrame:
    """Return one row of descriptors per recording. Arrays are reduced to scalars first to limit shuffle size."""
    flattened = _deduplicate_frames(
        frames.withColumn(
            "chroma", F.expr(f"filter(chroma, strength -> {is_finite('strength')})")
        ),
        f"{array_sum('chroma')} AS chroma_sum",
        "array_size(chroma) AS chroma_count",
        *(
            f"{finite_or_null(f'get(mfcc, {index})')} AS {name}"
            for index, name in enumerate(MFCC_COLUMNS)
        ),
    )
    return flattened.groupBy("clip_id").agg(
        *_pooling_aggregates(),
        F.expr("try_divide(sum(chroma_sum), sum(chroma_count)) AS chroma"),
        *(F.expr(f"avg({name}) AS {name}") for name in MFCC_COLUMNS),
    )


def pool_segments(
    frames: DataFrame,
    segment_seconds: int = 3,
    settings: AudioSettings = DEFAULT_AUDIO,
    copies: bool = True,
) -> DataFrame:
    """Return one row of descriptors per recording and segment of length ``segment_seconds``.

    Frames computed directly from audio have no duplicates; pass ``copies=False`` to skip the deduplication shuffle.
    """
    hop = settings.hop_length
    n_samples = segment_seconds * settings.sample_rate
    # Divide before multiplying to avoid overflow on very large frame numbers.
    segment = F.expr(
        f"frame_no DIV {n_samples} * {hop} + floor(frame_no % {n_samples} * {hop} / {n_samples})"
    )
    unique_frames = (
        _deduplicate_frames(frames) if copies else select_finite_measures(frames)
    )
    return unique_frames.groupBy("clip_id", segment.alias("segment")).agg(
        *_pooling_aggregates()
    )


def frame_quantiles(
    frames: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute approximate quantiles of each scalar measure per recording."""
    return approximate_quantiles(
        _deduplicate_frames(frames),
        "clip_id",
        FRAME_MEASURES,
        percentiles,
        "measure",
        "n_values",
    )
