"""Timbre, pitch and rhythm descriptors of raw audio.

A single Arrow stage splits each clip into blocks of frames and computes only the requested block columns.
Spark then detects onsets, aggregates the blocks and estimates the tempo, using the same expressions
that `timbrel.operators.rhythm` applies to stored frames.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timbrel.functions.onsets import frame_time, pick_onsets
from timbrel.functions.pcm import Waveform
from timbrel.functions.spectrum import FilterBanks, FrameBlock, Recording
from timbrel.functions.tempogram import cell_sums, mean_by_lag, tempo, tempo_variation
from timbrel.operators.ordering import preceding_sum
from timbrel.operators.rhythm import explode_onsets
from timbrel.operators.waveforms import map_waveforms
from timbrel.schema import DESCRIPTORS, FRAME_MEANS, FRAME_MEASURES, MFCC_COLUMNS
from timbrel.settings import DEFAULT_AUDIO, AudioSettings

PITCH_COLUMNS = [f"pitch{pitch_class}" for pitch_class in range(12)]
VECTOR_MEASURES = ["chroma", "mfcc", "log_mel"]
ENVELOPE_TYPE = (
    "struct<places array<int>, values array<double>, lowest double, highest double>"
)


class BlockColumn(NamedTuple):
    """A block table column: its DDL type and the function that computes it for one block of a recording."""

    ddl: str
    value: Callable[[Recording, FrameBlock], object]


def _block_columns(settings: AudioSettings) -> dict[str, BlockColumn]:
    def series_fn(measure: str) -> Callable:
        return lambda recording, frames: recording.measure(measure, frames)

    def vectors_fn(measure: str) -> Callable:
        return lambda *args: list(series_fn(measure)(*args))

    def sum_fn(measure: str) -> Callable:
        return lambda *args: series_fn(measure)(*args).sum(axis=0)

    def tempogram_fn(summarize: Callable, window: int) -> Callable:
        return lambda recording, frames: summarize(
            recording.envelope, frames.start, frames.count, window
        )

    def slice_envelope(recording: Recording, frames: FrameBlock) -> dict:
        envelope = recording.envelope
        lookback = min(frames.start, settings.onset_context)
        values = envelope[
            frames.start
            - lookback : frames.start
            + frames.count
            + settings.onset_radius
        ]
        offsets = np.arange(len(values), dtype=np.int32) - lookback
        return {
            "places": offsets,
            "values": values,
            "lowest": envelope.min(),
            "highest": envelope.max(),
        }

    return {
        **{
            measure: BlockColumn("array<double>", series_fn(measure))
            for measure in FRAME_MEASURES
        },
        **{
            measure: BlockColumn("array<array<double>>", vectors_fn(measure))
            for measure in VECTOR_MEASURES
        },
        **{
            f"sum_{measure}": BlockColumn("double", sum_fn(measure))
            for measure in FRAME_MEASURES
        },
        **{
            f"sum_{measure}": BlockColumn("array<double>", sum_fn(measure))
            for measure in VECTOR_MEASURES
        },
        "tuning": BlockColumn("double", lambda recording, frames: recording.tuning),
        "mean_by_lag": BlockColumn(
            "array<double>", tempogram_fn(mean_by_lag, settings.tempo_window)
        ),
        "cell_sums": BlockColumn(
            "array<double>", tempogram_fn(cell_sums, settings.variation_window)
        ),
        "envelope": BlockColumn(ENVELOPE_TYPE, slice_envelope),
    }


def compute_block_features(
    clips: DataFrame,
    keys: Sequence[str],
    columns: Iterable[str],
    settings: AudioSettings = DEFAULT_AUDIO,
    skip_duplicates: bool = False,
) -> DataFrame:
    """Return one row per frame block of the inspected clips, with ``keys``, ``block``, ``n_frames`` and ``columns``."""
    available = _block_columns(settings)
    requested = {name: available[name] for name in columns}
    filter_banks = FilterBanks(settings)

    def extract_blocks(waveform: Waveform) -> Iterator[dict]:
        recording = Recording(waveform, filter_banks)
        for block, frames in enumerate(recording.blocks()):
            values = {
                name: column.value(recording, frames)
                for name, column in requested.items()
            }
            yield {"block": block, "n_frames": frames.count, **values}

    ddl = ", ".join(
        [
            "block bigint, n_frames bigint",
            *(f"{name} {column.ddl}" for name, column in requested.items()),
        ]
    )
    return map_waveforms(clips, keys, extract_blocks, ddl, settings, skip_duplicates)


def _block_onsets(settings: AudioSettings) -> str:
    return pick_onsets(
        "envelope.places",
        "envelope.values",
        "envelope.lowest",
        "envelope.highest",
        settings,
    )


def _pooling_spec(descriptor: str, settings: AudioSettings) -> tuple[str, Column]:
    """Return the block column a descriptor requires and the expression that aggregates it per clip."""
    if descriptor == "tempo":
        return "mean_by_lag", tempo(settings)
    if descriptor == "tempo_variation":
        return "cell_sums", tempo_variation(settings)
    pitch_sums = [f"sum(sum_chroma[{pitch_class}])" for pitch_class in range(12)]
    column, aggregate = {
        **{
            name: (f"sum_{measure}", f"sum(sum_{measure}) / sum(n_frames)")
            for name, measure in FRAME_MEANS.items()
        },
        **{
            name: ("sum_mfcc", f"sum(sum_mfcc[{index}]) / sum(n_frames)")
            for index, name in enumerate(MFCC_COLUMNS)
        },
        **{
            name: ("sum_chroma", f"{total} / sum(n_frames)")
            for name, total in zip(PITCH_COLUMNS, pitch_sums)
        },
        "chroma": ("sum_chroma", f"({' + '.join(pitch_sums)}) / (12 * sum(n_frames))"),
        "tuning": ("tuning", "max(tuning)"),
        "n_onsets": ("envelope", "sum(n_onsets)"),
        "onset_density": ("envelope", "sum(n_onsets) / duration"),
    }[descriptor]
    return column, F.expr(aggregate)


def describe_clips(
    clips: DataFrame,
    descriptors: Sequence[str] = tuple(DESCRIPTORS),
    keys: Sequence[str] = ("clip_id",),
    settings: AudioSettings = DEFAULT_AUDIO,
    copies: bool = False,
) -> DataFrame:
    """Return one row per inspected clip with ``keys`` and ``descriptors``. Unreadable clips get null descriptors.

    Supports the 22 descriptors of the feature table plus ``tuning``, ``n_onsets`` and ``pitch0`` to
    ``pitch11``. ``keys`` must uniquely identify a clip; set ``copies`` if the input may contain duplicate rows.
    """
    specs = {name: _pooling_spec(name, settings) for name in descriptors}
    columns = dict.fromkeys(column for column, _ in specs.values())
    group_keys = list(dict.fromkeys([*keys, "duration"]))
    blocks = compute_block_features(clips, group_keys, columns, settings, copies)
    if "envelope" in columns:
        blocks = blocks.selectExpr(
            "* EXCEPT (envelope)", f"size({_block_onsets(settings)}) AS n_onsets"
        )
    if copies:
        blocks = blocks.dropDuplicates([*group_keys, "block"])
    pooled = blocks.groupBy(*group_keys).agg(
        *(aggregate.alias(name) for name, (_, aggregate) in specs.items())
    )
    return pooled.selectExpr(
        *keys,
        *(f"IF(duration IS NULL, NULL, {name}) AS {name}" for name in descriptors),
    )


def mean_log_mel(
    clips: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Return the mean level in decibels per readable clip and mel band."""
    return (
        compute_block_features(clips, ["clip_id"], ["sum_log_mel"], settings)
        .selectExpr("clip_id", "n_frames", "posexplode(sum_log_mel) AS (band, level)")
        .groupBy("clip_id", "band")
        .agg(F.expr("sum(level) / sum(n_frames) AS mean_db"))
    )


def frame_series(
    clips: DataFrame,
    measures: Sequence[str] = tuple(FRAME_MEASURES),
    settings: AudioSettings = DEFAULT_AUDIO,
) -> DataFrame:
    """Return one row per analysis frame of each readable clip, without a shuffle.

    If ``measures`` includes ``chroma`` and ``mfcc``, this is the frame table `timbrel.operators.frames` aggregates.
    """
    frame_no = f"block * {settings.block_frames} + place"
    return (
        compute_block_features(clips, ["clip_id"], measures, settings)
        .selectExpr(
            "clip_id",
            "block",
            f"posexplode(arrays_zip({', '.join(measures)})) AS (place, frame)",
        )
        .selectExpr(
            "clip_id",
            f"{frame_no} AS frame_no",
            f"{frame_time(frame_no, settings)} AS time_s",
            "frame.*",
        )
    )


def clip_onsets(clips: DataFrame, settings: AudioSettings = DEFAULT_AUDIO) -> DataFrame:
    """Return one row per onset in each readable clip. File size bounds the number of blocks per window partition."""
    blocks = compute_block_features(clips, ["clip_id"], ["envelope"], settings)
    block_onsets = blocks.selectExpr(
        "clip_id", "block", f"{_block_onsets(settings)} AS onsets"
    )
    preceding_count = preceding_sum(
        "size(onsets)", Window.partitionBy("clip_id").orderBy("block")
    )
    return explode_onsets(block_onsets.withColumn("earlier", preceding_count), settings)
