"""Onset detection and tempo estimation from stored onset envelopes of any length.

No task needs to hold a whole recording. Envelopes are split into blocks with just enough overlap
to give exact results, and the per-block results are merged with standard aggregations.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.expressions import floor_div, is_finite
from timbrel.functions.onsets import frame_time, pick_onsets
from timbrel.functions.tempogram import cell_sums, mean_by_lag, tempo, tempo_variation
from timbrel.operators.joins import with_group_aggregates
from timbrel.operators.ordering import with_preceding_sum
from timbrel.runtime import cpu_partition_count
from timbrel.settings import DEFAULT_AUDIO, AudioSettings
from timbrel.sources.storage import materialize


def _envelope_blocks(
    frames: DataFrame, block_size: int, left_context: int = 0, right_context: int = 0
) -> DataFrame:
    """Group distinct frames into blocks by frame number, with ``left_context`` and ``right_context`` frames of overlap.

    ``points`` holds a block's values sorted by ``place``, their offset from the start of the block.
    """
    offset_sql = f"int(pmod(frame_no, {block_size}))"
    shifts_sql = f"sequence({floor_div(f'({offset_sql} - {right_context})', block_size)}, ({offset_sql} + {left_context}) DIV {block_size})"
    return (
        frames.selectExpr(
            "clip_id", "frame_no", "onset_strength", f"explode({shifts_sql}) AS shift"
        )
        .selectExpr(
            "clip_id",
            f"{floor_div('frame_no', block_size)} + shift AS block",
            f"int({offset_sql} - shift * {block_size}) AS place",
            "onset_strength + 0D AS value",
        )
        .groupBy("clip_id", "block")
        .agg(F.expr("sort_array(collect_set(struct(place, value))) AS points"))
    )


def explode_onsets(blocks: DataFrame, settings: AudioSettings) -> DataFrame:
    """Explode each block's ``onsets`` into numbered rows; ``earlier`` is the onset count of the clip's preceding blocks."""
    frame_no = f"block * {settings.block_frames} + place"
    return blocks.selectExpr(
        "clip_id", "block", "earlier", "posexplode(onsets) AS (rank, place)"
    ).selectExpr(
        "clip_id",
        f"{frame_no} AS frame_no",
        "earlier + rank + 1 AS onset_no",
        f"{frame_time(frame_no, settings)} AS time_s",
    )


def find_onsets(
    frames: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Detect the onsets in each recording. Frames without a finite ``onset_strength`` are treated as missing."""
    valid_frames = frames.filter(is_finite("onset_strength"))
    blocks = with_group_aggregates(
        _envelope_blocks(
            valid_frames,
            settings.block_frames,
            settings.onset_context,
            settings.onset_radius,
        ),
        valid_frames.selectExpr(
            "*", f"{floor_div('frame_no', settings.block_frames)} AS block"
        ),
        "clip_id",
        "block",
        F.expr("min(onset_strength) AS lowest"),
        F.expr("max(onset_strength) AS highest"),
    )
    onsets_sql = pick_onsets(
        "points.place", "points.value", "lowest", "highest", settings
    )
    block_onsets = blocks.selectExpr("clip_id", "block", f"{onsets_sql} AS onsets")
    with_running_counts = with_preceding_sum(
        materialize(block_onsets, "onsets"),
        "earlier",
        "size(onsets)",
        ["clip_id"],
        ["block"],
    )
    return explode_onsets(with_running_counts, settings)


def _gapless_envelope_blocks(frames: DataFrame, settings: AudioSettings) -> DataFrame:
    """Split envelopes into gapless blocks whose ``values`` hold ``n_frames`` frames after ``lead`` frames of context."""
    block_size = settings.block_frames
    context = settings.tempo_context
    chunks = _envelope_blocks(frames, block_size).selectExpr(
        "clip_id",
        "block AS piece",
        "size(points) AS n_values",
        "points.value AS values",
    )
    chunks = materialize(chunks, "envelopes")
    chunk_offsets = with_preceding_sum(
        chunks.drop("values"), "start", "n_values", ["clip_id"], ["piece"]
    )
    overlapping_blocks_sql = f"sequence(greatest(start - {context}, 0) DIV {block_size}, (start + n_values - 1 + {context}) DIV {block_size})"
    slice_start = f"greatest(block * {block_size} - {context} - start, 0)"
    slice_end = f"least((block + 1) * {block_size} + {context} - start, n_values)"
    return (
        chunks.join(chunk_offsets.drop("n_values"), ["clip_id", "piece"])
        .selectExpr("*", f"explode({overlapping_blocks_sql}) AS block")
        .selectExpr(
            "clip_id",
            "block",
            "start",
            f"slice(values, int({slice_start} + 1), int({slice_end} - {slice_start})) AS part",
        )
        .repartition(cpu_partition_count(frames.sparkSession), "clip_id", "block")
        .groupBy("clip_id", "block")
        .agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(start, part))).part) AS values"
            )
        )
        .selectExpr(
            "clip_id", "values", f"least(block * {block_size}, {context}) AS lead"
        )
        .selectExpr("*", f"least(size(values) - lead, {block_size}) AS n_frames")
        .filter("n_frames > 0")
    )


def estimate_tempo(
    frames: DataFrame, settings: AudioSettings = DEFAULT_AUDIO
) -> DataFrame:
    """Estimate each recording's tempo and tempo variation from its finite, non-negative onset strengths."""

    def summarize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            envelopes = [values.values.to_numpy() for values in batch["values"]]
            blocks = list(
                zip(envelopes, batch["lead"].to_pylist(), batch["n_frames"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "clip_id": batch["clip_id"],
                    "n_frames": batch["n_frames"],
                    "mean_by_lag": [
                        mean_by_lag(*block, settings.tempo_window) for block in blocks
                    ],
                    "cell_sums": [
                        cell_sums(*block, settings.variation_window) for block in blocks
                    ],
                }
            )

    return (
        _gapless_envelope_blocks(
            frames.filter(
                f"{is_finite('onset_strength')} AND sign(onset_strength) >= 0"
            ),
            settings,
        )
        .mapInArrow(
            summarize_blocks,
            "clip_id string, n_frames bigint, mean_by_lag array<double>, cell_sums array<double>",
        )
        .groupBy("clip_id")
        .agg(
            F.expr("sum(n_frames) AS n_values"),
            tempo(settings).alias("tempo"),
            tempo_variation(settings).alias("tempo_variation"),
        )
    )
