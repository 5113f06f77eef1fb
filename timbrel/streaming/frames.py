"""Stateful aggregation of recording descriptors from late, duplicate or out-of-order frames.

A duplicate can arrive at any time, so deduplication must track every frame seen. The state uses
one bit per frame and is keyed by recording and block; a long broadcast spans many blocks.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from timbrel.functions.expressions import floor_div, array_to_columns
from timbrel.operators.frames import select_finite_measures
from timbrel.operators.joins import with_group_aggregates
from timbrel.schema import FRAME_MEANS, FRAME_MEASURES

BLOCK_FRAMES = 8192
BLOCK_KEYS = ["clip_id", "block"]
PACKED_COLUMNS = ["place", *FRAME_MEASURES]
MOMENT_COLUMNS = [
    f"{moment}_{measure}"
    for moment in ("count", "mean", "squares")
    for measure in FRAME_MEASURES
]


def _update_moments(moments: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each column's count, mean and sum of squared deviations (M2), skipping NaN (Chan, Golub and LeVeque)."""
    count, mean, m2 = moments
    batch_count = np.isfinite(values).sum(axis=0)
    batch_mean = np.nansum(values, axis=0) / np.maximum(batch_count, 1)
    delta = batch_mean - mean
    batch_weight = batch_count / np.maximum(count + batch_count, 1)
    batch_m2 = np.nansum((values - batch_mean) ** 2, axis=0)
    return np.array(
        [
            count + batch_count,
            mean + delta * batch_weight,
            m2 + batch_m2 + delta**2 * count * batch_weight,
        ]
    )


def _pack_frame_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block in each Arrow batch, with its deduplicated frames serialized as a matrix."""
    for batch in batches:
        clip_codes = batch["clip_id"].dictionary_encode().indices.to_numpy()
        pdf = batch.drop_columns("clip_id").to_pandas().assign(clip_id=clip_codes)
        pdf = pdf.drop_duplicates([*BLOCK_KEYS, "place"])
        values, indices_per_block = (
            pdf[PACKED_COLUMNS].to_numpy(float),
            pdf.groupby(BLOCK_KEYS).indices.values(),
        )
        packed_frames = pa.array(
            [values[row_indices].tobytes() for row_indices in indices_per_block],
            pa.binary(),
        )
        first_row_indices = pdf.index[
            [row_indices[0] for row_indices in indices_per_block]
        ]
        yield batch.select(BLOCK_KEYS).take(first_row_indices.to_numpy()).append_column(
            "frames", packed_frames
        )


def _update_block_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    seen = np.zeros(BLOCK_FRAMES, bool)
    moments = np.zeros((3, len(FRAME_MEASURES)))
    if state.exists:
        seen_bytes, moment_bytes = state.get
        seen = np.unpackbits(
            np.frombuffer(seen_bytes, np.uint8), count=BLOCK_FRAMES
        ).view(bool)
        moments = np.frombuffer(moment_bytes).reshape(moments.shape)
    for packed_frames in chain.from_iterable(batch["frames"] for batch in batches):
        frames = np.frombuffer(packed_frames).reshape(-1, len(PACKED_COLUMNS))
        offsets = frames[:, 0].astype(int)
        moments = _update_moments(moments, frames[~seen[offsets], 1:])
        seen[offsets] = True
    last_offset = np.flatnonzero(seen)[-1]
    state.update((np.packbits(seen[: last_offset + 1]).tobytes(), moments.tobytes()))
    yield pd.DataFrame(
        {
            "clip_id": [key[0]],
            "block": [key[1]],
            "summary": [[seen.sum(), last_offset, *moments.ravel()]],
        }
    )


def block_summaries(frames: DataFrame) -> DataFrame:
    """Return a stream of updates to the moments of each block's distinct frames.

    Frames are packed and partially deduplicated before the shuffle, so a heavily duplicated frame cannot cause skew.
    """
    key_ddl = "clip_id string, block bigint"
    block_expr = f"{floor_div('frame_no', BLOCK_FRAMES)} AS block"
    offset_expr = f"pmod(frame_no, {BLOCK_FRAMES}) AS place"
    return (
        select_finite_measures(frames, block_expr, offset_expr)
        .drop("frame_no")
        .mapInArrow(_pack_frame_blocks, f"{key_ddl}, frames binary")
        .groupBy(*BLOCK_KEYS)
        .applyInPandasWithState(
            _update_block_state,
            outputStructType=f"{key_ddl}, summary array<double>",
            stateStructType="seen binary, moments binary",
            outputMode="update",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        .selectExpr(
            *BLOCK_KEYS,
            *array_to_columns("summary", ["n_frames", "last_place", *MOMENT_COLUMNS]),
        )
        .selectExpr(
            *BLOCK_KEYS,
            "bigint(n_frames) AS n_frames",
            f"block * {BLOCK_FRAMES} + bigint(last_place) AS last_frame_no",
            *MOMENT_COLUMNS,
        )
    )


def pool_blocks(blocks: DataFrame) -> DataFrame:
    """Merge stored block summaries into one row of descriptors per recording."""

    def weighted_mean(measure: str, alias: str) -> Column:
        return F.expr(
            f"try_divide(sum(count_{measure} * mean_{measure}), sum(count_{measure})) AS {alias}"
        )

    pooled_df = blocks.groupBy("clip_id").agg(
        F.expr("sum(n_frames) AS n_frames"),
        F.expr("max(last_frame_no) AS last_frame_no"),
        *(weighted_mean(measure, alias) for alias, measure in FRAME_MEANS.items()),
    )
    # Center on the recording's mean; subtracting large sums of squares would lose precision for small variances.
    m2_expr = "squares_onset_strength + count_onset_strength * pow(mean_onset_strength - level, 2)"
    stddev_df = (
        with_group_aggregates(
            blocks, blocks, "clip_id", "block", weighted_mean("onset_strength", "level")
        )
        .groupBy("clip_id")
        .agg(
            F.expr(
                f"sqrt(try_divide(sum({m2_expr}), sum(count_onset_strength))) AS onset_spread"
            )
        )
    )
    return pooled_df.join(stddev_df, "clip_id")
