"""Decode clips inside Spark tasks, right after the scan, to avoid shuffling audio data."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from timbrel.functions.pcm import Waveform, decode, waveform_from_samples
from timbrel.functions.resampling import resample
from timbrel.runtime import arrow_schema
from timbrel.settings import DEFAULT_AUDIO, AudioSettings

FORMAT_COLUMNS = [
    "data_offset",
    "channels",
    "bits",
    "native_samples",
    "native_rate",
    "n_samples",
]
SEGMENT_SAMPLES = 2**18
SAMPLE_TYPE = "<f4"
ROWS_PER_BATCH = 64


def map_waveforms(
    clips: DataFrame,
    keys: Sequence[str],
    map_func: Callable[[Waveform], Iterator[dict]],
    schema_ddl: str,
    settings: AudioSettings,
    skip_duplicates: bool = False,
) -> DataFrame:
    """Decode inspected clips one at a time, apply ``map_func`` to each, and emit its rows with the ``keys`` columns.

    An unreadable clip is treated as a single silent sample, so a job can record it without a second scan.
    With ``skip_duplicates``, clips are deduplicated by key within each partition.
    """
    keys, result_schema = list(keys), arrow_schema(schema_ddl)

    def decode_waveform(
        content: pa.Scalar, n_samples: int | None, native_rate: int, **audio_format: int
    ) -> Waveform:
        if n_samples is None:
            return waveform_from_samples(np.zeros(1))
        samples = decode(content.as_buffer(), **audio_format)
        return (
            samples
            if native_rate == settings.sample_rate
            else resample(samples, n_samples)
        )

    def generate_rows(
        batch: pa.RecordBatch, seen_keys: set
    ) -> Iterator[tuple[int, dict]]:
        clip_keys = zip(*batch.select(keys).to_pydict().values())
        for index, (clip_key, audio_format) in enumerate(
            zip(clip_keys, batch.select(FORMAT_COLUMNS).to_pylist())
        ):
            if clip_key not in seen_keys:
                yield from (
                    (index, row)
                    for row in map_func(
                        decode_waveform(batch["content"][index], **audio_format)
                    )
                )
            if skip_duplicates:
                seen_keys.add(clip_key)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_keys = set()
        for batch in batches:
            for chunk in batched(generate_rows(batch, seen_keys), ROWS_PER_BATCH):
                indices, rows = zip(*chunk)
                columns = batch.select(keys).take(list(indices)).columns
                columns += pa.RecordBatch.from_pylist(list(rows), result_schema).columns
                yield pa.RecordBatch.from_arrays(columns, keys + result_schema.names)

    projected = clips.selectExpr(*dict.fromkeys([*keys, *FORMAT_COLUMNS, "content"]))
    return projected.mapInArrow(
        process_partition,
        StructType(
            [*(projected.schema[key] for key in keys), *StructType.fromDDL(schema_ddl)]
        ),
    )


def waveform_segments(
    clips: DataFrame,
    settings: AudioSettings = DEFAULT_AUDIO,
    segment_samples: int = SEGMENT_SAMPLES,
) -> DataFrame:
    """Build the waveform table by splitting readable clips into segments of bounded size, ordered by ``first_sample``.

    ``samples`` holds packed little-endian 32-bit floats, which Parquet writes several times faster than an array;
    `with_sample_arrays` unpacks them. Each row also stores amplitude statistics, so reports need not read the samples.
    """

    def generate_segments(waveform: Waveform) -> Iterator[dict]:
        for start in range(0, waveform.length, segment_samples):
            segment = waveform.read(
                start, min(start + segment_samples, waveform.length)
            )
            yield {
                "sample_rate": settings.sample_rate,
                "first_sample": start,
                "n_samples": len(segment),
                "sum_abs": np.abs(segment).sum(),
                "min_sample": segment.min(),
                "max_sample": segment.max(),
                "samples": segment.astype(SAMPLE_TYPE).tobytes(),
            }

    schema_ddl = (
        "sample_rate int, first_sample bigint, n_samples bigint, "
        "sum_abs double, min_sample double, max_sample double, samples binary"
    )
    return map_waveforms(clips, ["clip_id"], generate_segments, schema_ddl, settings)


def with_sample_arrays(segments: DataFrame) -> DataFrame:
    """Unpack the binary ``samples`` column into an array of floats, for use in SQL."""

    @F.arrow_udf("array<float>")
    def unpack(packed: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(value.as_buffer(), SAMPLE_TYPE) for value in packed],
            pa.list_(pa.float32()),
        )

    return segments.withColumn("samples", unpack("samples"))


def waveform_levels(segments: DataFrame) -> DataFrame:
    """Compute the sample count, mean absolute amplitude, minimum and maximum of each waveform."""
    return segments.groupBy("clip_id", "sample_rate").agg(
        F.expr("sum(n_samples) AS n_samples"),
        F.expr("sum(sum_abs) / sum(n_samples) AS mean_abs"),
        F.expr("min(min_sample) AS min_sample"),
        F.expr("max(max_sample) AS max_sample"),
    )
