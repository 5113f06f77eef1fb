"""Tests for audio decoding and descriptors against a brute-force reference and signals with known properties."""

import math
from dataclasses import replace

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    SAMPLE_RATE,
    append_parquet_file,
    assert_rows_equal,
    make_chunk,
    make_corpus_rows,
    make_data_chunk,
    make_format_chunk,
    create_dataframe,
    make_music,
    get_executed_plan,
    read_rows,
    make_riff,
    collect_rows,
    make_tone,
    wav,
)
from timbrel.operators.clips import inspect_clips, filter_readable_clips, select_clips
from timbrel.operators.descriptors import (
    PITCH_COLUMNS,
    clip_onsets,
    describe_clips,
    frame_series,
)
from timbrel.operators.frames import pool_recordings
from timbrel.operators.rhythm import estimate_tempo, find_onsets
from timbrel.operators.waveforms import waveform_segments, with_sample_arrays
from timbrel.queries import audio
from timbrel.schema import DESCRIPTORS, FRAME_MEANS, MFCC_COLUMNS
from timbrel.settings import DEFAULT_AUDIO

STEREO = np.column_stack([make_music(1), make_music(2)])
READABLE_FILES = {
    "rock/plain.wav": wav(make_music(0, 3)),
    'rock/copy, "quoted".wav': wav(make_music(0, 3)),
    "rock/long.wav": wav(make_music(3, 100)),
    "Rock /_stereo.wav": wav(STEREO),
    "pop/cut_inside_a_sample.wav": wav(STEREO, bits=24)[:-1001],
    "pop/silent.wav": wav(np.zeros(5000)),
    "pop/short.wav": wav(make_music(4)[:300]),
    "pop/whole_hops.wav": wav(make_music(5)[:2048]),
    "pop/chunks.wav": make_riff(
        make_chunk(b"JUNK", b"data!"),
        make_format_chunk(),
        *[make_chunk(b"LIST", b"fmt ")] * 300,
        make_data_chunk(make_music(6)),
        make_chunk(b"LIST", b"tail"),
    ),
    **{
        f"jazz/{bits}_bits.wav": wav(make_music(bits), bits=bits)
        for bits in (8, 24, 32)
    },
    **{
        f"jazz/{rate}_hz.wav": wav(make_music(rate, rate=rate)[: 4000 + rate % 7], rate)
        for rate in (8000, 11025, 22051, 44100, 48000)
    },
}
# Synthetic corrupt or unsupported files, keyed by expected error code.
UNREADABLE_FILES_BY_ERROR = {
    "empty_file": [b""],
    "not_riff_wave": [b"some text", b"RIFF\0\0\0\0", b"RIFF\0\0\0\0AVI LIST"],
    "incomplete_header": [
        wav(make_music(0))[:30],
        make_riff(),
        make_riff(b"\0" * 4000),
        make_riff(make_chunk(b"fmt ", b"\1\0"), make_data_chunk(make_music(0))),
        make_riff(b"JUNK\xff\xff\xff\xff"),
    ],
    "unsupported_codec": [
        make_riff(make_format_chunk(codec=codec), make_data_chunk(make_music(0)))
        for codec in (3, 85, 0xFFFE)
    ],
    "unsupported_sample_format": [
        make_riff(make_format_chunk(**invalid_format), make_data_chunk(make_music(0)))
        for invalid_format in ({"bits": 12}, {"channels": 0}, {"rate": 0})
    ],
    "no_data_chunk": [make_riff(make_format_chunk()), wav(make_music(0))[:43]],
    "no_samples": [wav([]), wav(STEREO)[:47]],
}


@pytest.fixture(scope="module", params=["given", "built"])
def corpus(request, spark, small_data, tmp_path_factory):
    """Return a data directory and brute-force descriptors for its readable clips, keyed by path."""
    data_dir = small_data
    if request.param == "built":
        files = {
            **READABLE_FILES,
            "pop/broken.wav": b"RIFF",
            "stray.wav": wav(make_music(9)),
        }
        data_dir = append_parquet_file(
            tmp_path_factory.mktemp("corpus"), "audio_files", make_corpus_rows(files)
        )
    descriptors_by_path = {
        row["path"]: brute_force.describe(row["content"])
        for row in read_rows(data_dir, "audio_files")
        if brute_force.is_clip_path(row["path"])
    }
    return data_dir, {path: clip for path, clip in descriptors_by_path.items() if clip}


def make_readable_clips(spark, files):
    return filter_readable_clips(
        create_dataframe(spark, "audio_files", make_corpus_rows(files))
    )


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            audio.decode_audio,
            ["sample_rate", "n_samples", "mean_abs", "min_sample", "max_sample"],
        ),
        (
            audio.audio_duration,
            ["native_rate", "channels", "bits", "native_samples", "duration"],
        ),
        (audio.audio_rms, ["n_frames", "rmse"]),
        (audio.audio_zero_crossing_rate, ["zero_crossing_rate"]),
        (audio.audio_spectral_centroid, ["spectral_centroid"]),
        (audio.audio_bandwidth, ["bandwidth"]),
        (audio.audio_mfcc, MFCC_COLUMNS),
        (audio.audio_tuning, ["tuning"]),
        (audio.audio_chroma, ["chroma", *PITCH_COLUMNS]),
        (audio.audio_beat_strength, ["beat_strength"]),
        (audio.audio_tempo, ["tempo"]),
        (audio.audio_tempo_variation, ["tempo_variation"]),
        (audio.audio_onset_density, ["n_onsets", "duration", "onset_density"]),
    ],
)
def test_clip_values_match_brute_force(spark, corpus, query, columns):
    data_dir, clips = corpus
    result_df = query(spark, data_dir)
    assert result_df.columns == ["clip_id", *columns]
    assert_rows_equal(
        result_df,
        [
            {"clip_id": path, **{name: clip[name] for name in columns}}
            for path, clip in clips.items()
        ],
    )


def test_mel_levels_match_brute_force(spark, corpus):
    data_dir, clips = corpus
    expected = [
        {"clip_id": path, "band": band, "mean_db": level}
        for path, clip in clips.items()
        for band, level in enumerate(clip["mean_db"])
    ]
    assert_rows_equal(audio.audio_log_mel(spark, data_dir), expected)


def test_frame_series_matches_brute_force(spark, corpus):
    """Use a looser tolerance, as resampler rounding alone shifts the bandwidth of a nearly silent frame by 1e-8."""
    data_dir, clips = corpus
    expected = [
        {
            "clip_id": path,
            "frame_no": t,
            "time_s": t * 512 / SAMPLE_RATE,
            **{name: values[t] for name, values in clip["series"].items()},
        }
        for path, clip in clips.items()
        for t in range(clip["n_frames"])
    ]
    assert_rows_equal(
        audio.audio_frame_series(spark, data_dir), expected, tolerance=1e-7
    )


def test_segments_match_brute_force(spark, corpus):
    data_dir, clips = corpus
    expected = []
    for path, clip in clips.items():
        segments = np.arange(clip["n_frames"]) * 512 // (3 * SAMPLE_RATE)
        for segment in set(segments.tolist()):
            values = {
                name: np.array(series)[segments == segment]
                for name, series in clip["series"].items()
            }
            means = {
                name: values[measure].mean() for name, measure in FRAME_MEANS.items()
            }
            keys = {"clip_id": path, "segment": segment, "n_frames": len(values["rms"])}
            expected.append(
                {**keys, **means, "onset_spread": values["onset_strength"].std()}
            )
    assert_rows_equal(audio.audio_segment_features(spark, data_dir), expected)


def test_descriptors_from_frames_match_descriptors_from_audio(spark):
    clips_df = make_readable_clips(
        spark, {f"a/{seed}.wav": wav(make_music(seed, 4)) for seed in range(3)}
    )
    frames_df = frame_series(clips_df, [*FRAME_MEANS.values(), "chroma", "mfcc"])
    pooled_df = pool_recordings(frames_df).join(estimate_tempo(frames_df), "clip_id")
    expected_df = describe_clips(clips_df).drop("onset_density")
    assert_rows_equal(pooled_df.select(*expected_df.columns), expected_df)
    assert_rows_equal(find_onsets(frames_df), clip_onsets(clips_df))


def test_onsets_match_brute_force(spark, corpus):
    data_dir, clips = corpus
    expected = [
        {
            "clip_id": path,
            "frame_no": t,
            "onset_no": onset_no,
            "time_s": t * 512 / SAMPLE_RATE,
        }
        for path, clip in clips.items()
        for onset_no, t in enumerate(clip["onsets"], 1)
    ]
    assert_rows_equal(audio.audio_onsets(spark, data_dir), expected)


def test_every_clip_is_either_decoded_or_quarantined(spark, corpus):
    data_dir, clips = corpus
    scanned_rows = collect_rows(
        audio.scan_audio_corpus(spark, data_dir).drop("modification_time")
    )
    quarantine_df = audio.quarantine_bad_clips(spark, data_dir)
    assert_rows_equal(
        quarantine_df.drop("error"),
        [row for row in scanned_rows if row["clip_id"] not in clips],
    )
    expected = []
    for genre in {row["genre"] for row in scanned_rows}:
        genre_rows = [row for row in scanned_rows if row["genre"] == genre]
        durations = [
            clips[row["clip_id"]]["duration"]
            for row in genre_rows
            if row["clip_id"] in clips
        ]
        counts = {
            "n_clips": len(genre_rows),
            "n_readable": len(durations),
            "n_rejected": len(genre_rows) - len(durations),
        }
        expected.append(
            {
                "genre": genre,
                **counts,
                "total_bytes": sum(row["length"] for row in genre_rows),
                "total_seconds": math.fsum(durations),
            },
        )
    assert_rows_equal(audio.corpus_summary(spark, data_dir), expected)


def test_unreadable_files_have_error_codes_and_null_descriptors(spark):
    files = {
        f"{error}/{index}.wav": content
        for error, contents in UNREADABLE_FILES_BY_ERROR.items()
        for index, content in enumerate(contents)
    }
    rows = [*make_corpus_rows(files), ("no_content/removed.wav", None, None, None)]
    inspected_df = inspect_clips(
        select_clips(create_dataframe(spark, "audio_files", rows))
    )
    descriptor_rows = collect_rows(
        describe_clips(inspected_df, keys=["clip_id", "genre", "error"])
    )
    assert {row["clip_id"]: row["error"] for row in descriptor_rows} == {
        path: path.split("/")[0] for path, *_ in rows
    }
    assert {row[name] for row in descriptor_rows for name in DESCRIPTORS} == {None}


def test_unusual_but_readable_headers(spark):
    data_chunk = make_data_chunk([0.5, -0.5, 0.25])
    files = {
        "a/format_last.wav": make_riff(data_chunk, make_format_chunk()),
        "a/open_ended.wav": make_riff(
            make_format_chunk(), b"data\xff\xff\xff\xff" + data_chunk[8:]
        ),
        "a/longer_format.wav": make_riff(
            make_chunk(b"fmt ", make_format_chunk()[8:] + b"\0\0"), data_chunk
        ),
    }
    assert [
        row.native_samples for row in make_readable_clips(spark, files).collect()
    ] == [3, 3, 3]


def test_reports_max_uint32_sample_rate(spark, tmp_path):
    content = make_riff(
        make_format_chunk(2**32 - 1, bits=8), make_data_chunk([0.5, -0.5], 8)
    )
    data_dir = append_parquet_file(
        tmp_path, "audio_files", make_corpus_rows({"a/fast.wav": content})
    )
    assert audio.audio_duration(spark, data_dir).collect() == [
        ("a/fast.wav", 2**32 - 1, 1, 8, 2, 1 / SAMPLE_RATE)
    ]


def test_waveform_segments_preserve_all_samples(spark):
    files = {
        path: READABLE_FILES[path] for path in ("rock/plain.wav", "jazz/48000_hz.wav")
    }
    segments_df = waveform_segments(
        make_readable_clips(spark, files), segment_samples=1000
    )
    segments = collect_rows(with_sample_arrays(segments_df).orderBy("first_sample"))
    for path, content in files.items():
        stored_samples = np.concatenate(
            [row["samples"] for row in segments if row["clip_id"] == path]
        )
        np.testing.assert_allclose(
            stored_samples, brute_force.describe(content)["samples"], atol=1e-7
        )


@pytest.mark.parametrize("operator", [describe_clips, clip_onsets, frame_series])
def test_results_are_independent_of_block_size(spark, operator):
    clips_df = make_readable_clips(spark, {"a/b.wav": wav(make_music(7, 12))})
    assert_rows_equal(
        operator(clips_df, settings=replace(DEFAULT_AUDIO, block_frames=7)),
        operator(clips_df),
    )


def test_synthetic_signals_have_expected_descriptors(spark):
    clicks = np.zeros(22 * 512 * 40)
    clicks[11 * 512 :: 22 * 512] = 0.9
    signals = {
        "silence": np.zeros(SAMPLE_RATE),
        "concert_a": make_tone(440, 10),
        "sharp": make_tone(3520 * 2 ** (0.25 / 12), 2),
        "clicks": clicks,
        "one": [0.5],
    }
    clips_df = make_readable_clips(
        spark,
        {f"{name}/x.wav": wav(samples, bits=32) for name, samples in signals.items()},
    )
    columns = [*DESCRIPTORS, *PITCH_COLUMNS, "tuning", "n_onsets"]
    actual = {
        row.pop("genre"): row
        for row in collect_rows(describe_clips(clips_df, columns, ["genre"]))
    }

    default_tempo = 60 * SAMPLE_RATE / (512 * 22)
    assert actual["silence"] == pytest.approx(
        {
            **dict.fromkeys(columns, 0),
            "mfcc1": -100 * math.sqrt(128),
            "tempo": default_tempo,
        },
        abs=1e-9,
    )
    assert actual["concert_a"]["rmse"] == pytest.approx(0.5 / math.sqrt(2), rel=0.01)
    assert actual["concert_a"]["spectral_centroid"] == pytest.approx(440, rel=0.03)
    assert actual["concert_a"]["zero_crossing_rate"] == pytest.approx(
        2 * 440 / SAMPLE_RATE, rel=0.01
    )
    assert max(PITCH_COLUMNS, key=actual["concert_a"].get) == "pitch9"
    assert actual["sharp"]["tuning"] == pytest.approx(0.25, abs=0.02)
    assert (actual["clicks"]["tempo"], actual["clicks"]["n_onsets"]) == (
        pytest.approx(default_tempo),
        40,
    )
    assert all(map(math.isfinite, actual["one"].values()))


def test_custom_analysis_settings(spark):
    settings = replace(
        DEFAULT_AUDIO, sample_rate=8000, frame_length=512, hop_length=128, mel_bands=40
    )
    files_df = create_dataframe(
        spark,
        "audio_files",
        make_corpus_rows({"a/b.wav": wav(make_tone(1000, 4), bits=32)}),
    )
    row = describe_clips(
        filter_readable_clips(files_df, settings), settings=settings
    ).first()
    assert row.spectral_centroid == pytest.approx(1000, rel=0.02)


def test_one_file_per_core_is_analysed_in_one_stage_without_a_shuffle(spark, tmp_path):
    for core in range(spark.sparkContext.defaultParallelism):
        append_parquet_file(
            tmp_path,
            "audio_files",
            make_corpus_rows({f"rock/{core}.wav": wav(make_music(core))}),
        )
    plan = get_executed_plan(audio.audio_mfcc(spark, str(tmp_path)))
    assert plan.count("MapInArrow") == 1
    assert "Exchange" not in plan[plan.index("MapInArrow") :]


def test_single_row_group_is_repartitioned_across_cores(spark, tiny_data):
    assert (
        "RoundRobin" in get_executed_plan(audio.audio_mfcc(spark, tiny_data))
        or spark.sparkContext.defaultParallelism == 1
    )


def test_corpus_scan_prunes_content_column(spark, tiny_data):
    assert "content" not in get_executed_plan(audio.scan_audio_corpus(spark, tiny_data))
