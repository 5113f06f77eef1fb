"""Tests that block-wise processing of long recordings matches the reference results and uses bounded memory."""

import tracemalloc

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import (
    SAMPLE_RATE,
    append_parquet_file,
    assert_rows_equal,
    make_corpus_rows,
    make_music,
    read_rows,
    wav,
)
from timbrel.functions.pcm import decode, waveform_from_samples
from timbrel.functions.resampling import resample
from timbrel.functions.spectrum import FilterBanks, Recording
from timbrel.queries import audio
from timbrel.schema import FEATURE_COLUMNS
from timbrel.settings import DEFAULT_AUDIO


@pytest.mark.parametrize(
    "rate, seconds", [(48_000, 50), (22_000, 100), (8000, 100), (1, 120), (10**7, 0.25)]
)
def test_blockwise_resampling_matches_brute_force(rate, seconds):
    samples = np.random.default_rng(rate).uniform(-1, 1, int(rate * seconds))
    expected = brute_force.resample_to_standard_rate(samples, rate)
    resampled = resample(waveform_from_samples(samples), len(expected))
    np.testing.assert_allclose(
        resampled.read(0, len(expected)), expected, rtol=0, atol=1e-12
    )
    np.testing.assert_allclose(
        resampled.read(777, 1001), expected[777:1001], rtol=0, atol=1e-12
    )


def test_features_of_long_and_low_rate_files_match_brute_force(spark, tmp_path):
    fade_in_samples = make_music(1, 150) * np.linspace(0, 1, 150 * SAMPLE_RATE)
    files = {
        "a/long.wav": wav(fade_in_samples),
        "a/slow.wav": wav(make_music(2, 150, rate=1000), rate=1000),
    }
    data_dir = append_parquet_file(tmp_path, "audio_files", make_corpus_rows(files))
    expected = brute_force.build_feature_table(
        read_rows(data_dir, "audio_files"), FEATURE_COLUMNS
    )
    assert_rows_equal(audio.extract_features(spark, data_dir), expected)


@pytest.mark.parametrize("rate", [SAMPLE_RATE, 8000, 1])
def test_long_recording_peak_memory_is_below_decoded_size(rate):
    n_samples = 900 * SAMPLE_RATE
    n_native = 900 * rate
    content = (128 + 100 * np.sin(np.arange(n_native) * 0.3)).astype(np.uint8)
    tracemalloc.start()
    waveform = decode(content, 0, 1, 8, n_native)
    recording = Recording(
        waveform if rate == SAMPLE_RATE else resample(waveform, n_samples),
        FilterBanks(DEFAULT_AUDIO),
    )
    n_frames = sum(len(recording.mfcc(frames)) for frames in recording.blocks())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_frames == n_samples // 512 + 1
    assert peak_bytes < 100 * 2**20 < 8 * n_samples
