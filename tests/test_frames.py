"""Tests for rhythm features and quantiles of stored frames. Pooling is covered by the SQL comparison tests."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import assert_rows_equal, create_dataframe, read_rows, collect_rows
from timbrel.functions.tempogram import cell_sums, mean_by_lag
from timbrel.operators.rhythm import estimate_tempo, find_onsets
from timbrel.queries import features, frames, preparation
from timbrel.schema import FRAME_MEASURES, MODEL_INPUTS
from timbrel.settings import DEFAULT_AUDIO


def measure_by_clip(rows, measure="onset_strength"):
    values = defaultdict(dict)
    for row in sorted(rows, key=lambda row: row["frame_no"]):
        if row[measure] is not None and math.isfinite(row[measure]):
            values[row["clip_id"]][row["frame_no"]] = row[measure]
    return values


def expected_tempo(rows):
    envelopes = {
        clip_id: [value for value in values.values() if value >= 0]
        for clip_id, values in measure_by_clip(rows).items()
    }
    return [
        {
            "clip_id": clip_id,
            "n_values": len(envelope),
            "tempo": brute_force.tempo_of(envelope),
            "tempo_variation": brute_force.compute_tempo_variation(envelope),
        }
        for clip_id, envelope in envelopes.items()
        if envelope
    ]


def make_envelope_rows(clip_id, frame_nos, values):
    return [
        {"clip_id": clip_id, "frame_no": int(t), "onset_strength": value}
        for t, value in zip(frame_nos, values)
    ]


@pytest.fixture(scope="module")
def broadcast():
    """Return frames for two envelopes: a pulse train with small and huge gaps, and broad peaks with adjacent onset candidates."""
    rng = np.random.default_rng(1)
    frame_nos = (
        np.cumsum(rng.choice([1, 2, 5, 10**12], 900, p=[0.9, 0.05, 0.04, 0.01])) - 200
    )
    pulse_train = rng.random(900) + 3 * (np.arange(900) % 19 == 0)
    peaks = np.tile([0, 0, 0, 0, 0.5, 0.7, 0.85, 0.95, 1, 1, 1, 1, 0], 40)
    return make_envelope_rows(
        "a/pulse.wav", frame_nos, pulse_train
    ) + make_envelope_rows("a/arcs.wav", range(len(peaks)), peaks)


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_tempo_matches_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        frames.frame_tempo(spark, data_dir),
        expected_tempo(read_rows(data_dir, "clip_frames")),
    )


@pytest.mark.parametrize("block_frames", [3, 64, 192, 2048])
def test_onsets_and_tempo_are_independent_of_block_size(spark, broadcast, block_frames):
    frames_df = create_dataframe(spark, "clip_frames", broadcast * 2)
    audio_settings = replace(DEFAULT_AUDIO, block_frames=block_frames)
    expected_onsets = [
        {
            "clip_id": clip_id,
            "frame_no": t,
            "onset_no": onset_no,
            "time_s": t * 512 / 22050,
        }
        for clip_id, envelope in measure_by_clip(broadcast).items()
        for onset_no, t in enumerate(brute_force.detect_onsets(envelope), 1)
    ]
    assert_rows_equal(find_onsets(frames_df, audio_settings), expected_onsets)
    assert_rows_equal(
        estimate_tempo(frames_df, audio_settings), expected_tempo(broadcast)
    )


@pytest.mark.parametrize("factor", [1e-200, 1e200])
def test_tempo_is_invariant_to_envelope_scale(spark, broadcast, factor):
    scaled_rows = [
        {**row, "onset_strength": row["onset_strength"] * factor} for row in broadcast
    ]
    assert_rows_equal(
        estimate_tempo(create_dataframe(spark, "clip_frames", scaled_rows)),
        expected_tempo(broadcast),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=80),
    st.sampled_from([8, 30, 48]),
    st.data(),
)
def test_tempogram_block_aggregates_match_brute_force(values, window, data):
    start = data.draw(st.integers(0, len(values) - 1))
    count = data.draw(st.integers(1, len(values) - start))
    cells = brute_force.compute_tempogram(values, window)[start : start + count]
    envelope = np.array(values, float)
    np.testing.assert_allclose(
        mean_by_lag(envelope, start, count, window), cells.mean(axis=0), atol=1e-12
    )
    np.testing.assert_allclose(
        cell_sums(envelope, start, count, window),
        [cells.sum(), (cells**2).sum()],
        atol=1e-10,
    )


def assert_quantiles(row, values, percentiles):
    sorted_values, n = sorted(values), len(values)
    for percentile in percentiles:
        min_rank = max(1, math.floor((percentile - 1) * n / 100))
        max_rank = min(n, math.ceil((percentile + 1) * n / 100))
        assert row[f"p{percentile:02d}"] in sorted_values[min_rank - 1 : max_rank]


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_frame_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = read_rows(data_dir, "clip_frames")
    groups = {
        (clip_id, name): values
        for name in FRAME_MEASURES
        for clip_id, values in measure_by_clip(rows, name).items()
    }
    result = collect_rows(frames.approx_frame_quantiles(spark, data_dir))
    assert sorted(
        (row["clip_id"], row["measure"], row["n_values"]) for row in result
    ) == sorted((*key, len(values)) for key, values in groups.items())
    for row in result:
        assert_quantiles(
            row, groups[row["clip_id"], row["measure"]].values(), (10, 50, 90)
        )


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_genre_quantiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for row in collect_rows(preparation.assemble_features(spark, data_dir)):
        for i, name in enumerate(MODEL_INPUTS):
            groups[row["genre"], name].append(row[f"f{i}"])
    result = collect_rows(features.approx_genre_quantiles(spark, data_dir))
    assert sorted(
        (row["genre"], row["feature"], row["n_rows"]) for row in result
    ) == sorted((*key, len(values)) for key, values in groups.items())
    for row in result:
        assert_quantiles(row, groups[row["genre"], row["feature"]], (5, 25, 50, 75, 95))
