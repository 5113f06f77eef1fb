"""Tempo and rhythmic variation, computed from partial tempogram aggregates merged across a recording's blocks."""

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F

from timbrel.functions.spectrum import hann_window, safe_divide
from timbrel.settings import AudioSettings

PERIODICITY_GAIN = 1e6
WINDOWS_PER_FFT = 128
# FFT sizes are rounded up to a multiple of this so that they have only small prime factors.
FFT_STEP = 128
# Beyond this base-2 exponent, the envelope's fourth power may not fit in a double, so windows are normalised first.
SAFE_EXPONENT = 100


def _iter_power_spectra(
    envelope: np.ndarray, start: int, count: int, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of power spectra for the windows around ``count`` frames, with weights that normalise lag 0 to 1.

    The envelope must extend half a window beyond those frames, except at the ends of the recording.
    """
    half = window // 2
    segment = envelope[max(0, start - half) : start + count + half]
    ramp = np.arange(half) / half
    extended = np.concatenate([segment[0] * ramp, segment, segment[-1] * ramp[::-1]])
    windows = sliding_window_view(extended, window)[min(start, half) :][:count]
    taper = hann_window(window)
    needs_scaling = np.abs(np.frexp(segment)[1]).max() > SAFE_EXPONENT
    padded = np.zeros(
        (min(count, WINDOWS_PER_FFT), math.ceil(2 * window / FFT_STEP) * FFT_STEP)
    )
    for batch_start in range(0, count, WINDOWS_PER_FFT):
        batch = padded[: count - batch_start]
        tapered = np.multiply(
            windows[batch_start : batch_start + WINDOWS_PER_FFT],
            taper,
            out=batch[:, :window],
        )
        if needs_scaling:
            tapered[:] = safe_divide(tapered, tapered.max(axis=1, keepdims=True))
        power = np.abs(np.fft.rfft(batch))
        yield np.square(power, out=power), safe_divide(1, np.vecdot(tapered, tapered))


def mean_by_lag(
    envelope: np.ndarray, start: int, count: int, window: int
) -> np.ndarray:
    """Average the tempogram over frames. The FFT is linear, so only one inverse transform is needed."""
    total = sum(
        weights @ power
        for power, weights in _iter_power_spectra(envelope, start, count, window)
    )
    return np.fft.irfft(total)[:window] / count


def cell_sums(envelope: np.ndarray, start: int, count: int, window: int) -> list[float]:
    """Return the sum of all tempogram cells and, using Parseval's theorem, their sum of squares."""
    spectra = _iter_power_spectra(envelope, start, count, window)
    totals = sum(
        np.array([weights @ power, weights**2 @ np.square(power, out=power)])
        for power, weights in spectra
    )
    by_lag, two_sided_squares = np.fft.irfft(totals)
    return [by_lag[:window].sum(), (two_sided_squares[0] + by_lag[0]) / 2]


def tempo(settings: AudioSettings) -> Column:
    """Aggregate per-block ``mean_by_lag`` and ``n_frames`` into the most likely tempo under a log-normal prior."""
    by_lag = vector_to_array(
        Summarizer.mean(array_to_vector("mean_by_lag"), F.expr("double(n_frames)"))
    )
    min_lag = int(settings.frames_per_minute / settings.fastest_bpm) + 1
    bpm = settings.frames_per_minute / np.arange(min_lag, settings.tempo_window)
    penalties = ", ".join(
        f"{penalty}D" for penalty in np.log2(bpm / settings.usual_bpm) ** 2 / 2
    )
    scores = F.zip_with(
        F.slice(by_lag, min_lag + 1, len(bpm)),
        F.expr(f"array({penalties})"),
        lambda strength, penalty: F.log1p(strength * PERIODICITY_GAIN) - penalty,
    )
    best_position = F.transform(
        F.array(scores), lambda arr: F.array_position(arr, F.array_max(arr))
    )[0]
    return settings.frames_per_minute / (best_position + (min_lag - 1))


def tempo_variation(settings: AudioSettings) -> Column:
    """Aggregate per-block ``cell_sums`` and ``n_frames`` into the standard deviation of all tempogram cells."""
    n_cells = f"(sum(n_frames) * {settings.variation_window})"
    return F.expr(
        f"sqrt(greatest(0D, sum(cell_sums[1]) / {n_cells} - pow(sum(cell_sums[0]) / {n_cells}, 2)))"
    )
