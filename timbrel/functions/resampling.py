"""Ideal band-limited resampling that treats a clip as periodic, without loading long clips into memory.

The ideal low-pass filter has a brick-wall cut-off, so every output sample depends on every input sample. For long
clips, the filter is split into two parts. A filter with a smooth roll-off just below the cut-off needs only nearby
samples and is applied block by block. The residual is a narrow band of harmonics, which is accumulated in one pass
over the clip and added to each block.
"""

import math

import numpy as np

from timbrel.functions.pcm import Waveform, waveform_from_samples

MAX_IN_MEMORY_SAMPLES = 2**21
BLOCK_SAMPLES = 2**17
# Half-width of the smooth filter's support, in input samples.
MARGIN_SAMPLES = 2**15
# Number of widths after which a Gaussian falls below floating-point precision.
TAPER_WIDTHS = 6


def _phase_factors(cycles: np.ndarray) -> np.ndarray:
    """Return ``exp(2 pi i cycles)``. The input needs extended precision, as millions of whole cycles are discarded."""
    return np.exp(2j * np.pi * (cycles - cycles.astype(np.int64)).astype(float))


class _ChirpTransform:
    """Chirp z-transform, computed as a single convolution (Bluestein, 1970).

    Sums ``values[k] exp(2 pi i k j step)`` over ``k`` for each ``j`` in ``range(n_sums)``.
    """

    def __init__(self, n_values: int, n_sums: int, step: np.longdouble):
        self._chirp = _phase_factors(np.arange(max(n_values, n_sums)) ** 2 * step / 2)
        kernel = np.zeros(1 << (n_values + n_sums - 2).bit_length(), complex)
        lags = np.arange(1 - n_values, n_sums)
        kernel[lags] = self._chirp[np.abs(lags)].conj()
        self._kernel = np.fft.fft(kernel)
        self._n_sums = n_sums

    def __call__(self, values: np.ndarray) -> np.ndarray:
        spectrum = np.fft.fft(values * self._chirp[: len(values)], len(self._kernel))
        return (
            np.fft.ifft(spectrum * self._kernel)[: self._n_sums]
            * self._chirp[: self._n_sums]
        )


class _BlockResampler:
    """Computes any block of the resampled clip as the smooth filter's output plus the narrow residual band."""

    def __init__(self, source: Waveform, length: int, n_harmonics: int):
        self._source = source
        self._length = np.longdouble(length)
        self.block = max(1, min(BLOCK_SAMPLES, BLOCK_SAMPLES * length // source.length))
        self._width = TAPER_WIDTHS * source.length / (math.pi * MARGIN_SAMPLES)
        self._middle = n_harmonics - TAPER_WIDTHS * self._width
        # With few harmonics, the residual band covers all of them and the smooth filter is skipped.
        self._lowest = (
            max(0, int(self._middle - TAPER_WIDTHS * self._width))
            if n_harmonics > BLOCK_SAMPLES
            else 0
        )
        self._numbers = np.arange(self._lowest, n_harmonics)
        self._band = (
            self._analyse()
            * (1 - self._gain(self._numbers))
            * np.where(self._numbers, 2, 1)
        )
        self._band_waves = _ChirpTransform(
            len(self._band), self.block, 1 / self._length
        )
        self._carrier = _phase_factors(
            np.arange(self.block) * self._lowest / self._length
        )
        if self._lowest:
            n_fft = BLOCK_SAMPLES + 2 * MARGIN_SAMPLES
            self._bins = np.arange(n_fft // 2 + 1)
            self._gains = (
                self._gain(self._bins * source.length / n_fft)
                * np.where(self._bins, 2, 1)
                / n_fft
            )
            self._local_waves = _ChirpTransform(
                len(self._bins), self.block, source.length / self._length / n_fft
            )

    def _gain(self, harmonics: np.ndarray) -> np.ndarray | float:
        return (
            np.vectorize(math.erfc)((harmonics - self._middle) / self._width) / 2
            if self._lowest
            else 0.0
        )

    def _analyse(self) -> np.ndarray:
        n, total = np.longdouble(self._source.length), 0
        transform = _ChirpTransform(BLOCK_SAMPLES, len(self._numbers), -1 / n)
        carrier = _phase_factors(np.arange(BLOCK_SAMPLES) * -self._lowest / n)
        for start in range(0, self._source.length, BLOCK_SAMPLES):
            samples = self._source.read(
                start, min(start + BLOCK_SAMPLES, self._source.length)
            )
            phase_shift = _phase_factors(
                self._numbers * start % self._source.length / -n
            )
            total += transform(samples * carrier[: len(samples)]) * phase_shift
        return total / self._source.length

    def _smooth_part(self, start: int) -> np.ndarray:
        n = self._source.length
        n_fft = BLOCK_SAMPLES + 2 * MARGIN_SAMPLES
        source_index, remainder = divmod(start * n, int(self._length))
        segment_start = (source_index - MARGIN_SAMPLES) % n
        segment = self._source.read(segment_start, min(segment_start + n_fft, n))
        segment = np.append(segment, self._source.read(0, n_fft - len(segment)))
        phase_shift = _phase_factors(
            self._bins * (MARGIN_SAMPLES + remainder / self._length) / n_fft
        )
        return self._local_waves(np.fft.rfft(segment) * self._gains * phase_shift).real

    def __call__(self, start: int) -> np.ndarray:
        phase_shift = _phase_factors(
            self._numbers * np.longdouble(start) % self._length / self._length
        )
        band = (self._band_waves(self._band * phase_shift) * self._carrier).real
        return band + self._smooth_part(start) if self._lowest else band


def resample(source: Waveform, length: int) -> Waveform:
    """Resample to ``length`` equally spaced samples. Short clips are transformed in memory, with the same result."""
    n_harmonics = (min(source.length, length) + 1) // 2
    if max(source.length, length) <= MAX_IN_MEMORY_SAMPLES:
        truncated_spectrum = np.fft.rfft(source.read(0, source.length))[:n_harmonics]
        return waveform_from_samples(
            np.fft.irfft(truncated_spectrum, length) * (length / source.length)
        )
    resampler = _BlockResampler(source, length, n_harmonics)
    return Waveform(
        length,
        lambda start, stop: np.concatenate(
            [resampler(i)[: stop - i] for i in range(start, stop, resampler.block)]
        ),
    )
