"""Per-frame feature extraction for a single waveform, covering the FFT-based steps that SQL cannot express."""

from collections.abc import Iterable
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from timbrel.functions.pcm import Waveform
from timbrel.schema import MFCC_COLUMNS
from timbrel.settings import AudioSettings

POWER_FLOOR = 1e-10
TUNING_RANGE_HZ = (150, 4000)
TUNING_BINS = 100
CONCERT_PITCH_HZ = 440.0
LOWEST_A_HZ = 27.5

FRAMES_PER_FFT = 64
BANDS_PER_GROUP = 16
MAX_CACHED_SPECTRUM_FRAMES = 6144


def hann_window(length: int) -> np.ndarray:
    """Return a periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(length) / length)


def safe_divide(values: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Divide ``values`` by ``norms``, keeping silence at 0. A norm must be 0 only where its values are 0."""
    return values / np.where(norms > 0, norms, 1)


class FilterBanks:
    """Windows and filter banks, built once per task."""

    def __init__(self, settings: AudioSettings):
        self.settings = settings
        self.window = hann_window(settings.frame_length)
        self.hz = (
            np.arange(settings.frame_length // 2 + 1)
            * settings.sample_rate
            / settings.frame_length
        )
        self.hz_powers = np.vander(self.hz, 3, increasing=True)
        self._pitch_classes = {}

    @cached_property
    def _mel_groups(self) -> list[tuple[slice, np.ndarray]]:
        """Area-normalised triangular filters on the Slaney mel scale (linear up to 1 kHz, logarithmic above).

        The weights are sparse, so adjacent bands are grouped and each group stores only the FFT bins it covers.
        """
        max_hz = self.hz[-1]
        max_mel = (
            max_hz * 3 / 200
            if max_hz < 1000
            else 15 + 27 * np.log(max_hz / 1000) / np.log(6.4)
        )
        mels = np.linspace(0, max_mel, self.settings.mel_bands + 2)
        edges = np.where(mels < 15, mels * 200 / 3, 1000 * 6.4 ** ((mels - 15) / 27))
        filters = [
            np.interp(self.hz, band, [0, 2 / (band[2] - band[0]), 0])
            for band in sliding_window_view(edges, 3)
        ]
        groups = []
        for start in range(0, len(filters), BANDS_PER_GROUP):
            group = filters[start : start + BANDS_PER_GROUP]
            bins = slice(*self.hz.searchsorted(edges[[start, start + len(group) + 1]]))
            groups.append((bins, np.column_stack(group)[bins]))
        return groups

    def mel_energy(self, power: np.ndarray) -> np.ndarray:
        """Return the energy in each mel band, with one row per power spectrum."""
        return np.hstack(
            [power[:, bins] @ weights for bins, weights in self._mel_groups]
        )

    @cached_property
    def cosines(self) -> np.ndarray:
        """The orthonormal DCT-II basis, truncated to one column per MFCC."""
        n_bands = self.settings.mel_bands
        orders = np.arange(len(MFCC_COLUMNS))
        basis = np.cos(np.pi / n_bands * np.outer(np.arange(n_bands) + 0.5, orders))
        return basis * np.sqrt(np.where(orders == 0, 1, 2) / n_bands)

    def pitch_classes(self, tuning: float) -> np.ndarray:
        """Return the Gaussian chroma filter bank for pitch classes C to B, weighted towards the middle octaves."""
        if tuning not in self._pitch_classes:
            semitones = 12 * np.log2(self.hz[1:] / LOWEST_A_HZ) - tuning
            semitones = np.r_[semitones[0] - 18, semitones][:, None]
            widths = np.maximum(1, np.diff(semitones, axis=0, append=semitones[-1:]))
            distances = (semitones - np.arange(12) + 3) % 12 - 6
            weights = np.exp(-2 * (distances / widths) ** 2)
            weights /= np.linalg.norm(weights, axis=1, keepdims=True)
            self._pitch_classes[tuning] = weights * np.exp(
                -((semitones / 12 - 5) ** 2) / 8
            )
        return self._pitch_classes[tuning]


class FrameBlock:
    """A block of centred analysis frames, with lazily computed features that do not depend on other blocks."""

    def __init__(
        self, waveform: Waveform, filters: FilterBanks, start: int, count: int
    ):
        self.filters = filters
        self.settings = filters.settings
        self.start = start
        self.count = count
        start_sample = (
            start * self.settings.hop_length - self.settings.frame_length // 2
        )
        stop_sample = (
            start_sample
            + (count - 1) * self.settings.hop_length
            + self.settings.frame_length
        )
        self._lead = max(-start_sample, 0)
        right_pad = max(stop_sample - waveform.length, 0)
        padded = np.pad(
            waveform.read(start_sample + self._lead, stop_sample - right_pad),
            (self._lead, right_pad),
        )
        self._samples = padded[self._lead : len(padded) - right_pad]
        self._windows = sliding_window_view(padded, self.settings.frame_length)[
            :: self.settings.hop_length
        ]

    @cached_property
    def spectra(self) -> list[np.ndarray]:
        """Magnitude spectra, in batches of up to ``FRAMES_PER_FFT`` frames."""
        return [
            np.abs(
                np.fft.rfft(
                    self._windows[start : start + FRAMES_PER_FFT] * self.filters.window
                )
            )
            for start in range(0, self.count, FRAMES_PER_FFT)
        ]

    @cached_property
    def rms(self) -> np.ndarray:
        """Root-mean-square amplitude of each frame, with no window function applied."""
        return np.sqrt(
            np.vecdot(self._windows, self._windows) / self.settings.frame_length
        )

    @cached_property
    def zero_crossing_rate(self) -> np.ndarray:
        """Sign changes per sample in each frame. Padding at the ends of the clip adds no crossings."""
        crossings = np.flatnonzero(np.diff(self._samples < -POWER_FLOOR))
        length = self.settings.frame_length
        starts = np.arange(self.count) * self.settings.hop_length - self._lead
        return (
            crossings.searchsorted(starts + length - 1) - crossings.searchsorted(starts)
        ) / length

    @cached_property
    def _frequency_moments(self) -> np.ndarray:
        sums = np.vstack(
            [spectrum @ self.filters.hz_powers for spectrum in self.spectra]
        )
        return safe_divide(sums, sums[:, :1])

    @cached_property
    def spectral_centroid(self) -> np.ndarray:
        """The magnitude-weighted mean frequency in Hz; 0 for a silent frame."""
        return self._frequency_moments[:, 1]

    @cached_property
    def bandwidth(self) -> np.ndarray:
        """The magnitude-weighted standard deviation of frequency in Hz; 0 for a silent frame."""
        return np.sqrt(
            np.maximum(0, self._frequency_moments[:, 2] - self.spectral_centroid**2)
        )

    @cached_property
    def mel_levels(self) -> np.ndarray:
        """The mel spectrogram in decibels."""
        energies = (self.filters.mel_energy(spectrum**2) for spectrum in self.spectra)
        return np.vstack(
            [10 * np.log10(np.maximum(energy, POWER_FLOOR)) for energy in energies]
        )

    def _peaks(self, spectrum: np.ndarray) -> np.ndarray:
        """Return the FFT bin of each prominent peak and the power in the bins below, at and above it."""
        low, high = self.filters.hz[:-1].searchsorted(TUNING_RANGE_HZ)
        power = spectrum[:, low - 1 : high + 1] ** 2
        below = power[:, :-2]
        peak = power[:, 1:-1]
        above = power[:, 2:]
        is_prominent = peak > 0.1 * spectrum.max(axis=1, keepdims=True) ** 2
        indices = np.divmod(
            np.flatnonzero(is_prominent & (peak > below) & (peak >= above)), high - low
        )
        return np.array(
            [indices[1] + low, below[indices], peak[indices], above[indices]]
        )

    def pitches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the interpolated power of each prominent peak and its binned deviation from equal temperament."""
        k, below, peak, above = np.hstack(
            [self._peaks(spectrum) for spectrum in self.spectra]
        )
        slope = (above - below) / 2
        shift = safe_divide(slope, 2 * peak - below - above)
        semitones = 12 * np.log2((k + shift) * self.filters.hz[1] / CONCERT_PITCH_HZ)
        bins = np.floor((semitones + 0.5) * TUNING_BINS).astype(int) % TUNING_BINS
        return peak + slope * shift / 2, bins.astype(np.uint8)


class Recording:
    """A waveform split into frame blocks, with the features that depend on the whole recording.

    A long recording is re-read block by block for each such feature. The only state held for its full length is
    one value per frame and, until the tuning has been estimated, two values per prominent peak.
    """

    def __init__(self, waveform: Waveform, filters: FilterBanks):
        self.waveform = waveform
        self.filters = filters
        self.settings = filters.settings
        self.count = waveform.length // self.settings.hop_length + 1
        self._kept_blocks = None

    def blocks(self) -> Iterable[FrameBlock]:
        """Return the frame blocks in order. For short recordings, blocks and their computed features are cached."""
        block_size = self.settings.block_frames
        blocks = (
            FrameBlock(
                self.waveform, self.filters, start, min(block_size, self.count - start)
            )
            for start in range(0, self.count, block_size)
        )
        if self._kept_blocks is None and self.count <= MAX_CACHED_SPECTRUM_FRAMES:
            self._kept_blocks = list(blocks)
        return self._kept_blocks or blocks

    def measure(self, name: str, block: FrameBlock) -> np.ndarray:
        """Return the named feature for each frame of a block, looking it up on this class and then on `FrameBlock`."""
        return (
            getattr(self, name)(block) if hasattr(self, name) else getattr(block, name)
        )

    @cached_property
    def _floor(self) -> float:
        return (
            max(block.mel_levels.max() for block in self.blocks())
            - self.settings.dynamic_range_db
        )

    def log_mel(self, block: FrameBlock) -> np.ndarray:
        """Return the mel spectrogram in decibels, floored relative to the peak level of the whole recording."""
        return np.maximum(block.mel_levels, self._floor)

    def mfcc(self, block: FrameBlock) -> np.ndarray:
        """Compute MFCCs as the DCT of the log-mel spectrogram."""
        return self.log_mel(block) @ self.filters.cosines

    @cached_property
    def envelope(self) -> np.ndarray:
        """The onset strength envelope: mean positive log-mel spectral flux, delayed to align with centred frames."""
        delay = 1 + self.settings.frame_length // (2 * self.settings.hop_length)
        flux = [np.zeros(delay)]
        levels = np.empty((0, self.settings.mel_bands))
        for block in self.blocks():
            levels = np.vstack([levels[-1:], self.log_mel(block)])
            flux.append(np.maximum(0, np.diff(levels, axis=0)).mean(axis=1))
        return np.concatenate(flux)[: self.count]

    def onset_strength(self, block: FrameBlock) -> np.ndarray:
        """Return the slice of the onset strength envelope for a block."""
        return self.envelope[block.start : block.start + block.count]

    @cached_property
    def tuning(self) -> float:
        """The most common deviation from equal temperament, in semitones, among peaks of at least median strength."""
        strengths, bins = map(
            np.concatenate, zip(*(block.pitches() for block in self.blocks()))
        )
        if not len(bins):
            return 0.0
        return (
            int(np.bincount(bins[strengths >= np.median(strengths)]).argmax())
            - TUNING_BINS / 2
        ) / TUNING_BINS

    def chroma(self, block: FrameBlock) -> np.ndarray:
        """Return the strengths of the twelve pitch classes, normalised by the maximum in each frame."""
        weights = self.filters.pitch_classes(self.tuning)
        strengths = np.vstack([spectrum**2 @ weights for spectrum in block.spectra])
        return safe_divide(strengths, strengths.max(axis=1, keepdims=True))
