"""Brute-force reference implementations of the audio descriptors, computed frame by frame from their definitions."""

import io
import math
import wave
from functools import cache

import numpy as np

RATE, FRAME, HOP = 22050, 2048, 512
FFT_FREQUENCIES = np.arange(FRAME // 2 + 1) * RATE / FRAME


def hann_window(length):
    return 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(length) / length)


def read_wav(content):
    """Decode a file with the stdlib ``wave`` module. Return its format and mono samples, or None if unreadable."""
    try:
        with wave.open(io.BytesIO(content or b"")) as reader:
            rate = reader.getframerate()
            channels = reader.getnchannels()
            sample_width = reader.getsampwidth()
            data = reader.readframes(reader.getnframes())
    except (wave.Error, EOFError):
        return None
    n_samples = len(data) // (channels * sample_width)
    if not n_samples:
        return None
    sample_bytes = np.frombuffer(data, np.uint8)[
        : n_samples * channels * sample_width
    ].reshape(n_samples, channels, sample_width)
    unsigned = sample_bytes @ 256 ** np.arange(sample_width)
    half_range = 256**sample_width // 2
    signed = (
        unsigned - half_range
        if sample_width == 1
        else (unsigned + half_range) % (2 * half_range) - half_range
    )
    metadata = {
        "native_rate": rate,
        "channels": channels,
        "bits": 8 * sample_width,
        "native_samples": n_samples,
    }
    return metadata, (signed / half_range).mean(axis=1)


def resample_to_standard_rate(samples, rate):
    if rate == RATE:
        return samples
    n = len(samples)
    m = -(-len(samples) * RATE // rate)
    harmonics = np.array([k for k in range(-n, n + 1) if abs(k) < min(n, m) / 2])
    spectrum = np.zeros(m, complex)
    spectrum[harmonics] = np.fft.fft(samples)[harmonics] / n
    return np.fft.ifft(spectrum).real * m


def split_into_frames(samples, mode):
    padded = np.pad(samples, FRAME // 2, mode)
    return [padded[HOP * t : HOP * t + FRAME] for t in range(len(samples) // HOP + 1)]


@cache
def mel_weights():
    mels = np.linspace(0, 15 + 27 * math.log(11.025, 6.4), 130)
    edges = [
        200 * mel / 3 if mel < 15 else 1000 * 6.4 ** ((mel - 15) / 27) for mel in mels
    ]
    rising = np.array(
        [(FFT_FREQUENCIES - edges[b]) / (edges[b + 1] - edges[b]) for b in range(128)]
    )
    falling = np.array(
        [
            (edges[b + 2] - FFT_FREQUENCIES) / (edges[b + 2] - edges[b + 1])
            for b in range(128)
        ]
    )
    return np.minimum(rising, falling).clip(0) * [
        [2 / (edges[b + 2] - edges[b])] for b in range(128)
    ]


def estimate_tuning(spectra):
    peaks = []
    for power in spectra**2:
        for k in np.flatnonzero(
            (FFT_FREQUENCIES >= 150)
            & (FFT_FREQUENCIES < 4000)
            & (power > power.max() / 10)
        ):
            if power[k] > power[k - 1] and power[k] >= power[k + 1]:
                slope = (power[k + 1] - power[k - 1]) / 2
                shift = slope / (2 * power[k] - power[k - 1] - power[k + 1])
                peaks.append(((k + shift) * RATE / FRAME, power[k] + slope * shift / 2))
    if not peaks:
        return 0.0
    median = np.median([strength for _, strength in peaks])
    offsets = [
        (12 * math.log2(hz / 440) + 0.5) % 1 - 0.5
        for hz, strength in peaks
        if strength >= median
    ]
    counts, edges = np.histogram(offsets, np.linspace(-0.5, 0.5, 101))
    return float(edges[counts.argmax()])


def compute_mean_chroma(spectra, tuning):
    semitones = 12 * np.log2(FFT_FREQUENCIES[1:] / 27.5) - tuning
    semitones = np.array([semitones[0] - 18, *semitones])
    bin_widths = np.array([*np.maximum(1, semitones[1:] - semitones[:-1]), 1])
    raw_weights = np.array(
        [
            np.exp(-2 * (((semitones - c - 3 + 6) % 12 - 6) / bin_widths) ** 2)
            for c in range(12)
        ]
    )
    weights = (
        raw_weights
        / np.sqrt((raw_weights**2).sum(axis=0))
        * np.exp(-((semitones / 12 - 5) ** 2) / 8)
    )
    chromagram = [weights @ spectrum**2 for spectrum in spectra]
    return np.mean(
        [row / row.max() if row.any() else row for row in chromagram], axis=0
    )


def compute_tempogram(envelope, window):
    padded = np.pad(np.asarray(envelope, float), window // 2, "linear_ramp")
    rows = []
    for t in range(len(envelope)):
        windowed = padded[t : t + window] * hann_window(window)
        autocorr = np.correlate(windowed, windowed, "full")[window - 1 :]
        rows.append(autocorr / autocorr[0] if autocorr[0] else autocorr)
    return np.array(rows)


def tempo_of(envelope):
    mean_tempogram = compute_tempogram(envelope, 344).mean(axis=0)
    bpm = {lag: 60 * RATE / (HOP * lag) for lag in range(9, 344)}
    return bpm[
        max(
            bpm,
            key=lambda lag: math.log(1 + 1e6 * mean_tempogram[lag])
            - 0.5 * math.log2(bpm[lag] / 120) ** 2,
        )
    ]


def compute_tempo_variation(envelope):
    return float(compute_tempogram(envelope, 384).std())


def detect_onsets(envelope: dict[int, float]) -> list[int]:
    """Return the onset frames of an envelope keyed by frame index."""
    low = min(envelope.values())
    high = max(envelope.values())
    scaled = (
        {t: (value - low) / (high - low) for t, value in envelope.items()}
        if high > low
        else {}
    )
    onsets = []
    for t in sorted(scaled):
        window = [scaled[i] for i in range(t - 4, t + 5) if i in scaled]
        if (
            scaled[t] >= scaled.get(t - 1, 0)
            and scaled[t] >= sum(window) / len(window) + 0.07
            and onsets[-1:] != [t - 1]
        ):
            onsets.append(t)
    return onsets


@cache
def describe(content):
    """Return all metadata and descriptors for a file, keyed by column name, or None if it is unreadable."""
    if not (decoded := read_wav(content)):
        return None
    metadata, native_samples = decoded
    y = resample_to_standard_rate(native_samples, metadata["native_rate"])
    spectra = np.array(
        [
            np.abs(np.fft.fft(frame * hann_window(FRAME))[: len(FFT_FREQUENCIES)])
            for frame in split_into_frames(y, "constant")
        ]
    )
    centroids = [
        (FFT_FREQUENCIES * s).sum() / s.sum() if s.any() else 0.0 for s in spectra
    ]
    mel_db = np.array(
        [10 * np.log10(np.maximum(1e-10, mel_weights() @ s**2)) for s in spectra]
    )
    mel_db = mel_db.clip(mel_db.max() - 80)
    envelope = [
        0.0 if t < 3 else (mel_db[t - 2] - mel_db[t - 3]).clip(0).mean()
        for t in range(len(spectra))
    ]
    series = {
        "spectral_centroid": centroids,
        "bandwidth": [
            (
                math.sqrt((s * (FFT_FREQUENCIES - c) ** 2).sum() / s.sum())
                if s.any()
                else 0.0
            )
            for s, c in zip(spectra, centroids)
        ],
        "zero_crossing_rate": [
            ((f[1:] < -1e-10) != (f[:-1] < -1e-10)).sum() / FRAME
            for f in split_into_frames(y, "edge")
        ],
        "rms": [
            math.sqrt((frame**2).mean()) for frame in split_into_frames(y, "constant")
        ],
        "onset_strength": envelope,
    }
    mfccs = [
        (mel_db @ np.cos(np.pi * j * (np.arange(128) + 0.5) / 128)).mean()
        * math.sqrt((2 if j else 1) / 128)
        for j in range(13)
    ]
    tuning = estimate_tuning(spectra)
    onsets = detect_onsets(dict(enumerate(envelope)))
    mean_chroma = compute_mean_chroma(spectra, tuning)
    return {
        **metadata,
        **{
            name: np.mean(series[name])
            for name in ("spectral_centroid", "bandwidth", "zero_crossing_rate")
        },
        **{f"mfcc{j + 1}": value for j, value in enumerate(mfccs)},
        **{f"pitch{c}": value for c, value in enumerate(mean_chroma)},
        "sample_rate": RATE,
        "n_samples": len(y),
        "duration": len(y) / RATE,
        "mean_abs": np.abs(y).mean(),
        "min_sample": y.min(),
        "max_sample": y.max(),
        "n_frames": len(spectra),
        "rmse": np.mean(series["rms"]),
        "beat_strength": np.mean(envelope),
        "tuning": tuning,
        "chroma": mean_chroma.mean(),
        "tempo": tempo_of(envelope),
        "tempo_variation": compute_tempo_variation(envelope),
        "n_onsets": len(onsets),
        "onset_density": len(onsets) / (len(y) / RATE),
        "samples": y,
        "series": series,
        "onsets": onsets,
        "mean_db": mel_db.mean(axis=0),
    }


def is_clip_path(path):
    return path.count("/") == 1 and not path.startswith("/") and path.endswith(".wav")


def build_feature_table(versions: list[dict], columns: list[str]) -> list[dict]:
    """Build feature rows from the latest version of each path. Corpus files have no ``upload_id``."""
    latest_by_path = {
        row["path"]: row
        for row in sorted(
            versions,
            key=lambda row: (row["modification_time"], row.get("upload_id", -math.inf)),
        )
    }
    rows = []
    for path, version in latest_by_path.items():
        if is_clip_path(path) and (features := describe(version["content"])):
            record = {
                **features,
                **dict(zip(("genre", "filename"), path.split("/"))),
                "upload_id": version.get("upload_id"),
            }
            rows.append({name: record[name] for name in columns})
    return rows
