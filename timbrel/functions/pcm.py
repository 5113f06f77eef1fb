"""Lazy decoding of PCM bytes into a mono waveform."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Waveform(NamedTuple):
    """A sample count and a ``read(start, stop)`` function that returns the samples in that range."""

    length: int
    read: Callable[[int, int], np.ndarray]


def waveform_from_samples(samples: np.ndarray) -> Waveform:
    """Wrap an in-memory sample array in a `Waveform`."""
    return Waveform(len(samples), lambda start, stop: samples[start:stop])


def decode(
    content, data_offset: int, channels: int, bits: int, native_samples: int
) -> Waveform:
    """Return a lazily decoded waveform, scaled to [-1, 1] and downmixed to mono by averaging the channels."""
    block_align = channels * bits // 8

    def read(start: int, stop: int) -> np.ndarray:
        raw = np.frombuffer(
            content,
            np.uint8,
            (stop - start) * block_align,
            data_offset + start * block_align,
        )
        if bits == 8:
            samples = raw.astype(np.int16) - 128
        elif bits == 24:
            samples = (
                np.pad(raw.reshape(-1, 3), ((0, 0), (1, 0))).view("<i4").ravel() >> 8
            )
        else:
            samples = raw.view(f"<i{bits // 8}")
        channel_sum = (
            samples
            if channels == 1
            else np.einsum("ij->i", samples.reshape(-1, channels), dtype=float)
        )
        return channel_sum / (channels * 2.0 ** (bits - 1))

    return Waveform(native_samples, read)
