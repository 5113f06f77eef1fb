"""Vectorized tokenization of text batches into word hashes, without allocating a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from timbrel.llm.batches import (
    slice_by_size,
    flatten_bytes,
    sizes_to_offsets,
    run_bounds,
    concat_ranges,
)

CODE_POINT_BITS = 21
BMP_SIZE = 2**16
# Number of symbols hashed per chunk, sized to fit in the CPU cache.
HASH_CHUNK_SIZE = 2**15
BLANK, LETTER, SIGN = range(3)


class TokenizedWords(NamedTuple):
    """Flattened words of a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``starts`` holds each word's offset within its own text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit integers, using the SplitMix64 constants."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values.view(np.int64)


def _hash_runs(
    symbols: np.ndarray,
    classes: np.ndarray,
    offsets: np.ndarray,
    stem_length: int | None = None,
) -> TokenizedWords:
    """Hash each non-blank run of one character class by summing the hashes of its (position, symbol) pairs."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    nonblank_runs = np.flatnonzero(classes[run_offsets[:-1]])
    starts = run_offsets[nonblank_runs]
    sizes = run_offsets[nonblank_runs + 1] - starts
    packed = symbols[classes != BLANK]
    word_offsets = sizes_to_offsets(sizes)
    hashes = np.empty(len(starts), np.int64)
    for chunk in slice_by_size(sizes, HASH_CHUNK_SIZE):
        positions = concat_ranges(0, sizes[chunk])
        mixed = mix64(
            positions << CODE_POINT_BITS
            | packed[word_offsets[chunk.start] : word_offsets[chunk.stop]]
        )
        hashes[chunk] = np.add.reduceat(
            mixed * (positions < stem_length) if stem_length else mixed,
            word_offsets[chunk] - word_offsets[chunk.start],
        )
    bounds = np.searchsorted(starts, offsets)
    return TokenizedWords(
        hashes, starts - np.repeat(offsets[:-1], np.diff(bounds)), sizes, bounds
    )


def split_words(texts: pa.Array, lower: bool) -> TokenizedWords:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters. Offsets are in bytes."""
    data, offsets = flatten_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    return _hash_runs(
        data, ((data != 0x20) & ((data < 0x09) | (data > 0x0D))).view(np.uint8), offsets
    )


class TermSplitter:
    """Splits texts into lowercased runs of Unicode letters, marks and digits. Offsets are in code points.

    If ``signs`` is true, runs of punctuation and symbols are also terms. Characters outside the Basic Multilingual
    Plane (mostly emoji) are treated as symbols.
    """

    def __init__(self, signs: bool):
        characters = [chr(code_point) for code_point in range(BMP_SIZE)]
        sign = SIGN if signs else BLANK
        classes = {"L": LETTER, "M": LETTER, "N": LETTER, "P": sign, "S": sign}
        self.kinds = np.array(
            [
                *(classes.get(unicodedata.category(c)[0], BLANK) for c in characters),
                sign,
            ],
            np.uint8,
        )
        self.to_lower = np.array(
            [*(ord(c.lower()[0]) - ord(c) for c in characters), 0], np.int32
        )

    def __call__(
        self, texts: list[str], stem_length: int | None = None
    ) -> TokenizedWords:
        """Split texts into hashed terms. If ``stem_length`` is set, only a prefix of that length is hashed."""
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        lowercased = code_points + self.to_lower.take(code_points, mode="clip")
        return _hash_runs(
            lowercased,
            self.kinds.take(code_points, mode="clip"),
            sizes_to_offsets(list(map(len, texts))),
            stem_length,
        )


def deduplicate_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the values within each row, and return them with the updated row offsets."""
    values = values.copy()
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[start:stop].sort()
    unique_indices = run_bounds(values, np.repeat(bounds[:-1], np.diff(bounds)))[:-1]
    return values[unique_indices], np.searchsorted(unique_indices, bounds)
