"""Suffix sorting and longest previous factor (LPF) computation within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or -1. Values must be non-negative."""
    padded = np.append(values, -1)
    nearest = np.arange(len(values)) - 1
    pending = np.flatnonzero(padded[nearest] >= values)
    while len(pending):
        nearest[pending] = nearest[nearest[pending]]
        pending = pending[padded[nearest[pending]] >= values[pending]]
    return nearest


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's longest common prefix length with an earlier entry of ``starts``, and that entry's index.

    Only the first ``depth`` symbols are compared, and every suffix must be at least that long. The longest earlier
    match is always the previous or next smaller entry of the suffix array (Crochemore and Ilie, 2008).
    Suffixes with no match get length 0 and index -1.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth * data.itemsize}").ravel())
    lengths = np.zeros(len(starts), np.int64)
    sources = np.full(len(starts), -1)
    for order in (suffix_array, suffix_array[::-1]):
        neighbours = np.empty_like(order)
        neighbours[order] = np.append(order, -1)[previous_smaller_indices(order)]
        mismatches = prefixes != prefixes[neighbours]
        first_mismatch = mismatches.argmax(axis=1)
        lcp_lengths = np.where(
            mismatches[np.arange(len(starts)), first_mismatch], first_mismatch, depth
        )
        is_longer = (neighbours >= 0) & (lcp_lengths > lengths)
        lengths[is_longer], sources[is_longer] = (
            lcp_lengths[is_longer],
            neighbours[is_longer],
        )
    return lengths, sources
