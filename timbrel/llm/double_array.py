"""A double-array trie of byte strings (Aoe, 1989), with search vectorised over start positions."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

ALPHABET_SIZE = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """State ``s`` transitions to ``t = base[s] + byte`` if ``check[t] == s``. Non-terminal states have ``value`` -1."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build the trie breadth-first, giving each state the first base offset with a free slot for every child."""
        occupied = bytearray([1] * ALPHABET_SIZE + [0] * 2 * ALPHABET_SIZE)
        first_free = ALPHABET_SIZE
        entries = []
        queue = deque([(0, -1, 0, sorted(values))])
        while queue:
            state, parent, depth, keys = queue.popleft()
            is_terminal = bool(keys) and len(keys[0]) == depth
            children = {
                byte: list(group)
                for byte, group in groupby(keys[is_terminal:], lambda key: key[depth])
            }
            min_byte = min(children, default=0)
            first_free = occupied.find(0, first_free)
            offset = first_free - min_byte
            while any(occupied[offset + byte] for byte in children):
                offset = occupied.find(0, offset + min_byte + 1) - min_byte
            occupied.extend(bytes(max(0, offset + 3 * ALPHABET_SIZE - len(occupied))))
            for byte, group in children.items():
                occupied[offset + byte] = 1
                queue.append((offset + byte, state, depth + 1, group))
            entries.append(
                (state, offset, parent, values[keys[0]] if is_terminal else -1)
            )
        states, *columns = np.array(entries).T
        arrays = np.full((3, len(occupied)), -1, np.int32)
        arrays[:, states] = columns
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of all keys found in ``data``, shortest keys first.

        A match starting at ``i`` must end at or before ``limits[i]``.
        """
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        depth = 0
        while len(starts):
            next_states = self.base.take(states) + data.take(
                starts + depth, mode="clip"
            )
            active = np.flatnonzero(
                (self.check.take(next_states) == states)
                & (starts + depth < limits.take(starts))
            )
            starts = starts.take(active)
            states = next_states.take(active)
            depth = depth + 1
            values = self.value.take(states)
            matched = np.flatnonzero(values >= 0)
            yield starts.take(matched), values.take(matched)
