"""Patience diff: align two sequences using the items that occur exactly once in each as anchors."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence


def _find_unique_positions(items: Sequence[Hashable], start: int, stop: int) -> dict:
    counts = Counter(items[start:stop])
    return {items[pos]: pos for pos in range(start, stop) if counts[items[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, nodes = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        nodes[pile : pile + 1] = [(pair, nodes[pile - 1] if pile else None)]
        pile_tops[pile : pile + 1] = [pair[1]]
    subsequence = []
    node = nodes[-1] if nodes else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def find_matching_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int, int]]:
    """Return the matching blocks in order as ``(left_start, right_start, length)`` tuples.

    The common prefix and suffix of a range are matched first. Between them, the longest common subsequence of items
    that are unique on both sides provides the anchors, and the gaps around the anchors are aligned in the same way.
    """
    matches = []
    ranges = [(0, len(left), 0, len(right))]
    while ranges:
        i, left_stop, j, right_stop = ranges.pop()
        while i < left_stop and j < right_stop and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_stop
            and j < right_stop
            and left[left_stop - 1] == right[right_stop - 1]
        ):
            left_stop = left_stop - 1
            right_stop = right_stop - 1
            matches.append((left_stop, right_stop))
        if i == left_stop or j == right_stop:
            continue
        left_pos, right_pos = _find_unique_positions(
            left, i, left_stop
        ), _find_unique_positions(right, j, right_stop)
        if anchors := _longest_increasing_subsequence(
            [
                (pos, right_pos[item])
                for item, pos in left_pos.items()
                if item in right_pos
            ]
        ):
            matches += anchors
            gaps = zip([(i - 1, j - 1), *anchors], [*anchors, (left_stop, right_stop)])
            ranges += [
                (before[0] + 1, after[0], before[1] + 1, after[1])
                for before, after in gaps
            ]
    blocks = []
    for i, j in sorted(matches):
        if blocks and i - blocks[-1][0] == j - blocks[-1][1] == blocks[-1][2]:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks
