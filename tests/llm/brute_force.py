"""Brute-force reference implementations of the text corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
IDENTIFIER_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_vectors(vectors: dict, threshold: float) -> dict:
    """Map each vector id to its neighbour count and component id in the cosine similarity graph."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = matrix @ matrix.T >= threshold
    roots = find_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(np.triu(adjacency, 1)).tolist())
    )
    return {
        vec_id: (int(row.sum()) - 1, roots[vec_id])
        for vec_id, row in zip(ids, adjacency)
    }


def shingles(text: str | None, size: int = 5) -> set:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets: dict, threshold_pct: int) -> list[tuple]:
    """Return the id pairs whose sets have a Jaccard similarity of at least ``threshold_pct`` percent."""
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(doc_ids, 2):
            overlaps[pair] += count
    return [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def similar_documents(
    texts: dict, threshold_pct: int = 80, shingle_size: int = 5
) -> dict:
    """Map each document id to its distinct shingle count and component id."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in find_components(
            shingle_sets, find_similar_pairs(shingle_sets, threshold_pct)
        ).items()
    }


def count_neighbours(texts: dict, threshold_pct: int = 80) -> dict:
    """Map each document id to its neighbour count in the Jaccard similarity graph."""
    pairs = find_similar_pairs(
        {doc_id: shingles(text) for doc_id, text in texts.items()}, threshold_pct
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    return {doc_id: degrees[doc_id] for doc_id in texts}


def repeated_spans(texts: dict, length: int, keep_first: bool) -> dict:
    """Map each document id to the maximal byte spans covered by duplicate substrings of ``length`` bytes.

    With ``keep_first``, the first occurrence of each substring is excluded.
    """
    encoded = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    windows = {
        doc_id: [
            text[offset : offset + length] for offset in range(len(text) - length + 1)
        ]
        for doc_id, text in encoded.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    seen = set()
    spans = {}
    for doc_id, text in encoded.items():
        covered = np.zeros(len(text) + 2, bool)
        for start, window in enumerate(windows[doc_id]):
            if window in seen if keep_first else counts[window] > 1:
                covered[start + 1 : start + 1 + length] = True
            seen.add(window)
        spans[doc_id] = list(
            map(tuple, np.flatnonzero(np.diff(covered)).reshape(-1, 2).tolist())
        )
    return spans


def find_repeated_word_positions(texts: dict, length: int, keep_first: bool) -> dict:
    """Map each document id to the word positions covered by duplicate n-grams of ``length`` words.

    With ``keep_first``, the first occurrence of each n-gram is excluded.
    """
    ngram_index = {}
    covered = {doc_id: set() for doc_id in texts}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        for start in range(len(words) - length + 1):
            ngram_index.setdefault(tuple(words[start : start + length]), []).append(
                (doc_id, start)
            )
    for occurrences in (
        occurrences for occurrences in ngram_index.values() if len(occurrences) > 1
    ):
        for doc_id, start in occurrences[1:] if keep_first else occurrences:
            covered[doc_id].update(range(start, start + length))
    return {doc_id: sorted(positions) for doc_id, positions in covered.items()}


def remove_spans(data: bytes, spans) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _is_valid_identifier(kind: str, candidate: str) -> bool:
    digits = [int(character) for character in candidate if character.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if kind == "card":
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, match in matches
            if _is_valid_identifier(kind, match[0])
        ),
        key=lambda s: s[1],
    )


def best_segmentation_score(
    text: str, scores: dict[str, float], fallback: float
) -> float:
    """Return the highest total piece score of any segmentation. Out-of-vocabulary characters score ``fallback``."""
    prefixed = " " + text if text else ""
    scores = {piece.replace("▁", " "): score for piece, score in scores.items()}
    max_piece_length = max(map(len, scores))
    best_scores = [0.0]
    for end in range(1, len(prefixed) + 1):
        starts = range(max(0, end - max_piece_length), end)
        candidates = [
            best_scores[start] + scores.get(prefixed[start:end], -math.inf)
            for start in starts
        ]
        best_scores.append(
            max(
                candidates
                if prefixed[end - 1] in scores
                else [*candidates, best_scores[-1] + fallback]
            )
        )
    return best_scores[-1]
