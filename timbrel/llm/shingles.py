"""Word shingling, and a prefilter that selects candidate sets for the similarity join.

Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than the shingle size produces
one shingle, and a text with no words produces none. Shingles and shingle sets are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import (
    flatten_lists,
    to_list_column,
    sizes_to_offsets,
    run_bounds,
    concat_ranges,
    iter_text_blocks,
)
from timbrel.llm.documents import (
    KEY_TYPE,
    doc_id,
    document_key,
    fetch_texts,
    text_or_empty,
)
from timbrel.llm.words import deduplicate_per_row, mix64, split_words
from timbrel.llm.workspace import Workspace

# The prefilter samples this multiple of the largest fraction of exclusive shingles a set can have and still match.
PREFILTER_MARGIN = 1.75
PREFILTER_BUCKET_SHINGLES = 2**20
MULTIPLE_OWNERS = 0


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the offsets that delimit each text."""
    words = split_words(texts, lower=True)
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    ends = np.repeat(words.bounds[1:], counts)
    shingles = np.zeros(len(starts), np.int64)
    for offset in range(shingle_words):
        shingles = mix64(
            shingles
            + words.hashes.take(starts + offset, mode="clip") * (starts + offset < ends)
        )
    return deduplicate_per_row(shingles, sizes_to_offsets(counts))


def _compute_set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_intdigest(shingles[start:stop])
        for start, stop in pairwise(bounds.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def fingerprint_shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and ``doc`` with the ``set_id`` and ``size`` of its shingle set."""

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, bounds = build_shingle_sets(block["text"], shingle_words)
            with_ids = block.drop_columns("text").append_column(
                "set_id", pa.array(_compute_set_ids(shingles, bounds))
            )
            yield with_ids.append_column("size", pa.array(np.diff(bounds)))

    texts = documents.select(doc_id(), document_key(), text_or_empty())
    return texts.mapInArrow(
        add_fingerprints, f"doc_id long, doc {KEY_TYPE}, set_id long, size long"
    )


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingles with the id of the set containing each, or ``MULTIPLE_OWNERS`` if shared."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    run_starts = run_bounds(shingles)[:-1]
    min_owners = np.minimum.reduceat(owners, run_starts)
    max_owners = np.maximum.reduceat(owners, run_starts)
    return shingles[run_starts], np.where(
        min_owners == max_owners, min_owners, MULTIPLE_OWNERS
    )


def _partition_shingles(
    batches: Iterable[pa.RecordBatch], shingle_words: int, highest: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the shingles with a hash up to ``highest`` and pack them into one row per hash range bucket."""

    def pack_buckets(buffer: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        shingles, owners = _find_shingle_owners(*map(np.concatenate, zip(*buffer)))
        bucket = ((shingles >> 1) // (highest // 2 // buckets + 1)).view(np.int64)
        bounds = run_bounds(bucket)
        columns = [
            bucket[bounds[:-1]],
            to_list_column(shingles.astype(np.int32), bounds),
            to_list_column(owners, bounds),
        ]
        return pa.record_batch(columns, ["bucket", "shingles", "owners"])

    buffer = []
    for block in iter_text_blocks(batches):
        shingles, bounds = build_shingle_sets(block["text"], shingle_words)
        owners, in_sample = (
            np.repeat(_compute_set_ids(shingles, bounds), np.diff(bounds)),
            shingles.view(np.uint64) <= highest,
        )
        buffer.append((shingles.view(np.uint64)[in_sample], owners[in_sample]))
        if sum(len(owners) for _, owners in buffer) >= PREFILTER_BUCKET_SHINGLES:
            yield pack_buckets(buffer)
            buffer = []
    if buffer:
        yield pack_buckets(buffer)


def _count_exclusive_shingles(bucket: pa.Table, n_partitions: int) -> pa.Table:
    """Count each set's exclusive shingles in a bucket and pack the counts into one row per range of set ids."""
    _, owners = _find_shingle_owners(
        flatten_lists(bucket["shingles"])[0], flatten_lists(bucket["owners"])[0]
    )
    set_ids, counts = np.unique(owners[owners != MULTIPLE_OWNERS], return_counts=True)
    partition_ids = (set_ids >> 32) * n_partitions >> 32
    bounds = run_bounds(partition_ids)
    columns = [
        partition_ids[bounds[:-1]],
        to_list_column(set_ids, bounds),
        to_list_column(counts.astype(np.int32), bounds),
    ]
    return pa.table(columns, ["part", "set_ids", "counts"])


def _sum_exclusive_counts(part: pa.Table) -> pa.Table:
    counts = pa.table(
        {
            "set_id": flatten_lists(part["set_ids"])[0],
            "count": flatten_lists(part["counts"])[0],
        }
    )
    totals = counts.group_by("set_id", use_threads=False).aggregate([("count", "sum")])
    return totals.rename_columns({"count_sum": "private"})


def find_candidate_sets(
    documents: DataFrame,
    sets: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    workspace: Workspace,
) -> DataFrame:
    """Return ``set_id``, ``size`` and ``shingles`` for each distinct set that may match another at ``threshold``.

    ``sets`` provides a representative ``doc`` per set. A set cannot match if more than ``1 - threshold`` of its
    shingles are exclusive to it. For most sets, counting within a sampled hash range proves this; the rest remain
    candidates. The prefilter has no false negatives, since even truncated hashes can only make a shingle look shared.
    """
    sample_rate = min(1.0, PREFILTER_MARGIN * float(1 - threshold))
    buckets = (
        int(sample_rate * (sets.agg(F.sum("size")).first()[0] or 0))
        // PREFILTER_BUCKET_SHINGLES
        + 1
    )
    partition_fn = partial(
        _partition_shingles,
        shingle_words=shingle_words,
        highest=int(sample_rate * 2**64) - 1,
        buckets=buckets,
    )
    bucketed = documents.select(text_or_empty()).mapInArrow(
        partition_fn, "bucket long, shingles array<int>, owners array<long>"
    )
    partial_counts = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _count_exclusive_shingles(bucket, buckets),
        "part long, set_ids array<long>, counts array<int>",
    )
    exclusive_counts = partial_counts.groupBy("part").applyInArrow(
        _sum_exclusive_counts, "set_id long, private long"
    )
    can_match = f"(size - coalesce(private, 0)) * {threshold.denominator} >= size * {threshold.numerator}"
    candidates = (
        sets.filter("size > 0")
        .join(exclusive_counts, "set_id", "left")
        .filter(can_match)
        .select("doc", "set_id", "size")
    )

    def add_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles = to_list_column(*build_shingle_sets(block["text"], shingle_words))
            yield block.drop_columns("text").append_column("shingles", shingles)

    texts = fetch_texts(documents, workspace.store(candidates)).select(
        "set_id", "size", "text"
    )
    return texts.mapInArrow(
        add_shingles, "set_id long, size long, shingles array<long>"
    )
