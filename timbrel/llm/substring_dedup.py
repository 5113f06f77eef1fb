"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

Each text is treated as a sequence of *symbols*: bytes, or words when detecting repeated passages. A suffix whose LPF
reaches ``length`` starts a duplicate, and the factor's source starts an earlier occurrence. A corpus has too many
suffixes to sort on one machine, so they are partitioned first:

1. A suffix's *window* is its first ``length`` symbols, and its *anchor* (minimizer) is the substring of the window
   with the smallest hash. Equal windows have equal anchors, so each anchor's suffixes can be sorted independently.
   Adjacent suffixes usually share an anchor and are shuffled together as one *piece*.
2. An anchor that occurs once cannot be part of a duplicate. This filters out most text before it is shuffled.
3. Identical pieces have identical windows, so only the first is sorted and the rest are marked as duplicates.
   This prevents heavily duplicated text from skewing a single task.
4. Tasks compute the suffix array and LPF of the remaining pieces, grouped by anchor.
5. An anchor with too many distinct pieces is repartitioned using longer anchors. In the last round the anchor is the
   whole window, so all its pieces are identical.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbrel.llm.batches import (
    slice_by_size,
    flatten_bytes,
    to_list_column,
    sizes_to_offsets,
    run_bounds,
    concat_ranges,
    iter_text_blocks,
    rebatch_by_group,
)
from timbrel.llm.documents import (
    KEY_TYPE,
    join_annotations,
    document_key,
    fetch_texts,
    unpack_rows,
    text_or_empty,
)
from timbrel.llm.suffixes import longest_previous_factors
from timbrel.llm.words import mix64, split_words
from timbrel.llm.workspace import Workspace
from timbrel.runtime import cpu_partition_count
from timbrel.sources.storage import materialize

# Number of candidate anchors per window in each partitioning round.
ANCHOR_CHOICES = (256, 16, 1)
SCAN_STEP = 2**16
SORT_STEP_BYTES = 2**22
HASH_BASE = 0x9E3779B97F4A7C15
PIECE_SCHEMA = f"doc {KEY_TYPE}, start long, suffixes long, repeats long, anchor long, content long"
SPAN_SCHEMA = f"doc {KEY_TYPE}, start long, end long, later boolean"


class _AnchorFinder:
    """Finds the anchors of up to ``SCAN_STEP`` consecutive windows using a rolling hash."""

    def __init__(self, length: int, choices: int):
        self.choices = choices
        self.anchor_length = length - choices + 1
        self.places = np.arange(SCAN_STEP + length)
        self.place_mask = (1 << len(self.places).bit_length()) - 1
        self.powers, self.inverses = (
            np.cumprod(np.full(len(self.places), base, np.uint64))
            for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
        )

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all substring hashes and the position of each window's minimum hash (leftmost on ties)."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        count = len(data) - self.anchor_length + 1
        hashes = mix64(
            (prefix_sums[self.anchor_length :] - prefix_sums[:count])
            * self.inverses[:count]
        )
        minima = hashes & ~self.place_mask | self.places[:count]
        covered = 1
        while covered < self.choices:
            step = min(covered, self.choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return hashes, minima & self.place_mask


def _encode_symbols(texts: pa.Array, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the texts' bytes or word hashes, and the offset of each text in it."""
    if not by_words:
        return flatten_bytes(texts)
    words = split_words(texts, lower=False)
    return words.hashes.view(np.uint64), words.bounds


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], length: int, by_words: bool, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces, run-length encoding consecutive identical ones (periodic text) in ``repeats``."""
    find_anchors = _AnchorFinder(length, choices)
    for batch in iter_text_blocks(batches):
        data, offsets = _encode_symbols(batch["text"], by_words)
        piece_arrays = []
        for origin in range(0, len(data) - length + 1, SCAN_STEP):
            chunk = data[origin : origin + SCAN_STEP + length - 1]
            hashes, positions = find_anchors(chunk)
            bounds = run_bounds(positions)
            positions = positions[bounds[:-1]]
            rows = np.searchsorted(offsets, origin + positions, "right") - 1
            starts = np.maximum(bounds[:-1], offsets[rows] - origin)
            ends = np.minimum(bounds[1:] + length - 1, offsets[rows + 1] - origin)
            rows, starts, ends, positions = np.stack([rows, starts, ends, positions])[
                :, ends - starts >= length
            ]
            text = memoryview(chunk)
            digests = [
                xxhash.xxh3_64_intdigest(text[a:b])
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            content_hashes = np.array(digests, np.uint64).view(np.int64)
            run_offsets = run_bounds(rows, content_hashes)
            pieces = np.stack(
                [
                    rows,
                    origin + starts - offsets[rows],
                    ends - starts,
                    hashes[positions],
                    content_hashes,
                ]
            )
            piece_arrays.append(
                np.vstack([pieces[:, run_offsets[:-1]], np.diff(run_offsets)])
            )
        if piece_arrays:
            rows, starts, sizes, anchors, content_hashes, repeats = np.concatenate(
                piece_arrays, axis=1
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows),
                    "start": batch["start"].to_numpy()[rows] + starts,
                    "suffixes": sizes - length + 1,
                    "repeats": repeats,
                    "anchor": anchors,
                    "content": content_hashes,
                }
            )


def _match_suffixes(
    batches: Iterable[pa.RecordBatch], length: int, by_words: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in the pieces. Input must be sorted by anchor, then by corpus position."""
    for pieces, bounds in rebatch_by_group(batches, "anchor"):
        data, offsets = _encode_symbols(pieces["text"], by_words)
        counts = np.diff(offsets) - length + 1
        origins = pieces["start"].to_numpy() - offsets[:-1]
        for chunk in slice_by_size(
            np.diff(sizes_to_offsets(counts)[bounds]) * length * data.itemsize,
            SORT_STEP_BYTES,
        ):
            indices = np.arange(bounds[chunk.start], bounds[chunk.stop])
            starts = concat_ranges(offsets[indices], counts[indices])
            rows = np.repeat(indices, counts[indices])
            lengths, sources = longest_previous_factors(data, starts, length)
            is_later_copy = lengths == length
            is_repeated = is_later_copy.copy()
            is_repeated[sources[is_later_copy]] = True
            runs = run_bounds(rows, is_repeated, is_later_copy)
            first, last = np.stack([runs[:-1], runs[1:] - 1])[:, is_repeated[runs[:-1]]]
            yield pa.record_batch(
                {
                    "doc": pieces["doc"].take(rows[first]),
                    "start": origins[rows[first]] + starts[first],
                    "end": origins[rows[first]] + starts[last] + length,
                    "later": is_later_copy[first],
                }
            )


def _deduplicate_pieces(
    pieces: DataFrame, length: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicated pieces, and the first occurrences of distinct pieces that share an anchor."""
    repeated_anchors = (
        pieces.groupBy("anchor")
        .agg(F.sum("repeats").alias("copies"))
        .filter("copies > 1")
        .select("anchor")
    )
    candidates = workspace.store(
        workspace.lookup(pieces, repeated_anchors, "anchor", "semi")
    )
    distinct_pieces = workspace.store(
        candidates.groupBy("anchor", "content").agg(
            F.sum("repeats").alias("copies"),
            F.min(F.struct("doc", "start", "suffixes")).alias("first"),
        )
    )
    duplicates = distinct_pieces.filter("copies > 1")
    first_spans = duplicates.select("first.*").selectExpr(
        "doc", "start", f"start + suffixes + {length - 1} AS end", "false AS later"
    )
    later_spans = candidates.join(duplicates, ["anchor", "content"]).selectExpr(
        "doc",
        "if(doc = first.doc AND start = first.start, start + suffixes, start) AS start",
        f"start + repeats * suffixes + {length - 1} AS end",
        "true AS later",
    )
    shared_anchors = (
        distinct_pieces.groupBy("anchor")
        .agg(F.count("*").alias("rivals"))
        .filter("rivals > 1")
    )
    unresolved = workspace.lookup(
        distinct_pieces.select("anchor", "first.*"), shared_anchors, "anchor"
    )
    return first_spans.union(later_spans.filter(f"end - start >= {length}")), unresolved


def _add_word_offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a ``places`` column with the byte offset of each word, followed by the text's byte length."""
    for block in iter_text_blocks(batches):
        words, (_, offsets) = split_words(block["text"], lower=False), flatten_bytes(
            block["text"]
        )
        word_offsets = np.insert(words.starts, words.bounds[1:], np.diff(offsets))
        yield block.append_column(
            "places",
            to_list_column(word_offsets, words.bounds + np.arange(len(offsets))),
        )


def _with_piece_bytes(
    pieces: DataFrame,
    documents: DataFrame,
    length: int,
    by_words: bool,
    workspace: Workspace,
) -> DataFrame:
    pieces_by_doc = pieces.groupBy("doc").agg(
        F.collect_list(F.struct("anchor", "rivals", "start", "suffixes")).alias("all")
    )
    texts = fetch_texts(documents, workspace.store(pieces_by_doc)).withColumn(
        "text", F.col("text").cast("binary")
    )
    start = "p.start"
    end = f"p.start + p.suffixes + {length - 1}"
    if by_words:
        texts = texts.mapInArrow(
            _add_word_offsets, f"{texts.schema.toDDL()}, places array<long>"
        )
        start = f"places[int({start})]"
        end = f"places[int({end})]"
    substring_expr = f"substring(text, int({start} + 1), int({end} - {start})) AS text"
    return workspace.store(
        texts.selectExpr(
            "doc",
            f"inline(transform(all, p -> (p.anchor, p.rivals, p.start, {substring_expr})))",
        )
    )


def _find_repeated_spans(
    documents: DataFrame,
    length: int,
    by_words: bool,
    max_pieces: int,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield the spans found in each partitioning round. Together they cover every repeated window."""
    texts = documents.select(
        document_key(), F.lit(0).cast("long").alias("start"), text_or_empty()
    )
    split, match = (
        partial(func, length=length, by_words=by_words)
        for func in (_split_into_pieces, _match_suffixes)
    )
    for choices in sorted(
        {max(1, min(limit, 2 * length // 3)) for limit in ANCHOR_CHOICES}, reverse=True
    ):
        pieces = workspace.store(
            texts.mapInArrow(partial(split, choices=choices), PIECE_SCHEMA)
        )
        duplicate_spans, unresolved = _deduplicate_pieces(pieces, length, workspace)
        unresolved = _with_piece_bytes(
            unresolved, documents, length, by_words, workspace
        )
        is_skewed = (F.col("rivals") > max_pieces) & F.lit(choices > 1)
        by_anchor = unresolved.filter(~is_skewed).repartition(
            cpu_partition_count(documents.sparkSession), "anchor"
        )
        sorted_pieces = by_anchor.sortWithinPartitions("anchor", "doc", "start")
        yield duplicate_spans.union(sorted_pieces.mapInArrow(match, SPAN_SCHEMA))
        texts = unresolved.filter(is_skewed).select("doc", "start", "text")
        if texts.isEmpty():
            return


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    longest = spans.groupBy("doc", "start").agg(F.max("end").alias("end"))
    with_max_end = longest.withColumn(
        "reached",
        F.max("end").over(doc_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    runs = with_max_end.withColumn(
        "run", F.count_if(F.col("start") > F.col("reached")).over(doc_window)
    )
    merged = runs.groupBy("doc", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _find_repeated_runs(
    documents: DataFrame, length: int, keep_first: bool, max_pieces: int, by_words: bool
) -> DataFrame:
    """Materialize the merged ``spans``, as symbol offsets, of each document that contains duplicates."""
    with Workspace(documents.sparkSession, "substrings") as workspace:
        spans_by_round = _find_repeated_spans(
            documents, length, by_words, max_pieces, workspace
        )
        spans = reduce(lambda left, right: left.union(right), spans_by_round)
        return materialize(
            _merge_spans(spans.filter("later") if keep_first else spans),
            "repeated-spans",
        )


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    max_pieces: int = 256,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs at an earlier position.

    Positions are ordered by document id, then by offset. Matches may overlap but never cross document boundaries.
    If ``keep_first`` is false, the first occurrence is removed too. ``max_pieces`` limits how much a task sorts at
    once and does not affect the result.

    Returns each input row with ``removed_spans`` (merged byte ranges, end exclusive) and ``kept_bytes``. ``text`` is
    replaced by the kept bytes, minus any partial UTF-8 characters left at span boundaries.

    A passage of many short words can be shorter than ``min_bytes``. If ``passage_words`` is set, a second pass reports
    repeated sequences of that many words, ignoring whitespace differences, in ``repeated_passages`` (merged word
    ranges in the input text, end exclusive). It also respects ``keep_first`` and does not affect what is removed.

    Null texts stay null and have no bytes, and long texts are not truncated. Null ids sort last, and ties on id are
    broken by text hash. Identical rows match each other, but none counts as the later occurrence.
    Empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    annotations = _find_repeated_runs(
        documents, min_bytes, keep_first, max_pieces, by_words=False
    )
    extra_columns = {}
    if passage_words:
        passages = _find_repeated_runs(
            documents, passage_words, keep_first, max_pieces, by_words=True
        )
        annotations = materialize(
            annotations.join(
                passages.withColumnRenamed("spans", "passages"), "doc", "full"
            ),
            "repeats",
        )
        extra_columns["repeated_passages"] = F.coalesce("passages", F.array())
    annotated = join_annotations(documents, annotations).withColumn(
        "bytes", F.expr("binary(coalesce(string(row.text), ''))")
    )
    gaps_expr = """zip_with(
        array_prepend(spans.end, 0L), array_append(spans.start, bigint(length(bytes))),
        (start, end) -> string(substring(bytes, int(start + 1), int(end - start))))"""
    valid_utf8_expr = "transform(gaps, gap -> if(is_valid_utf8(gap), gap, btrim(make_valid_utf8(gap), '�')))"
    return unpack_rows(
        annotated.withColumn("gaps", F.expr(gaps_expr)),
        text=F.expr(f"coalesce(array_join({valid_utf8_expr}, ''), string(row.text))"),
        kept_bytes=F.expr("coalesce(binary(array_join(gaps, '')), bytes)"),
        removed_spans=F.coalesce("spans", F.array()),
        **extra_columns,
    )
