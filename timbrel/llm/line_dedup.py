"""Deduplicate blocks of lines by pairwise alignment of overlapping documents.

Two documents overlap if they share a line. Each document is aligned, using patience diff, with the earliest document
containing each shared line or each minimal run of shared lines long enough to form a block. Matching blocks are
removed from the later document. Every line of a duplicate block is thus compared with a candidate that has a block
containing it, and a document has at most three candidates per line, regardless of the number of duplicates. Candidate
generation and alignment shuffle only line hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timbrel.llm.batches import flatten_lists
from timbrel.llm.documents import (
    KEY_TYPE,
    join_annotations,
    document_key,
    unpack_rows,
    text_or_empty,
)
from timbrel.llm.patience import find_matching_blocks
from timbrel.llm.workspace import Workspace
from timbrel.sources.storage import materialize

LINE_WHITESPACE = " \t\v\f\r"


def _fingerprint_lines(documents: DataFrame) -> DataFrame:
    """Return the line number, hash and length of every non-blank line in each document."""
    lines = F.transform(
        F.split(text_or_empty(), "\n"),
        lambda line: F.btrim(line, F.lit(LINE_WHITESPACE)),
    )
    fingerprints = F.transform(
        lines,
        lambda line, i: F.struct(
            i.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("size"),
        ),
    )
    non_blank = F.filter(fingerprints, lambda line: line["size"] > 0)
    return documents.select(document_key(), non_blank.alias("lines")).dropDuplicates(
        ["doc"]
    )


def _filter_contiguous_lines(lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Keep lines in a contiguous run (``stretch``) whose total length (``chars``) is at least ``min_block_chars``."""
    doc_window = Window.partitionBy("doc").orderBy("place")
    run_window = Window.partitionBy("doc", "stretch")
    with_run_id = lines.withColumn(
        "stretch", F.col("place") - F.row_number().over(doc_window)
    )
    return with_run_id.withColumn("chars", F.sum("size").over(run_window)).filter(
        F.col("chars") >= min_block_chars
    )


def _hash_line_runs(lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Hash the shortest runs that reach ``min_block_chars`` starting or ending at each line, skipping one-line runs.

    Both directions are needed, since a single direction would miss short lines at the far end of a block.
    """
    run_window = Window.partitionBy("doc", "stretch")
    max_offset = max(min_block_chars - 1, 0)
    with_offsets = _filter_contiguous_lines(lines, min_block_chars).withColumn(
        "stop", F.sum("size").over(run_window.orderBy("place"))
    )
    with_runs = with_offsets.withColumn(
        "start", F.col("stop") - F.col("size")
    ).withColumns(
        {
            "onward": F.collect_list("hash").over(
                run_window.orderBy("start").rangeBetween(0, max_offset)
            ),
            "backward": F.collect_list("hash").over(
                run_window.orderBy("stop").rangeBetween(-max_offset, 0)
            ),
        }
    )
    forward = F.when(
        F.col("chars") - F.col("start") >= min_block_chars, F.col("onward")
    )
    backward = F.when(F.col("stop") >= min_block_chars, F.col("backward"))
    runs = with_runs.select(
        "doc", F.explode(F.array(forward, backward)).alias("run")
    ).filter("size(run) > 1")
    return runs.select("doc", F.xxhash64("run").alias("hash")).distinct()


def _find_first_doc_per_hash(doc_hashes: DataFrame) -> DataFrame:
    """Return the first ``doc``, aliased as ``earlier``, for each ``hash`` that occurs in multiple documents."""
    hash_counts = doc_hashes.groupBy("hash").agg(
        F.count("*").alias("holders"), F.min("doc").alias("earlier")
    )
    return hash_counts.filter("holders > 1").drop("holders")


def _find_candidate_pairs(
    fingerprints: DataFrame, min_block_chars: int, workspace: Workspace
) -> DataFrame:
    """Return ``(doc, earlier)`` pairs of documents that may share a block."""
    lines = fingerprints.select(
        "doc", F.posexplode("lines").alias("place", "line")
    ).select("doc", "place", "line.*")
    doc_hashes = fingerprints.select(
        "doc", F.explode(F.array_distinct("lines.hash")).alias("hash")
    )
    shared_lines = workspace.store(
        workspace.lookup(lines, _find_first_doc_per_hash(doc_hashes), "hash")
    )
    runs = workspace.store(_hash_line_runs(shared_lines, min_block_chars))
    line_matches = _filter_contiguous_lines(
        shared_lines.filter("earlier < doc"), min_block_chars
    )
    run_matches = workspace.lookup(runs, _find_first_doc_per_hash(runs), "hash").filter(
        "earlier < doc"
    )
    return (
        line_matches.select("doc", "earlier")
        .union(run_matches.select("doc", "earlier"))
        .distinct()
    )


def _align_pairs(
    batches: Iterable[pa.RecordBatch], min_block_chars: int
) -> Iterator[pa.RecordBatch]:
    """Align each candidate pair and yield the first and last line of matching blocks that reach ``min_block_chars``."""
    for pairs in batches:
        (hashes, offsets), (ref_hashes, ref_offsets) = flatten_lists(
            pairs["hash"]
        ), flatten_lists(pairs["earlier_hashes"])
        line_numbers = flatten_lists(pairs["number"])[0]
        sizes = flatten_lists(pairs["size"])[0]
        blocks = []
        for i in range(len(pairs)):
            sequences = (
                hashes[offsets[i] : offsets[i + 1]].tolist(),
                ref_hashes[ref_offsets[i] : ref_offsets[i + 1]].tolist(),
            )
            for start, _, length in find_matching_blocks(*sequences):
                block_start = offsets[i] + start
                if sizes[block_start : block_start + length].sum() >= min_block_chars:
                    blocks.append(
                        (
                            i,
                            line_numbers[block_start],
                            line_numbers[block_start + length - 1],
                        )
                    )
        row_indices, first_lines, last_lines = (
            np.array(blocks, np.int32).reshape(-1, 3).T
        )
        yield pa.record_batch(
            {
                "doc": pairs["doc"].take(row_indices),
                "first": first_lines,
                "last": last_lines,
            }
        )


def remove_duplicate_lines(
    documents: DataFrame, min_block_chars: int = 100
) -> DataFrame:
    """Remove blocks of lines that a document shares with an overlapping document that has a smaller id.

    Lines are trimmed before comparison. Blank lines neither match nor split a block, and are removed if they fall
    inside one. A block must contain at least ``min_block_chars`` characters, so incidental matches such as a heading
    or licence line are kept. A line's document frequency and where it first appeared do not affect the result.

    Returns each input row with its remaining ``text`` and ``removed_lines``, the zero-based deleted line numbers.

    Null and empty texts are unchanged, and texts are aligned in full regardless of length. Null ids sort last, and
    ties on id are broken by text hash. Duplicate rows are treated as one document and get the same result. Empty
    input produces empty output.
    """
    with Workspace(documents.sparkSession, "lines") as workspace:
        fingerprints = workspace.store(_fingerprint_lines(documents))
        candidates = _find_candidate_pairs(
            fingerprints, min_block_chars, workspace
        ).join(fingerprints, "doc")
        pairs = candidates.join(
            fingerprints.selectExpr("doc AS earlier", "lines.hash AS earlier_hashes"),
            "earlier",
        )
        blocks = pairs.select(
            "doc", "lines.hash", "lines.number", "lines.size", "earlier_hashes"
        ).mapInArrow(
            partial(_align_pairs, min_block_chars=min_block_chars),
            f"doc {KEY_TYPE}, first int, last int",
        )
        line_numbers = F.sort_array(
            F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last"))))
        )
        removed = materialize(
            blocks.groupBy("doc").agg(line_numbers.alias("removed")), "copied-lines"
        )
    lines = F.when(
        F.isnotnull("removed"), F.split(F.col("row.text").cast("string"), "\n")
    )
    remaining = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return unpack_rows(
        join_annotations(documents, removed).withColumn("lines", lines),
        text=F.coalesce(
            F.array_join(F.expr(remaining), "\n"), F.col("row.text").cast("string")
        ),
        removed_lines=F.coalesce("removed", F.array()),
    )
