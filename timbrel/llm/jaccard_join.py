"""Exact Jaccard similarity self-join on shingle sets using the size-aware algorithm (Deng, Tao and Li, 2018).

Shingles are sorted by ascending frequency, so two similar sets must overlap in their *prefixes*:

- Small sets enumerate the two-shingle subsets of their prefix and are matched through each subset's posting list.
- Large sets would produce too many subsets, so they are matched through single-shingle posting lists.
- The size boundary between the two is chosen to minimise the total estimated cost.

The join returns connected components, so it does not need to enumerate every pair. The sets in a posting list are
first compared with a single pivot, which connects a cluster of near-duplicates in linear time. Lists that still span
multiple components are then scanned in tiles of bounded size, skipping only pairs within their largest component.

To count each document's links, all posting lists are scanned in tiles, again without materialising pairs as rows.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import accumulate, batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import flatten_lists, concat_ranges, rebatch_by_group
from timbrel.llm.components import EDGE_SCHEMA, connected_components, contract_edges
from timbrel.llm.documents import join_annotations
from timbrel.llm.shingles import fingerprint_shingle_sets, find_candidate_sets
from timbrel.llm.workspace import Workspace
from timbrel.runtime import cpu_partition_count
from timbrel.sources.storage import materialize

# Approximate cost of shuffling one posting, relative to scanning one within a task.
ENTRY_COST = 500
SIZE_CLASSES_PER_OCTAVE = 4
BLOCK_SHINGLES = 2**16
# Number of probe sets whose edges a task buffers before contracting them.
PROBE_BATCH_SIZE = 256


def _sort_shingles_by_frequency(
    sets: DataFrame, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return each set's ``shared`` shingles (rarest first), ``prefix`` length and prefix frequency sum ``holders``."""
    shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    ranked = (
        workspace.lookup(shingles, frequencies, "shingle")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
    )
    min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
    return ranked.selectExpr(
        "set_id",
        "size",
        "ranked.shingle AS shared",
        f"int(greatest(size(ranked) - {min_overlap} + 1, 0)) AS prefix",
        "aggregate(slice(ranked.holders, 1, prefix), 0L, (total, holders) -> total + holders) AS holders",
    ).filter("prefix > 0")


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the minimum size of a large set, chosen to minimise the combined enumeration and scan cost."""
    costs = sets.groupBy(F.floor(F.log2("size") * SIZE_CLASSES_PER_OCTAVE)).agg(
        F.max("size").alias("largest"),
        F.expr(f"sum({ENTRY_COST}D * prefix * (prefix + 1) / 2) AS enumerating"),
        F.expr(f"sum({ENTRY_COST}D * prefix + holders) AS scanning"),
    )
    size_classes = sorted(costs.collect(), key=lambda row: row.largest)
    extra_costs = accumulate(
        (row.enumerating - row.scanning for row in size_classes), initial=0.0
    )
    return min(zip(extra_costs, [0, *(row.largest + 1 for row in size_classes)]))[1]


def _build_postings(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Build each set's postings, where ``share`` is the maximum overlap with a set first matched in that list.

    Small sets that could match a large set are also added to the single-shingle posting lists.
    """
    pair_keys = """flatten(transform(slice(shared, 1, prefix), (one, at) ->
        transform(slice(shared, at + 2, prefix - at), other -> (xxhash64(one, other) AS list_id, at AS skipped))))"""
    single_keys = "transform(slice(shared, 1, prefix), (one, at) -> (one AS list_id, at AS skipped))"
    can_match_large = (
        f"size * {threshold.denominator} >= {boundary * threshold.numerator}"
    )
    index_keys = f"concat(if(size < {boundary}, {pair_keys}, array()), if({can_match_large}, {single_keys}, array()))"
    postings = sets.selectExpr(
        "set_id", "size", "size(shared) AS n_shared", f"inline({index_keys})"
    )
    return postings.selectExpr(
        "list_id", "set_id", "size", "n_shared - skipped AS share"
    )


def _meets_threshold(overlap: str, total_size: str, threshold: Fraction) -> str:
    """Build a SQL predicate that checks the Jaccard threshold given two sets' overlap and combined size."""
    return f"{overlap} * {threshold.numerator + threshold.denominator}L >= ({total_size}) * {threshold.numerator}"


def _find_pivot_links(
    postings: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    pairs = postings.filter("set_id != pivot").select("set_id", "pivot").distinct()
    pivots = sets.selectExpr(
        "set_id AS pivot", "size AS pivot_size", "shared AS pivot_shared"
    )
    is_similar = _meets_threshold(
        "size(array_intersect(shared, pivot_shared))", "size + pivot_size", threshold
    )
    return (
        pairs.join(sets, "set_id")
        .join(pivots, "pivot")
        .filter(is_similar)
        .select("set_id", "pivot")
    )


def _find_unresolved_postings(
    postings: DataFrame, components: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return non-pivot postings that span multiple components per list; ``stray`` flags those outside the largest."""
    non_pivot = postings.filter("set_id != pivot AND members > 2").join(
        components.toDF("set_id", "root"), "set_id", "left"
    )
    non_pivot = workspace.store(
        non_pivot.selectExpr(
            "list_id", "set_id", "members", "coalesce(root, set_id) AS root"
        )
    )
    counts = non_pivot.groupBy("list_id", "root").count().groupBy("list_id")
    list_stats = counts.agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("parts"),
    )
    unresolved = workspace.lookup(non_pivot, list_stats.filter("parts > 1"), "list_id")
    return workspace.store(
        unresolved.selectExpr(
            "list_id", "set_id", "members", "root != largest AS stray"
        )
    )


def _assign_tiles(
    postings: DataFrame, sets: DataFrame, block_shingles: int, workspace: Workspace
) -> DataFrame:
    """Partition sets into blocks and replicate each set to one tile per block containing an unchecked candidate.

    Sets with the same longest posting list are co-located, so even a set with many candidates goes to few tiles.
    """
    block_keys = postings.groupBy("set_id").agg(
        F.xxhash64(F.max(F.struct("members", "list_id", "stray"))).alias("home")
    )
    block_keys = workspace.store(
        block_keys.join(sets.select("set_id", "size"), "set_id")
    )
    block_counts = block_keys.groupBy("home").agg(
        F.ceil(F.sum("size") / block_shingles).alias("blocks")
    )
    blocks = workspace.lookup(block_keys, block_counts, "home").selectExpr(
        "set_id", "xxhash64(home, pmod(set_id, blocks)) AS block"
    )
    assigned = workspace.store(postings.join(blocks, "set_id"))
    # Sets flagged `stray` are compared with every block in their list; the rest only with blocks containing such sets.
    targets = assigned.selectExpr(
        "list_id", "block AS other", "explode(array(true, NOT stray)) AS stray"
    ).distinct()
    pairs = (
        assigned.join(workspace.store(targets), ["list_id", "stray"])
        .select("set_id", "block", "other")
        .distinct()
    )
    tiled = pairs.join(sets, "set_id").selectExpr(
        "* EXCEPT (other, prefix, holders)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return tiled.repartition(
        cpu_partition_count(sets.sparkSession), "low", "high"
    ).sortWithinPartitions("low", "high")


def _scan_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute exact overlaps in each tile by probing one block's inverted index with every set in the other block.

    Yields the row index of each probe set and the row indices of its matches. Each link is emitted once.
    """
    shingles, offsets = flatten_lists(batch["shared"])
    sizes, block, low, high = (
        batch[name].to_numpy() for name in ("size", "block", "low", "high")
    )
    counts = np.diff(offsets)
    for start, stop in pairwise(bounds):
        probe_rows, build_rows = (
            start + np.flatnonzero(block[start:stop] == side[start])
            for side in (low, high)
        )
        keys = shingles[concat_ranges(offsets[build_rows], counts[build_rows])]
        order = np.argsort(keys)
        keys = keys[order]
        postings = np.repeat(np.arange(len(build_rows)), counts[build_rows])[order]
        for probe in probe_rows:
            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            lower = np.searchsorted(keys, probe_shingles)
            upper = np.searchsorted(keys, probe_shingles, "right")
            overlaps = np.bincount(
                postings[concat_ranges(lower, upper - lower)], minlength=len(build_rows)
            )
            union_sizes = sizes[probe] + sizes[build_rows] - overlaps
            matches = build_rows[
                overlaps * threshold.denominator >= union_sizes * threshold.numerator
            ]
            yield probe, (
                matches[matches > probe] if low[start] == high[start] else matches
            )


def _connect_tiles(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield a reduced edge list that preserves the connected components of each tile."""
    for batch, bounds in rebatch_by_group(batches, "low", "high"):
        ids = batch["set_id"].to_numpy()
        for probe_results in batched(
            _scan_tiles(batch, bounds, threshold), PROBE_BATCH_SIZE
        ):
            probes, matches = zip(*probe_results)
            edges = contract_edges(
                ids[np.repeat(probes, list(map(len, matches)))],
                ids[np.concatenate(matches)],
            )
            yield pa.record_batch(list(edges), ["node", "root"])


def _count_tile_links(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile, yield the total document count of the sets it matches."""
    for batch, bounds in rebatch_by_group(batches, "low", "high"):
        doc_counts = batch["rows"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        for probe, matches in _scan_tiles(batch, bounds, threshold):
            link_counts[probe] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[probe]
        yield pa.record_batch({"set_id": batch["set_id"], "links": link_counts}).filter(
            link_counts > 0
        )


def _find_shared_postings(
    sets: DataFrame, threshold: Fraction, boundary: int | None, workspace: Workspace
) -> DataFrame:
    """Return postings that could produce a match, with each list's length (``members``) and ``pivot``."""
    postings = workspace.store(
        _build_postings(
            sets,
            threshold,
            choose_size_boundary(sets) if boundary is None else boundary,
        )
    )
    list_stats = postings.groupBy("list_id").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.expr("max((share / size AS typical, set_id)).set_id AS pivot"),
    )
    shared_postings = workspace.lookup(
        postings, list_stats.filter("members > 1"), "list_id"
    )
    return workspace.store(
        shared_postings.filter(_meets_threshold("share", "size + smallest", threshold))
    )


def _group_sets(
    sets: DataFrame,
    postings: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the connected components of the distinct sets as ``set_id`` and ``root``."""
    components = connected_components(
        workspace.store(_find_pivot_links(postings, sets, threshold)), workspace
    )
    tiles = _assign_tiles(
        _find_unresolved_postings(postings, components, workspace),
        sets,
        block_shingles,
        workspace,
    )
    edges = workspace.store(
        tiles.mapInArrow(partial(_connect_tiles, threshold=threshold), EDGE_SCHEMA)
    )
    return connected_components(components.union(edges), workspace).toDF(
        "set_id", "root"
    )


def _count_links(
    sets: DataFrame,
    postings: DataFrame,
    threshold: Fraction,
    block_shingles: int,
    workspace: Workspace,
) -> DataFrame:
    """Count each set's ``links`` to the ``rows`` of other sets. Each pair is in only one tile, so it counts once."""
    tiles = _assign_tiles(
        postings.selectExpr("list_id", "set_id", "members", "true AS stray"),
        sets,
        block_shingles,
        workspace,
    )
    tile_counts = tiles.mapInArrow(
        partial(_count_tile_links, threshold=threshold), "set_id long, links long"
    )
    return tile_counts.groupBy("set_id").agg(F.sum("links").alias("links"))


def _group_documents(
    documents: DataFrame,
    threshold: float,
    shingle_words: int,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc`` and set ``size``, with its component's ``first`` document and ``rows``."""
    if not 0.5 < threshold < 1:
        raise ValueError("threshold must lie between 0.5 and 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    output_exprs = [
        "doc_id",
        "doc",
        "size",
        "coalesce(first, (doc, doc_id)) AS first",
        "coalesce(rows, 1) AS rows",
    ]
    with Workspace(documents.sparkSession, "jaccard") as workspace:
        fingerprints = workspace.store(
            fingerprint_shingle_sets(documents, shingle_words)
        )
        sets = fingerprints.filter("size > 0").groupBy("set_id", "size")
        sets = workspace.store(
            sets.agg(
                F.min(F.struct("doc", "doc_id")).alias("first"),
                F.count("*").alias("rows"),
            )
        )
        candidates = find_candidate_sets(
            documents,
            sets.select("set_id", "size", "first.doc"),
            shingle_words,
            min_jaccard,
            workspace,
        )
        ranked = workspace.store(
            _sort_shingles_by_frequency(
                workspace.store(candidates), min_jaccard, workspace
            )
        )
        postings = _find_shared_postings(ranked, min_jaccard, boundary, workspace)
        if count_links:
            weighted = ranked.join(sets.select("set_id", "rows"), "set_id")
            sets = sets.join(
                _count_links(
                    weighted, postings, min_jaccard, block_shingles, workspace
                ),
                "set_id",
                "left",
            )
            sets = sets.selectExpr(
                "* EXCEPT (links)", "coalesce(links, 0) + rows - 1 AS n_links"
            )
            output_exprs.append("coalesce(n_links, 0) AS n_links")
        roots = _group_sets(ranked, postings, min_jaccard, block_shingles, workspace)
        sets = workspace.store(
            sets.join(roots, "set_id", "left").withColumn(
                "root", F.coalesce("root", "set_id")
            )
        )
        components = sets.groupBy("root").agg(
            F.min("first").alias("first"), F.sum("rows").alias("rows")
        )
        sets = workspace.lookup(sets.drop("size", "first", "rows"), components, "root")
        return materialize(
            workspace.lookup(fingerprints, sets, "set_id", "left").selectExpr(
                *output_exprs
            ),
            "similar-documents",
        )


def group_similar_documents(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    boundary: int | None = None,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have Jaccard similarity of at least ``threshold`` into connected components.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component)
    and ``component_size``. ``boundary`` overrides the minimum size of a large set, and ``block_shingles`` controls
    the tile size; neither affects the result.

    ``count_links`` adds ``n_links``, the exact number of other rows linked directly. This adds no cost for identical
    sets, but requires an all-pairs comparison of the distinct sets in each component, distributed across tiles.

    Null, empty and blank texts are never linked, and texts are compared in full regardless of length. Duplicate rows
    link to each other. Rows with the same id are each compared by their own text. Rows with a null id are included,
    but ``component_id`` is null only if the component has no non-null id. Extra columns are ignored, and empty input
    produces empty output.
    """
    grouped = _group_documents(
        documents, threshold, shingle_words, boundary, block_shingles, count_links
    )
    output_exprs = [
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "rows AS component_size",
    ]
    return (
        grouped.selectExpr(*output_exprs, "n_links")
        if count_links
        else grouped.selectExpr(*output_exprs)
    )


def drop_similar_documents(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping exactly one row with the smallest id per component and preserving all columns."""
    grouped = _group_documents(documents, threshold, shingle_words)
    keep_flags = (
        grouped.filter("rows > 1")
        .selectExpr("doc", "doc = first.doc AS stays")
        .distinct()
    )
    annotated = join_annotations(documents, materialize(keep_flags, "verdicts"))
    return (
        annotated.filter("stays IS NULL")
        .union(annotated.filter("stays").dropDuplicates(["doc"]))
        .select("row.*")
    )
