"""Quantile binning of features for tree training, with rows packed into blocks on the executors."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.arrays import lists_to_matrix
from timbrel.functions.gini import BinnedBlock
from timbrel.functions.vectors import elements
from timbrel.runtime import cached

# Quantiles per bin in each partition's summary of a feature.
QUANTILES_PER_BIN = 32
# Sized to fit in the CPU cache. Block size determines the order of random draws, so it is fixed for all tables.
BLOCK_ROWS = 2**15
# Approximate number of rows per task. Does not affect results.
SHARD_ROWS = 2**19

SUMMARY_SCHEMA = "slot bigint, value double, weight bigint"
EDGE_SCHEMA = "slot bigint, n_rows bigint, edges array<double>"
BLOCK_SCHEMA = "part bigint, block bigint, bins binary, labels binary"


@dataclass(frozen=True)
class BinnedDataset:
    """Cached ``blocks`` of binned rows and the bin ``edges`` of each feature.

    With fewer shards than cores, each shard is replicated once per ``lane`` and the trees are split across lanes.
    """

    blocks: DataFrame
    edges: list[np.ndarray]
    n_classes: int
    shards: int
    lanes: int


def max_bin_count(edges: Sequence[np.ndarray]) -> int:
    """Return the maximum number of bins across all features."""
    return max(map(len, edges)) + 1


def assign_bins(vectors: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of each vector element. Values equal to an edge go in the lower bin."""
    columns = map(np.searchsorted, edges, lists_to_matrix(vectors, len(edges)).T)
    return np.array(list(columns), np.min_scalar_type(max_bin_count(edges))).T.copy()


def unpack_block(row: dict, n_features: int, n_bins: int) -> BinnedBlock:
    """Deserialize a row of `BinnedDataset.blocks` into arrays."""
    bins = np.frombuffer(row["bins"], np.min_scalar_type(n_bins)).reshape(
        -1, n_features
    )
    return BinnedBlock(
        row["part"] << 32 | row["block"], bins, np.frombuffer(row["labels"], np.int32)
    )


def _weighted_quantile_indices(weights: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of ``count`` evenly spaced weighted quantiles, or all indices if there are at most ``count``."""
    if len(weights) <= count:
        return np.arange(len(weights))
    return np.searchsorted(
        weights.cumsum() * count, weights.sum() * np.arange(1, count + 1)
    )


def _summarize_partition_quantiles(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-feature quantiles for a partition, each weighted by the row count since the previous quantile."""
    matrices = [
        lists_to_matrix(batch["features"], len(batch["features"][0])).T
        for batch in batches
        if len(batch)
    ]
    for slot, columns in enumerate(zip(*matrices)):
        values, weights = np.unique(np.concatenate(columns), return_counts=True)
        indices = np.unique(_weighted_quantile_indices(weights, count))
        weights = np.diff(weights.cumsum()[indices], prepend=0)
        yield pa.record_batch(
            {
                "slot": np.full(len(indices), slot),
                "value": values[indices],
                "weight": weights,
            }
        )


def _find_bin_edges(summaries: pa.Table, max_bins: int) -> pa.Table:
    """Compute equal-frequency bin edges for one feature, placed at midpoints between adjacent values."""
    values, inverse_indices = np.unique(
        summaries["value"].to_numpy(), return_inverse=True
    )
    weights = np.bincount(inverse_indices, summaries["weight"].to_numpy()).astype(int)
    indices = np.unique(
        np.minimum(_weighted_quantile_indices(weights, max_bins)[:-1], len(values) - 2)
    )
    edges = (values[indices] + values[indices + 1]) / 2
    return pa.table(
        {"slot": summaries["slot"][:1], "n_rows": [weights.sum()], "edges": [edges]}
    )


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], edges: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    binned_batches = [
        (assign_bins(batch["features"], edges), batch["label"].to_numpy())
        for batch in batches
    ]
    if not binned_batches:
        return
    bins, labels = map(np.concatenate, zip(*binned_batches))
    for block_id, start in enumerate(range(0, len(labels), BLOCK_ROWS)):
        rows = slice(start, start + BLOCK_ROWS)
        key = {"part": TaskContext.get().partitionId(), "block": block_id}
        yield pa.RecordBatch.from_pylist(
            [{**key, "bins": bins[rows].tobytes(), "labels": labels[rows].tobytes()}]
        )


def compute_task_layout(n_rows: int, cores: int) -> tuple[int, int]:
    """Return shard and lane counts that fill whole task waves, since each tree level waits for its last task."""
    shards = math.ceil(n_rows / SHARD_ROWS)
    if shards == 1:
        return 1, min(cores, math.ceil(n_rows / BLOCK_ROWS))
    if shards >= cores:
        return shards // cores * cores, 1
    lanes = cores // shards
    return cores // lanes, lanes


@contextmanager
def binned(scaled: DataFrame, n_classes: int, max_bins: int) -> Iterator[BinnedDataset]:
    """Bin a non-empty DataFrame with ``features`` and ``label`` columns by global quantiles, and cache the result."""
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    df = scaled.select(
        elements("features").alias("features"), F.expr("int(label) AS label")
    )
    summaries = df.mapInArrow(
        partial(_summarize_partition_quantiles, count=max_bins * QUANTILES_PER_BIN),
        SUMMARY_SCHEMA,
    )
    edge_rows = (
        summaries.groupBy("slot")
        .applyInArrow(lambda group: _find_bin_edges(group, max_bins), EDGE_SCHEMA)
        .collect()
    )
    edges = [np.array(row.edges, float) for row in sorted(edge_rows)]
    n_rows = edge_rows[0].n_rows

    shards, lanes = compute_task_layout(
        n_rows, scaled.sparkSession.sparkContext.defaultParallelism
    )
    blocks = (
        df.mapInArrow(partial(_pack_blocks, edges=edges), BLOCK_SCHEMA)
        .selectExpr("*", f"explode(sequence(0, {lanes - 1})) AS lane")
        .repartitionById(
            shards * lanes, F.expr(f"int((part + block) % {shards} * {lanes} + lane)")
        )
    )
    with cached(blocks):
        blocks.count()
        yield BinnedDataset(blocks, edges, n_classes, shards, lanes)
