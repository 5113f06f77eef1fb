"""Distributed connected components for graphs of any size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.workspace import Workspace

EDGE_SCHEMA = "node long, root long"
MAX_EDGES_IN_MEMORY = 2**19


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, parent = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    is_non_root = nodes != nodes[parent]
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.concat_batches(buffer)
        return pa.record_batch(
            list(contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    conflicts = endpoints.groupBy("node").agg(
        F.expr("max(has_root) = 1 AND count(*) > 1").alias("tangled")
    )
    return conflicts.filter("tangled").isEmpty()


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. ``edges`` must have two long columns.

    Root nodes get no output row. The algorithm alternates small-star and large-star steps (Kiveris et al., 2014),
    contracting edges within each partition between rounds. Minima are computed by aggregation, so no task has to
    collect a node's neighbours.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = workspace.store(
            edges.distinct().mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        with_min_root = workspace.lookup(
            edges, edges.groupBy("node").agg(F.min("root").alias("least")), "node"
        )
        edges = workspace.store(
            with_min_root.selectExpr(
                "if(root = least, node, root) AS node", "least AS root"
            )
        )
        parents = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("least")
        )
        edges = workspace.lookup(edges, parents, "root", "left").selectExpr(
            "node", "coalesce(least, root) AS root"
        )
