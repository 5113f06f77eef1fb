"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine threshold is equivalent to a Euclidean distance threshold. Each hash table projects the
vectors onto random Gaussian directions and quantises the results, so nearby vectors are likely to share a bucket.
Candidates within a bucket are verified with exact cosine similarity.

Candidate pairs are never materialised as rows. Identical vectors are deduplicated first, large buckets are split
into tiles of bounded size, and each tile emits only per-vector link counts and enough edges to preserve
connectivity. A pair is counted only in the first table in which it collides.

The number of tables grows with the number of vectors, and each table shuffles every vector. Tables are therefore
processed in small groups (waves), so Spark can clean up one wave's shuffle data while the next runs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.llm.batches import flatten_lists, matrix_to_list_column, rebatch_by_group
from timbrel.llm.components import connected_components, contract_edges
from timbrel.llm.words import mix64
from timbrel.llm.workspace import Workspace
from timbrel.runtime import cpu_partition_count
from timbrel.sources.storage import materialize

# Bin width as a multiple of the distance threshold. A value around 6 minimises the number of hash tables.
WIDTH_FACTOR = 6.0
MIN_PROJECTIONS = 4
FALSE_CANDIDATES_PER_BUCKET = 128
VALID_VECTOR_PREDICATE = "exists(vector, x -> x != 0) AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one quantised Gaussian projection maps two points to the same bin."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` hash functions, each with ``projections`` projections and bins of size ``width``."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, threshold: float, miss_probability: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to keep buckets small, then enough tables to satisfy ``miss_probability``."""
        distance = math.sqrt(2 - 2 * threshold)
        width = WIDTH_FACTOR * distance
        p_near = collision_probability(distance, width)
        p_far = collision_probability(math.sqrt(2), width)
        projections = max(
            MIN_PROJECTIONS,
            math.ceil(
                math.log(FALSE_CANDIDATES_PER_BUCKET / max(num_vectors, 1), p_far)
            ),
        )
        return cls(
            math.ceil(math.log(miss_probability) / math.log1p(-(p_near**projections))),
            projections,
            width,
            seed,
        )

    def draw(self, dimensions: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sample each table's directions, shifts and salts for the given dimension, identically in every task."""
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, 1, self.projections)
        directions = (
            rng.standard_normal((self.tables, dimensions, self.projections))
            / self.width
        )
        return list(zip(directions, rng.random(shape), rng.integers(2**62, size=shape)))


def _assign_buckets(
    unit_vecs: np.ndarray, directions: np.ndarray, shifts: np.ndarray, salts: np.ndarray
) -> np.ndarray:
    """Return each vector's bucket id in one hash table."""
    return mix64(
        np.floor(unit_vecs @ directions + shifts).astype(np.int64) + salts
    ).sum(axis=1)


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise rows in double precision, rescaling first to avoid overflow or underflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hash_vectors(
    batches: Iterable[pa.RecordBatch], family: HashFamily, wave: range
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, offsets = flatten_lists(batch["vector"])
        buckets = np.empty((len(batch), len(wave)), np.int64)
        for dim in np.unique(np.diff(offsets)).tolist():
            rows = np.flatnonzero(np.diff(offsets) == dim)
            unit_vecs, hash_params = _normalise_rows(
                values[offsets[rows, None] + np.arange(dim)]
            ), family.draw(dim)
            buckets[rows] = np.column_stack(
                [_assign_buckets(unit_vecs, *hash_params[table]) for table in wave]
            )
        yield batch.append_column("buckets", matrix_to_list_column(buckets))


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], family: HashFamily, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's tile-local root and linked row count, excluding pairs found by earlier tables."""
    params_by_dim = {}
    for batch, bounds in rebatch_by_group(batches, "table", "bucket", "low", "high"):
        values, offsets = flatten_lists(batch["vector"])
        nodes, copies, table, block, low, high = (
            batch[name].to_numpy()
            for name in ("node", "copies", "table", "block", "low", "high")
        )
        summaries = []
        for start, stop in zip(
            bounds[:-1][np.diff(bounds) > 1], bounds[1:][np.diff(bounds) > 1]
        ):
            unit_vecs = _normalise_rows(
                values[offsets[start] : offsets[stop]].reshape(stop - start, -1)
            )
            left, right = (
                np.flatnonzero(block[start:stop] == side[start]) for side in (low, high)
            )
            is_similar = unit_vecs[left] @ unit_vecs[right].T >= threshold
            src, dst = np.nonzero(
                np.triu(is_similar, 1) if low[start] == high[start] else is_similar
            )
            src, dst = left[src], right[dst]
            if unit_vecs.shape[1] not in params_by_dim:
                params_by_dim = {unit_vecs.shape[1]: family.draw(unit_vecs.shape[1])}
            for earlier_params in params_by_dim[unit_vecs.shape[1]][: table[start]]:
                if not len(src):
                    break
                buckets = _assign_buckets(unit_vecs, *earlier_params)
                no_collision = buckets[src] != buckets[dst]
                src, dst = src[no_collision], dst[no_collision]
            if len(src):
                summaries.append(
                    _summarise_links(nodes[start:stop], copies[start:stop], src, dst)
                )
        if summaries:
            yield pa.record_batch(
                list(np.concatenate(summaries, axis=1)), ["node", "root", "links"]
            )


def _summarise_links(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    member_indices, root_indices = contract_edges(src, dst)
    roots = nodes.copy()
    roots[member_indices] = nodes[root_indices]
    return np.stack([nodes, roots, link_counts.astype(np.int64)])[:, link_counts > 0]


def _assign_tiles(
    vectors: DataFrame,
    family: HashFamily,
    wave: range,
    block_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Bucket vectors for each table in ``wave``, replicating those in large buckets to every tile of their block."""
    hash_vectors = partial(_hash_vectors, family=family, wave=wave)
    hashed = vectors.mapInArrow(
        hash_vectors, f"{vectors.schema.toDDL()}, buckets array<long>"
    )
    entries = hashed.select(
        "node", "copies", "vector", F.posexplode("buckets").alias("table", "bucket")
    )
    entries = entries.withColumn("table", F.col("table") + wave.start)
    oversized = (
        entries.groupBy("bucket")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    block_pairs = workspace.lookup(entries, oversized, "bucket", "left").selectExpr(
        "*",
        "pmod(xxhash64(node), coalesce(blocks, 1)) AS block",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    tiled = block_pairs.selectExpr(
        "* EXCEPT (blocks, other)",
        "least(block, other) low",
        "greatest(block, other) high",
    )
    tile_keys = ["table", "bucket", "low", "high"]
    return tiled.repartition(
        cpu_partition_count(hashed.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys)


def find_near_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-3,
    block_rows: int = 512,
    seed: int = 0,
    tables_at_once: int = 4,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows with cosine similarity of at least ``threshold`` into connected components.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the smallest id in the component) and ``kept``. Pairs below the threshold are never linked.
    The false negative rate is ``miss_probability`` for pairs exactly at the threshold, regardless of input size,
    and much lower for closer pairs. ``block_rows`` limits how many rows a task compares at once, and
    ``tables_at_once`` limits vector replication per shuffle; neither affects the result.

    Null, empty and zero vectors, and those containing null or non-finite values, are never linked. Vectors of
    different dimensions are not linked to each other. A row with a null id has no links, gets a null component and
    is kept. Duplicate rows link to each other. Rows with the same id are treated as one node: they share a component
    and their links to other vectors are summed. Extra columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError("threshold and miss_probability must lie between 0 and 1")
    if tables_at_once < 1:
        raise ValueError("tables_at_once must be positive")
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    is_valid = F.coalesce(
        F.expr(f"vec_id IS NOT NULL AND {VALID_VECTOR_PREDICATE}"), F.lit(False)
    )
    with Workspace(embeddings.sparkSession, "near-vectors") as workspace:
        deduped = workspace.store(
            vectors.filter(is_valid)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        family = HashFamily.design(deduped.count(), threshold, miss_probability, seed)
        compare_tiles = partial(_compare_tiles, family=family, threshold=threshold)

        def search_tables(start: int) -> DataFrame:
            tiles = _assign_tiles(
                deduped,
                family,
                range(start, family.tables)[:tables_at_once],
                block_rows,
                workspace,
            )
            return workspace.store(
                tiles.mapInArrow(compare_tiles, "node long, root long, links long")
            )

        edges = reduce(
            lambda left, right: left.union(right),
            map(search_tables, range(0, family.tables, tables_at_once)),
        )
        roots = connected_components(edges.select("node", "root"), workspace)
        links = (
            edges.groupBy("node")
            .agg(F.sum("links").alias("links"))
            .join(roots, "node", "left")
        )
        linked = workspace.lookup(
            vectors.filter(is_valid), deduped.join(links, "node", "left"), "vector"
        ).selectExpr(
            "vec_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
        result = linked.union(
            vectors.filter(~is_valid).selectExpr("vec_id", "0L", "vec_id")
        )
        return materialize(
            result.selectExpr("*", "vec_id <=> component_id AS kept"), "near-vectors"
        )
