"""Level-wise random forest training with bootstrap sampling and Gini impurity, using one Spark job per level.

Each task builds histograms over its shard of the binned data for the frontier nodes of every tree. The histograms are
shuffled by tree, summed and used to choose splits, so only trees are collected to the driver. Counts are integers and
sampling is seeded by tree and block, so results do not depend on the number of tasks or on retries.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timbrel.functions.arrays import matrix_to_lists
from timbrel.functions.gini import LevelSplitter, Tree
from timbrel.functions.vectors import elements
from timbrel.models.binning import (
    BinnedDataset,
    max_bin_count,
    assign_bins,
    unpack_block,
)

# Target number of open cells (node-class pairs on the frontier) per task when splitting trees.
CELLS_PER_TASK = 30_000

HISTOGRAM_SCHEMA = "tree bigint, filled binary, counts binary, count_type string"
TREE_SCHEMA = (
    "tree bigint, depth array<bigint>, slot array<bigint>, cut array<bigint>, left array<bigint>, "
    "gain array<double>, cells array<bigint>, counts array<bigint>"
)


def feature_subset_size(strategy: str, n_inputs: int) -> int:
    """Return the number of features sampled per node for 'sqrt', 'log2', 'onethird', 'all', a count or a fraction."""
    sizes_by_strategy = {
        "sqrt": math.sqrt(n_inputs),
        "log2": math.log2(n_inputs),
        "onethird": n_inputs / 3,
        "all": n_inputs,
    }
    if strategy.lower() in sizes_by_strategy:
        return max(1, math.ceil(sizes_by_strategy[strategy.lower()]))
    size = (
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * n_inputs)
    )
    if not 0 < size <= n_inputs:
        raise ValueError(f"Cannot draw a subset {strategy!r} of {n_inputs} inputs")
    return size


def _serialize_tree(tree_id: int, tree: Tree) -> pa.RecordBatch:
    return pa.record_batch(
        {"tree": [tree_id]}
        | {name: [values] for name, values in tree._asdict().items()}
    )


def _deserialize_trees(rows: DataFrame) -> dict[int, Tree]:
    table = rows.toArrow().sort_by("tree")
    arrays = (
        [values.values.to_numpy() for values in table[name]] for name in Tree._fields
    )
    return dict(zip(table["tree"].to_pylist(), map(Tree, *arrays)))


def _build_shard_histograms(
    batches: Iterable[pa.RecordBatch],
    level: LevelSplitter,
    trees: dict[int, Tree],
    lanes: int,
) -> Iterator[pa.RecordBatch]:
    """Build a shard's histogram for each tree in its lane (tree group). Most bins are empty and take one bit each."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    for lane in {row["lane"] for row in rows}:
        blocks = [
            unpack_block(row, level.n_inputs, level.n_bins)
            for row in rows
            if row["lane"] == lane
        ]
        for tree_id in (tree_id for tree_id in trees if tree_id % lanes == lane):
            histogram = level.count(tree_id, trees[tree_id], blocks)
            nonzero_mask = histogram > 0
            counts = histogram.compress(nonzero_mask).astype(
                np.min_scalar_type(histogram.max())
            )
            packed = {
                "filled": np.packbits(nonzero_mask).tobytes(),
                "counts": counts.tobytes(),
            }
            yield pa.RecordBatch.from_pylist(
                [{"tree": tree_id, **packed, "count_type": counts.dtype.str}]
            )


def _split_trees(
    batches: Iterable[pa.RecordBatch], level: LevelSplitter, trees: dict[int, Tree]
) -> Iterator[pa.RecordBatch]:
    """Sum the shard histograms and grow each tree by one level. The input must be sorted by tree."""
    for tree_id, shard_histograms in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("tree")
    ):
        histogram = np.zeros(
            level.subset * len(level.open_cells(trees[tree_id])) * level.n_bins,
            np.int64,
        )
        for packed in shard_histograms:
            nonzero_indices = np.flatnonzero(
                np.unpackbits(np.frombuffer(packed["filled"], np.uint8)).view(bool)
            )
            histogram[nonzero_indices] += np.frombuffer(
                packed["counts"], packed["count_type"]
            )
        yield _serialize_tree(tree_id, level.split(tree_id, trees[tree_id], histogram))


def _grow_level(
    rows: BinnedDataset, level: LevelSplitter, trees: dict[int, Tree]
) -> dict[int, Tree]:
    build_histograms = partial(
        _build_shard_histograms, level=level, trees=trees, lanes=rows.lanes
    )
    n_cells = sum(len(level.open_cells(tree)) for tree in trees.values())
    n_partitions = max(rows.shards, math.ceil(n_cells / CELLS_PER_TASK))
    histograms_df = rows.blocks.mapInArrow(
        build_histograms, HISTOGRAM_SCHEMA
    ).repartitionById(n_partitions, F.expr("int(tree)"))
    split_trees = partial(_split_trees, level=level, trees=trees)
    return _deserialize_trees(
        histograms_df.sortWithinPartitions("tree").mapInArrow(split_trees, TREE_SCHEMA)
    )


class SubforestModel(Model, MLReadable, MLWritable):
    """A full or partial random forest. Writes summed class probabilities for ``features`` to the ``vote`` column."""

    def __init__(
        self,
        trees: Iterable[Tree],
        edges: list[np.ndarray],
        n_classes: int,
        max_depth: int,
        vote: str,
    ):
        super().__init__()
        self.trees, self.edges = list(trees), edges
        self.n_classes = n_classes
        self.max_depth = max_depth
        self.vote = vote

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the MLlib random forest API."""
        return len(self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Row-weighted impurity decrease by feature, normalized per tree and averaged over trees that have splits."""
        gains = [
            np.bincount(tree.slot, tree.pruned(self.n_classes).gain, len(self.edges))
            for tree in self.trees
        ]
        importances = [gain / gain.sum() for gain in gains if gain.any()]
        return DenseVector(
            np.mean(importances, axis=0) if importances else np.zeros(len(self.edges))
        )

    def voter(self) -> Callable[[pa.Array], np.ndarray]:
        """Return an executor-side function that sums the trees' class probabilities for each scaled vector."""
        trees = [tree.pruned(self.n_classes) for tree in self.trees]
        edges = self.edges
        n_classes = self.n_classes

        def sum_votes(vectors: pa.Array) -> np.ndarray:
            bins = assign_bins(vectors, edges)
            total = np.zeros((len(bins), n_classes))
            for tree in trees:
                total += tree.votes(bins, n_classes)
            return total

        return sum_votes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vote_fn = self.voter()

        @F.arrow_udf("array<double>")
        def compute_votes(vectors: pa.Array) -> pa.Array:
            return matrix_to_lists(vote_fn(vectors), like=vectors)

        return dataset.withColumn(
            self.vote, array_to_vector(compute_votes(elements("features")))
        )

    def write(self) -> MLWriter:
        return _SubforestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _SubforestReader()


class _SubforestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        model, spark = self.instance, self.sparkSession
        settings = {
            name: getattr(model, name) for name in ("n_classes", "max_depth", "vote")
        }
        self.saveMetadata(
            model,
            path,
            spark,
            {
                "settings": settings,
                "edges": [feature_edges.tolist() for feature_edges in model.edges],
            },
        )
        trees = pa.Table.from_batches(
            [_serialize_tree(*indexed_tree) for indexed_tree in enumerate(model.trees)]
        )
        spark.createDataFrame(trees).write.parquet(f"{path}/trees")


class _SubforestReader(MLReader):
    def load(self, path: str) -> SubforestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = _deserialize_trees(
            self.sparkSession.read.schema(TREE_SCHEMA).parquet(f"{path}/trees")
        )
        edges = [np.array(feature_edges, float) for feature_edges in metadata["edges"]]
        return SubforestModel(trees.values(), edges, **metadata["settings"])._resetUid(
            metadata["uid"]
        )


class GroveClassifier(Estimator[SubforestModel]):
    """Fits a `SubforestModel` on a `BinnedDataset`.

    With the same data and seed, shallow trees match the top levels of deeper ones. Pass a shallower model as
    ``start`` to warm-start from it and train only the remaining levels.
    """

    def __init__(
        self,
        num_trees: int,
        max_depth: int,
        feature_subset: str,
        seed: int,
        vote: str,
        start: SubforestModel | None = None,
    ):
        super().__init__()
        if num_trees < 1 or max_depth < 0:
            raise ValueError(f"Cannot grow {num_trees} trees of depth {max_depth}")
        self.num_trees = num_trees
        self.max_depth = max_depth
        self.feature_subset = feature_subset
        self.seed = seed
        self.vote = vote
        self.start = start

    def _fit(self, dataset: BinnedDataset) -> SubforestModel:
        n_classes = dataset.n_classes
        n_inputs = len(dataset.edges)
        n_bins = max_bin_count(dataset.edges)
        subset_size = feature_subset_size(self.feature_subset, n_inputs)
        trees = dict(
            enumerate(
                self.start.trees
                if self.start
                else [Tree.root(n_classes)] * self.num_trees
            )
        )
        # Even depth-0 trees need one pass to compute class counts.
        for depth in range(
            self.start.max_depth if self.start else 0, max(1, self.max_depth)
        ):
            level = LevelSplitter(
                depth,
                self.max_depth,
                n_classes,
                n_inputs,
                n_bins,
                subset_size,
                self.seed,
            )
            if active_trees := {
                tree_id: tree
                for tree_id, tree in trees.items()
                if len(level.open_cells(tree))
            }:
                trees |= _grow_level(dataset, level, active_trees)
        return SubforestModel(
            trees.values(), dataset.edges, n_classes, self.max_depth, self.vote
        )
