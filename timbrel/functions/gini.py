"""NumPy routines for Gini decision trees: per-task histograms of binned rows, and splits from aggregated counts."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_SPLIT = 2**31 - 1
# An impurity decrease below this fraction of a node's purity is treated as rounding error.
MIN_GAIN = 1e-12
BOOTSTRAP_STREAM, SUBSET_STREAM = 1, 2
# Evenly spaced quantiles of Poisson(1), used as a lookup table to sample each row's bootstrap count.
POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def _take_flat(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Gather elements by flat index. Wrap mode takes half the time of bounds checking."""
    return values.take(indices, mode="wrap")


class BinnedBlock(NamedTuple):
    """Binned features and labels for a block of rows. ``number`` seeds the block's bootstrap sampling."""

    number: int
    bins: np.ndarray
    labels: np.ndarray


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays in level order.

    A node routes a row to ``left`` if its bin for feature ``slot`` is at most ``cut``, and otherwise to ``left + 1``.
    Leaves point to themselves. Their weighted class counts are stored sparsely: ``cells`` holds the indices
    ``node * n_classes + class`` and ``counts`` holds the values.
    """

    depth: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    cells: np.ndarray
    counts: np.ndarray

    @classmethod
    def root(cls, n_classes: int) -> "Tree":
        """Create a single-leaf tree with all class counts set to zero."""
        return cls(
            *np.array([[0], [0], [NO_SPLIT], [0]]),
            np.zeros(1),
            np.arange(n_classes),
            np.zeros(n_classes, int)
        )

    def leaves(self, bins: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given the rows' offsets into the flattened ``bins``."""
        thresholds = np.minimum(self.cut, np.iinfo(bins.dtype).max).astype(bins.dtype)
        nodes = self.left[0] + (
            _take_flat(bins, row_offsets + self.slot[0]) > thresholds[0]
        )
        for _ in range(1, self.depth[-1]):
            indices = _take_flat(self.slot, nodes)
            indices += row_offsets
            goes_right = _take_flat(bins, indices) > _take_flat(thresholds, nodes)
            nodes = _take_flat(self.left, nodes)
            nodes += goes_right
        return nodes

    def votes(self, bins: np.ndarray, n_classes: int) -> np.ndarray:
        """Return the class probabilities of each row's leaf."""
        probabilities = np.zeros((len(self.left), n_classes))
        nodes = self.cells // n_classes
        probabilities.put(
            self.cells, self.counts / np.bincount(nodes, self.counts)[nodes]
        )
        return probabilities.take(
            self.leaves(bins, np.arange(0, bins.size, bins.shape[1])), axis=0
        )

    def pruned(self, n_classes: int) -> "Tree":
        """Return a new tree with subtrees collapsed where all leaves predict the same class."""
        nodes = np.arange(len(self.left))
        left = self.left.copy()
        counts = np.zeros((len(nodes), n_classes), int)
        counts.put(self.cells, self.counts)
        for depth in reversed(range(self.depth[-1])):
            parents = np.flatnonzero((self.depth == depth) & (left != nodes))
            children = left[parents] + [[0], [1]]
            can_prune = (left[children] == children).all(axis=0) & np.equal(
                *counts[children].argmax(axis=2)
            )
            parents = parents[can_prune]
            children = children[:, can_prune]
            left[parents], counts[parents] = parents, counts[children].sum(axis=0)
            counts[children] = 0
        is_split = left != nodes
        cells = np.flatnonzero(counts)
        thresholds = np.where(is_split, self.cut, NO_SPLIT)
        return Tree(
            self.depth,
            self.slot,
            thresholds,
            left,
            self.gain * is_split,
            cells,
            counts.take(cells),
        )


def draw_bootstrap_counts(seed: int, tree_id: int, block: BinnedBlock) -> np.ndarray:
    """Draw the number of times each row of a block appears in the given tree's bootstrap sample."""
    rng = np.random.default_rng([seed, tree_id, BOOTSTRAP_STREAM, block.number])
    quantile_indices = rng.bit_generator.random_raw(
        math.ceil(len(block.labels) / 4)
    ).view(np.uint16)
    return _take_flat(POISSON_QUANTILES, quantile_indices[: len(block.labels)])


@dataclass(frozen=True)
class LevelSplitter:
    """Splits each tree node at ``depth`` on the best of ``subset`` features sampled for that node."""

    depth: int
    max_depth: int
    n_classes: int
    n_inputs: int
    n_bins: int
    subset: int
    seed: int

    def open_cells(self, tree: Tree) -> np.ndarray:
        """Return the (node, class) cells at this depth. An empty result means the tree has stopped growing."""
        return tree.cells[tree.depth[tree.cells // self.n_classes] == self.depth]

    def _candidates(
        self, tree_id: int, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cells' distinct nodes, each node's sampled features, and each cell's index into those nodes."""
        nodes, cell_to_node = np.unique(cells // self.n_classes, return_inverse=True)
        sort_keys = np.random.default_rng(
            [self.seed, tree_id, SUBSET_STREAM, self.depth]
        ).random((len(nodes), self.n_inputs))
        return nodes, np.sort(sort_keys.argsort(axis=1)[:, : self.subset]), cell_to_node

    def count(
        self, tree_id: int, tree: Tree, blocks: Iterable[BinnedBlock]
    ) -> np.ndarray:
        """Build a flat histogram of the tree's bootstrap sample by candidate feature, open cell and bin."""
        cells = self.open_cells(tree)
        _, candidates, cell_to_node = self._candidates(tree_id, cells)
        # Rows in shallower leaves are counted in a trailing dummy cell, which is dropped from the result.
        cell_lookup = np.full(len(tree.left) * self.n_classes, len(cells))
        cell_lookup[cells] = np.arange(len(cells))
        cell_features = np.pad(candidates[cell_to_node], [(0, 1), (0, 0)]).T.copy()
        histogram = np.zeros((self.subset, (len(cells) + 1) * self.n_bins), np.int32)
        for block in blocks:
            bootstrap_counts = draw_bootstrap_counts(self.seed, tree_id, block)
            rows = np.flatnonzero(bootstrap_counts > 0)
            weights = _take_flat(bootstrap_counts, rows).astype(np.int32)
            row_offsets = rows * self.n_inputs
            row_cells = _take_flat(
                cell_lookup,
                tree.leaves(block.bins, row_offsets) * self.n_classes
                + _take_flat(block.labels, rows),
            )
            bin_offsets = row_cells * self.n_bins
            for counts, features in zip(histogram, cell_features):
                indices = _take_flat(features, row_cells)
                indices += row_offsets
                np.add.at(
                    counts,
                    np.add(bin_offsets, _take_flat(block.bins, indices), out=indices),
                    weights,
                )
        return histogram[:, : -self.n_bins].ravel()

    def split(self, tree_id: int, tree: Tree, histogram: np.ndarray) -> Tree:
        """Return the tree grown by one level, given the `count` histograms summed over all rows."""
        cells = self.open_cells(tree)
        nodes, candidates, cell_to_node = self._candidates(tree_id, cells)
        node_offsets = np.searchsorted(cell_to_node, np.arange(len(nodes)))
        cum_counts = (
            histogram.reshape(self.subset, len(cells), self.n_bins)
            .cumsum(axis=2)
            .transpose(0, 2, 1)
        )
        cum_counts = cum_counts.astype(float, order="C").reshape(-1, len(cells))
        totals = cum_counts[-1]
        purity = sum(
            np.add.reduceat(side * side, node_offsets, axis=1)
            / np.maximum(np.add.reduceat(side, node_offsets, axis=1), 1)
            for side in (cum_counts, totals - cum_counts)
        )
        best_splits = purity.argmax(axis=0)
        gains = purity.max(axis=0) - purity[-1]
        is_split = (gains > MIN_GAIN * purity[-1]) & (self.depth < self.max_depth)

        parents = nodes[is_split]
        children = len(tree.left) + np.arange(2 * is_split.sum())
        depth, features, thresholds, left, gain = (
            np.append(old, np.broadcast_to(new, len(children)))
            for old, new in zip(tree, (self.depth + 1, 0, NO_SPLIT, children, 0.0))
        )
        best_candidates, thresholds[parents] = np.divmod(
            best_splits[is_split], self.n_bins
        )
        features[parents], left[parents], gain[parents] = (
            candidates[is_split, best_candidates],
            children[::2],
            gains[is_split],
        )

        left_counts = np.where(
            is_split[cell_to_node],
            cum_counts[best_splits[cell_to_node], np.arange(len(cells))],
            totals,
        )
        left_cells = left[nodes[cell_to_node]] * self.n_classes + cells % self.n_classes
        counts = np.r_[
            tree.counts[: -len(cells)], left_counts, totals - left_counts
        ].astype(int)
        cells = np.r_[
            tree.cells[: -len(cells)], left_cells, left_cells + self.n_classes
        ][counts > 0]
        order = cells.argsort()
        return Tree(
            depth,
            features,
            thresholds,
            left,
            gain,
            cells[order],
            counts[counts > 0][order],
        )
