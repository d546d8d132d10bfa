"""Level-wise tree growth with an exact split search over all values of each node's candidate features.

Each row has a ``signal`` and a ``weight``, and a split maximises ``signal**2 / (weight + ridge)``
summed over both children. With positive counts and row counts this is the Gini criterion; with the gradient
and Hessian of a loss it is second-order boosting. Each pair is packed into one complex number (signal as the
real part, weight as the imaginary part), which halves the number of additions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.hashing import mix64

# Gains that differ by less than this fraction of a node's weight are treated as ties.
TIE_TOLERANCE = 1e-12


class HistogramBins(NamedTuple):
    """Histogram bins, in ascending order within each leaf and feature.

    Each bin holds the ``sums`` of a leaf's rows with a feature value from ``low`` to ``high``. ``place`` is the
    leaf's index in the measurement. A feature's minimum value has no bin, so zero-valued indicators cost nothing.
    """

    place: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask of the first bin of each leaf and feature."""
        is_first = np.ones(len(self.place), dtype=bool)
        is_first[1:] = (self.place[1:] != self.place[:-1]) | (
            self.feature[1:] != self.feature[:-1]
        )
        return is_first

    def upwards(self) -> np.ndarray:
        """Return the reverse cumulative sum of the bins within each leaf and feature."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.sums)])
        bounds = np.append(np.flatnonzero(self.is_first), len(self.sums))
        return np.repeat(prefix_sums[bounds[1:]], np.diff(bounds)) - prefix_sums[:-1]


class Measurement(NamedTuple):
    """Split statistics: per-leaf totals, distinct vector counts and histogram bins, plus each feature's minimum."""

    totals: np.ndarray
    vectors: np.ndarray
    cells: HistogramBins
    lowest: np.ndarray

    @classmethod
    def concat(cls, parts: Sequence["Measurement"]) -> "Measurement":
        """Concatenate measurements in order, offsetting their leaf indices."""
        totals, vector_counts, bins, min_values = zip(*parts, strict=True)
        offsets = np.cumsum([0, *map(len, totals[:-1])])
        shifted_bins = (
            part._replace(place=part.place + offset)
            for part, offset in zip(bins, offsets, strict=True)
        )
        combined_bins = HistogramBins(
            *map(np.concatenate, zip(*shifted_bins, strict=True))
        )
        return cls(
            np.concatenate(totals),
            np.concatenate(vector_counts),
            combined_bins,
            min_values[0],
        )


@dataclass(frozen=True)
class SplitRule:
    """Split criterion and tree growth limits.

    Each split considers ``per_split`` random features from ``columns``. Both children must have a weight of at
    least ``min_leaf``.
    """

    width: int
    columns: Sequence[int]
    per_split: int
    max_depth: float
    min_leaf: float = 1.0
    ridge: float = 0.0

    def __post_init__(self) -> None:
        if self.min_leaf <= 0 or self.max_depth < 1:
            raise ValueError(
                "Trees need a positive leaf size and a depth of at least 1"
            )

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Compute each node's prediction from its signal and weight sums."""
        return sums.real / np.maximum(sums.imag + self.ridge, 1e-100)

    def gains(self, right: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Compute split gains from the ``right`` child sums and parent ``totals``, ignoring ``min_leaf``."""
        left = totals - right
        return (
            left.real * self.value(left)
            + right.real * self.value(right)
            - totals.real * self.value(totals)
        )

    def best_borders(
        self, stats: Measurement
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the best bin boundary for each leaf with a positive gain, taking the first on ties.

        Returns the index of the bin just above each boundary, the right child sums, and the best gain of every leaf.
        """
        leaf_idx = stats.cells.place
        right = stats.cells.upwards()
        totals = stats.totals[leaf_idx]
        max_gain = np.zeros(len(stats.totals))
        gains = self.gains(right, totals) * (
            np.minimum(right.imag, totals.imag - right.imag) >= self.min_leaf
        )
        np.maximum.at(max_gain, leaf_idx, gains)
        ties = np.flatnonzero(
            gains
            > np.maximum(
                max_gain[leaf_idx] - TIE_TOLERANCE * totals.imag,
                TIE_TOLERANCE * totals.imag,
            )
        )
        ties = ties[
            np.argsort(
                leaf_idx[ties] * self.width + stats.cells.feature[ties], kind="stable"
            )
        ]
        best = ties[np.diff(leaf_idx[ties], prepend=-1) > 0]
        return best, right[best], max_gain

    def best_splits(
        self, stats: Measurement
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find the best split for each leaf with a positive gain.

        Returns the leaf indices, features, thresholds, and interleaved left and right child sums.
        """
        (best, right, _), bins = self.best_borders(stats), stats.cells
        leaf_idx = bins.place[best]
        feature = bins.feature[best]
        right_min = bins.low[best]
        left_max = np.where(
            bins.is_first[best], stats.lowest[feature], bins.high[best - 1]
        )
        threshold = np.minimum(
            left_max / 2 + right_min / 2, np.nextafter(right_min, -np.inf)
        )
        return (
            leaf_idx,
            feature,
            threshold,
            np.column_stack([stats.totals[leaf_idx] - right, right]).ravel(),
        )

    def can_grow(self, depth: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return a mask of the new leaves that may be split further, based on depth, weight and purity."""
        is_pure = (self.ridge == 0) & ((sums.real == 0) | (sums.real == sums.imag))
        return (depth < self.max_depth) & (sums.imag >= 2 * self.min_leaf) & ~is_pure


def derive_child_seeds(seeds: np.ndarray) -> np.ndarray:
    """Derive interleaved left and right child seeds from the parent seeds; see :class:`OpenLeaves`."""
    return mix64(np.column_stack([seeds + 1, seeds + 2])).ravel()


class OpenLeaves(NamedTuple):
    """Leaves that may still be split, with an upper bound on each one's number of distinct ``vectors``.

    ``lots`` holds random seeds that depend only on a leaf's tree and path, and determine its feature search order.
    ``tried`` counts the features already evaluated without finding a split.
    """

    nodes: np.ndarray
    lots: np.ndarray
    tried: np.ndarray
    vectors: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "OpenLeaves":
        """Return the selected leaves."""
        return OpenLeaves(*(values[selection] for values in self))


class Growth:
    """Tree training state. Compute statistics for a batch of ``open`` leaves, then pass them to :meth:`split`."""

    def __init__(self, rule: SplitRule, trees: Trees, leaves: OpenLeaves):
        self.rule = rule
        self.trees = trees
        self.open = leaves

    @classmethod
    def from_roots(
        cls, rule: SplitRule, seeds: np.ndarray, num_vectors: int
    ) -> "Growth":
        """Initialise one single-node tree per seed."""
        roots = np.arange(len(seeds))
        zeros = np.zeros(len(seeds), dtype=int)
        trees = Trees.unsplit(roots, zeros, np.zeros(len(seeds)), np.zeros(len(seeds)))
        return cls(rule, trees, OpenLeaves(roots, seeds, zeros, zeros + num_vectors))

    @property
    def is_grown(self) -> bool:
        """True when no open leaves remain."""
        return not len(self.open.nodes)

    def allowed(self, selection: np.ndarray | slice) -> np.ndarray:
        """Return a leaf-by-feature mask of candidate features for the next split of each selected open leaf."""
        rule = self.rule
        leaves = self.open.take(selection)
        columns = np.asarray(rule.columns)
        allowed = np.zeros((len(leaves.nodes), rule.width), dtype=bool)
        if rule.per_split >= len(columns):
            allowed[:, columns] = True
            return allowed
        permutations = mix64(
            leaves.lots[:, None] ^ mix64(columns.astype(np.uint64) + 1)
        ).argsort(axis=1)
        positions = np.minimum(
            leaves.tried[:, None] + np.arange(rule.per_split), len(columns) - 1
        )
        np.put_along_axis(
            allowed,
            columns[np.take_along_axis(permutations, positions, axis=1)],
            True,
            axis=1,
        )
        return allowed

    def split(self, selection: np.ndarray | slice, stats: Measurement) -> None:
        """Split each selected open leaf at the midpoint between two feature values.

        A leaf with no valid split is retried with its next candidate features, if any remain.
        """
        rule = self.rule
        leaves = self.open.take(selection)
        leaf_idx, feature, threshold, child_sums = rule.best_splits(stats)
        parents = leaves.nodes[leaf_idx]

        tree = np.repeat(self.trees.tree[parents], 2)
        depth = np.repeat(self.trees.depth[parents] + 1, 2)
        nodes = len(self.trees.left) + np.arange(len(tree))
        trees = self.trees = Trees.concat(
            [
                self.trees,
                Trees.unsplit(tree, depth, rule.value(child_sums), child_sums.imag),
            ]
        )
        trees.value[leaves.nodes], trees.weight[leaves.nodes] = (
            rule.value(stats.totals),
            stats.totals.imag,
        )
        trees.feature[parents], trees.threshold[parents], trees.left[parents] = (
            feature,
            threshold,
            nodes[::2],
        )

        seeds = derive_child_seeds(leaves.lots[leaf_idx])
        children = OpenLeaves(
            nodes, seeds, np.zeros_like(nodes), np.repeat(stats.vectors[leaf_idx], 2)
        )
        retries = leaves._replace(
            tried=leaves.tried + rule.per_split, vectors=stats.vectors
        )
        can_retry = (retries.tried < len(rule.columns)) & (retries.vectors > 1)
        is_pending = np.ones(len(self.open.nodes), dtype=bool)
        can_retry[leaf_idx] = is_pending[selection] = False
        parts = (
            self.open.take(is_pending),
            retries.take(can_retry),
            children.take(rule.can_grow(depth, child_sums)),
        )
        self.open = OpenLeaves(*map(np.concatenate, zip(*parts, strict=True)))
