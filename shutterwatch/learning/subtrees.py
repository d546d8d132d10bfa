"""Grow the Gini subtrees assigned to one Spark task, producing the same splits as :meth:`Growth.split`.

Most nodes of a deep tree hold only a few vectors that differ in a few features. Vectors are therefore grouped by
leaf, each leaf skips to its first batch of candidate features that includes a non-constant one, and histograms are
built only for the non-constant features.
"""

from typing import NamedTuple

import numpy as np

from shutterwatch.learning.splits import (
    HistogramBins,
    Growth,
    Measurement,
    SplitRule,
    derive_child_seeds,
)
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.batches import distinct_rows, iter_row_chunks
from shutterwatch.runtime.hashing import mix64

# Number of traversal steps to run before filtering out patterns that have reached a leaf.
_STEPS_PER_BATCH = 4


class Patterns:
    """Feature vectors deduplicated on ``columns``, which must be in ascending order.

    ``of_rows`` maps each input row to its pattern index. ``graded`` lists the columns with more than two distinct
    values, and patterns are sorted by the first of these. Each distinct value of a column is one bin. Bins are
    numbered column by column, and ``cells`` holds the patterns' bin IDs, with one row per ``graded`` column.
    """

    def __init__(self, vectors: np.ndarray, columns: np.ndarray):
        distinct, inverse = distinct_rows(vectors[:, columns])
        values = [np.unique(column) for column in distinct.T]
        sizes = np.array(list(map(len, values)))
        self.graded = np.flatnonzero(sizes > 2)
        self.is_binary = sizes == 2
        order = np.argsort(distinct[:, np.argmax(sizes > 2)])
        self.columns = columns
        self.size = len(order)
        self.of_rows = np.argsort(order)[inverse]
        self._by_feature = np.zeros((vectors.shape[1], self.size))
        self._by_feature[columns] = distinct[order].T
        ranks = np.array(
            [
                vals.searchsorted(self._by_feature[col])
                for vals, col in zip(values, columns, strict=True)
            ]
        )
        self.value, self.cells = (
            np.concatenate(values),
            (ranks + (np.cumsum(sizes) - sizes)[:, None])[self.graded],
        )
        self.lowest, self.highest = np.array([vals[[0, -1]] for vals in values]).T

        # Indices of each pattern's active binary columns, padded with the column count as a sentinel.
        active = np.sort(
            np.where(
                ranks[self.is_binary] > 0,
                np.flatnonzero(self.is_binary)[:, None],
                len(sizes),
            ),
            axis=0,
        )
        self.on = active[(active < len(sizes)).any(axis=1)].astype(
            np.min_scalar_type(len(sizes))
        )

        # Pack the ranks into bit fields so that one comparison covers many columns.
        self._words = []
        self._word_of = np.zeros_like(sizes)
        self._fields = np.zeros_like(sizes)
        bit_offset = 64
        for column, size in enumerate(sizes.tolist()):
            if bit_offset + (bits := (size - 1).bit_length()) > 63:
                self._words.append(np.zeros(len(distinct), dtype=int))
                bit_offset = 0
            self._words[-1] |= ranks[column] << bit_offset
            self._word_of[column], self._fields[column] = (
                len(self._words) - 1,
                (1 << bits) - 1 << bit_offset,
            )
            bit_offset += bits

    def exceed(
        self,
        rows: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
    ) -> np.ndarray:
        """Return whether each pattern in ``rows`` exceeds the split threshold of its node in ``nodes``."""
        offsets = (
            (features * self.size)[nodes]
            if len(features) < len(nodes)
            else features[nodes] * self.size
        )
        return self._by_feature.ravel()[offsets + rows] > thresholds[nodes]

    def descend(self, trees: Trees, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the leaf reached by each pattern in ``rows``, starting from its node in ``nodes``."""
        leaves = nodes.copy()
        active = np.arange(len(nodes))
        while len(internal := np.flatnonzero(trees.left[nodes] != nodes)):
            active = active[internal]
            rows = rows[internal]
            nodes = nodes[internal]
            for _ in range(_STEPS_PER_BATCH):
                nodes = trees.left[nodes] + self.exceed(
                    rows, nodes, trees.feature, trees.threshold
                )
            leaves[active] = nodes
        return leaves

    def varying(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a mask of the non-constant columns in each segment of ``rows``, given the segment ``starts``."""
        words = (word[rows] for word in self._words)
        diff_bits = [
            np.bitwise_or.reduceat(word, starts) ^ np.bitwise_and.reduceat(word, starts)
            for word in words
        ]
        return np.array(
            [
                diff_bits[idx] & mask != 0
                for idx, mask in zip(self._word_of, self._fields, strict=True)
            ]
        ).T


class _Level(NamedTuple):
    """The open leaves of one iteration; ``sizes`` holds the number of patterns in each."""

    nodes: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    lots: np.ndarray
    tried: np.ndarray
    totals: np.ndarray
    sizes: np.ndarray

    def take(self, selection: np.ndarray) -> "_Level":
        return _Level(*(values[selection] for values in self))


def _next_candidate_columns(
    rule: SplitRule, columns: np.ndarray, level: _Level, varying: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Find each leaf's next batch of candidate columns that includes a non-constant one.

    Returns a mask of the non-constant columns in that batch and the updated count of columns tried per leaf.
    """
    num_tried = np.full(len(varying), len(columns))
    if rule.per_split >= len(columns):
        return varying, num_tried
    allowed = np.empty(varying.shape, dtype=bool)
    salts = mix64(columns.astype(np.uint64) + 1)
    for chunk in iter_row_chunks(len(varying), 2 * len(columns)):
        # The lowest bit of each sort key flags whether the column is non-constant.
        keys = mix64(level.lots[chunk, None] ^ salts) & ~np.uint64(1) | varying[chunk]
        sorted_keys = np.sort(keys, axis=1)
        leaf_idx = np.arange(len(keys))
        is_candidate = sorted_keys.astype(np.uint8) & 1 > 0
        retries = np.flatnonzero(level.tried[chunk])
        is_candidate[retries] &= (
            np.arange(len(columns)) >= level.tried[chunk][retries, None]
        )
        first = is_candidate.argmax(axis=1)
        found = is_candidate[leaf_idx, first]
        batch_end = np.minimum(
            (first // rule.per_split + 1) * rule.per_split, len(columns)
        )
        allowed[chunk] = (keys <= sorted_keys[leaf_idx, batch_end - 1, None]) & varying[
            chunk
        ]
        allowed[chunk][retries] &= (
            keys[retries] >= sorted_keys[retries, first[retries], None]
        ) & found[retries, None]
        num_tried[chunk][found] = batch_end[found]
    return allowed, num_tried


def _sort_by_key_in_place(keys: np.ndarray, values: np.ndarray) -> None:
    """Sort two parallel arrays of non-negative integers in place by ``keys``."""
    bits = int(values.max(initial=1)).bit_length()
    if keys.max(initial=0) >> 63 - bits:
        order = np.argsort(keys)
        keys[:], values[:] = keys[order], values[order]
    else:
        # Sorting packed integers is several times faster than argsort.
        packed = keys << bits | values
        packed.sort()
        keys[:], values[:] = packed >> bits, packed & (1 << bits) - 1


def _build_multivalued_bins(
    patterns: Patterns,
    allowed: np.ndarray,
    sizes: np.ndarray,
    rows: np.ndarray,
    row_stats: np.ndarray,
) -> HistogramBins:
    """Build histogram bins for the ``allowed`` multivalued columns.

    ``rows`` is grouped by leaf, and ``sizes`` gives the number of rows in each leaf.
    """
    column, leaf = np.divmod(np.flatnonzero(allowed.T[patterns.graded]), len(sizes))
    lengths = sizes[leaf]
    bits = len(patterns.value).bit_length()
    row_idx = np.arange(lengths.sum()) + (
        sizes.cumsum()[leaf] - lengths.cumsum()
    ).repeat(lengths)
    keys = patterns.cells.ravel()[
        rows[row_idx] + (column * patterns.size).repeat(lengths)
    ]
    keys |= (np.arange(len(leaf)) << bits).repeat(lengths)
    num_presorted = lengths[column == 0].sum()
    _sort_by_key_in_place(keys[num_presorted:], row_idx[num_presorted:])
    bin_ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], len(keys) > 0))
    keys = keys[bin_ends]
    sums = np.diff(row_stats.take(row_idx).cumsum().take(bin_ends), prepend=0)
    pair_idx = keys >> bits
    value = patterns.value[keys & (1 << bits) - 1]
    return HistogramBins(
        leaf[pair_idx], patterns.graded[column][pair_idx], value, value, sums
    )


def _build_binary_bins(
    patterns: Patterns,
    allowed: np.ndarray,
    leaf_idx: np.ndarray,
    rows: np.ndarray,
    row_stats: np.ndarray,
) -> HistogramBins:
    """Build histogram bins for the ``allowed`` binary columns; ``leaf_idx`` gives the leaf of each row."""
    width = len(patterns.columns) + 1
    is_candidate = np.zeros(len(allowed) * width, dtype=bool)
    is_candidate.reshape(-1, width)[:, :-1] = allowed & patterns.is_binary
    pairs = np.flatnonzero(is_candidate)
    bin_ids = np.empty(len(is_candidate), dtype=int)
    offsets = leaf_idx * width
    bin_ids[pairs], sums = np.arange(len(pairs)), np.zeros(len(pairs), dtype=complex)
    for active_columns in patterns.on:
        matches = np.flatnonzero(
            is_candidate[flat_idx := offsets + active_columns[rows]]
        )
        np.add.at(sums, bin_ids[flat_idx[matches]], row_stats.take(matches))
    leaf, column = np.divmod(pairs, width)
    return HistogramBins(
        leaf, column, patterns.highest[column], patterns.highest[column], sums
    )


def grow_to_completion(
    growth: Growth,
    patterns: Patterns,
    roots: np.ndarray,
    rows: np.ndarray,
    row_stats: np.ndarray,
) -> tuple[Trees, np.ndarray]:
    """Grow single-node trees until no open leaves remain.

    Each entry of ``rows`` is a pattern sampled for the corresponding entry of ``roots``, sorted by root and pattern.
    ``row_stats`` holds their signal and weight pairs, which must sum without rounding error.

    Returns the trees and each pattern's leaf values summed over the trees that sampled it.
    """
    rule = growth.rule
    initial = growth.trees
    totals = np.zeros(len(growth.trees.left), dtype=complex)
    np.add.at(totals, roots, row_stats)
    sizes = np.bincount(roots, minlength=len(totals))
    level = _Level(
        initial.left,
        initial.tree,
        initial.depth,
        growth.open.lots,
        growth.open.tried,
        totals,
        sizes,
    )
    levels = [level]
    splits = []
    num_nodes = len(sizes)
    leaf_assignments = [(rows[:0], roots[:0])]
    level = level.take(sizes > 0)
    while len(sizes := level.sizes):
        starts = sizes.cumsum() - sizes
        leaf_idx = np.arange(len(sizes)).repeat(sizes)
        allowed, num_tried = _next_candidate_columns(
            rule, patterns.columns, level, patterns.varying(rows, starts)
        )
        multivalued_bins = _build_multivalued_bins(
            patterns, allowed, sizes, rows, row_stats
        )
        binary_bins = _build_binary_bins(patterns, allowed, leaf_idx, rows, row_stats)
        bins = HistogramBins(
            *map(np.concatenate, zip(multivalued_bins, binary_bins, strict=True))
        )
        split_idx, column, threshold, sums = rule.best_splits(
            Measurement(level.totals, sizes, bins, patterns.lowest)
        )

        features = np.zeros_like(sizes)
        thresholds = np.full(len(sizes), np.inf)
        features[split_idx], thresholds[split_idx] = patterns.columns[column], threshold
        is_above = patterns.exceed(rows, leaf_idx, features, thresholds)
        num_right = np.add.reduceat(is_above, starts, dtype=int)[split_idx]
        parents = split_idx.repeat(2)
        nodes = num_nodes + np.arange(len(sums))
        child_sizes = np.column_stack([sizes[split_idx] - num_right, num_right]).ravel()
        seeds = derive_child_seeds(level.lots[split_idx])
        depth = level.depth[parents] + 1
        children = _Level(
            nodes,
            level.tree[parents],
            depth,
            seeds,
            np.zeros_like(nodes),
            sums,
            child_sizes,
        )
        levels.append(children)
        splits.append(
            (level.nodes[split_idx], features[split_idx], threshold, nodes[::2])
        )
        num_nodes += len(nodes)

        # The next level lists left children (or unsplit leaves with untried features) first, then right children.
        next_idx = np.tile(np.arange(len(sizes)), (2, 1))
        is_open = np.zeros((2, len(sizes)), dtype=bool)
        is_open[0] = num_tried < len(patterns.columns)
        next_idx[:, split_idx] = len(sizes) + np.arange(len(nodes)).reshape(-1, 2).T
        is_open[:, split_idx] = (
            (rule.can_grow(depth, sums) & (child_sizes > 1)).reshape(-1, 2).T
        )
        level = _Level(
            *map(
                np.concatenate,
                zip(level._replace(tried=num_tried), children, strict=True),
            )
        )
        on_left = is_open[0][leaf_idx] & ~is_above
        on_right = is_open[1][leaf_idx] & is_above
        done = np.flatnonzero(~(on_left | on_right))
        active = np.append(on_left.nonzero()[0], on_right.nonzero()[0])
        leaf_assignments.append(
            (
                rows[done],
                level.nodes[next_idx[is_above[done].astype(int), leaf_idx[done]]],
            )
        )
        level = level.take(next_idx[is_open])
        rows = rows[active]
        row_stats = row_stats.take(active)

    tree, depth, totals = map(
        np.concatenate,
        zip(*((lvl.tree, lvl.depth, lvl.totals) for lvl in levels), strict=True),
    )
    trees = Trees.unsplit(tree, depth, rule.value(totals), totals.imag.copy())
    for parents, *split in splits:
        trees.feature[parents], trees.threshold[parents], trees.left[parents] = split
    rows, leaves = map(np.concatenate, zip(*leaf_assignments, strict=True))
    return trees, np.bincount(rows, trees.value[leaves], patterns.size)
