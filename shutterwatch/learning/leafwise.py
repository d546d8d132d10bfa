"""Compute per-leaf histograms for a forest's frontier within one partition.

Each leaf may split on only a few features, and a pass often covers only some leaves of some trees. Rows are therefore
routed only along the branches leading to those leaves, and only the allowed features are counted there.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from shutterwatch.learning.histograms import Frontier, SplitGrid
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.batches import Batch, split_by_sizes


class FeatureSource(NamedTuple):
    """Maps a tree input to a stored ``feature``. If set, ``donors`` gives the row that each row reads from."""

    feature: int
    donors: np.ndarray | None = None

    def rows(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the indices of the stored rows that supply the values for ``row_indices``."""
        return row_indices if self.donors is None else self.donors.take(row_indices)


class Columns:
    """Lazily computed feature columns that ``sources`` derive from stored vectors, restricted to ``rows``."""

    def __init__(
        self,
        grid: SplitGrid,
        stored: np.ndarray,
        sources: Sequence[FeatureSource],
        rows: np.ndarray,
    ):
        self.size = len(rows)
        self.is_binary = (grid.sizes == 1) & ~grid.is_crowded
        self._grid = grid
        self._stored = stored
        self._sources = sources
        self._rows = rows
        self._values = {}
        self._codes = {}
        self._stored_codes = {}

    def take(self, rows: np.ndarray) -> "Columns":
        """Return a subset of the rows, in the given order."""
        subset = Columns(self._grid, self._stored, self._sources, self._rows.take(rows))
        subset._stored_codes = self._stored_codes
        return subset

    def vectors(self) -> np.ndarray:
        """Return the full feature matrix, with one row per vector."""
        vectors = self._stored.take(self._rows, axis=0).take(
            [source.feature for source in self._sources], axis=1
        )
        for feature, source in enumerate(self._sources):
            if source.donors is not None:
                vectors[:, feature] = self._stored[
                    source.rows(self._rows), source.feature
                ]
        return vectors

    def values(self, feature: int) -> np.ndarray:
        """Return the feature's value for each row."""
        if feature not in self._values:
            source = self._sources[feature]
            self._values[feature] = self._stored[
                source.rows(self._rows), source.feature
            ]
        return self._values[feature]

    def codes(self, feature: int) -> np.ndarray:
        """Return each row's bin code: 0 for the feature's lowest value, otherwise its 1-based bin index."""
        if feature not in self._codes:
            source = self._sources[feature]
            if source.feature not in self._stored_codes:
                self._stored_codes[source.feature] = self._encode(
                    feature, self._stored[:, source.feature]
                )
            self._codes[feature] = self._stored_codes[source.feature].take(
                source.rows(self._rows)
            )
        return self._codes[feature]

    def _encode(self, feature: int, values: np.ndarray) -> np.ndarray:
        bin_edges = self._grid.values[feature][:-1]
        if self.is_binary[feature]:
            return values > bin_edges[0]
        return np.searchsorted(bin_edges, values).astype(
            np.min_scalar_type(len(bin_edges))
        )

    def alike_together(self) -> np.ndarray:
        """Return a sort order that groups rows with identical stored binary features."""
        sort_key = np.zeros(self.size, dtype=np.uint64)
        for feature in np.flatnonzero(self.is_binary):
            if self._sources[feature].donors is None:
                sort_key += sort_key + self.codes(feature)
        return np.argsort(sort_key)

    def exceed(
        self, rows: np.ndarray | slice, feature: int, threshold: float
    ) -> np.ndarray:
        """Return a mask of the rows above ``threshold``, which must lie between two values of the feature."""
        if self.is_binary[feature]:
            return self.codes(feature)[rows]
        if self._grid.is_crowded[feature]:
            return self.values(feature)[rows] > threshold
        return self.codes(feature)[rows] >= int(
            self._grid.values[feature].searchsorted(threshold, "right")
        )


class LeafPaths:
    """Root-to-leaf paths for a set of target leaves. ``trees`` lists the indices of the trees that contain one."""

    def __init__(self, trees: Trees, leaves: np.ndarray):
        self.trees = np.unique(trees.tree[leaves]).tolist()
        self._nodes = trees
        self._places = {leaf: index for index, leaf in enumerate(leaves.tolist())}
        self._is_on_way = np.zeros(len(trees.left), dtype=bool)
        parents = np.flatnonzero(~trees.is_leaf)
        self._is_on_way[leaves] = True
        for _ in range(trees.depth.max()):
            self._is_on_way[parents] = (
                self._is_on_way[trees.left[parents]]
                | self._is_on_way[trees.left[parents] + 1]
            )

    def follow(
        self, tree: int, columns: Columns, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows through a tree, yielding each reached leaf's index among the targets and its rows, in order."""
        nodes, stack = self._nodes, [(tree, rows)]
        while stack:
            node, rows = stack.pop()
            if not len(rows):
                continue
            if node in self._places:
                yield self._places[node], rows
                continue
            left = int(nodes.left[node])
            is_above = columns.exceed(rows, nodes.feature[node], nodes.threshold[node])
            if self._is_on_way[left]:
                stack.append((left, rows.compress(~is_above)))
            if self._is_on_way[left + 1]:
                stack.append((left + 1, rows.compress(is_above)))

    def follow_bits(
        self, tree: int, bits_above: Callable, bits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route a row bitset as in :meth:`follow`. ``bits_above`` returns the rows above a feature's threshold."""
        nodes, stack = self._nodes, [(tree, bits)]
        while stack:
            node, bits = stack.pop()
            if node in self._places:
                yield self._places[node], bits
            elif self._is_on_way[node]:
                left = int(nodes.left[node])
                right_bits = bits & bits_above(
                    nodes.feature[node], nodes.threshold[node]
                )
                stack += [(left, bits ^ right_bits), (left + 1, right_bits)]


def get_rows_by_class(counts: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Return the indices of the vectors that occur in class 0, followed by those that occur in class 1."""
    return np.concatenate([np.flatnonzero(class_counts) for class_counts in counts])


class ForestPartitionView:
    """One forest's view of a partition. ``sampler`` returns a tree's sample counts for :func:`get_rows_by_class`."""

    def __init__(
        self, columns: Columns, counts: tuple, sampler: Callable[[int], np.ndarray]
    ):
        rows = get_rows_by_class(counts)
        self._draw = sampler
        self._columns = columns.take(rows)
        self._negatives = np.count_nonzero(counts[0])
        self._twins = np.flatnonzero(np.minimum(*counts)[rows]).reshape(2, -1)

    def _leaves(
        self, trees: Trees, leaves: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
        """Yield the index, rows, per-row sample counts and distinct vector count of each non-empty leaf."""
        paths = LeafPaths(trees, leaves)
        is_duplicate = np.zeros(self._columns.size, dtype=bool)
        for tree in paths.trees:
            draws = self._draw(tree)
            is_duplicate[self._twins[1]] = draws[self._twins[0]] > 0
            for leaf, rows in paths.follow(
                tree, self._columns, np.flatnonzero(draws > 0)
            ):
                n_duplicates = (
                    np.count_nonzero(is_duplicate.take(rows)) if self._twins.size else 0
                )
                yield leaf, rows, draws.take(rows).astype(float), len(
                    rows
                ) - n_duplicates

    def counts(self, frontier: Frontier) -> np.ndarray:
        """Count each class's sampled rows per leaf and per allowed bin, and the distinct vectors per leaf.

        See :func:`apply_class_weights`.
        """
        columns = self._columns
        n_leaves = len(frontier.nodes)
        sizes = frontier.allowed * frontier.grid.sizes
        starts = n_leaves + np.cumsum(sizes).reshape(sizes.shape) - sizes
        (negatives, positives), vector_counts = np.zeros(
            (2, n_leaves + sizes.sum())
        ), np.zeros(n_leaves)
        for leaf, rows, draws, n_distinct in self._leaves(
            frontier.trees, frontier.nodes
        ):
            n_neg = rows.searchsorted(self._negatives)
            neg_draws = draws[:n_neg]
            pos_draws = draws[n_neg:]
            negatives[leaf], positives[leaf], vector_counts[leaf] = (
                neg_draws.sum(),
                pos_draws.sum(),
                n_distinct,
            )
            for feature in sizes[leaf].nonzero()[0].tolist():
                codes = columns.codes(feature).take(rows)
                start = starts[leaf, feature]
                size = sizes[leaf, feature]
                if columns.is_binary[feature]:
                    negatives[start], positives[start] = (
                        neg_draws @ codes[:n_neg],
                        pos_draws @ codes[n_neg:],
                    )
                else:
                    negatives[start : start + size] = np.bincount(
                        codes[:n_neg], neg_draws, size + 1
                    )[1:]
                    positives[start : start + size] = np.bincount(
                        codes[n_neg:], pos_draws, size + 1
                    )[1:]
        return np.concatenate([negatives, positives, vector_counts])

    def values_in(
        self, frontier: Frontier, weights: np.ndarray, keys: np.ndarray, first_id: int
    ) -> Iterator[Batch]:
        """Yield the same output as :meth:`Frontier.values_in`, using the two class ``weights``."""
        grid = frontier.grid
        columns = self._columns
        parts = []
        (key_leaves, _), bins = np.divmod(keys.T, len(grid.top) + 1)
        target_leaves = np.unique(key_leaves)
        features = grid.feature[bins[0]]
        first_code, last_code = (
            bins + 1 - (np.cumsum(grid.sizes) - grid.sizes)[features]
        )
        for i, rows, draws, _ in self._leaves(
            frontier.trees, frontier.nodes[target_leaves]
        ):
            key_indices = np.arange(
                *np.searchsorted(key_leaves, [target_leaves[i], target_leaves[i] + 1])
            )
            for feature in np.unique(features[key_indices]).tolist():
                id_by_code = np.full(grid.sizes[feature] + 1, -1)
                for key_index in key_indices[features[key_indices] == feature].tolist():
                    id_by_code[first_code[key_index] : last_code[key_index] + 1] = (
                        first_id + key_index
                    )
                matched = np.flatnonzero(
                    (ids := id_by_code.take(columns.codes(feature).take(rows))) >= 0
                )
                parts.append(
                    (
                        ids[matched],
                        columns.values(feature)[rows[matched]],
                        rows[matched],
                        draws[matched],
                    )
                )
        if parts:
            ids, value, rows, draws = map(np.concatenate, zip(*parts, strict=True))
            label = (rows >= self._negatives).astype(int)
            weight = draws * weights[label]
            yield {
                "cell": ids,
                "value": value,
                "signal": label * weight,
                "weight": weight,
            }


class BitsetPartitionView(ForestPartitionView):
    """A partition view that counts 64 rows at a time, for vectors that each represent a single row.

    Each leaf, binary feature and bit plane of the sample counts is a bitset, with the words of class 0 before
    those of class 1. A leaf's cost scales with its non-empty words, so this suits shallow trees over rows sorted by
    :meth:`Columns.alike_together`.
    """

    def __init__(
        self, columns: Columns, counts: tuple, sampler: Callable[[int], np.ndarray]
    ):
        super().__init__(columns, counts, sampler)
        self._bounds = np.cumsum(
            [0, *(np.count_nonzero(class_counts) // 64 + 1 for class_counts in counts)]
        )
        # A trailing all-ones feature provides the totals.
        self._binary = ~np.zeros(
            (len(columns.is_binary) + 1, self._bounds[-1]), dtype=np.uint64
        )
        for feature in np.flatnonzero(columns.is_binary):
            self._binary[feature] = _pack_bits(
                self._by_word(self._columns.codes(feature))
            )

    def _by_word(self, values: np.ndarray) -> np.ndarray:
        """Reshape to 64 values per word, zero-padding the end of each class."""
        padded = np.zeros(64 * self._bounds[-1], dtype=values.dtype)
        start = 64 * self._bounds[1]
        padded[: self._negatives] = values[: self._negatives]
        padded[start : start + len(values) - self._negatives] = values[
            self._negatives :
        ]
        return padded.reshape(-1, 64)

    def _above(self, feature: int, threshold: float) -> np.ndarray:
        if self._columns.is_binary[feature]:
            return self._binary[feature]
        return _pack_bits(
            self._by_word(self._columns.exceed(slice(None), feature, threshold))
        )

    def counts(self, frontier: Frontier) -> np.ndarray:
        columns = self._columns
        n_leaves = len(frontier.nodes)
        sizes = frontier.allowed * frontier.grid.sizes
        starts = np.column_stack(
            [
                n_leaves + np.cumsum(sizes).reshape(sizes.shape) - sizes,
                np.arange(n_leaves),
            ]
        )
        counts = np.zeros((2, n_leaves + sizes.sum()))
        vector_counts = np.zeros(n_leaves)
        n_words = self._bounds[-1]
        always_on = len(columns.is_binary)
        is_nonbinary = (sizes > 0) & ~columns.is_binary
        binary = np.sort(
            np.where(
                frontier.allowed & columns.is_binary, np.arange(always_on), always_on
            ),
            axis=1,
        )
        binary = np.column_stack(
            [binary[:, (binary < always_on).any(axis=0)], np.full(n_leaves, always_on)]
        )
        bins = {
            feature: self._by_word(columns.codes(feature))
            for feature in np.flatnonzero(is_nonbinary.any(axis=0))
        }
        paths = LeafPaths(frontier.trees, frontier.nodes)
        for tree in paths.trees:
            draws = self._by_word(self._draw(tree))
            bit_planes = [
                _pack_bits(draws & 1 << i)
                for i in reversed(range(int(draws.max(initial=1)).bit_length()))
            ]
            leaf_bitsets = paths.follow_bits(
                tree, self._above, np.bitwise_or.reduce(bit_planes)
            )
            leaves, bits = map(np.array, zip(*leaf_bitsets, strict=True))
            # Keep the first word of each class for every leaf, so that no reduceat segment is empty.
            keep_mask = bits > 0
            keep_mask[:, self._bounds[:-1]] = True
            keep_indices = np.flatnonzero(keep_mask)
            offsets = n_words * np.arange(len(leaves))
            segments = keep_indices.searchsorted(offsets[:, None] + self._bounds)
            lengths = segments[:, 2] - segments[:, 0]
            bits = bits.take(keep_indices)
            words = keep_indices - offsets.repeat(lengths)
            vector_counts[leaves] = np.add.reduceat(
                np.bitwise_count(bits), segments[:, 0], dtype=np.uint32
            )

            features = binary[leaves].T
            feature_bits = self._binary.take(
                (n_words * features).repeat(lengths, axis=1) + words
            )
            feature_bits &= bits
            freqs = np.zeros(
                feature_bits.shape, dtype=np.min_scalar_type(64 << len(bit_planes))
            )
            for bit_plane in bit_planes:
                freqs += freqs + np.bitwise_count(feature_bits & bit_plane.take(words))
            freqs = np.add.reduceat(
                freqs, segments[:, :2].ravel(), axis=1, dtype=np.uint32
            )
            counts[:, starts[leaves, features]] = freqs[:, ::2], freqs[:, 1::2]

            for i in np.flatnonzero(is_nonbinary[leaves].any(axis=1)).tolist():
                leaf, (first, mid, last) = leaves[i], segments[i].tolist()
                rows = (
                    np.unpackbits(bits[first:last].view(np.uint8))
                    .view(bool)
                    .nonzero()[0]
                )
                freqs = draws.take(words[first:last], axis=0).take(rows)
                n_neg = rows.searchsorted(64 * (mid - first))
                for feature in is_nonbinary[leaf].nonzero()[0].tolist():
                    start = starts[leaf, feature]
                    size = sizes[leaf, feature]
                    codes = bins[feature].take(words[first:last], axis=0).take(rows)
                    counts[0, start : start + size] = np.bincount(
                        codes[:n_neg], freqs[:n_neg], size + 1
                    )[1:]
                    counts[1, start : start + size] = np.bincount(
                        codes[n_neg:], freqs[n_neg:], size + 1
                    )[1:]
        return np.append(counts, vector_counts)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags).view(np.uint64)


def apply_class_weights(
    frontier: Frontier, weights: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Convert summed :meth:`ForestPartitionView.counts` to :meth:`Frontier.sums` format using class ``weights``."""
    n_leaves = len(frontier.nodes)
    sizes = frontier.allowed * frontier.grid.sizes
    negatives, positives, vector_counts = split_by_sizes(
        counts, [n_leaves + sizes.sum()] * 2 + [n_leaves]
    )
    signal = positives * weights[1]
    is_crowded = np.repeat(np.tile(frontier.grid.is_crowded, n_leaves), sizes.ravel())
    pairs = np.column_stack([signal, signal + negatives * weights[0]])
    return np.concatenate([pairs.ravel(), vector_counts, signal[n_leaves:][is_crowded]])
