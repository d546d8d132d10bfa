"""Compute split statistics for open tree leaves across all partitions.

One pass aggregates a histogram per leaf. A low-cardinality feature has one bin per value, which gives exact splits. A
high-cardinality feature has many values per bin, and the bin's sums bound the gain of any split inside it. Spark
aggregates and sorts individual values only for candidate bins, which might contain the best split, and returns the best
split of each. Histograms are merged and evaluated on the executors, which return only the bins around each leaf's
candidates. The more vectors a bin holds, the looser its bound. Where there are many candidate bins, neighbouring ones
are therefore merged, so that the data collected per leaf and feature stays small for any number of rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lead,
    max_by,
    percentile_approx,
    posexplode,
    struct,
)

from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.splits import (
    TIE_TOLERANCE,
    HistogramBins,
    Growth,
    Measurement,
    SplitRule,
)
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.batches import Batch, map_batches, split_by_sizes, to_batch

# A feature with more distinct values is high-cardinality. Like the limits below, this does not affect the trees.
_GRID_VALUES = 1024
# Maximum histogram bins per pass. Leaves that do not fit are deferred to the next pass.
_MAX_HISTOGRAM_CELLS = 1 << 23
# If one feature of a leaf has more candidate bins than this, those within each block of _BINS_PER_SPAN are merged.
_MAX_UNGROUPED_CANDIDATES = 16
_BINS_PER_SPAN = 64
_VALUE_SCHEMA = "cell long, value double, signal double, weight double"


class SplitGrid:
    """The histogram bins of all features, numbered feature by feature in ascending order.

    A feature's ``values`` start with its minimum. Each subsequent value is the upper edge of a bin, and also the only
    value in that bin unless the feature is high-cardinality (``is_crowded``).
    """

    def __init__(
        self, values: Sequence[np.ndarray], is_high_cardinality: Sequence[bool]
    ):
        self.values = list(values)
        self.is_crowded = np.array(is_high_cardinality, dtype=bool)
        self.sizes = np.array([len(edges) - 1 for edges in values])
        self.feature = np.repeat(np.arange(len(values)), self.sizes)
        self.lowest = np.array([edges[0] for edges in values])
        self.top = np.concatenate([edges[1:] for edges in values])

    def leaves_per_pass(self) -> int:
        """Return the number of leaves that fit in one pass if they use all features."""
        return max(1, _MAX_HISTOGRAM_CELLS // (len(self.top) + 1))

    def select(self, features: Sequence[int]) -> "SplitGrid":
        """Return the grid restricted to the given features."""
        return SplitGrid(
            [self.values[feature] for feature in features], self.is_crowded[features]
        )

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return, per vector (column), the bin indices of features above their minimum, padded with the grid size."""
        sentinel = len(self.top)
        bins = np.empty(vectors.shape, dtype=np.int32)
        for feature, offset in enumerate(np.cumsum(self.sizes) - self.sizes):
            edges_below = np.searchsorted(
                self.values[feature][:-1], vectors[:, feature]
            )
            bins[:, feature] = np.where(
                edges_below > 0, offset + edges_below - 1, sentinel
            )
        bins.sort(axis=1)
        return bins.T[(bins < sentinel).any(axis=0)].astype(int, order="C")


def split_grid(data: TrainingSet) -> SplitGrid:
    """Build the grid from each feature's distinct values, or their quantiles if many. Cached per training set."""
    if "split_grid" not in data.shared:
        if not data.size:
            raise ValueError("There are no training rows")
        probabilities = array_of(
            [0.0, *((np.arange(_GRID_VALUES) + 0.5) / _GRID_VALUES).tolist(), 1.0],
            "double",
        )
        values_df = data.tallies.select(
            posexplode("features").alias("feature", "value")
        ).distinct()
        sketches = (
            values_df.groupBy("feature")
            .agg(percentile_approx("value", probabilities), F.count("*"))
            .collect()
        )
        bin_edges, counts = zip(
            *(
                (np.unique(quantiles), count)
                for _, quantiles, count in sorted(sketches)
            ),
            strict=True
        )
        data.shared.setdefault(
            "split_grid",
            SplitGrid(
                bin_edges, np.array([len(edges) for edges in bin_edges]) < counts
            ),
        )
    return data.shared["split_grid"]


class Sample(NamedTuple):
    """The sampled signal and weight of a batch's vectors (columns) for a range of consecutive trees (rows)."""

    first_tree: int
    amounts: np.ndarray


class BatchView(NamedTuple):
    """A batch prepared for one set of trees: its vectors, their bins from :meth:`SplitGrid.locate` and the samples."""

    vectors: np.ndarray
    cells: np.ndarray
    samples: Iterable[Sample]


class Reading(NamedTuple):
    """A summary of aggregated histograms. ``doubtful`` indexes the candidate bins, which might contain a best split.

    ``keys`` has one row per candidate, with the keys of the first and last grid bin that it covers.
    """

    measured: Measurement
    doubtful: np.ndarray
    keys: np.ndarray

    def to_arrays(self) -> list[np.ndarray]:
        """Serialize the summary to plain arrays so that a task can return it."""
        totals, vector_counts, bins, min_values = self.measured
        return [self.doubtful, self.keys, totals, vector_counts, min_values, *bins]

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray]) -> "Reading":
        """Deserialize the output of :meth:`to_arrays`."""
        candidates, keys, totals, vector_counts, min_values, *bins = arrays
        return cls(
            Measurement(totals, vector_counts, HistogramBins(*bins), min_values),
            candidates,
            keys,
        )


def _find_candidate_spans(
    cells: HistogramBins, columns: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return the first and last position of each group of ``candidates``. ``columns`` holds each bin's grid index."""
    histogram_ids = np.cumsum(cells.is_first)[candidates]
    is_first = np.ones(len(candidates), dtype=bool)
    should_merge = np.bincount(histogram_ids)[histogram_ids] > _MAX_UNGROUPED_CANDIDATES
    block_ids = columns[candidates] // np.where(should_merge, _BINS_PER_SPAN, 1)
    is_first[1:] = (np.diff(histogram_ids) != 0) | (np.diff(block_ids) != 0)
    return np.column_stack([candidates[is_first], candidates[np.roll(is_first, -1)]])


def _compact_bins(
    cells: HistogramBins, best_splits: np.ndarray, spans: np.ndarray
) -> tuple[HistogramBins, np.ndarray]:
    """Drop features that cannot contain a best split, and merge the remaining bins.

    Boundaries are preserved around the ``spans`` and at the ``best_splits`` outside them. Also returns the position of
    the merged bin for each span.
    """
    is_first, (span_starts, span_ends), outside_splits = (
        cells.is_first,
        spans.T,
        best_splits[np.searchsorted(spans.ravel(), best_splits) % 2 == 0],
    )
    boundaries = np.unique(
        np.concatenate(
            [
                np.flatnonzero(is_first),
                outside_splits,
                span_starts,
                span_ends + 1,
                [len(is_first)],
            ]
        )
    )
    starts = boundaries[:-1]
    ends = boundaries[1:] - 1
    histogram_ids = np.cumsum(is_first)
    keep_mask = np.isin(
        histogram_ids[starts], histogram_ids[np.append(best_splits, span_starts)]
    )
    sums = np.add.reduceat(cells.sums, starts)[keep_mask]
    starts = starts[keep_mask]
    ends = ends[keep_mask]
    merged = HistogramBins(
        cells.place[starts],
        cells.feature[starts],
        cells.low[starts],
        cells.high[ends],
        sums,
    )
    return merged, np.searchsorted(starts, span_starts)


@dataclass(frozen=True)
class Frontier:
    """The open leaves ``chosen`` for one histogram pass, and the features that each may split on."""

    trees: Trees
    rule: SplitRule
    grid: SplitGrid
    chosen: np.ndarray
    nodes: np.ndarray
    allowed: np.ndarray

    @classmethod
    def of(
        cls, state: Growth, grid: SplitGrid, sharing: int = 1, size_threshold: int = -1
    ) -> "Frontier":
        """Select as many open leaves above ``size_threshold`` vectors as fit in 1 / ``sharing`` of a pass's bins."""
        eligible = np.flatnonzero(state.open.vectors > size_threshold)
        allowed = state.allowed(eligible)
        capacity = max(
            1,
            np.count_nonzero(
                np.cumsum(allowed @ grid.sizes + 1) <= _MAX_HISTOGRAM_CELLS // sharing
            ),
        )
        return cls(
            state.trees,
            state.rule,
            grid,
            eligible[:capacity],
            state.open.nodes[eligible[:capacity]],
            allowed[:capacity],
        )

    @classmethod
    def whole(cls, state: Growth, grid: SplitGrid) -> "Frontier":
        """Select all open leaves, which may take several passes (see :meth:`portion`)."""
        leaf_indices = np.arange(len(state.open.nodes))
        return cls(
            state.trees,
            state.rule,
            grid,
            leaf_indices,
            state.open.nodes,
            state.allowed(leaf_indices),
        )

    @property
    def portions(self) -> int:
        """The number of passes needed to process all leaves."""
        return -(-len(self.nodes) // self.grid.leaves_per_pass())

    def portion(self, number: int) -> "Frontier":
        """Return the frontier for the given pass, which is empty after the last pass."""
        chunk = slice(
            number * self.grid.leaves_per_pass(),
            (number + 1) * self.grid.leaves_per_pass(),
        )
        return replace(
            self,
            chosen=self.chosen[chunk],
            nodes=self.nodes[chunk],
            allowed=self.allowed[chunk],
        )

    @property
    def _sizes(self) -> list[int]:
        num_bins = self.allowed.sum(axis=0) * self.grid.sizes
        return [
            2 * len(self.nodes),
            2 * int(num_bins.sum()),
            len(self.nodes),
            int(num_bins[self.grid.is_crowded].sum()),
        ]

    @property
    def size(self) -> int:
        """The length of the array returned by :meth:`sums`."""
        return sum(self._sizes)

    def _entries(
        self, seen: BatchView
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the leaf indices, row indices and (signal, weight) pairs of sampled vectors that reach the frontier."""
        node_to_leaf = np.full(len(self.trees.left), -1)
        node_to_leaf[self.nodes] = np.arange(len(self.nodes))
        for first_tree, sample_stats in seen.samples:
            tree, row = np.nonzero(sample_stats.imag > 0)
            leaf_idx = node_to_leaf[
                self.trees.descend(seen.vectors, row, first_tree + tree)
            ]
            tree = tree[leaf_idx >= 0]
            row = row[leaf_idx >= 0]
            yield leaf_idx[leaf_idx >= 0], row, sample_stats[tree, row]

    def sums(self, seen: BatchView) -> np.ndarray:
        """Compute a batch's sums per leaf and bin, vectors per leaf and positive signal per high-cardinality bin."""
        shape = (len(self.nodes), len(self.grid.top) + 1)
        is_high_cardinality = self.grid.is_crowded
        totals = np.zeros(shape[0], dtype=complex)
        vector_counts = np.zeros(shape[0])
        histograms = np.zeros(shape, dtype=complex)
        positive_sums = np.zeros(shape)
        for leaf_idx, row, sample_stats in self._entries(seen):
            np.add.at(totals, leaf_idx, sample_stats)
            vector_counts += np.bincount(leaf_idx, minlength=shape[0])
            for bin_keys in leaf_idx * shape[1] + seen.cells[:, row]:
                np.add.at(histograms.ravel(), bin_keys, sample_stats)
                if is_high_cardinality.any():
                    np.add.at(
                        positive_sums.ravel(),
                        bin_keys,
                        np.maximum(sample_stats.real, 0),
                    )
        is_allowed = self.allowed[:, self.grid.feature]
        pairs = np.concatenate([totals, histograms[:, :-1][is_allowed]])
        return np.concatenate(
            [
                pairs.view(float),
                vector_counts,
                positive_sums[:, :-1][
                    is_allowed & is_high_cardinality[self.grid.feature]
                ],
            ]
        )

    def read(self, sums: np.ndarray) -> Reading:
        """Derive the split statistics and candidate bins from the sums over all batches."""
        totals, histograms, vector_counts, positive_sums = split_by_sizes(
            sums, self._sizes
        )
        leaf_idx, feature = np.nonzero(self.allowed)
        sizes = self.grid.sizes[feature]
        bin_idx = np.repeat(
            np.cumsum(self.grid.sizes)[feature] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())
        leaf_idx = np.repeat(leaf_idx, sizes)
        is_nonempty = histograms[1::2] > 0
        positive_sums = positive_sums[
            is_nonempty[self.grid.is_crowded[self.grid.feature[bin_idx]]]
        ]
        leaf_idx = leaf_idx[is_nonempty]
        bin_idx = bin_idx[is_nonempty]
        upper_edges = self.grid.top[bin_idx]
        bins = HistogramBins(
            leaf_idx,
            self.grid.feature[bin_idx],
            upper_edges,
            upper_edges,
            histograms.view(complex)[is_nonempty],
        )
        stats = Measurement(
            totals.view(complex), vector_counts.astype(int), bins, self.grid.lowest
        )
        candidates = np.flatnonzero(self.grid.is_crowded[bins.feature])
        if len(candidates):
            candidates = candidates[self._may_win(stats, candidates, positive_sums)]
        spans = _find_candidate_spans(bins, bin_idx, candidates)
        keys = leaf_idx[spans] * (len(self.grid.top) + 1) + bin_idx[spans]
        bins, candidates = _compact_bins(bins, self.rule.best_borders(stats)[0], spans)
        return Reading(stats._replace(cells=bins), candidates, keys)

    def _may_win(
        self, stats: Measurement, candidates: np.ndarray, positive_sums: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` that might contain their leaf's best split.

        The gain is convex, so no split within a bin gains more than the best corner of its partial sums' bounding box.
        """
        leaf_idx = stats.cells.place[candidates]
        bin_sums = stats.cells.sums[candidates]
        sums_above = stats.cells.upwards()[candidates] - bin_sums
        totals = stats.totals[leaf_idx]
        corners = (
            signal + 1j * weight
            for signal in (positive_sums, bin_sums.real - positive_sums)
            for weight in (0, bin_sums.imag)
        )
        upper_bounds = np.max(
            [self.rule.gains(sums_above + corner, totals) for corner in corners], axis=0
        )
        return (
            upper_bounds
            >= self.rule.best_borders(stats)[2][leaf_idx]
            - 2 * TIE_TOLERANCE * totals.imag
        )

    def values_in(
        self, key_ranges: np.ndarray, first_id: int, seen: BatchView
    ) -> Iterator[Batch]:
        """Yield a batch's individual values in the bins within ``key_ranges``, numbering ranges from ``first_id``."""
        for leaf_idx, row, sample_stats in (
            self._entries(seen) if len(key_ranges) else ()
        ):
            for bin_idx in seen.cells[:, row]:
                bin_keys = leaf_idx * (len(self.grid.top) + 1) + bin_idx
                span = np.searchsorted(key_ranges[:, 0], bin_keys, "right") - 1
                matches = np.flatnonzero(
                    (span >= 0) & (bin_keys <= key_ranges[span, 1])
                )
                yield {
                    "cell": first_id + span[matches],
                    "value": seen.vectors[
                        row[matches], self.grid.feature[bin_idx[matches]]
                    ],
                    "signal": sample_stats.real[matches],
                    "weight": sample_stats.imag[matches],
                }


def _compute_surrounding_sums(
    rule: SplitRule, stats: Measurement, candidates: np.ndarray, first_id: int
) -> pa.Table:
    """Sum the signal and weight below and above each candidate bin. The bin itself counts as below."""
    above = (stats.cells.upwards() - stats.cells.sums)[candidates]
    below = stats.totals[stats.cells.place[candidates]] - above
    ones = np.ones(len(candidates))
    return pa.table(
        {
            "cell": first_id + np.arange(len(candidates)),
            "signal_above": above.real,
            "weight_above": above.imag,
            "signal_below": below.real,
            "weight_below": below.imag,
            "ridge": ones * rule.ridge,
            "min_leaf": ones * rule.min_leaf,
        }
    )


def _find_best_splits_within_bins(
    values: DataFrame, surrounding_sums: pa.Table
) -> Batch:
    """Find the best split within each bin.

    Returns each bin's ``low`` and ``high``, the values ``before`` and ``after`` the split, and the sums above it.
    """
    descending_window = Window.partitionBy("cell").orderBy(desc("value"))
    sums_df = values.groupBy("cell", "value").agg(
        F.sum("signal").alias("signal"), F.sum("weight").alias("weight")
    )
    running_sums = {
        name: F.sum(name).over(descending_window) for name in ("signal", "weight")
    }
    splits_df = sums_df.withColumns(
        {**running_sums, "before": lead("value").over(descending_window)}
    )
    split_score = expr(
        """CASE WHEN before IS NOT NULL AND least(weight_above + weight, weight_below - weight) >= min_leaf
        THEN round((pow(signal_above + signal, 2) / (weight_above + weight + ridge)
            + pow(signal_below - signal, 2) / (weight_below - weight + ridge)) / (weight_above + weight_below), 13)
        ELSE -1 END"""
    )
    split = struct(
        coalesce("before", "value").alias("before"),
        col("value").alias("after"),
        "signal",
        "weight",
    )
    best_splits_df = (
        splits_df.join(values.sparkSession.createDataFrame(surrounding_sums), "cell")
        .groupBy("cell")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            max_by(split, struct(split_score, -col("value"))).alias("best"),
        )
    )
    return to_batch(
        best_splits_df.select("cell", "low", "high", "best.*").toArrow().sort_by("cell")
    )


def _split_candidate_bins(
    cells: HistogramBins, candidates: np.ndarray, found: Batch
) -> HistogramBins:
    """Set each candidate bin's actual value range and divide it in two at its best split."""
    is_split = found["after"] > found["low"]
    repeats = np.ones(len(cells.sums), dtype=int)
    repeats[candidates] += is_split
    cells, upper = (
        HistogramBins(*(np.repeat(values, repeats) for values in cells)),
        np.cumsum(repeats)[candidates] - 1,
    )
    lower = upper[is_split] - 1
    sums_above = (found["signal"] + 1j * found["weight"])[is_split]
    cells.low[upper], cells.high[upper] = found["after"], found["high"]
    cells.low[lower], cells.high[lower] = (
        found["low"][is_split],
        found["before"][is_split],
    )
    cells.sums[lower], cells.sums[lower + 1] = (
        cells.sums[lower] - sums_above,
        sums_above,
    )
    return cells


def measure(
    frame: DataFrame,
    frontiers: Sequence[Frontier],
    summaries: Sequence[Reading],
    make_extractors: Callable[
        [Batch], Iterable[Callable[[np.ndarray, int], Iterable[Batch]]]
    ],
    whole_partitions: bool = False,
) -> list[Measurement]:
    """Refine histogram summaries into exact split statistics, rescanning ``frame`` once if there are candidate bins.

    ``make_extractors`` takes a batch and returns one function per frontier that works like :meth:`Frontier.values_in`.
    """
    key_ranges = [bin_keys for *_, bin_keys in summaries]
    first_ids = np.cumsum([0, *map(len, key_ranges)])
    if not first_ids[-1]:
        return [stats for stats, *_ in summaries]

    def extract_values(batch: Batch) -> Iterator[Batch]:
        for i, extract in enumerate(make_extractors(batch)):
            yield from extract(key_ranges[i], first_ids[i])

    values_df = map_batches(frame, extract_values, _VALUE_SCHEMA, whole_partitions)
    surrounding_sums = (
        _compute_surrounding_sums(frontiers[i].rule, *summary[:2], first_ids[i])
        for i, summary in enumerate(summaries)
    )
    # Spark stops reading an Arrow table at its first empty chunk, which a frontier without candidates would produce.
    best_splits = _find_best_splits_within_bins(
        values_df, pa.concat_tables(surrounding_sums).combine_chunks()
    )
    refined = []
    for (stats, candidates, _), first_id in zip(summaries, first_ids, strict=False):
        frontier_splits = {
            name: column[first_id : first_id + len(candidates)]
            for name, column in best_splits.items()
        }
        refined.append(
            stats._replace(
                cells=_split_candidate_bins(stats.cells, candidates, frontier_splits)
            )
        )
    return refined
