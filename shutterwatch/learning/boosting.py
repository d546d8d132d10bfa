"""Gradient-boosted trees for log loss, with second-order leaf values.

Growing trees sequentially would take ``trees * depth`` passes over the data, so training is pipelined:
each pass starts a tree, grows the in-progress trees by one level and finalizes the oldest one's leaf values.
Upper splits therefore use gradients that are a few trees stale, but leaf values are always the exact Newton
step given all earlier trees. All folds and candidates share these ``trees + depth`` passes.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from shutterwatch.census import SEED
from shutterwatch.learning.base import (
    FitRequest,
    Kernel,
    Learner,
    LogOddsClassifier,
    group_indices_by_key,
    sigmoid,
)
from shutterwatch.learning.compiled import compile_trees
from shutterwatch.learning.histograms import (
    Frontier,
    Reading,
    Sample,
    BatchView,
    SplitGrid,
    measure,
    split_grid,
)
from shutterwatch.learning.leaves import Leaves
from shutterwatch.learning.resampling import Resampler, generate_tree_salts
from shutterwatch.learning.splits import Growth, Measurement, SplitRule
from shutterwatch.learning.training_set import Slots, TrainingSet, class_counts
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.batches import Batch, sum_and_finalize, map_batches
from shutterwatch.runtime.checkpoints import materialize

# Finalized trees are re-evaluated on every pass until they are added to the checkpointed margins at this interval.
_TREES_PER_CHECKPOINT = 25
_STATE_SCHEMA = "key long, features array<double>, negatives array<long>, positives array<long>, margins array<double>"


@dataclass(eq=False)
class BoostedModel(LogOddsClassifier):
    """A boosted ensemble whose log-odds are a base value plus the sum of the tree outputs."""

    trees: Trees
    base: float

    def log_odds_kernel(self) -> Kernel:
        trees, base = self.trees, self.base
        return lambda vectors: base + trees.total(vectors)

    def log_odds_column(self) -> Column | None:
        total = compile_trees(self.trees)
        return None if total is None else self.base + total

    @property
    def leaves(self) -> Leaves:
        """The model as leaves and their decision paths, with the base value as an unconditional leaf."""
        is_leaf = self.trees.is_leaf
        paths = [
            (self.trees.value[node], path)
            for node, path in self.trees.walk()
            if is_leaf[node]
        ]
        return Leaves.from_paths([(self.base, ()), *paths])


class _PassRequest(NamedTuple):
    """One booster's work for a single pass over the data.

    ``deepening`` holds the frontiers to split and ``settling`` the trees whose leaf values are to be finalized.
    ``salts`` seed the row subsampling for both, in that order.
    """

    unstored: Trees | None
    row_rate: float
    salts: np.ndarray
    deepening: list[Frontier]
    settling: list[Trees]


class _BoosterState:
    """The training state of one booster between passes."""

    def __init__(self, learner: "BoostedTreesLearner", slots: Slots, data: TrainingSet):
        self.learner, self.slots = learner, slots
        self.base = data.prior_log_odds(slots)
        self.settled: list[Trees] = []
        self._grid = split_grid(data)
        self._width = data.width
        self._vectors = data.size
        self._salts = generate_tree_salts(learner.seed, learner.trees)
        self._under_way: list[Growth] = []
        self._stored = 0

    def _start_tree(self, tree_idx: int) -> Growth:
        learner = self.learner
        columns = (
            np.arange(self._width)
            if learner.columns is None
            else np.array(learner.columns)
        )
        shuffled_cols = np.random.default_rng([learner.seed, tree_idx]).permutation(
            columns
        )
        sampled_cols = shuffled_cols[: max(1, int(learner.column_rate * len(columns)))]
        rule = SplitRule(
            self._width,
            sampled_cols,
            len(sampled_cols),
            learner.max_depth,
            ridge=learner.ridge,
        )
        return Growth.from_roots(rule, self._salts[[tree_idx]], self._vectors)

    def unstored(self) -> Trees | None:
        """Return the finalized trees not yet included in the checkpointed margins, if any."""
        return (
            Trees.concat(self.settled[self._stored :])
            if self._stored < len(self.settled)
            else None
        )

    def mark_stored(self) -> None:
        self._stored = len(self.settled)

    def request(self) -> _PassRequest:
        num_started = len(self.settled) + len(self._under_way)
        if num_started < self.learner.trees:
            self._under_way.append(self._start_tree(num_started))
        growing_indices = [
            i for i, growth in enumerate(self._under_way) if not growth.is_grown
        ]
        frontiers = [
            Frontier.whole(self._under_way[i], self._grid) for i in growing_indices
        ]
        trees_to_finalize = [
            growth.trees for growth in self._under_way[:1] if growth.is_grown
        ]
        salts = self._salts[len(self.settled) :][
            growing_indices + [0] * len(trees_to_finalize)
        ]
        return _PassRequest(
            self.unstored(), self.learner.row_rate, salts, frontiers, trees_to_finalize
        )

    def advance(
        self,
        request: _PassRequest,
        measurements: Iterator[Measurement],
        leaf_sums: Iterator[np.ndarray],
    ) -> None:
        """Consume this booster's results from the shared iterators to split nodes and finalize leaf values."""
        growing = [growth for growth in self._under_way if not growth.is_grown]
        for growth, frontier in zip(growing, request.deepening, strict=True):
            growth.split(frontier.chosen, next(measurements))
        for tree in request.settling:
            residual_sums, hessian_sums = next(leaf_sums).reshape(2, -1)
            leaf_values = (
                self.learner.learning_rate
                * residual_sums
                / (hessian_sums + self.learner.ridge)
            )
            self.settled.append(
                replace(tree, tree=tree.tree + len(self.settled), value=leaf_values)
            )
            self._under_way.pop(0)


def _compute_margins(batch: Batch, pending_trees: Sequence[Trees | None]) -> np.ndarray:
    margins = batch["margins"].copy()
    for i, trees in enumerate(pending_trees):
        if trees is not None:
            margins[:, i] += trees.total(batch["features"])
    return margins


def _compute_gradients(
    batch: Batch, requests: Sequence[_PassRequest]
) -> list[np.ndarray]:
    """Compute the negative gradient (real part) and Hessian (imaginary part) of the loss.

    Returns one complex array per request, with a row per salt and a column per vector.
    """
    probabilities = sigmoid(
        _compute_margins(batch, [request.unstored for request in requests])
    ).T
    all_counts = np.append(batch["negatives"], batch["positives"])
    gradients = []
    samplers = {
        rate: Resampler.subsample(rate).among(all_counts)
        for rate in {request.row_rate for request in requests}
    }
    for i, (request, p) in enumerate(zip(requests, probabilities, strict=True)):
        counts = batch["negatives"][:, i], batch["positives"][:, i]
        negatives, positives = samplers[request.row_rate](
            counts, batch["key"], request.salts
        )
        gradients.append(
            positives * (1 - p)
            - negatives * p
            + 1j * ((negatives + positives) * p * (1 - p))
        )
    return gradients


def _iter_batch_views(
    vectors: np.ndarray,
    grid: SplitGrid,
    requests: Sequence[_PassRequest],
    gradients: list[np.ndarray],
) -> Iterator[BatchView]:
    bins = grid.locate(vectors)
    for request, grad_hess in zip(requests, gradients, strict=True):
        yield from (
            BatchView(vectors, bins, [Sample(0, grad_hess[[i]])])
            for i in range(len(request.deepening))
        )


def _compute_pass_sums(
    batch: Batch, grid: SplitGrid, requests: Sequence[_PassRequest]
) -> Iterator[np.ndarray]:
    """Yield the histograms of all growing trees, then the per-leaf sums of all trees being finalized."""
    vectors = batch["features"]
    gradients = _compute_gradients(batch, requests)
    frontiers = (frontier for request in requests for frontier in request.deepening)
    row_indices = np.arange(len(vectors))
    for frontier, view in zip(
        frontiers, _iter_batch_views(vectors, grid, requests, gradients), strict=True
    ):
        yield frontier.sums(view)
    for request, grad_hess in zip(requests, gradients, strict=True):
        for tree in request.settling:
            leaves = tree.descend(vectors, row_indices, np.zeros_like(row_indices))
            components = grad_hess[-1].real, grad_hess[-1].imag
            yield np.concatenate(
                [
                    np.bincount(leaves, component, len(tree.left))
                    for component in components
                ]
            )


def _build_initial_state(
    data: TrainingSet, boosters: Sequence[_BoosterState]
) -> DataFrame:
    """Convert per-slot class counts to per-booster counts and add each booster's initial margin."""
    slots = [booster.slots for booster in boosters]
    base_margins = [booster.base for booster in boosters]

    def initialize_batch(batch: Batch) -> Iterator[Batch]:
        negatives, positives = np.stack(
            [class_counts(batch, booster_slots) for booster_slots in slots], axis=2
        )
        yield {
            "key": batch["key"],
            "features": batch["features"],
            "negatives": negatives,
            "positives": positives,
            "margins": np.tile(base_margins, (len(negatives), 1)),
        }

    return materialize(map_batches(data.tallies, initialize_batch, _STATE_SCHEMA))


def _checkpoint_margins(
    state_df: DataFrame, boosters: Sequence[_BoosterState]
) -> DataFrame:
    pending_trees = [booster.unstored() for booster in boosters]
    updated_df = map_batches(
        state_df,
        lambda batch: [{**batch, "margins": _compute_margins(batch, pending_trees)}],
        _STATE_SCHEMA,
    )
    for booster in boosters:
        booster.mark_stored()
    return materialize(updated_df)


def _aggregate_pass_stats(
    data: TrainingSet, state_df: DataFrame, requests: Sequence[_PassRequest]
) -> tuple[list[Measurement], list[np.ndarray]]:
    """Aggregate one pass's split statistics for growing trees and per-leaf sums for trees being finalized."""
    grid = split_grid(data)
    frontiers = [frontier for request in requests for frontier in request.deepening]
    sizes = [frontier.size for frontier in frontiers] + [
        2 * len(tree.left) for request in requests for tree in request.settling
    ]

    def build_value_finders(batch: Batch) -> Iterator[Callable]:
        views = _iter_batch_views(
            batch["features"], grid, requests, _compute_gradients(batch, requests)
        )
        return (
            partial(frontier.values_in, seen=view)
            for frontier, view in zip(frontiers, views, strict=True)
        )

    def finalize_sums(index: int, sums: np.ndarray) -> list[np.ndarray]:
        return (
            frontiers[index].read(sums).to_arrays()
            if index < len(frontiers)
            else [sums]
        )

    results = sum_and_finalize(
        state_df,
        partial(_compute_pass_sums, grid=grid, requests=requests),
        finalize_sums,
        data.partitions,
        sizes,
    )
    readings = [Reading.from_arrays(arrays) for arrays in results[: len(frontiers)]]
    return measure(state_df, frontiers, readings, build_value_finders), [
        sums for (sums,) in results[len(frontiers) :]
    ]


def _run_pass(
    data: TrainingSet, state_df: DataFrame, boosters: Sequence[_BoosterState]
) -> None:
    """Advance all boosters by one level. Levels too wide for one pass run in chunks that use the same gradients."""
    requests = [booster.request() for booster in boosters]
    num_chunks = max(
        (frontier.portions for request in requests for frontier in request.deepening),
        default=1,
    )
    chunks = (
        [
            request._replace(
                deepening=[frontier.portion(i) for frontier in request.deepening]
            )
            for request in requests
        ]
        for i in range(num_chunks)
    )
    chunk_stats, (leaf_sums, *_) = zip(
        *(_aggregate_pass_stats(data, state_df, chunk) for chunk in chunks), strict=True
    )
    measurements = map(Measurement.concat, zip(*chunk_stats, strict=True))
    leaf_sums = iter(leaf_sums)
    for booster, request in zip(boosters, requests, strict=True):
        booster.advance(request, measurements, leaf_sums)


def _train_boosters(data: TrainingSet, boosters: Sequence[_BoosterState]) -> None:
    state_df = _build_initial_state(data, boosters)
    num_passes = 0
    while any(len(booster.settled) < booster.learner.trees for booster in boosters):
        num_passes += 1
        if num_passes % _TREES_PER_CHECKPOINT == 0:
            state_df = _checkpoint_margins(state_df, boosters)
        _run_pass(data, state_df, boosters)


@dataclass(eq=False)
class BoostedTreesLearner(Learner):
    """Gradient-boosted trees estimator with row and column subsampling.

    Each tree samples a fraction ``row_rate`` of the rows and ``column_rate`` of ``columns`` (all features by default).
    ``ridge`` is the L2 penalty on leaf values and must be positive.
    """

    max_depth: int = 6
    trees: int = 100
    learning_rate: float = 0.1
    row_rate: float = 0.8
    column_rate: float = 1.0
    ridge: float = 1.0
    seed: int = SEED
    columns: Sequence[int] | None = None

    @staticmethod
    def train_batch(
        data: TrainingSet, fits: Sequence[FitRequest]
    ) -> list[BoostedModel]:
        # A smaller ensemble is a prefix of a larger one with the same hyperparameters, so train only the largest.
        groups = group_indices_by_key(
            (repr(replace(learner, trees=0)), slots) for learner, slots in fits
        ).values()
        largest_fits = [
            max((fits[i] for i in indices), key=lambda fit: fit.learner.trees)
            for indices in groups
        ]
        boosters = [
            _BoosterState(learner, slots, data) for learner, slots in largest_fits
        ]
        _train_boosters(data, boosters)
        models = {}
        for indices, booster in zip(groups, boosters, strict=True):
            trees = Trees.concat(booster.settled)
            models |= {
                i: BoostedModel(trees.prune(fits[i].learner.trees), booster.base)
                for i in indices
            }
        return [models[i] for i in range(len(fits))]
