"""Train forests of any depth on a table of any size, following PLANET (Panda et al., 2009).

Large nodes are split in distributed passes over all partitions, one level of all trees per pass. Once a node has few
enough distinct vectors, they are shuffled to a task that grows its whole subtree locally. Both strategies find the same
splits, so the threshold between them affects only the cost. A forest parallelizes across its trees from the roots on;
the top levels of a single tree are always split in distributed passes, so that it parallelizes across its subtrees.

A training set that fits in one task is sent to each task once, regardless of the number of forests. For larger ones,
shallow forests shuffle only their smallest nodes, as their last few passes cost less than copying every row per tree.
A vector is sent only to the subtrees that sampled it or must predict it, compactly encoded and limited to the features
that their forest may use.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shutterwatch.census import SEED
from shutterwatch.learning.coded_vectors import CODED_SCHEMA, decode, encode
from shutterwatch.learning.histograms import Frontier, Reading, SplitGrid, measure
from shutterwatch.learning.leafwise import (
    BitsetPartitionView,
    LeafPaths,
    Columns,
    ForestPartitionView,
    FeatureSource,
    get_rows_by_class,
    apply_class_weights,
)
from shutterwatch.learning.resampling import Resampler, generate_tree_salts
from shutterwatch.learning.splits import Growth, OpenLeaves, SplitRule
from shutterwatch.learning.subtrees import Patterns, grow_to_completion
from shutterwatch.learning.training_set import Slots, TrainingSet, class_counts
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.batches import (
    Batch,
    sum_and_finalize,
    map_batches,
    iter_row_chunks,
    split_by_sizes,
    to_arrow,
    to_batch,
    to_record_batch,
    concat_partition_batches,
)
from shutterwatch.runtime.limits import get_subtree_vectors
from shutterwatch.runtime.small import create_small_df

# Number of distributed passes that split the top levels of a single tree, regardless of its size.
_TOP_PASSES = 3
_SHALLOW_DEPTH = 5
# Shallow forests grow a node locally only if it is smaller than the per-task limit by this factor. Such nodes often
# try all features without finding a split, which would take one distributed pass for every few features.
_SHALLOW_SHRINK = 256
# Number of (tree, vector) pairs that a task processes at a time.
_ENTRIES_PER_BATCH = 1 << 17
# Class weights are rounded to multiples of this, which makes their sums exact and therefore order-independent.
_WEIGHT_UNIT = 2.0**-12
_ROUTED_SCHEMA = f"task int, plan long, key long, counts array<long>, {CODED_SCHEMA}"
_SUBTREE_SCHEMA = """plan long, nodes array<long>, tree array<long>, depth array<long>, feature array<long>,
    threshold array<double>, left array<long>, value array<double>, weight array<double>"""


@dataclass(frozen=True)
class ForestPlan:
    """Training configuration for one forest.

    A random forest bootstraps the rows and considers a random subset of sqrt(n) of the n ``columns`` at each split;
    otherwise trees use all rows and columns. ``view`` derives new features from those of a whole partition.
    """

    grid: SplitGrid
    slots: Slots
    trees: int
    max_depth: float
    min_leaf: float = 1
    is_random: bool = True
    seed: int = SEED
    columns: tuple[int, ...] | None = None
    class_weights: tuple[float, float] = (1.0, 1.0)
    view: Callable[[Batch], Sequence[FeatureSource]] | None = None
    held_out: Slots = frozenset()

    def start(self, num_vectors: int) -> Growth:
        """Create the initial training state, with one unsplit root per tree."""
        num_features = len(self.grid.values)
        columns = range(num_features) if self.columns is None else self.columns
        max_features = math.isqrt(len(columns)) if self.is_random else len(columns)
        rule = SplitRule(
            num_features,
            columns,
            max_features,
            self.max_depth,
            (self.min_leaf - 0.5) * min(self.class_weights),
        )
        return Growth.from_roots(
            rule, generate_tree_salts(self.seed, self.trees), num_vectors
        )

    def features(self, batch: Batch) -> Columns:
        """Return the trees' input feature columns for a batch of aggregated rows."""
        sources = (
            self.view(batch)
            if self.view
            else [FeatureSource(feature) for feature in range(len(self.grid.values))]
        )
        return Columns(
            self.grid, batch["features"], sources, np.arange(len(batch["key"]))
        )

    def counts(self, batch: Batch) -> np.ndarray:
        """Return the class 0, class 1 and held-out counts of each aggregated row."""
        return np.column_stack(
            [*class_counts(batch, self.slots), sum(class_counts(batch, self.held_out))]
        )

    def examples(self, batch: Batch) -> Batch:
        """Return the aggregated rows used for training or evaluation, with their :meth:`counts`."""
        rows = np.flatnonzero((counts := self.counts(batch)).any(axis=1))
        vectors = self.features(batch).take(rows).vectors()
        return {"key": batch["key"][rows], "features": vectors, "counts": counts[rows]}

    def amounts(
        self,
        sampler: Resampler,
        counts: tuple,
        keys: np.ndarray,
        tree_ids: np.ndarray | slice,
    ) -> np.ndarray:
        """Return the (class 1 weight, total weight) pair, as a complex number, per tree (row) and vector (column)."""
        salts = generate_tree_salts(self.seed, self.trees)[tree_ids]
        sample_counts = (
            sampler.draw(counts, keys, salts)
            if self.is_random
            else [np.tile(n, (len(salts), 1)) for n in counts]
        )
        return self.weighted(*sample_counts)

    def weighted(self, negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
        """Convert sampled row counts to (class 1 weight, total weight) pairs, stored as complex numbers."""
        return negatives * (1j * self.weights[0]) + positives * (
            (1 + 1j) * self.weights[1]
        )

    @property
    def weights(self) -> np.ndarray:
        """The rounded per-row weights of class 0 and class 1."""
        return np.round(np.array(self.class_weights) / _WEIGHT_UNIT) * _WEIGHT_UNIT

    def draws(self, counts: tuple, keys: np.ndarray) -> Callable[[int], np.ndarray]:
        """Return a function that maps a tree index to its sample count for each row of :func:`get_rows_by_class`."""
        sampler = Resampler.bootstrap() if self.is_random else Resampler.subsample(1)
        sample = sampler.prepare(counts, keys)
        salts = generate_tree_salts(self.seed, self.trees)
        return lambda tree: sample(salts[tree])

    def sighting(self, batch: Batch) -> ForestPartitionView:
        """Prepare a whole partition of aggregated rows for histogram computation."""
        columns = self.features(batch)
        counts = class_counts(batch, self.slots)
        if self.max_depth > _SHALLOW_DEPTH or np.any(sum(counts) > 1):
            return ForestPartitionView(
                columns, counts, self.draws(counts, batch["key"])
            )
        order = columns.alike_together()
        counts = counts[0][order], counts[1][order]
        return BitsetPartitionView(
            columns.take(order), counts, self.draws(counts, batch["key"][order])
        )


class GrownForest(NamedTuple):
    """Trained trees and their feature importances (each feature's share of the impurity decrease)."""

    trees: Trees
    importances: np.ndarray


class _Subtrees(NamedTuple):
    """The ``trees`` grown below the ``nodes`` of a forest, and their summed ``votes`` for the held-out ``keys``."""

    plan: int
    nodes: np.ndarray
    trees: Trees
    keys: np.ndarray
    votes: np.ndarray


def _split_level(
    data: TrainingSet, plans: Sequence[ForestPlan], states: Sequence[Growth], limit: int
) -> None:
    frontiers = [
        Frontier.of(state, plan.grid, len(plans), limit)
        for plan, state in zip(plans, states, strict=True)
    ]

    def compute_counts(batch: Batch) -> Iterator[np.ndarray]:
        return (
            plan.sighting(batch).counts(frontier)
            for plan, frontier in zip(plans, frontiers, strict=True)
        )

    def finalize(i: int, sums: np.ndarray) -> list[np.ndarray]:
        return (
            frontiers[i]
            .read(apply_class_weights(frontiers[i], plans[i].weights, sums))
            .to_arrays()
        )

    def make_extractors(batch: Batch) -> Iterator[Callable]:
        for plan, frontier in zip(plans, frontiers, strict=True):
            yield partial(plan.sighting(batch).values_in, frontier, plan.weights)

    sizes = [frontier.size for frontier in frontiers]
    results = sum_and_finalize(
        data.tallies,
        compute_counts,
        finalize,
        data.partitions,
        sizes,
        whole_partitions=True,
    )
    summaries = [Reading.from_arrays(arrays) for arrays in results]
    split_stats = measure(
        data.tallies, frontiers, summaries, make_extractors, whole_partitions=True
    )
    for state, frontier, stats in zip(states, frontiers, split_stats, strict=True):
        state.split(frontier.chosen, stats)


def _split_large_nodes(data: TrainingSet, plans: Sequence[ForestPlan]) -> list[Growth]:
    states, limit = [plan.start(data.size) for plan in plans], get_subtree_vectors(
        data.spark
    )
    if data.size > limit and all(plan.max_depth <= _SHALLOW_DEPTH for plan in plans):
        limit //= _SHALLOW_SHRINK
    for _ in range(_TOP_PASSES):
        if single_trees := [
            i
            for i, state in enumerate(states)
            if plans[i].trees == 1 and not state.is_grown
        ]:
            _split_level(
                data,
                [plans[i] for i in single_trees],
                [states[i] for i in single_trees],
                0,
            )
    while oversized := [
        i for i, state in enumerate(states) if np.any(state.open.vectors > limit)
    ]:
        _split_level(
            data, [plans[i] for i in oversized], [states[i] for i in oversized], limit
        )
    return states


def _grow_batch_subtrees(
    plan_idx: int, plan: ForestPlan, state: Growth, leaves: OpenLeaves, batch: Batch
) -> Iterator[_Subtrees]:
    """Grow the subtrees below the given leaves of one forest. The batch must contain all of their vectors.

    Vectors are sampled individually, then merged if they differ only in features that the forest may not use.
    """
    patterns, (*counts, held_out) = (
        Patterns(batch["features"], np.sort(state.rule.columns)),
        batch["counts"].T,
    )
    num_patterns = patterns.size
    sample = plan.draws(counts, batch["key"])
    leaf_tree_ids = state.trees.tree[leaves.nodes]
    bins = np.concatenate(
        [
            patterns.of_rows[n > 0].astype(int) + label * num_patterns
            for label, n in enumerate(counts)
        ]
    )
    held_out_keys = batch["key"][held_out > 0]
    held_out_patterns = patterns.of_rows[held_out > 0]
    tree_ids = np.unique(leaf_tree_ids)
    is_held_out = np.bincount(held_out_patterns, minlength=num_patterns) > 0
    for chunk in iter_row_chunks(len(tree_ids), num_patterns, _ENTRIES_PER_BATCH):
        chunk_leaves = leaves.take(np.isin(leaf_tree_ids, tree_ids[chunk]))
        node_to_root = np.full(len(state.trees.left), -1)
        node_to_root[chunk_leaves.nodes] = roots = np.arange(len(chunk_leaves.nodes))
        rows = np.tile(np.arange(num_patterns), len(tree_ids[chunk]))
        row_roots = node_to_root[
            patterns.descend(state.trees, rows, tree_ids[chunk].repeat(num_patterns))
        ]
        sample_counts = np.array(
            [
                np.bincount(bins, sample(tree), 2 * num_patterns)
                for tree in tree_ids[chunk]
            ]
        )
        weights = plan.weighted(
            sample_counts[:, :num_patterns], sample_counts[:, num_patterns:]
        ).ravel()
        train_idx = np.flatnonzero((row_roots >= 0) & (weights.imag > 0))
        train_idx = train_idx[np.argsort(row_roots[train_idx], kind="stable")]
        unsplit = Trees.unsplit(
            state.trees.tree[chunk_leaves.nodes],
            state.trees.depth[chunk_leaves.nodes],
            *np.zeros((2, len(roots))),
        )
        subtree_state = Growth(state.rule, unsplit, chunk_leaves._replace(nodes=roots))
        subtrees, votes = grow_to_completion(
            subtree_state,
            patterns,
            row_roots[train_idx],
            rows[train_idx],
            weights[train_idx],
        )

        predict_idx = np.flatnonzero(
            (row_roots >= 0) & (weights.imag == 0) & is_held_out[rows]
        )
        leaf_nodes = patterns.descend(
            subtrees, rows[predict_idx], row_roots[predict_idx]
        )
        votes = np.add(
            votes,
            np.bincount(rows[predict_idx], subtrees.value[leaf_nodes], num_patterns),
            dtype=float,
        )[held_out_patterns]
        yield _Subtrees(
            plan_idx,
            chunk_leaves.nodes,
            subtrees,
            held_out_keys[votes > 0],
            votes[votes > 0],
        )


def _group_rows_by_task(
    plan: ForestPlan,
    state: Growth,
    leaf_tasks: np.ndarray,
    batch: Batch,
    columns: Columns,
) -> dict[int, np.ndarray]:
    """Map each task in ``leaf_tasks`` to the rows that its open leaves sampled or must predict."""
    (*counts, held_out), rows_by_task = plan.counts(batch).T, defaultdict(list)
    paths = LeafPaths(state.trees, state.open.nodes)
    sample = plan.draws(counts, batch["key"])
    train_rows = get_rows_by_class(counts)
    is_held_out = held_out > 0
    for tree in paths.trees:
        is_needed = is_held_out.copy()
        is_needed[train_rows.compress(sample(tree) > 0)] = True
        for leaf_idx, rows in paths.follow(tree, columns, np.flatnonzero(is_needed)):
            rows_by_task[leaf_tasks[leaf_idx]].append(rows.astype(np.int32))
    merged = (
        (task, np.sort(np.concatenate(parts))) for task, parts in rows_by_task.items()
    )
    return {task: rows[np.diff(rows, prepend=-1) > 0] for task, rows in merged}


def _route_to_tasks(
    plan_idx: int, plan: ForestPlan, state: Growth, leaf_tasks: np.ndarray, batch: Batch
) -> Iterator[pa.RecordBatch]:
    """Yield one encoded copy of each of a forest's examples for every task that needs it."""
    features = plan.features(batch)
    if not (
        rows_by_task := _group_rows_by_task(plan, state, leaf_tasks, batch, features)
    ):
        return
    is_routed = np.zeros(len(batch["key"]), dtype=bool)
    for rows in rows_by_task.values():
        is_routed[rows] = True
    routed_rows = np.flatnonzero(is_routed)
    positions = np.cumsum(is_routed) - 1
    columns = {
        "plan": np.full_like(routed_rows, plan_idx),
        "key": batch["key"][routed_rows],
        "counts": to_arrow(plan.counts(batch)[routed_rows]),
    }
    encoded = pa.record_batch(
        columns
        | encode(plan.grid, features.take(routed_rows).vectors(), state.rule.columns)
    )
    for task, rows in rows_by_task.items():
        yield encoded.take(positions[rows]).add_column(
            0, "task", pa.array(np.full(len(rows), task, dtype=np.int32))
        )


def _grow_subtrees(
    data: TrainingSet,
    plans: Sequence[ForestPlan],
    states: Sequence[Growth],
    serialize: Callable[[_Subtrees], Batch],
    schema: str,
) -> DataFrame:
    """Assign the open leaves to tasks, shuffle each leaf's vectors to its task, and grow and serialize the subtrees."""
    leaf_sizes = np.concatenate([state.open.vectors for state in states])
    if not len(leaf_sizes):
        return create_small_df(data.spark, [], schema)
    limit = max(get_subtree_vectors(data.spark), 1)
    min_tasks = 1 if data.size <= limit else math.ceil(leaf_sizes.sum() / limit)
    num_tasks = min(
        len(leaf_sizes), max(data.spark.sparkContext.defaultParallelism, min_tasks)
    )
    start_fractions = (np.cumsum(leaf_sizes) - leaf_sizes) / max(leaf_sizes.sum(), 1)
    leaf_tasks = split_by_sizes(
        (start_fractions * num_tasks).astype(int),
        (len(state.open.nodes) for state in states),
    )

    def grow(i: int, task: int, examples: Batch) -> Iterator[Batch]:
        return map(
            serialize,
            _grow_batch_subtrees(
                i,
                plans[i],
                states[i],
                states[i].open.take(leaf_tasks[i] == task),
                examples,
            ),
        )

    def grow_from_replicated(batch: Batch) -> Iterator[Batch]:
        for i, plan in enumerate(plans):
            if (task := batch["task"][0]) in leaf_tasks[i] and len(
                (examples := plan.examples(batch))["key"]
            ):
                yield from grow(i, task, examples)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            to_batch,
            (
                concat_partition_batches(batches)
                if any(plan.view for plan in plans)
                else batches
            ),
        ):
            for i, plan in enumerate(plans):
                if len(leaf_tasks[i]):
                    yield from _route_to_tasks(i, plan, states[i], leaf_tasks[i], batch)

    def grow_from_routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in concat_partition_batches(batches):
            for i in pc.unique(partition["plan"]).to_pylist():
                plan_rows = partition.filter(pc.equal(partition["plan"], i))
                examples = to_batch(plan_rows.select(["key", "counts"])) | {
                    "features": decode(plans[i].grid, plan_rows)
                }
                yield from map(
                    to_record_batch, grow(i, plan_rows["task"][0].as_py(), examples)
                )

    if data.size <= limit:
        replicated_df = data.tallies.withColumn(
            "task", expr(f"explode(sequence(0, {num_tasks - 1}))")
        )
        replicated_df = replicated_df.repartitionById(
            num_tasks, "task"
        ).sortWithinPartitions("key")
        return map_batches(
            replicated_df, grow_from_replicated, schema, whole_partitions=True
        )
    routed_df = data.tallies.mapInArrow(route, _ROUTED_SCHEMA).repartitionById(
        num_tasks, "task"
    )
    return routed_df.mapInArrow(grow_from_routed, schema)


def _compute_feature_importances(gains: np.ndarray) -> np.ndarray:
    tree_totals = gains.sum(axis=1, keepdims=True)
    normalized = np.divide(
        gains, tree_totals, out=np.zeros_like(gains), where=tree_totals > 0
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    return np.round(normalized.sum(axis=0) / max(np.count_nonzero(tree_totals), 1), 12)


def _serialize_shard(plan_idx: int, nodes: np.ndarray, trees: Trees) -> Batch:
    return {
        name: values[None]
        for name, values in {
            "plan": np.array(plan_idx),
            "nodes": nodes,
            **vars(trees),
        }.items()
    }


def deserialize_shard(shard: Mapping[str, np.ndarray]) -> tuple[np.ndarray, Trees]:
    """Return the leaves of the forest's top levels that a shard attaches to, and the subtrees below them."""
    return shard["nodes"], Trees(*(shard[field.name] for field in fields(Trees)))


def _read_shards(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray, Trees]]:
    arrays = rows.drop_columns("plan")
    for i, plan_idx in enumerate(rows["plan"].to_pylist()):
        yield plan_idx, *deserialize_shard(
            {name: arrays[name][i].values.to_numpy() for name in arrays.column_names}
        )


def grow_sharded_forests(
    data: TrainingSet, plans: Sequence[ForestPlan]
) -> tuple[list[Trees], DataFrame]:
    """Return each forest's top levels and a DataFrame of the subtree shards below them, tagged by ``plan`` index."""
    states = _split_large_nodes(data, plans)
    shards_df = _grow_subtrees(
        data,
        plans,
        states,
        lambda subtrees: _serialize_shard(*subtrees[:3]),
        _SUBTREE_SCHEMA,
    )
    return [state.trees for state in states], shards_df


def collect_trees(
    top_trees: Sequence[Trees], shards_df: DataFrame, max_depth: float = math.inf
) -> list[Trees]:
    """Assemble the forests on the driver, after pruning the shards to ``max_depth`` on the executors."""

    def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for plan_idx, nodes, trees in (
            shard for batch in batches for shard in _read_shards(batch)
        ):
            yield to_record_batch(
                _serialize_shard(
                    plan_idx, nodes, trees.prune(trees.tree.max() + 1, max_depth)
                )
            )

    shards = list(
        _read_shards(
            (
                shards_df.mapInArrow(prune_shards, _SUBTREE_SCHEMA)
                if max_depth < math.inf
                else shards_df
            ).toArrow()
        )
    )
    return [
        top.graft(
            [(nodes, trees) for plan_idx, nodes, trees in shards if plan_idx == i]
        )
        for i, top in enumerate(top_trees)
    ]


def grow_forests(data: TrainingSet, plans: Sequence[ForestPlan]) -> list[GrownForest]:
    """Train depth-limited forests together and collect their trees to the driver."""
    forests = zip(plans, collect_trees(*grow_sharded_forests(data, plans)), strict=True)
    return [
        GrownForest(
            trees,
            _compute_feature_importances(
                trees.gains(plan.trees, len(plan.grid.values))
            ),
        )
        for plan, trees in forests
    ]


def evaluate_forests(
    data: TrainingSet, plans: Sequence[ForestPlan]
) -> list[tuple[np.ndarray, int]]:
    """Return each forest's importances and number of correct ``held_out`` predictions, without collecting subtrees."""
    states = _split_large_nodes(data, plans)
    schema = (
        "plan long, item long, key long, amount double, negatives long, positives long"
    )

    def make_batch(
        plan_idx: int,
        items: np.ndarray,
        keys: np.ndarray,
        amounts: np.ndarray,
        *counts: np.ndarray,
    ) -> Batch:
        columns = [
            np.full(len(keys), plan_idx),
            items,
            keys,
            amounts,
            *(counts or [np.zeros_like(keys)] * 2),
        ]
        return dict(
            zip(
                ("plan", "item", "key", "amount", "negatives", "positives"),
                columns,
                strict=True,
            )
        )

    def summarize_subtrees(subtrees: _Subtrees) -> Batch:
        """Return gains, identified by ``item`` (tree and feature), and votes, identified by the vector's ``key``."""
        gains = subtrees.trees.gains(
            plans[subtrees.plan].trees, states[subtrees.plan].rule.width
        ).ravel()
        items = np.append(np.flatnonzero(gains), np.full(len(subtrees.keys), -1))
        keys = np.append(
            np.zeros(len(items) - len(subtrees.keys), dtype=int), subtrees.keys
        )
        return make_batch(
            subtrees.plan, items, keys, np.append(gains[gains != 0], subtrees.votes)
        )

    def score_top_trees(batch: Batch) -> Iterator[Batch]:
        for i, (plan, state) in enumerate(zip(plans, states, strict=True)):
            counts = np.array(class_counts(batch, plan.held_out))
            rows = np.flatnonzero(counts.any(axis=0))
            votes = state.trees.silenced(state.open.nodes).total(
                batch["features"][rows]
            )
            yield make_batch(
                i, np.full(len(rows), -1), batch["key"][rows], votes, *counts[:, rows]
            )

    partials_df = _grow_subtrees(data, plans, states, summarize_subtrees, schema).union(
        map_batches(data.tallies, score_top_trees, schema)
    )
    mean_vote = F.sum("amount") / lit([plan.trees for plan in plans])[col("plan")]
    num_correct = when(F.round(mean_vote, 12) > 0.5, F.sum("positives")).otherwise(
        F.sum("negatives")
    )
    total = when(col("item") < 0, num_correct).otherwise(F.sum("amount")).alias("total")
    results = (
        partials_df.groupBy("plan", "item", "key")
        .agg(total)
        .groupBy("plan", "item")
        .sum("total")
        .toArrow()
    )
    plan, item, amount = (column.to_numpy() for column in results.columns)
    evaluations = []
    for i, state in enumerate(states):
        totals = np.zeros(plans[i].trees * state.rule.width + 1)
        totals[item[plan == i]] = amount[plan == i]
        gains = state.trees.gains(plans[i].trees, state.rule.width)
        evaluations.append(
            (
                _compute_feature_importances(gains + totals[:-1].reshape(gains.shape)),
                int(totals[-1]),
            )
        )
    return evaluations
