"""Decision trees and random forests using Gini impurity.

Spark's tree learners fit one model per run, cap depth at 30, have no minimum split size and
bootstrap a weighted row as a single unit. Here all folds and candidates share the same passes, and
candidates that differ only in depth, minimum split size or tree count are pruned from one shared forest.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column

from shutterwatch.census import SEED
from shutterwatch.learning.base import (
    ArrayClassifier,
    FitRequest,
    Kernel,
    Learner,
    group_indices_by_key,
)
from shutterwatch.learning.compiled import compile_trees
from shutterwatch.learning.deep_trees import DeepForestModel, ForestTable
from shutterwatch.learning.growing import (
    ForestPlan,
    collect_trees,
    grow_sharded_forests,
)
from shutterwatch.learning.histograms import split_grid
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.checkpoints import materialize

# Trees that may exceed this depth stay in a DataFrame. Up to this depth, a tree has at most 8,191 nodes.
MAX_FETCHED_DEPTH = 12


@dataclass(eq=False)
class ForestModel(ArrayClassifier):
    """An in-memory forest that scores a row by averaging its leaves' class 1 fractions across trees.

    The model uses the first ``count`` trees in ``grown``. They are pruned lazily so that all
    candidates in a hyperparameter search share one copy.
    """

    grown: Trees
    count: int
    max_depth: float = math.inf
    min_split: int = 0

    @property
    def trees(self) -> Trees:
        """The pruned trees used for scoring."""
        return self.grown.prune(self.count, self.max_depth, self.min_split)

    def kernel(self) -> Kernel:
        unpruned_trees = self.grown
        limits = (self.count, self.max_depth, self.min_split)
        return lambda vectors: unpruned_trees.prune(*limits).total(vectors) / limits[0]

    def column(self) -> Column | None:
        total = compile_trees(self.trees)
        return None if total is None else total / self.count

    def fetch(self, max_depth: float = math.inf) -> Trees:
        """Return the trees pruned to ``max_depth``, matching :meth:`DeepForestModel.fetch`."""
        return self.trees.prune(self.count, max_depth)


def _prune_shared_forests(
    data: TrainingSet, plans: Sequence[ForestPlan], min_splits: Sequence[int]
) -> list[ForestModel | DeepForestModel]:
    def merge_plans(indices: list[int]) -> ForestPlan:
        tree_counts, depths = zip(
            *((plans[i].trees, plans[i].max_depth) for i in indices), strict=True
        )
        return replace(plans[indices[0]], trees=max(tree_counts), max_depth=max(depths))

    groups = list(
        group_indices_by_key(
            replace(plan, trees=0, max_depth=0) for plan in plans
        ).values()
    )
    upper_trees, shards_df = grow_sharded_forests(data, list(map(merge_plans, groups)))
    shallow_depths = [
        plan.max_depth for plan in plans if plan.max_depth <= MAX_FETCHED_DEPTH
    ]
    if len(shallow_depths) == len(plans):
        collected = collect_trees(upper_trees, shards_df)
        tables = []
    else:
        shards_df = materialize(shards_df)
        collected = (
            collect_trees(upper_trees, shards_df, max(shallow_depths))
            if shallow_depths
            else []
        )
        shards_per_plan = (
            shards_df.where(f"plan = {i}").drop("plan") for i in range(len(upper_trees))
        )
        tables = [
            ForestTable(top, df, data.width)
            for top, df in zip(upper_trees, shards_per_plan, strict=True)
        ]
    models = {}
    for group_idx, indices in enumerate(groups):
        for i in indices:
            model_cls, forests = (
                (ForestModel, collected)
                if plans[i].max_depth in shallow_depths
                else (DeepForestModel, tables)
            )
            models[i] = model_cls(
                forests[group_idx], plans[i].trees, plans[i].max_depth, min_splits[i]
            )
    return [models[i] for i in range(len(plans))]


@dataclass(eq=False)
class DecisionTreeLearner(Learner):
    """Decision tree estimator. ``max_depth=None`` means no limit; ``min_split`` and ``min_leaf`` are row counts."""

    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1

    @property
    def grows_with_data(self) -> bool:
        return not self.max_depth

    @staticmethod
    def train_batch(
        data: TrainingSet, fits: Sequence[FitRequest]
    ) -> list[ForestModel | DeepForestModel]:
        plans = [
            ForestPlan(
                split_grid(data),
                slots,
                1,
                learner.max_depth or math.inf,
                learner.min_leaf,
                is_random=False,
            )
            for learner, slots in fits
        ]
        return _prune_shared_forests(
            data, plans, [learner.min_split for learner, _ in fits]
        )


@dataclass(eq=False)
class RandomForestLearner(Learner):
    """Random forest estimator with bootstrap sampling. Each split considers ``sqrt(num_features)`` random features."""

    max_depth: int | None = 10
    trees: int = 100
    seed: int = SEED

    @property
    def grows_with_data(self) -> bool:
        return not self.max_depth

    @staticmethod
    def train_batch(
        data: TrainingSet, fits: Sequence[FitRequest]
    ) -> list[ForestModel | DeepForestModel]:
        grid = split_grid(data)
        plans = [
            ForestPlan(
                grid,
                slots,
                learner.trees,
                learner.max_depth or math.inf,
                seed=learner.seed,
            )
            for learner, slots in fits
        ]
        return _prune_shared_forests(data, plans, [0] * len(plans))
