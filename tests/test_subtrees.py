"""Tests for growing subtrees within a single task."""

import math

import numpy as np
import pytest

from shutterwatch.learning.growing import ForestPlan, _grow_batch_subtrees
from shutterwatch.learning.histograms import Frontier, SplitGrid
from shutterwatch.learning.leafwise import apply_class_weights
from shutterwatch.learning.splits import SplitRule
from shutterwatch.learning.trees import Trees


def generate_area_counts(
    num_samples: int, num_categories: int, max_class_count: int
) -> tuple[SplitGrid, dict]:
    """Return a split grid and a batch of distinct feature vectors with random class counts.

    Each vector holds two numeric features of one of twelve areas, a scaled one-hot category and a constant.
    """
    rng = np.random.default_rng(num_categories)
    area_features = rng.normal(size=(12, 2))[rng.integers(0, 12, num_samples)]
    category = rng.integers(0, num_categories, num_samples)
    vectors = np.unique(
        np.column_stack(
            [
                area_features,
                np.eye(num_categories)[category] * 4.6 - 0.2,
                [7] * num_samples,
            ]
        ),
        axis=0,
    )
    negatives, positives = rng.integers(0, max_class_count + 1, (2, len(vectors), 1))
    keys = rng.integers(-(2**63), 2**63, len(vectors))
    grid = SplitGrid(
        [np.unique(column) for column in vectors.T], [False] * vectors.shape[1]
    )
    return grid, {
        "features": vectors,
        "key": keys,
        "negatives": negatives,
        "positives": positives,
    }


def grown(plan: ForestPlan, batch: dict, passes: float) -> Trees:
    """Grow a forest with up to ``passes`` histogram passes, then finish its subtrees locally."""
    partial_forest = plan.start(len(batch["key"]))
    while passes > 0 and not partial_forest.is_grown:
        frontier = Frontier.of(partial_forest, plan.grid)
        passes = passes - 1
        weighted_counts = apply_class_weights(
            frontier, plan.weights, plan.sighting(batch).counts(frontier)
        )
        partial_forest.split(frontier.chosen, frontier.read(weighted_counts).measured)
    subtrees = _grow_batch_subtrees(
        0, plan, partial_forest, partial_forest.open, plan.examples(batch)
    )
    return partial_forest.trees.graft(
        [(subtree.nodes, subtree.trees) for subtree in subtrees]
    )


def index_nodes_by_path(trees: Trees) -> dict:
    return {
        (trees.tree[node], path): (trees.value[node], trees.weight[node])
        for node, path in trees.walk()
    }


@pytest.mark.parametrize("passes", [0, 3])
@pytest.mark.parametrize(
    ("sections", "most_rows", "settings"),
    [
        (20, 1, {}),
        (20, 2, {"min_leaf": 4}),
        (20, 1, {"is_random": False}),
        (20, 300, {"columns": (0, 3, 4, 5, 22), "class_weights": (0.7, 1.9)}),
        (20, 2, {"columns": (22,)}),
        (70, 3, {}),
    ],
)
def test_local_subtrees_match_trees_grown_by_histogram_passes(
    sections, most_rows, settings, passes
):
    grid, batch = generate_area_counts(400, sections, most_rows)
    plan = ForestPlan(grid, frozenset({0}), 5, math.inf, **settings)
    assert index_nodes_by_path(grown(plan, batch, passes)) == index_nodes_by_path(
        grown(plan, batch, math.inf)
    )


@pytest.fixture
def measured_vectors(monkeypatch) -> list[int]:
    """Record the number of vectors in a leaf each time it is evaluated for a split."""
    original_best_borders = SplitRule.best_borders
    leaf_sizes = []

    def record_leaf_sizes(rule, leaf_stats):
        leaf_sizes.extend(leaf_stats.vectors)
        return original_best_borders(rule, leaf_stats)

    monkeypatch.setattr(SplitRule, "best_borders", record_leaf_sizes)
    return leaf_sizes


def test_split_search_skips_features_constant_within_leaf(measured_vectors):
    grid, batch = generate_area_counts(400, 20, 300)
    trees = grown(ForestPlan(grid, frozenset({0}), 5, math.inf), batch, 0)
    assert len(measured_vectors) < 1.05 * np.count_nonzero(~trees.is_leaf)


def test_split_search_deduplicates_vectors_on_selected_features(measured_vectors):
    grid, batch = generate_area_counts(400, 20, 300)
    grown(ForestPlan(grid, frozenset({0}), 5, math.inf, columns=(0, 1)), batch, 0)
    assert max(measured_vectors) == 12
