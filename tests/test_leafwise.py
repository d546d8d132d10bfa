"""Tests for leaf-wise histogram aggregation in forest training."""

import numpy as np
import pytest

from shutterwatch.learning.growing import ForestPlan
from shutterwatch.learning.histograms import Frontier, Sample, BatchView, SplitGrid
from shutterwatch.learning.leafwise import LeafPaths, apply_class_weights
from shutterwatch.learning.resampling import Resampler


def test_leafwise_sums_match_rowwise_sums():
    rng, num_rows = np.random.default_rng(0), 3000
    vectors = np.column_stack(
        [rng.normal(size=num_rows), rng.integers(0, [9, 2, 2, 1], (num_rows, 4))]
    )
    split_values = [
        np.quantile(vectors[:, 0], np.linspace(0, 1, 17)),
        *map(np.unique, vectors.T[1:]),
    ]
    grid = SplitGrid(split_values, [True] + [False] * 4)
    counts = rng.choice([0, 0, 1, 2, 5000], (2, num_rows))
    keys = rng.integers(-(2**63), 2**63, num_rows)
    batch = {
        "features": vectors,
        "key": keys,
        "negatives": counts[0][:, None],
        "positives": counts[1][:, None],
    }
    plan = ForestPlan(
        grid, frozenset({0}), trees=6, max_depth=4, class_weights=(0.7, 1.9)
    )
    sample_weights = plan.amounts(Resampler.bootstrap(), counts, keys, slice(None))
    batch_view = BatchView(vectors, grid.locate(vectors), [Sample(0, sample_weights)])
    growth = plan.start(num_rows)
    while not growth.is_grown:
        frontier = Frontier.of(growth, grid)
        sums = apply_class_weights(
            frontier, plan.weights, plan.sighting(batch).counts(frontier)
        )
        np.testing.assert_array_equal(sums, frontier.sums(batch_view))
        growth.split(frontier.chosen, frontier.read(sums).measured)
    assert growth.trees.depth.max() == 4


def test_frontier_allocates_only_for_candidate_features_of_each_leaf():
    grid = SplitGrid([np.arange(100.0)] * 100, [False] * 100)
    growth = ForestPlan(grid, frozenset({0}), trees=400, max_depth=5).start(10**6)
    assert len(Frontier.of(growth, grid, sharing=20).nodes) == 400


@pytest.mark.parametrize("negatives", [0, 640, 1001, 3000])
def test_unit_count_rows_use_bitsets_and_match_rowwise_sums(monkeypatch, negatives):
    monkeypatch.delattr(LeafPaths, "follow")
    rng, num_rows = np.random.default_rng(0), 3000
    vectors = np.column_stack(
        [rng.normal(size=num_rows), rng.integers(0, [9, 2, 2, 2, 1], (num_rows, 5))]
    )
    split_values = [
        np.quantile(vectors[:, 0], np.linspace(0, 1, 17)),
        *map(np.unique, vectors.T[1:]),
    ]
    grid = SplitGrid(split_values, [True] + [False] * 5)
    labels = (rng.permutation(num_rows) >= negatives).astype(int)
    counts = (1 - labels, labels)
    keys = rng.integers(-(2**63), 2**63, num_rows)
    batch = {
        "features": vectors,
        "key": keys,
        "negatives": counts[0][:, None],
        "positives": counts[1][:, None],
    }
    plan = ForestPlan(
        grid, frozenset({0}), trees=6, max_depth=5, class_weights=(0.7, 1.9)
    )
    sample_weights = plan.amounts(Resampler.bootstrap(), counts, keys, slice(None))
    batch_view = BatchView(vectors, grid.locate(vectors), [Sample(0, sample_weights)])
    growth = plan.start(num_rows)
    while not growth.is_grown:
        frontier = Frontier.of(growth, grid)
        sums = apply_class_weights(
            frontier, plan.weights, plan.sighting(batch).counts(frontier)
        )
        np.testing.assert_array_equal(sums, frontier.sums(batch_view))
        growth.split(frontier.chosen, frontier.read(sums).measured)


def generate_section_rows(num_rows: int) -> tuple[SplitGrid, dict]:
    """Generate a split grid and a batch of unit-count rows in five buckets.

    Each row has a numeric feature and one of eight one-hot encoded sections, which correlates with the label.
    """
    rng = np.random.default_rng(0)
    sections = rng.integers(0, 8, num_rows)
    vectors = np.column_stack([rng.integers(0, 9, num_rows), np.eye(8)[sections]])
    labels = (rng.uniform(-1, 8, num_rows) < sections).astype(int)[:, None]
    keys = rng.integers(0, 2**63, num_rows)
    batch = {
        "features": vectors,
        "key": keys,
        "negatives": 1 - labels,
        "positives": labels,
        "bucket": keys % 5 * 3,
    }
    return SplitGrid([np.unique(column) for column in vectors.T], [False] * 9), batch


def test_leaf_popcount_skips_empty_bitset_words(monkeypatch):
    (grid, batch), words_per_pass, original_popcount = (
        generate_section_rows(64_000),
        [],
        np.bitwise_count,
    )

    def track_popcount(bits):
        words_per_pass[-1] += bits.size
        return original_popcount(bits)

    monkeypatch.setattr(np, "bitwise_count", track_popcount)
    growth = (plan := ForestPlan(grid, frozenset({0}), trees=6, max_depth=5)).start(
        64_000
    )
    while not growth.is_grown:
        words_per_pass.append(0)
        frontier = Frontier.of(growth, grid)
        sums = apply_class_weights(
            frontier, plan.weights, plan.sighting(batch).counts(frontier)
        )
        growth.split(frontier.chosen, frontier.read(sums).measured)
    assert max(words_per_pass) < 4 * words_per_pass[0]
