"""Tests for resampling, decision trees, random forests and gradient boosting."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shutterwatch.learning import histograms
from shutterwatch.learning.base import FitRequest, sigmoid, with_scores
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.learning.coded_vectors import decode, encode
from shutterwatch.learning.deep_trees import DeepForestModel
from shutterwatch.learning.forests import DecisionTreeLearner, RandomForestLearner
from shutterwatch.learning.growing import ForestPlan, evaluate_forests, grow_forests
from shutterwatch.learning.histograms import split_grid
from shutterwatch.learning.resampling import Resampler, generate_tree_salts
from shutterwatch.learning.store import ModelStore
from shutterwatch.learning.training_set import class_counts
from shutterwatch.runtime.batches import to_batch
from shutterwatch.runtime.limits import SUBTREE_VECTORS
from tests.helpers import (
    configured,
    create_feature_df,
    fetched_bytes,
    collect_sorted_rows,
    training_set,
)


@pytest.mark.parametrize("count", [0, 1, 7, 32, 33, 10**10])
def test_resampled_counts_have_expected_mean_and_variance(count):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 400)
    counts = np.full(400, count)
    for sampler, mean, variance in [
        (Resampler.bootstrap(), 1, 1),
        (Resampler.subsample(0.8), 0.8, 0.16),
    ]:
        negatives, positives = sampler.draw(
            (counts, counts), keys, generate_tree_salts(1, 200)
        )
        assert negatives.mean() == pytest.approx(mean * count, rel=0.02)
        assert negatives.var(axis=0).mean() == pytest.approx(variance * count, rel=0.06)
        assert (negatives - positives).var() == pytest.approx(
            2 * variance * count, rel=0.06
        )


def test_subsampling_matches_binomial_tail_probabilities():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 4000)
    counts = np.full(4000, 40)
    sampled, _ = Resampler.subsample(0.99).draw(
        (counts, counts), keys, generate_tree_salts(1, 500)
    )
    for k in range(6):
        assert np.mean(sampled == 40 - k) == pytest.approx(
            math.comb(40, k) * 0.01**k * 0.99 ** (40 - k), 0.3
        )


def best_gini(vectors: np.ndarray, labels: np.ndarray, min_leaf: int) -> float:
    """Return the minimum count-weighted Gini impurity over all valid splits and the unsplit node."""
    n_rows = len(labels)
    positives = labels.sum()
    n_left = np.arange(1, len(labels))
    impurities = [2 * positives * (1 - positives / n_rows)]
    for values in vectors.T:
        left_pos = np.cumsum(labels[np.argsort(values)])[:-1]
        valid = (np.diff(np.sort(values)) > 0) & (
            np.minimum(n_left, n_rows - n_left) >= min_leaf
        )
        impurities.extend(
            2
            * (
                positives
                - left_pos**2 / n_left
                - (positives - left_pos) ** 2 / (n_rows - n_left)
            )[valid]
        )
    return min(impurities)


def assert_best_splits(
    learner: DecisionTreeLearner, data, vectors: np.ndarray, labels: np.ndarray
) -> None:
    (model,) = learner.train_batch(data, [FitRequest(learner, data.all_slots)])
    tree = model.fetch()
    impurity = 2 * tree.weight * tree.value * (1 - tree.value)
    for node, path in tree.walk():
        in_node = np.ones(len(labels), dtype=bool)
        for feature, threshold, is_above in path:
            in_node &= (vectors[:, feature] > threshold) == is_above
        assert (tree.weight[node], tree.value[node]) == (
            in_node.sum(),
            labels[in_node].mean(),
        )
        if len(path) == learner.max_depth or in_node.sum() < learner.min_split:
            assert tree.is_leaf[node]
        else:
            actual = (
                impurity[node]
                if tree.is_leaf[node]
                else impurity[tree.left[node] :][:2].sum()
            )
            assert actual == pytest.approx(
                best_gini(vectors[in_node], labels[in_node], learner.min_leaf), abs=1e-8
            )


@pytest.mark.parametrize(
    "learner",
    [DecisionTreeLearner(), DecisionTreeLearner(max_depth=6, min_split=60, min_leaf=9)],
)
def test_nodes_have_correct_row_counts_and_optimal_splits(
    planted, learner, either_plan
):
    assert_best_splits(learner, planted.data, planted.vectors, planted.labels)


def test_splits_separate_frequent_values_in_high_cardinality_feature(
    spark, either_plan
):
    rng = np.random.default_rng(0)
    incomes = np.concatenate(
        [rng.uniform(20_000, 70_000, 12_000), np.repeat([45_000, 45_001], 15_000)]
    )
    labels = np.concatenate([rng.integers(0, 2, 12_000), np.repeat([0, 1], 15_000)])
    vectors = np.column_stack([incomes, rng.integers(0, 3, len(labels))])
    data = training_set(spark, vectors, labels)
    assert_best_splits(
        DecisionTreeLearner(max_depth=4, min_leaf=3), data, vectors, labels
    )


def test_forest_is_independent_of_subtree_size_limit(spark, monkeypatch):
    monkeypatch.setattr(histograms, "_GRID_VALUES", 16)
    rng = np.random.default_rng(0)
    vectors = np.column_stack(
        [rng.normal(size=(1500, 2)), rng.integers(0, 2, (1500, 3))]
    )
    data = training_set(
        spark,
        vectors,
        vectors[:, 0] * vectors[:, 2] + rng.logistic(size=1500) / 3 > 0,
        slots=2,
    )
    plan = ForestPlan(
        split_grid(data),
        frozenset({0}),
        5,
        6,
        class_weights=(0.7, 1.9),
        held_out=frozenset({1}),
    )
    (expected,), batch = grow_forests(data, [plan]), to_batch(data.tallies.toArrow())
    n_correct = np.choose(
        expected.trees.total(batch["features"]) > 2.5,
        class_counts(batch, plan.held_out),
    ).sum()
    for limit in (0, 200, 10**6):
        with configured(spark, {SUBTREE_VECTORS: limit}):
            (forest,), (evaluation,) = grow_forests(data, [plan]), evaluate_forests(
                data, [plan]
            )
        np.testing.assert_array_equal(
            forest.trees.total(vectors), expected.trees.total(vectors)
        )
        assert evaluation == (pytest.approx(expected.importances), n_correct)


def generate_indicator_vectors(n_rows: int) -> np.ndarray:
    """Generate vectors with one continuous feature, 20 scaled one-hot columns and one constant."""
    rng = np.random.default_rng(0)
    return np.column_stack(
        [
            rng.normal(size=n_rows),
            np.eye(20)[rng.integers(0, 20, n_rows)] * 4.6 - 0.2,
            [7] * n_rows,
        ]
    )


def test_vector_encoding_is_compact_and_lossless_for_selected_columns(spark):
    vectors = generate_indicator_vectors(3000)
    grid = split_grid(training_set(spark, vectors, vectors[:, 0] > 0))
    assert grid.is_crowded.tolist() == [True] + [False] * 21
    encoded = pa.table(encode(grid, vectors, range(22)))
    assert encoded.nbytes < vectors.nbytes / 7
    np.testing.assert_array_equal(
        decode(grid, pa.concat_tables([encoded[:10], encoded[10:]])), vectors
    )
    for columns in ([0, 3], [5], [21]):
        expected = np.where(
            np.isin(np.arange(22), columns), vectors, vectors.min(axis=0)
        )
        np.testing.assert_array_equal(
            decode(grid, pa.table(encode(grid, vectors, columns))), expected
        )


def test_unlimited_depth_forests_on_column_subsets_are_independent_of_subtree_size_limit(
    spark,
):
    vectors = generate_indicator_vectors(1500)
    labels = (
        vectors[:, 0] + vectors[:, 2] + np.random.default_rng(1).logistic(size=1500) > 0
    )
    data = training_set(spark, vectors, labels, slots=2)
    plans = [
        ForestPlan(
            split_grid(data),
            data.all_slots - fold,
            4,
            math.inf,
            columns=columns,
            held_out=fold,
        )
        for fold, columns in [
            (frozenset({0}), (0, 2, 5)),
            (frozenset({1}), (0, 1, 2, 21)),
            (frozenset(), (0,)),
        ]
    ]
    expected = evaluate_forests(data, plans)
    with configured(spark, {SUBTREE_VECTORS: 400}):
        assert evaluate_forests(data, plans) == [
            (pytest.approx(importances), n_correct)
            for importances, n_correct in expected
        ]


def test_unlimited_depth_tree_can_exceed_depth_30(spark):
    vectors = np.vstack([np.eye(35), np.zeros((80, 35))])
    labels = vectors.sum(axis=1)
    model = DecisionTreeLearner().train(training_set(spark, vectors, labels))
    assert model.fetch().depth.max() == 35
    assert collect_sorted_rows(
        model.transform(create_feature_df(spark, vectors)), "row_id", "score"
    ) == list(enumerate(labels))


def test_deep_trees_train_save_and_score_without_collecting_to_driver(spark, tmp_path):
    rng = np.random.default_rng(0)
    store = ModelStore(spark, str(tmp_path))
    bytes_per_partition = []
    node_counts = []
    queries = rng.integers(0, 20, (300, 4)).astype(float)
    for n_rows in (1000, 16_000):
        data = training_set(
            spark, rng.integers(0, 20, (n_rows, 4)), rng.integers(0, 2, n_rows)
        )
        with fetched_bytes(data.tallies) as byte_counts:
            store.save("tree", DecisionTreeLearner(min_split=3).train(data))
            scored_df = (model := store.load("tree")).transform(
                create_feature_df(spark, queries)
            )
        assert collect_sorted_rows(scored_df, "row_id", "score") == list(
            enumerate((tree := model.fetch()).total(queries))
        )
        bytes_per_partition.append(sum(byte_counts) / data.partitions)
        node_counts.append(len(tree.left))
    assert (
        node_counts[1] > 10 * node_counts[0]
        and bytes_per_partition[1] < 1.5 * bytes_per_partition[0]
    )


def test_scores_shallow_and_deep_truncated_forests_together(planted, either_plan):
    learners = [
        RandomForestLearner(depth, n_trees)
        for depth, n_trees in [(2, 3), (None, 2), (13, 3)]
    ]
    requests = [
        FitRequest(learner, frozenset({slot}))
        for learner in learners
        for slot in (0, 1)
    ]
    models = RandomForestLearner.train_batch(planted.data, requests)
    assert [isinstance(model, DeepForestModel) for model in models] == [False] * 2 + [
        True
    ] * 4
    vectors = planted.vectors[:100]
    scored_df = with_scores(
        models, create_feature_df(planted.data.spark, vectors), "scores"
    )
    expected = np.column_stack(
        [model.fetch().total(vectors) / model.count for model in models]
    )
    np.testing.assert_allclose(
        [scores for _, scores in collect_sorted_rows(scored_df, "row_id", "scores")],
        expected,
        atol=1e-15,
    )
    np.testing.assert_array_equal(
        models[0].trees.total(vectors), models[4].fetch(max_depth=2).total(vectors)
    )


def test_constant_features_produce_single_leaf(spark):
    data = training_set(spark, np.ones((8, 2)), np.arange(8) < 6)
    tree = DecisionTreeLearner().train(data)
    assert list(tree.fetch(3).describe(data.names)) == [
        ("T", 0, None, None, 2, 6, 0.375)
    ]
    assert collect_sorted_rows(
        tree.transform(create_feature_df(spark, np.ones((1, 2)))), "score"
    ) == [(0.75,)]
    assert BoostedTreesLearner(trees=2, row_rate=1).train(data).kernel()(
        np.ones((1, 2))
    ) == pytest.approx([0.75])


def test_decision_tree_is_independent_of_histogram_size_limit(
    planted, monkeypatch, large_plans
):
    request = FitRequest(DecisionTreeLearner(max_depth=4), planted.data.all_slots)
    (baseline,) = DecisionTreeLearner.train_batch(planted.data, [request])
    monkeypatch.setattr(histograms, "_MAX_HISTOGRAM_CELLS", 150)
    (multi_pass,) = DecisionTreeLearner.train_batch(planted.data, [request])
    np.testing.assert_array_equal(
        baseline.kernel()(planted.vectors), multi_pass.kernel()(planted.vectors)
    )


def test_booster_is_independent_of_histogram_size_limit(planted, monkeypatch):
    request = FitRequest(
        BoostedTreesLearner(max_depth=3, trees=4), planted.data.all_slots
    )
    (baseline,) = BoostedTreesLearner.train_batch(planted.data, [request])
    monkeypatch.setattr(histograms, "_MAX_HISTOGRAM_CELLS", 1)
    (multi_pass,) = BoostedTreesLearner.train_batch(planted.data, [request])
    np.testing.assert_array_equal(baseline.trees.threshold, multi_pass.trees.threshold)
    np.testing.assert_array_equal(
        baseline.kernel()(planted.vectors), multi_pass.kernel()(planted.vectors)
    )


@pytest.mark.parametrize(
    ("small", "large"),
    [
        (
            RandomForestLearner(max_depth=2, trees=7),
            RandomForestLearner(max_depth=4, trees=12),
        ),
        (
            BoostedTreesLearner(max_depth=2, trees=4),
            BoostedTreesLearner(max_depth=2, trees=9),
        ),
    ],
)
def test_truncated_model_matches_standalone_fit_with_different_arrow_batch_size(
    spark, planted, small, large
):
    data = planted.data
    truncated, _ = small.train_batch(
        data, [FitRequest(small, data.all_slots), FitRequest(large, data.all_slots)]
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        (standalone,) = small.train_batch(data, [FitRequest(small, data.all_slots)])
    np.testing.assert_allclose(
        truncated.kernel()(planted.vectors),
        standalone.kernel()(planted.vectors),
        atol=1e-12,
    )


def test_forest_identifies_informative_features(planted):
    data = planted.data
    (forest,) = grow_forests(
        data, [ForestPlan(split_grid(data), data.all_slots, trees=60, max_depth=4)]
    )
    assert forest.importances[:2].sum() > 0.9
    assert (forest.importances.sum(), forest.importances[-1]) == (pytest.approx(1), 0)
    assert planted.test_auc(RandomForestLearner(max_depth=5).train(data)) > 0.85


def test_boosted_leaf_values_match_sequential_newton_steps(planted):
    model = BoostedTreesLearner(max_depth=3, trees=30, row_rate=1.0).train(planted.data)
    trees = model.trees
    vectors = planted.vectors
    labels = planted.labels
    row_indices = np.arange(len(labels))
    log_odds = np.full(len(labels), model.base)
    assert (len(trees.roots), trees.depth.max()) == (30, 3)
    for root in trees.roots:
        leaves = trees.descend(vectors, row_indices, np.full_like(row_indices, root))
        p = sigmoid(log_odds)
        steps = (
            0.1
            * np.bincount(leaves, labels - p)
            / (np.bincount(leaves, p * (1 - p)) + 1)
        )
        np.testing.assert_allclose(trees.value[leaves], steps[leaves], atol=1e-10)
        log_odds += trees.value[leaves]
    np.testing.assert_allclose(model.leaves.total(vectors), log_odds, atol=1e-10)
    assert planted.test_auc(model) > 0.85


def sequential_steps(
    vectors: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> np.ndarray:
    """Return per-row Newton steps from a reference boosted tree that uses the current gradients for every split."""
    grad_sum, hess_sum = gradient.sum(), hessian.sum()
    best_gain = grad_sum**2 / (hess_sum + 1) + 1e-9
    is_above = None
    for values in vectors.T if depth else ():
        for threshold in np.unique(values)[:-1]:
            right_grad = gradient @ (values > threshold)
            right_hess = hessian @ (values > threshold)
            gain = right_grad**2 / (right_hess + 1) + (grad_sum - right_grad) ** 2 / (
                hess_sum - right_hess + 1
            )
            if gain > best_gain:
                best_gain, is_above = gain, values > threshold
    steps = np.full(len(vectors), 0.1 * grad_sum / (hess_sum + 1))
    for mask in () if is_above is None else (is_above, ~is_above):
        steps[mask] = sequential_steps(
            vectors[mask], gradient[mask], hessian[mask], depth - 1
        )
    return steps


def test_first_boosted_tree_finds_optimal_splits_on_high_cardinality_features(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 2))
    labels = vectors[:, 0] - vectors[:, 1] ** 2 + rng.logistic(size=3000) > 0
    model = BoostedTreesLearner(3, trees=1, row_rate=1).train(
        training_set(spark, vectors, labels)
    )
    p = labels.mean()
    expected = sequential_steps(vectors, labels - p, np.full(3000, p * (1 - p)), 3)
    np.testing.assert_allclose(model.trees.total(vectors), expected, atol=1e-12)


def test_pipelined_boosting_matches_sequential_log_loss(planted):
    model = BoostedTreesLearner(max_depth=3, trees=30, row_rate=1.0).train(planted.data)
    vectors = planted.vectors
    labels = planted.labels
    log_odds = np.full(len(planted.labels), model.base)
    for _ in range(30):
        p = sigmoid(log_odds)
        log_odds += sequential_steps(vectors, labels - p, p * (1 - p), 3)
    stacked_log_odds = np.array([model.log_odds_kernel()(vectors), log_odds])
    pipelined_loss, sequential_loss = (
        np.logaddexp(0, stacked_log_odds) - labels * stacked_log_odds
    ).mean(axis=1)
    assert pipelined_loss == pytest.approx(sequential_loss, rel=0.01)


def test_booster_splits_only_on_selected_columns(planted):
    trees = (
        BoostedTreesLearner(max_depth=2, trees=5, columns=[1, 3])
        .train(planted.data)
        .trees
    )
    assert 1 in trees.feature[~trees.is_leaf]
    assert set(trees.feature[~trees.is_leaf]) <= {1, 3}


def test_boosting_does_not_collect_histograms_to_driver(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 500, (6000, 4))
    data = training_set(spark, vectors, vectors[:, 0] + rng.normal(0, 200, 6000) > 250)
    assert not split_grid(data).is_crowded.any()
    with fetched_bytes(data.tallies) as byte_counts:
        trees = BoostedTreesLearner(max_depth=3, trees=3).train(data).trees
    assert sum(byte_counts) < 500 * len(trees.left)


def test_batched_boosters_match_standalone_fits_with_mixed_feature_cardinality(spark):
    vectors = generate_indicator_vectors(3000)[:, :2]
    data = training_set(
        spark,
        vectors,
        vectors.sum(axis=1) + np.random.default_rng(1).logistic(size=3000) > 0,
    )
    assert split_grid(data).is_crowded.tolist() == [True, False]
    learners = [
        BoostedTreesLearner(max_depth=1, trees=1, columns=columns)
        for columns in ([0], [1], [0, 1])
    ]
    models = BoostedTreesLearner.train_batch(
        data, [FitRequest(learner, data.all_slots) for learner in learners]
    )
    for learner, model in zip(learners, models, strict=True):
        np.testing.assert_allclose(
            model.trees.total(vectors), learner.train(data).trees.total(vectors)
        )


def test_finds_optimal_splits_without_collecting_all_candidate_bins(spark, large_plans):
    # With nearly alternating labels, any bin of the first feature could hold the best split,
    # as would be the case with millions of vectors.
    rng = np.random.default_rng(0)
    vectors = np.column_stack(
        [np.sort(rng.normal(size=8000)), rng.integers(0, 2, 4000).repeat(2)]
    )
    labels = np.arange(8000) % 2
    labels[[0, -1]], labels[[3000, 3002, 3010]] = [1, 0], 1
    vectors = np.vstack([vectors, vectors[[0, -1] * 400]])
    labels = np.append(labels, [0, 0, 1, 1] * 200)
    # Repeat each row five times to meet the booster's minimum leaf weight.
    vectors = vectors.repeat(5, axis=0)
    labels = labels.repeat(5)
    data = training_set(spark, vectors, labels)
    p = labels.mean()
    assert split_grid(data).is_crowded.tolist() == [True, False]
    with fetched_bytes(data.tallies) as byte_counts:
        trees = BoostedTreesLearner(2, trees=1, row_rate=1).train(data).trees
    expected = sequential_steps(
        vectors, labels - p, np.full(len(labels), p * (1 - p)), 2
    )
    np.testing.assert_allclose(trees.total(vectors), expected, atol=1e-12)
    assert sum(byte_counts) < 15_000
    assert_best_splits(
        DecisionTreeLearner(max_depth=2, min_leaf=50), data, vectors, labels
    )
