"""Tests for the training set, logistic regression, the linear SVM and the yearly backtest."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning import logistic
from shutterwatch.learning.backtest import backtest_by_year
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.svm import LinearSvmLearner
from shutterwatch.learning.training_set import TrainingSet
from tests.helpers import (
    create_feature_df,
    fit_newton_logistic,
    pairwise_auc,
    create_df,
    training_set,
)


def test_aggregated_label_counts_include_each_row_once(planted):
    data = planted.data
    label_counts = {
        tuple(row.features): (row.negatives, row.positives)
        for row in data.vectors(data.all_slots).collect()
    }
    assert len(label_counts) == data.size < len(planted.labels) / 3
    for vector, counts in label_counts.items():
        assert counts == tuple(
            np.bincount(
                planted.labels[(planted.vectors == vector).all(axis=1)], minlength=2
            )
        )
    assert [data.row_count(fold) for fold in data.folds(5)] == [400] * 5
    with pytest.raises(ValueError, match="7 folds"):
        data.folds(7)


def test_fit_requires_binary_labels_and_both_classes(spark):
    with pytest.raises(ValueError, match="0 or 1"):
        LogisticLearner().fit(create_feature_df(spark, np.eye(3), np.array([0, 1, 2])))
    with pytest.raises(ValueError, match="both classes"):
        LogisticLearner().fit(create_feature_df(spark, np.eye(3), np.ones(3)))


def test_logistic_converges_with_large_counts_and_collinear_features(spark, planted):
    large_count = 10**11
    rows = [
        ([-1.0, -1.0], [3 * large_count], [large_count], 1),
        ([1.0, 1.0], [large_count], [3 * large_count], 2),
    ]
    counts_df = create_df(
        spark,
        rows,
        "features array<double>, negatives array<long>, positives array<long>, key long",
    )
    data = TrainingSet(
        planted.test.keep(["sector", "income"]), 1, FeatureRows.from_arrays(counts_df)
    )
    model = LogisticLearner(c=100).train(data)
    assert model.weights.sum() == pytest.approx(math.log(3))


def test_svm_finds_maximum_margin_for_separable_points(spark):
    data = training_set(
        spark, np.array([[0, 0], [-1, 3], [2, 0], [5, 1]]), np.array([0, 0, 1, 1])
    )
    model = LinearSvmLearner(c=10).train(data)
    np.testing.assert_allclose([*model.weights, model.intercept], [1, 0, -1], atol=1e-3)
    assert model.cutoff == 0


def test_svm_solution_is_local_minimum_of_hinge_objective(planted):
    def objective(params: np.ndarray) -> float:
        margins = (2 * planted.labels - 1) * (
            planted.vectors @ params[:-1] + params[-1]
        )
        return params[:-1] @ params[:-1] / 2 + 0.1 * np.maximum(1 - margins, 0).sum()

    model = LinearSvmLearner(c=0.1).train(planted.data)
    solution = np.append(model.weights, model.intercept)
    perturbations = np.random.default_rng(0).normal(
        size=(900, len(solution))
    ) * np.repeat([[1e-3], [1e-2], [1e-1]], 300, axis=0)
    assert (
        objective(solution)
        <= min(objective(solution + delta) for delta in perturbations) + 1e-4
    )


def test_backtest_matches_per_year_scaling_and_fitting(spark, planted):
    years = np.repeat([2018, 2020, 2021, 2023], [1, 40, 959, 1000])
    vectors = planted.vectors * [1, 1000, 1, 1, 1] + np.outer(
        years > 2020, [0, 500, 0, 0, 1]
    )
    year_expr = (
        when(col("row_id") < 1, 2018)
        .when(col("row_id") < 41, 2020)
        .when(col("row_id") < 1000, 2021)
    )
    df = create_feature_df(spark, vectors, planted.labels).withColumn(
        "year", year_expr.otherwise(2023)
    )
    results = backtest_by_year(FeatureRows.from_arrays(df)).collect()
    assert [row[:3] for row in results] == [(2021, 41, 959), (2023, 1000, 1000)]
    for row in results:
        train_mask = years < row.test_year
        test_mask = years == row.test_year
        std = vectors[train_mask].std(axis=0)
        scaled = (vectors - vectors[train_mask].mean(axis=0)) / np.where(
            std > 0, std, 1
        )
        weights = fit_newton_logistic(
            scaled[train_mask], planted.labels[train_mask], ridge=1.0
        )
        log_odds = (scaled[test_mask] * weights[:-1]).sum(axis=1) + weights[-1]
        assert row.accuracy == pytest.approx(
            np.mean((log_odds > 0) == planted.labels[test_mask])
        )
        assert row.auc == pytest.approx(
            pairwise_auc(planted.labels[test_mask], log_odds)
        )


def test_solver_raises_convergence_error_when_max_passes_exceeded(planted, monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        logistic.solve_logits(
            planted.data, [logistic.LogitProblem([0, 1], planted.data.all_slots)]
        )
