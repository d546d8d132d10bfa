"""Tests for classification metrics and ROC curves."""

import math

import numpy as np
import pytest
from shutterwatch.evaluation.metrics import (
    to_outcome_counts,
    compute_binary_metrics,
    build_classification_report,
    build_leaderboard,
    unpivot_metrics,
)
from shutterwatch.learning.baseline import evaluate_category_baseline
from tests.helpers import pairwise_auc, collect_sorted_rows, create_df

BY_MODEL = ["model_name"]


def create_outcomes_df(spark, rows):
    return to_outcome_counts(
        create_df(
            spark, rows, "model_name string, label int, prediction int, score double"
        ),
        "label",
    )


@pytest.fixture
def scored(spark):
    """Return label and score arrays and their outcomes DataFrame, with about a third of the scores tied."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 6000)
    scores = np.where(rng.random(6000) < 1 / 3, 0.25, rng.normal(labels, 1))
    rows = [
        ("m", int(label), int(score > 0), score)
        for label, score in zip(labels, scores, strict=True)
    ]
    return labels, scores, create_outcomes_df(spark, rows)


def test_auc_is_exact_across_score_ranges(scored, large_plans):
    labels, scores, outcomes_df = scored
    for small_groups in (False, True):
        metrics = compute_binary_metrics(outcomes_df, BY_MODEL, small_groups).first()
        assert metrics.auc == pytest.approx(pairwise_auc(labels, scores), abs=1e-14)
        assert metrics.accuracy == np.mean((scores > 0) == labels)


def test_large_pair_counts_do_not_overflow(spark):
    large_count = 10**12
    rows = [
        (0.1, 0, large_count, 0),
        (0.5, 0, large_count, large_count),
        (0.9, 1, 0, large_count),
    ]
    metrics_df = compute_binary_metrics(
        create_df(
            spark, rows, "score double, prediction int, negatives long, positives long"
        ),
        [],
    )
    assert collect_sorted_rows(
        metrics_df, "accuracy", "precision_score", "recall", "specificity"
    ) == [(0.75, 1, 0.5, 1)]
    assert abs(metrics_df.first().auc - 0.875) <= math.ulp(0.875)


def test_invalid_scores_are_included_in_rates_but_excluded_from_auc(spark):
    mixed_rows = [
        ("b_mixed", 1, 1, 0.0),
        ("b_mixed", 0, 1, -0.0),
        ("b_mixed", 0, 0, math.nan),
        ("b_mixed", 0, 0, math.inf),
    ]
    ignored_rows = [
        ("b_mixed", None, 1, 0.5),
        ("b_mixed", 1, 2, 0.5),
        ("unlabelled", -1, 1, 0.5),
    ]
    metrics_df = compute_binary_metrics(
        create_outcomes_df(spark, [*mixed_rows, *ignored_rows, ("a_mute", 0, 0, None)]),
        BY_MODEL,
    )
    assert collect_sorted_rows(
        build_leaderboard(metrics_df),
        "display_name",
        "tn",
        "fp",
        "tp",
        "f1",
        "auc",
        "auc_rank",
    ) == [
        ("A Mute", 1, 0, 0, 0.0, None, 2),
        ("B Mixed", 2, 1, 1, 2 / 3, 0.5, 1),
    ]


def test_best_model_breaks_ties_by_precedence_and_ignores_nulls(spark):
    metrics_df = compute_binary_metrics(
        create_outcomes_df(
            spark, [(name, 1, 1, None) for name in ("a", "late", "soon")]
        ),
        BY_MODEL,
    )
    best_models = collect_sorted_rows(
        unpivot_metrics(metrics_df, ["soon", "late"]).where("is_best"),
        "metric",
        "model_name",
    )
    assert best_models == [
        (metric, "soon") for metric in ("accuracy", "f1", "precision", "recall")
    ]


def test_classification_report_returns_zeros_for_missing_class(spark):
    report_df = build_classification_report(
        create_df(spark, [(0, 0, 1, 3)], "tn long, fp long, fn long, tp long"), []
    )
    assert collect_sorted_rows(
        report_df, "report_line", "precision_score", "recall", "support"
    ) == [
        ("0", 0.0, 0.0, 0),
        ("1", 1.0, 0.75, 4),
        ("macro", 0.5, 0.375, 4),
        ("weighted", 1.0, 0.75, 4),
    ]


def test_baseline_falls_back_to_global_mean_and_requires_both_splits(spark):
    train_rows = [
        ("train", "a", 1),
        ("train", "a", 1),
        ("train", "b", 0),
        ("train", None, 0),
    ]
    test_rows = [
        ("test", "a", 1),
        ("test", None, 1),
        ("test", "new", 0),
        ("test", "b", 0),
    ]
    schema = "split_name string, sector string, label int"
    assert collect_sorted_rows(
        evaluate_category_baseline(
            create_df(spark, train_rows + test_rows, schema), "sector"
        )
    ) == [(4, 4, 2, 0.75, 0.875)]
    assert collect_sorted_rows(
        evaluate_category_baseline(create_df(spark, test_rows, schema), "sector")
    ) == [(0, 4, 2, None, None)]
    assert collect_sorted_rows(
        evaluate_category_baseline(create_df(spark, [], schema), "sector")
    ) == [(0, 0, 0, None, None)]
