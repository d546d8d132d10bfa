"""Tests for feature selection methods and feature list handling."""

import numpy as np
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.selection.boosted import by_shapley, compare_feature_sets
from shutterwatch.selection.lists import (
    FeatureListStore,
    lists_to_df,
    consensus,
    select_preferred_list,
)
from shutterwatch.selection.result import Selection
from shutterwatch.selection.screening import Correlations
from shutterwatch.selection.suite import run_selectors
from tests.helpers import collect_sorted_rows

SMALL_BOOSTER = BoostedTreesLearner(max_depth=3, trees=15)


def test_correlations_match_numpy(planted):
    abs_correlations = Correlations.of(planted.data).absolute
    np.testing.assert_allclose(
        abs_correlations[:4, :4],
        np.abs(np.corrcoef(planted.vectors[:, :4].T)),
        atol=1e-12,
    )
    assert np.isnan(abs_correlations[4]).all()


def test_screening_checks_correlation_with_already_dropped_features():
    abs_correlations = np.full((4, 4), np.nan)
    abs_correlations[1:, 1:] = [[1, 0.96, 0.85], [0.96, 1, 0.96], [0.85, 0.96, 1]]
    assert Correlations(list("zabc"), abs_correlations).screen() == [
        ("z", "low_variance", None),
        ("a", "kept", None),
        ("b", "correlated", 0.96),
        ("c", "correlated", 0.96),
    ]


def test_shap_selection_ranks_informative_features_first(planted):
    selection = by_shapley(planted.data, planted.test, keep=2, booster=SMALL_BOOSTER)
    assert sorted(selection.features) == ["income", "sector"]
    assert collect_sorted_rows(
        selection.details.where("feature = 'constant'"), "mean_abs_shap", "is_selected"
    ) == [(0.0, False)]


def test_compare_feature_sets_ignores_unknown_features(planted):
    feature_lists = {
        "good": ["income", "sector", "income", "floor"],
        "poor": ["coin"],
        "unknown": ["floor"],
        "empty": [],
    }
    comparison_df = compare_feature_sets(
        planted.data, planted.test, feature_lists, SMALL_BOOSTER
    )
    assert collect_sorted_rows(comparison_df.drop("accuracy", "auc")) == [
        ("good", 2, 1000, 1),
        ("poor", 1, 1000, 2),
    ]
    assert (
        compare_feature_sets(planted.data, planted.test, {}, SMALL_BOOSTER).count() == 0
    )


def test_failed_selector_yields_empty_list_and_falls_back_to_next(spark, planted):
    selectors = {
        "Broken": lambda *_: 1 / 0,
        "Second": lambda *_: Selection(["income"], spark.range(0)),
        "Third": lambda *_: Selection(["coin", "income"], spark.range(0)),
    }
    run = run_selectors(planted.data, planted.test, list(selectors), selectors)
    assert (run.chosen, run.common) == (["income"], ["income"])
    assert collect_sorted_rows(run.statuses(spark))[0] == (
        "Broken",
        "failed",
        0,
        "ZeroDivisionError: division by zero",
    )
    assert collect_sorted_rows(run.membership(spark).where("methods_count > 0")) == [
        ("coin", False, False, True, 1, False, False),
        ("income", False, True, True, 2, True, True),
    ]


def test_consensus_and_preferred_list_ignore_duplicates_and_unknown_methods(spark):
    feature_lists_df = lists_to_df(
        spark,
        {"SHAP": ["a", "b"], "Stepwise": ["c", "c", "b"], "boruta": ["a"], "RFECV": []},
    )
    assert collect_sorted_rows(consensus(feature_lists_df)) == [
        ("a", 1, "SHAP", False, 2),
        ("b", 2, "Stepwise, SHAP", True, 1),
        ("c", 1, "Stepwise", False, 3),
    ]
    assert collect_sorted_rows(select_preferred_list(feature_lists_df)) == [
        ("b", "Stepwise", 2),
        ("c", "Stepwise", 1),
    ]


def test_feature_list_store_preserves_order_and_returns_empty_list_if_missing(
    spark, tmp_path
):
    store = FeatureListStore(spark, str(tmp_path))
    store.save("SHAP", ["old"])
    store.save("SHAP", ["z; y", "a, b", "é"])
    assert (store.load("SHAP"), store.load("Boruta")) == (["z; y", "a, b", "é"], [])
