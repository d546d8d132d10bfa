"""Test SHAP values and their summaries against brute-force enumeration."""

import numpy as np
import pytest
from shutterwatch.explain.attributions import count_vectors
from shutterwatch.explain.tree_shapley import compute_tree_shap
from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning.leaves import Leaves
from shutterwatch.learning.network import NetworkModel
from shutterwatch.learning.trees import PathCondition
from tests.helpers import exact_shapley, create_feature_df, collect_sorted_rows

FEATURE_NAMES = ["a", "b", "c", "d"]
RNG = np.random.default_rng(0)
VECTORS = np.vstack([RNG.integers(0, [6, 2, 2, 3], (40, 4)), np.ones((20, 4))])
OTHER_VECTORS = RNG.integers(0, [6, 2, 2, 3], (90, 4)).astype(float)
NETWORK = NetworkModel(
    RNG.normal(size=(4, 6)) / 2, RNG.normal(size=6), RNG.normal(size=6)
)
# Paths of up to five random split conditions, some of which repeat a feature or contradict each other.
LEAVES = Leaves.from_paths(
    (
        RNG.normal(),
        [
            PathCondition(RNG.integers(4), RNG.integers(3), RNG.random() < 0.5)
            for _ in range(i % 6)
        ],
    )
    for i in range(60)
)


def create_feature_rows(spark, vectors: np.ndarray) -> FeatureRows:
    return FeatureRows.from_arrays(create_feature_df(spark, vectors), FEATURE_NAMES)


def collect_phi_matrix(attributions, rows: FeatureRows) -> np.ndarray:
    return np.array(
        [
            phi
            for *_, phi in collect_sorted_rows(
                attributions.per_row(rows), "row_id", "feature", "phi"
            )
        ]
    ).reshape(-1, 4)


def test_tree_shap_values_and_summaries_match_exact_shapley(spark, either_plan):
    rows = create_feature_rows(spark, VECTORS)
    attributions = compute_tree_shap(
        LEAVES,
        FEATURE_NAMES,
        count_vectors(rows),
        count_vectors(create_feature_rows(spark, OTHER_VECTORS)),
    )
    exact_shap = np.array(
        [exact_shapley(LEAVES.total, vector, OTHER_VECTORS) for vector in VECTORS]
    )
    np.testing.assert_allclose(
        collect_phi_matrix(attributions, rows), exact_shap, atol=1e-12
    )
    assert attributions.base_value == pytest.approx(LEAVES.total(OTHER_VECTORS).mean())

    mean_abs_shap = np.abs(exact_shap).mean(axis=0)
    row_totals = np.abs(exact_shap).sum(axis=1)
    importance = attributions.importance().orderBy("feature").toPandas()
    stats = importance[["mean_abs_shap", "mean_shap", "std_shap"]].T
    np.testing.assert_allclose(
        stats,
        [mean_abs_shap, exact_shap.mean(axis=0), exact_shap.std(axis=0)],
        atol=1e-12,
    )
    assert list(importance["importance_rank"]) == list(
        (-mean_abs_shap).argsort().argsort() + 1
    )

    top_features = (-np.abs(exact_shap[row_totals.argmax()])).argsort()[:3]
    expected = [
        (rank, row_totals.argmax(), FEATURE_NAMES[i])
        for rank, i in enumerate(top_features, start=1)
    ]
    assert (
        collect_sorted_rows(
            attributions.top_case(3), "contribution_rank", "row_id", "feature"
        )
        == expected
    )
    summary = attributions.summary().first()
    assert summary[:3] == (60, 4, FEATURE_NAMES[mean_abs_shap.argmax()])
    assert (summary.top_impact, summary.total_abs_phi) == pytest.approx(
        (mean_abs_shap.max(), row_totals.sum())
    )


@pytest.mark.parametrize(("explained", "background"), [(0, 5), (5, 0)])
def test_empty_input_or_background_returns_no_attributions(
    spark, explained, background
):
    rows = create_feature_rows(spark, VECTORS[:explained])
    background_rows = create_feature_rows(spark, OTHER_VECTORS[:background])
    attributions = compute_tree_shap(
        LEAVES, FEATURE_NAMES, count_vectors(rows), count_vectors(background_rows)
    )
    result_dfs = [
        attributions.per_row(rows),
        attributions.importance(),
        attributions.top_case(),
        attributions.summary(),
    ]
    assert [df.count() for df in result_dfs] == [0] * 4
