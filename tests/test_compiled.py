"""Test that models within the size limits are scored in the JVM and that scores match their Python kernels."""

import numpy as np
import pytest

from shutterwatch.learning.base import MAX_EXPRESSIONS, with_scores
from shutterwatch.learning.compiled import MAX_WEIGHTS
from shutterwatch.learning.svm import MarginModel
from tests.helpers import create_feature_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize(
    ("width", "count", "trips"),
    [(MAX_WEIGHTS, 2, 0), (MAX_WEIGHTS + 1, 2, 1), (3, MAX_EXPRESSIONS + 1, 1)],
)
def test_models_over_limits_fall_back_to_one_python_eval_with_same_scores(
    spark, width, count, trips
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(5, width))
    models = [
        MarginModel(rng.normal(size=width), intercept) for intercept in range(count)
    ]
    scored_df = with_scores(
        models, create_feature_df(spark, vectors).repartition(2), "scores"
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == trips
    expected = np.column_stack([model.kernel()(vectors) for model in models])
    assert [
        scores for _, scores in collect_sorted_rows(scored_df, "row_id", "scores")
    ] == expected.tolist()
