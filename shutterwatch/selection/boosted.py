"""Rank features and compare feature sets using a shared gradient boosting configuration."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from shutterwatch.explain.attributions import count_vectors
from shutterwatch.explain.tree_shapley import compute_tree_shap
from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning.base import FitRequest, train_all
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.learning.scoring import ScoredRows
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.operators.ordering import with_rank
from shutterwatch.runtime.concurrency import run_concurrently
from shutterwatch.runtime.small import create_small_df
from shutterwatch.selection.result import Selection

DEFAULT_BOOSTER = BoostedTreesLearner(
    max_depth=6, trees=100, learning_rate=0.1, row_rate=0.8, column_rate=0.8
)


def by_shapley(
    data: TrainingSet,
    explained: FeatureRows,
    keep: int = 30,
    booster: BoostedTreesLearner = DEFAULT_BOOSTER,
) -> Selection:
    """Select the top ``keep`` features by mean absolute SHAP value over ``explained``, in descending order."""
    model, vector_counts = run_concurrently(
        data.spark, lambda: booster.train(data), lambda: count_vectors(explained)
    )
    background_df = data.vectors(data.all_slots).withColumn(
        "weight", col("negatives") + col("positives")
    )
    importance_df = compute_tree_shap(
        model.leaves, data.names, vector_counts, background_df
    ).importance()
    ranking = importance_df.orderBy("importance_rank").collect()
    if not ranking:
        raise ValueError("There are no rows to explain")
    rows = [
        (
            row.feature,
            row.mean_abs_shap,
            row.importance_rank,
            row.importance_rank <= keep,
        )
        for row in ranking
    ]
    schema = (
        "feature string, mean_abs_shap double, importance_rank int, is_selected boolean"
    )
    return Selection(
        [row.feature for row in ranking[:keep]],
        create_small_df(data.spark, rows, schema),
    )


def compare_feature_sets(
    data: TrainingSet,
    test: FeatureRows,
    feature_lists: Mapping[str, Sequence[str]],
    booster: BoostedTreesLearner = DEFAULT_BOOSTER,
) -> DataFrame:
    """Train the same booster on each method's feature list and evaluate it on the ``test`` rows.

    Unknown and duplicate feature names are ignored, and lists with no known features are skipped.
    """
    indices_by_method = {
        method: [i for i, name in enumerate(data.names) if name in names]
        for method, names in feature_lists.items()
    }
    indices_by_method = {
        method: indices for method, indices in indices_by_method.items() if indices
    }
    learners = [
        booster if len(indices) == data.width else replace(booster, columns=indices)
        for indices in indices_by_method.values()
    ]
    fit_requests = [FitRequest(learner, data.all_slots) for learner in learners]
    metrics_df = ScoredRows(
        dict(zip(indices_by_method, train_all(data, fit_requests), strict=True)), test
    ).metrics()
    feature_counts = [
        (method, len(indices)) for method, indices in indices_by_method.items()
    ]
    comparison_df = metrics_df.join(
        create_small_df(
            data.spark, feature_counts, "model_name string, feature_count int"
        ),
        "model_name",
    ).select(
        col("model_name").alias("method_name"),
        "feature_count",
        col("row_count").alias("test_rows"),
        "accuracy",
        "auc",
    )
    return with_rank(comparison_df, "auc_rank", [desc_nulls_last("auc"), "method_name"])
