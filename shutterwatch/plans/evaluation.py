"""Jobs that score records with saved models and evaluate logged predictions. No models are trained here."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shutterwatch import census
from shutterwatch.evaluation import curves, metrics
from shutterwatch.functions.numbers import is_finite
from shutterwatch.functions.periods import TEST
from shutterwatch.learning.catalog import MODEL_NAMES, VOTE_WEIGHTS
from shutterwatch.learning.ensembles import weighted_mean
from shutterwatch.learning.imported import align_model_features
from shutterwatch.learning.scoring import ScoredRows, score_without_shuffle
from shutterwatch.plans.inputs import (
    HOLDOUT_SCORES,
    SAVED_MODEL_LAYOUT,
    load_available_models,
    read_panel,
)
from shutterwatch.sources.tables import read_input
from shutterwatch.workspace import Workspace

_BY_MODEL = ["model_name"]
_ENSEMBLE_MODELS = ("random_forest", "boosted_trees", "mlp")


def _read_logged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.to_outcome_counts(
        read_input(spark, data_dir, HOLDOUT_SCORES), census.LABEL
    )


def score_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every panel record with the saved booster and network, and write the predictions.

    Records without finite income and population are retained with null scores. A broken model produces no rows.
    """
    panel_df = read_panel(spark, data_dir)
    models, feature_names = align_model_features(load_available_models(spark, data_dir))
    scores_df = score_without_shuffle(
        models,
        SAVED_MODEL_LAYOUT.with_features(panel_df, feature_names).expanded(),
        SAVED_MODEL_LAYOUT.has_numbers,
    )
    return Workspace.at(spark, out_dir).tables.save("scores.parquet", scores_df)


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the test period with the saved models, write the predictions and comparison, and flag the best model."""
    panel_df = read_panel(spark, data_dir)
    models, feature_names = align_model_features(load_available_models(spark, data_dir))
    scored = ScoredRows(
        models,
        SAVED_MODEL_LAYOUT.split_with_features(panel_df, feature_names, TEST),
        skip_failures=True,
    )
    _, comparison_df = Workspace.at(spark, out_dir).record_evaluation(scored)
    return comparison_df.drop("row_count")


def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the logged forest, booster and network probabilities into a weighted average per case."""
    model_col = col("model_name")
    scores_df = read_input(spark, data_dir, HOLDOUT_SCORES).where(
        model_col.isin(*_ENSEMBLE_MODELS) & is_finite(col("score"))
    )
    ensemble_df = scores_df.groupBy("case_id").agg(
        F.max(when(model_col == _ENSEMBLE_MODELS[0], col(census.LABEL))).alias(
            census.LABEL
        ),
        weighted_mean(
            [F.max(when(model_col == name, col("score"))) for name in _ENSEMBLE_MODELS],
            VOTE_WEIGHTS,
        ).alias("score"),
    )
    return ensemble_df.where(col("score").isNotNull()).withColumn(
        "prediction", (col("score") > 0.5).cast("int")
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all logged models by exact AUC, best first, with confusion counts and five classification metrics."""
    leaderboard_df = metrics.build_leaderboard(
        metrics.compute_binary_metrics(
            _read_logged_outcomes(spark, data_dir), _BY_MODEL
        )
    )
    return Workspace.at(spark, out_dir).reports.report(
        "model_comparison", leaderboard_df, ["auc_rank"]
    )


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix with one row per cell, for plotting as a heat map."""
    return metrics.unpivot_confusion_counts(
        metrics.compute_confusion_counts(
            _read_logged_outcomes(spark, data_dir), _BY_MODEL
        ),
        _BY_MODEL,
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class for every model, with macro and weighted averages."""
    return metrics.build_classification_report(
        metrics.compute_confusion_counts(
            _read_logged_outcomes(spark, data_dir), _BY_MODEL
        ),
        _BY_MODEL,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every model's full ROC curve, with one point per distinct score."""
    return curves.roc_points(_read_logged_outcomes(spark, data_dir), _BY_MODEL)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every model's ROC curve to at most 1,000 exact points for plotting, and compute their AUC."""
    return curves.thinned_roc_points(_read_logged_outcomes(spark, data_dir), _BY_MODEL)


def best_model_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model metrics in long format and flag the best model per metric, breaking ties by training order."""
    return metrics.unpivot_metrics(
        metrics.compute_binary_metrics(
            _read_logged_outcomes(spark, data_dir), _BY_MODEL
        ),
        MODEL_NAMES,
    )


def model_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by month and by neighbourhood, to detect degradation and underperforming slices."""
    slice_cols = [
        col(census.PERIOD).cast("long").alias("month"),
        col(census.AREA_ID).cast("long").alias("barrio"),
    ]
    sliced_df = _read_logged_outcomes(spark, data_dir).unpivot(
        ["model_name", "score", "prediction", "negatives", "positives"],
        slice_cols,
        "slice_kind",
        "slice_value",
    )
    group_keys = ["model_name", "slice_kind", "slice_value"]
    return metrics.compute_binary_metrics(
        sliced_df.dropna(subset="slice_value"), group_keys
    ).select(
        *group_keys,
        "row_count",
        ((col("tp") + col("fn")) / col("row_count")).alias("active_rate"),
        ((col("tp") + col("fp")) / col("row_count")).alias("predicted_rate"),
        "accuracy",
        "specificity",
        "auc",
    )
