"""Jobs that explain the saved models' predictions for the test period."""

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shutterwatch.census import SEED
from shutterwatch.explain.attributions import Attributions, count_vectors
from shutterwatch.explain.dependence import dependence_curves
from shutterwatch.explain.exact_shapley import exact_shapley
from shutterwatch.explain.reports import (
    leading_features,
    quick_ranking,
    write_explanation,
)
from shutterwatch.explain.sampled_shapley import DEFAULT_WALKS, permutation_shapley
from shutterwatch.explain.tree_shapley import compute_tree_shap
from shutterwatch.features.dataset import in_split
from shutterwatch.functions.periods import TEST, TRAIN
from shutterwatch.learning.imported import NamedModel, align_model_features
from shutterwatch.learning.mllib import SparkMlLearner
from shutterwatch.learning.scoring import ScoredRows
from shutterwatch.learning.spark_trees import extract_leaves
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.plans.inputs import (
    SAVED_MODEL_LAYOUT,
    load_available_models,
    load_prepared_dataset,
    read_panel,
    load_scoring_inputs,
)
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.runtime.small import create_small_df
from shutterwatch.workspace import Workspace

_RANKING_SCHEMA = "feature string, model_name string, mean_abs_shap double, mean_shap double, std_shap double, importance_rank int"


def _exact_attributions(panel_df: DataFrame, booster: NamedModel) -> Attributions:
    splits = [
        SAVED_MODEL_LAYOUT.split_with_features(panel_df, booster.names, split)
        for split in (TEST, TRAIN)
    ]
    foreground_df, background_df = map_concurrently(
        panel_df.sparkSession, count_vectors, splits
    )
    return compute_tree_shap(
        booster.model.leaves, booster.names, foreground_df, background_df
    )


def _booster_attributions(spark: SparkSession, data_dir: str) -> Attributions:
    return _exact_attributions(
        *load_scoring_inputs(read_panel(spark, data_dir), data_dir, "booster")
    )


def tree_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved booster's exact log-odds SHAP values per test record, with the training set as background."""
    panel_df, booster = load_scoring_inputs(
        read_panel(spark, data_dir), data_dir, "booster"
    )
    return _exact_attributions(panel_df, booster).per_row(
        SAVED_MODEL_LAYOUT.split_with_features(panel_df, booster.names, TEST)
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise the saved booster's SHAP values per feature: magnitude, mean, standard deviation and direction."""
    importance_df = _booster_attributions(spark, data_dir).importance()
    return Workspace.at(spark, out_dir).reports.report(
        "shapley_importance", importance_df, ["importance_rank"]
    )


def top_case_explanation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved booster's top 15 feature contributions for the test record with the largest attributions."""
    return _booster_attributions(spark, data_dir).top_case()


def shapley_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the saved booster's SHAP values in a single row for the final report."""
    return _booster_attributions(spark, data_dir).summary()


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the saved booster's predicted probability on each of its top five features."""
    panel_df, booster = load_scoring_inputs(
        read_panel(spark, data_dir), data_dir, "booster"
    )
    attributions = _exact_attributions(panel_df, booster)
    top_features = leading_features(attributions.importance())
    return dependence_curves(
        *booster,
        attributions.vectors.drop("phi"),
        top_features,
        SAVED_MODEL_LAYOUT.numeric
    )


def network_shapley_values(
    spark: SparkSession,
    data_dir: str,
    walks: int = DEFAULT_WALKS,
    with_errors: bool = False,
) -> DataFrame:
    """Estimate SHAP values of the saved network's probability per test record, by model-agnostic permutation sampling.

    More ``walks`` per record reduce the estimation error. Set ``with_errors`` to include it as ``std_error``.
    """
    panel_df, (model, feature_names) = load_scoring_inputs(
        read_panel(spark, data_dir), data_dir, "network"
    )
    test_df = SAVED_MODEL_LAYOUT.split_with_features(panel_df, feature_names, TEST)
    vectors_df = count_vectors(test_df)
    shap_df = permutation_shapley(
        model, feature_names, vectors_df, vectors_df, walks
    ).per_row(test_df)
    return shap_df if with_errors else shap_df.drop("std_error")


def exact_shapley_values(
    spark: SparkSession, data_dir: str, saved_model: str = "network"
) -> DataFrame:
    """Compute exact SHAP values of a saved model's probability per test record, with the test set as background.

    Raises an error if the model has too many features; :func:`network_shapley_values` estimates without that limit.
    """
    panel_df, (model, feature_names) = load_scoring_inputs(
        read_panel(spark, data_dir), data_dir, saved_model
    )
    test_df = SAVED_MODEL_LAYOUT.split_with_features(panel_df, feature_names, TEST)
    vectors_df = count_vectors(test_df)
    return exact_shapley(model, feature_names, vectors_df, vectors_df).per_row(test_df)


def spark_booster_shapley_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    booster: GBTClassifier | None = None,
) -> DataFrame:
    """Fit and save a Spark ML ``GBTClassifier``, then compute exact log-odds SHAP values for every test record.

    The background is the full training set. Each output row also includes the Spark model's ``score`` for the record.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    booster = booster or GBTClassifier(maxDepth=3, maxIter=10, seed=SEED)
    train_df, test_df = (dataset.raw.where(in_split(split)) for split in (TRAIN, TEST))
    model = SparkMlLearner(booster).train(TrainingSet.of(train_df, slots=1))
    Workspace.at(spark, out_dir).models.save("spark_booster", model)
    foreground_df, background_df = map_concurrently(
        spark, count_vectors, [test_df, train_df]
    )
    attributions = compute_tree_shap(
        extract_leaves(spark, model.model),
        dataset.names,
        model.transform(foreground_df),
        background_df,
    )
    return attributions.per_row(test_df, "score")


def quick_shapley_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quickly rank the saved network's features using SHAP values from a random sample of 1,000 test records."""
    panel_df, (model, feature_names) = load_scoring_inputs(
        read_panel(spark, data_dir), data_dir, "network"
    )
    ranking_df = quick_ranking(
        model, SAVED_MODEL_LAYOUT.split_with_features(panel_df, feature_names, TEST)
    )
    return Workspace.at(spark, out_dir).reports.report(
        "quick_ranking", ranking_df, ["importance_rank"]
    )


def explain_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    walks: int = DEFAULT_WALKS,
    exact: bool = False,
) -> DataFrame:
    """Explain the saved model with the best test AUC: feature ranking, top case, partial dependence and summary."""
    panel_df = read_panel(spark, data_dir)
    saved_models = load_available_models(spark, data_dir)
    models, shared_feature_names = align_model_features(saved_models)
    scored = ScoredRows(
        models,
        SAVED_MODEL_LAYOUT.split_with_features(panel_df, shared_feature_names, TEST),
        skip_failures=True,
    )
    best_row = scored.metrics().where("is_best").first()
    if best_row is None:
        return create_small_df(spark, [], _RANKING_SCHEMA)
    model, feature_names = saved_models[best_row.model_name]
    test_df = SAVED_MODEL_LAYOUT.split_with_features(panel_df, feature_names, TEST)
    reports = Workspace.at(spark, out_dir).reports
    ranking_df = write_explanation(
        reports,
        best_row.model_name,
        model,
        test_df,
        SAVED_MODEL_LAYOUT.numeric,
        walks,
        exact,
    )
    return ranking_df.withColumn("model_name", lit(best_row.model_name)).select(
        "feature",
        "model_name",
        "mean_abs_shap",
        "mean_shap",
        "std_shap",
        "importance_rank",
    )
