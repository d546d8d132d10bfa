"""Jobs that tune, fit and validate classifiers. Models are fitted on the training period only."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from shutterwatch import census
from shutterwatch.features.dataset import in_split
from shutterwatch.functions.periods import TRAIN, extract_year
from shutterwatch.learning.backtest import backtest_by_year
from shutterwatch.learning.base import FitRequest, Learner, train_all, with_scores
from shutterwatch.learning.baseline import evaluate_category_baseline
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.learning.catalog import (
    MODEL_NAMES,
    SEARCHES,
    STACKING_MODEL_NAME,
    VOTE_WEIGHTS,
    VOTING_MODEL_NAME,
    train_models,
)
from shutterwatch.learning.ensembles import VotingLearner
from shutterwatch.learning.forests import DecisionTreeLearner, RandomForestLearner
from shutterwatch.learning.knn import KnnLearner
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.network import NetworkLearner
from shutterwatch.learning.scoring import ScoredRows
from shutterwatch.learning.training_set import DEFAULT_SLOTS, TrainingSet
from shutterwatch.learning.tuning import HyperparameterSearch, grid
from shutterwatch.plans.inputs import LAYOUT, load_prepared_dataset, read_panel
from shutterwatch.runtime.small import create_small_df
from shutterwatch.workspace import Workspace

_MEMBER_SCORES = ("forest_score", "booster_score", "network_score")


def evaluate_sector_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts test-period activity from each activity section's training-period rate."""
    return evaluate_category_baseline(
        LAYOUT.usable_rows(read_panel(spark, data_dir), census.SECTION), census.SECTION
    )


def _fit_and_predict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model_name: str,
    **param_columns: tuple[str, str]
) -> DataFrame:
    """Tune, fit and save one model, then score the test set.

    ``param_columns`` maps each extra output column to a hyperparameter name and its Spark data type.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    with TrainingSet.of(dataset.train) as data:
        trained = train_models(data, [model_name])
    Workspace.at(spark, out_dir).record_training(trained)
    extra_columns: Sequence[Column | str] = _MEMBER_SCORES
    if model_name in trained.searches:
        best_params = trained.searches[model_name].best.settings()
        extra_columns = [
            lit(best_params[param]).cast(dtype).alias(column)
            for column, (param, dtype) in param_columns.items()
        ]
    scored_df = dataset.test.per_vector(trained.models[model_name].transform)
    return scored_df.select(
        "row_id",
        col("label").alias(LAYOUT.label),
        "prediction",
        "score",
        *extra_columns
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the regularisation of a logistic regression by F1, save the model and score the test period."""
    return _fit_and_predict(
        spark, data_dir, out_dir, "logistic_regression", best_c=("c", "double")
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the depth and minimum node sizes of a decision tree by F1, save the model and score the test period."""
    return _fit_and_predict(
        spark,
        data_dir,
        out_dir,
        "decision_tree",
        best_depth=("max_depth", "int"),
        best_min_split=("min_split", "int"),
        best_min_leaf=("min_leaf", "int"),
    )


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the depth and number of boosted trees by AUC, save the model and score the test period."""
    return _fit_and_predict(
        spark,
        data_dir,
        out_dir,
        "boosted_trees",
        best_depth=("max_depth", "int"),
        best_trees=("trees", "int"),
    )


def fit_knn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the number of neighbours of a k-NN classifier by accuracy, save the model and score the test period."""
    return _fit_and_predict(spark, data_dir, out_dir, "knn", best_k=("k", "int"))


def fit_random_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the tree count and depth of a random forest by F1, save the model and score the test period."""
    return _fit_and_predict(
        spark,
        data_dir,
        out_dir,
        "random_forest",
        best_trees=("trees", "int"),
        best_depth=("max_depth", "int"),
    )


def fit_linear_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the regularisation of a linear SVM by F1, save the model and score the test period with signed margins."""
    return _fit_and_predict(spark, data_dir, out_dir, "svm", best_c=("c", "double"))


def fit_mlp(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the width and regularisation of a one-hidden-layer MLP by F1, save the model and score the test period."""
    return _fit_and_predict(
        spark,
        data_dir,
        out_dir,
        "mlp",
        best_units=("units", "int"),
        best_penalty=("penalty", "double"),
    )


def fit_voting(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a 3:2:1 soft-voting ensemble (tuned forest, tuned booster, MLP) and score the test period."""
    return _fit_and_predict(spark, data_dir, out_dir, VOTING_MODEL_NAME)


def fit_stacking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic stacking ensemble (tuned forest, tuned booster, MLP) and score the test period."""
    return _fit_and_predict(spark, data_dir, out_dir, STACKING_MODEL_NAME)


def train_all_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Tune, fit, compare and save all nine classifiers, and return their test predictions.

    The models use the given ``features``, or all features by default.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    workspace = Workspace.at(spark, out_dir)
    dataset = dataset if features is None else dataset.keep(features)
    with TrainingSet.of(dataset.train) as data:
        trained = train_models(data)
    workspace.record_training(trained)
    predictions_df, _ = workspace.record_evaluation(
        ScoredRows(trained.models, dataset.test)
    )
    return predictions_df.withColumnRenamed("label", LAYOUT.label)


def model_store_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check the model store round trip by scoring the test period before saving and after reloading.

    A linear model, a k-NN model and an ensemble cover the three storage formats.
    Predictive quality does not matter here, so the models are small and untuned.
    """
    base_learners = {
        "forest": RandomForestLearner(max_depth=5),
        "booster": BoostedTreesLearner(max_depth=3, trees=30),
        "network": NetworkLearner(units=50, max_passes=30),
    }
    learners = {
        "logistic_regression": LogisticLearner(),
        "knn": KnnLearner(),
        VOTING_MODEL_NAME: VotingLearner(base_learners, VOTE_WEIGHTS),
    }
    dataset = load_prepared_dataset(spark, data_dir)
    store = Workspace.at(spark, out_dir).models
    with TrainingSet.of(dataset.train, slots=1) as data:
        fit_requests = [
            FitRequest(learner, data.all_slots) for learner in learners.values()
        ]
        fitted_models = dict(zip(learners, train_all(data, fit_requests), strict=True))
    store.save_all(fitted_models)
    loaded_models = {
        name: model
        for name, model in store.load_present(MODEL_NAMES).items()
        if name in fitted_models
    }
    paired_models = [
        model
        for name in loaded_models
        for model in (fitted_models[name], loaded_models[name])
    ]
    scores = col("scores")
    scores_by_model = array(
        *(
            struct(
                lit(name).alias("model_name"),
                "row_id",
                scores[2 * i].alias("score_before"),
                scores[2 * i + 1].alias("score_after"),
            )
            for i, name in enumerate(loaded_models)
        )
    )
    return dataset.test.per_vector(
        lambda df: with_scores(paired_models, df, "scores")
    ).select(inline(scores_by_model))


def cross_validate(
    spark: SparkSession, data_dir: str, learner: Learner | None = None, folds: int = 5
) -> DataFrame:
    """Run stratified cross-validation and return five metrics per fold, with their mean and standard deviation.

    ``learner`` defaults to logistic regression.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    with TrainingSet.of(dataset.train, math.lcm(folds, DEFAULT_SLOTS)) as data:
        result = HyperparameterSearch([learner or LogisticLearner()], folds).run(data)
    rows = [
        (
            "roc_auc" if metric == "auc" else metric,
            fold,
            row_count,
            values[fold],
            values.mean(),
            values.std(),
        )
        for metric, (values,) in result.scores.items()
        for fold, row_count in enumerate(result.fold_rows)
    ]
    schema = "metric string, fold int, fold_rows long, fold_value double, mean_value double, sd_value double"
    return create_small_df(spark, rows, schema)


def tune_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    search: HyperparameterSearch = SEARCHES["random_forest"],
) -> DataFrame:
    """Run a cross-validated grid search, save the best model and return the results for every candidate.

    ``search`` defines the candidates, folds and metric; by default it compares four random forests by F1.
    """
    dataset = load_prepared_dataset(spark, data_dir)
    with TrainingSet.of(dataset.train, math.lcm(search.folds, DEFAULT_SLOTS)) as data:
        result = search.run(data)
    Workspace.at(spark, out_dir).models.save("tuned", result.model)
    return result.table(spark, search.measure).withColumnRenamed("trees", "tree_count")


def tune_with_cross_validator(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    c_values: Sequence[float] = (1e-4, 1e-2, 1.0),
) -> DataFrame:
    """Tune the logistic regression's ``c`` by AUC with Spark ML's ``CrossValidator`` and save the best model.

    This runs the project's learners and exact metrics in a Spark ML workflow, on the same folds as :func:`tune_grid`.
    """
    search = HyperparameterSearch(
        grid(LogisticLearner(), c=c_values), folds=3, measure="auc"
    )
    train_df = TrainingSet.of(load_prepared_dataset(spark, data_dir).train).with_folds(
        search.folds
    )
    cv_model = search.cross_validator().fit(train_df)
    Workspace.at(spark, out_dir).models.save("tuned", cv_model.bestModel)
    best_index = cv_model.avgMetrics.index(max(cv_model.avgMetrics))
    rows = [
        (c, cv_model.avgMetrics[i], cv_model.stdMetrics[i], i == best_index)
        for i, c in enumerate(c_values)
    ]
    return create_small_df(
        spark, rows, "c double, mean_auc double, sd_auc double, is_best boolean"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression on all training rows and return its standardised coefficients."""
    dataset = load_prepared_dataset(spark, data_dir)
    with TrainingSet.of(dataset.train, slots=1) as data:
        model = LogisticLearner().train(data)
    coefficients = [
        *zip(dataset.names, model.weights, strict=True),
        ("intercept", model.intercept),
    ]
    return create_small_df(spark, coefficients, "term string, coefficient double")


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run out-of-time validation for each year to check that model performance is stable over time."""
    year = extract_year(col(LAYOUT.period)).alias("year")
    return backtest_by_year(LAYOUT.encode(read_panel(spark, data_dir), year))


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Fit a shallow decision tree and return each node's split, in original units, and class counts."""
    unscaled_train = LAYOUT.encode(read_panel(spark, data_dir)).where(in_split(TRAIN))
    with TrainingSet.of(unscaled_train, slots=1) as data:
        tree = DecisionTreeLearner(max_depth=depth).train(data)
    return create_small_df(
        spark,
        tree.fetch().describe(data.names),
        "node_path string, node_depth int, feature string, threshold double, "
        "inactive_rows long, active_rows long, gini double",
    )
