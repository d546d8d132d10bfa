"""The study's nine classifiers and their hyperparameter search spaces."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shutterwatch.learning.base import Classifier, FitRequest, train_all
from shutterwatch.learning.boosting import BoostedTreesLearner
from shutterwatch.learning.ensembles import StackingLearner, VotingLearner
from shutterwatch.learning.forests import DecisionTreeLearner, RandomForestLearner
from shutterwatch.learning.knn import KnnLearner
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.network import NetworkLearner
from shutterwatch.learning.svm import LinearSvmLearner
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.learning.tuning import (
    HyperparameterSearch,
    SearchResult,
    grid,
    log_uniform,
    sample_candidates,
)
from shutterwatch.runtime.concurrency import map_concurrently, run_concurrently
from shutterwatch.runtime.small import create_small_df

# The candidates, number of folds and selection metric for each tuned model.
SEARCHES = {
    "logistic_regression": HyperparameterSearch(
        sample_candidates(LogisticLearner(), 10, seed=123, c=log_uniform(1e-3, 1e2)),
        3,
        "f1",
    ),
    "decision_tree": HyperparameterSearch(
        grid(
            DecisionTreeLearner(),
            max_depth=[3, 5, 10, 20, None],
            min_split=[2, 5, 10],
            min_leaf=[1, 2, 4],
        ),
        5,
        "f1",
    ),
    "boosted_trees": HyperparameterSearch(
        grid(BoostedTreesLearner(), max_depth=[3, 5], trees=[100, 200]), 3, "auc"
    ),
    "knn": HyperparameterSearch(grid(KnnLearner(), k=[3, 5]), 3, "accuracy"),
    "random_forest": HyperparameterSearch(
        grid(RandomForestLearner(), max_depth=[5, 10], trees=[100, 150]), 3, "f1"
    ),
    "svm": HyperparameterSearch(grid(LinearSvmLearner(), c=[0.1, 1.0]), 2, "f1"),
    "mlp": HyperparameterSearch(
        grid(NetworkLearner(), units=[50, 100], penalty=[1e-4, 1e-3]), 2, "f1"
    ),
}
VOTING_MODEL_NAME = "voting_classifier"
STACKING_MODEL_NAME = "stacking_classifier"
MODEL_NAMES = (*SEARCHES, VOTING_MODEL_NAME, STACKING_MODEL_NAME)

# Soft-voting weights for the random forest, boosted trees and MLP, in that order.
VOTE_WEIGHTS = (3, 2, 1)


@dataclass(frozen=True)
class TrainedModels:
    """Fitted models and their hyperparameter search results, keyed by model name."""

    models: dict[str, Classifier]
    searches: dict[str, SearchResult]

    def validation_scores(self, spark: SparkSession) -> DataFrame:
        """Return the five cross-validation metrics for every candidate in every search."""
        return create_small_df(
            spark,
            (
                (name, *record)
                for name, search in self.searches.items()
                for record in search.records()
            ),
            "model_name string, settings string, is_chosen boolean, metric string, "
            "fold_values array<double>, mean_value double, sd_value double",
        )


def train_models(
    data: TrainingSet,
    model_names: Sequence[str] = MODEL_NAMES,
    searches: Mapping[str, HyperparameterSearch] = SEARCHES,
) -> TrainedModels:
    """Tune and fit the named models concurrently. A failure in any model aborts training.

    Both ensembles combine the tuned random forest, the tuned boosted trees and an MLP with 100 hidden units.
    """
    unknown_names = [
        name
        for name in model_names
        if name not in (*searches, VOTING_MODEL_NAME, STACKING_MODEL_NAME)
    ]
    if unknown_names or not model_names:
        raise ValueError(
            f"Choose one or more models of {(*searches, VOTING_MODEL_NAME, STACKING_MODEL_NAME)}; got {list(model_names)}"
        )
    ensemble_names = [
        name for name in model_names if name in (VOTING_MODEL_NAME, STACKING_MODEL_NAME)
    ]
    required_names = {
        *model_names,
        *(("random_forest", "boosted_trees") if ensemble_names else ()),
    }
    names_to_tune = [name for name in searches if name in required_names]
    network = NetworkLearner(units=100, penalty=1e-4)
    slot_sets = (
        StackingLearner({}).parts(data, data.all_slots)
        if STACKING_MODEL_NAME in ensemble_names
        else [data.all_slots]
    )
    # The ensembles' MLPs do not depend on tuning, so train them concurrently. They are cached on the training set.
    search_results, _ = run_concurrently(
        data.spark,
        lambda: map_concurrently(
            data.spark, lambda name: searches[name].run(data), names_to_tune
        ),
        lambda: train_all(
            data, [FitRequest(network, slots) for slots in slot_sets if ensemble_names]
        ),
    )
    results_by_name = dict(zip(names_to_tune, search_results, strict=True))
    models = {name: result.model for name, result in results_by_name.items()}
    if ensemble_names:
        forest = results_by_name["random_forest"].best
        booster = results_by_name["boosted_trees"].best
        base_learners = {"forest": forest, "booster": booster, "network": network}
        learners = {
            VOTING_MODEL_NAME: VotingLearner(base_learners, VOTE_WEIGHTS),
            STACKING_MODEL_NAME: StackingLearner(base_learners),
        }
        ensemble_models = train_all(
            data,
            [FitRequest(learners[name], data.all_slots) for name in ensemble_names],
        )
        models |= zip(ensemble_names, ensemble_models, strict=True)
    return TrainedModels({name: models[name] for name in model_names}, results_by_name)
