"""Cross-validation and hyperparameter search."""

import itertools
import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shutterwatch.evaluation.evaluator import BinaryMetricEvaluator
from shutterwatch.evaluation.metrics import METRIC_COLUMNS, compute_binary_metrics
from shutterwatch.learning.base import (
    Classifier,
    FitRequest,
    Learner,
    explode_scores,
    train_all,
    with_scores,
)
from shutterwatch.learning.training_set import Slots, TrainingSet
from shutterwatch.operators.columns import union_all
from shutterwatch.runtime.concurrency import MAX_THREADS, map_concurrently
from shutterwatch.runtime.limits import get_sort_rows, get_subtree_vectors
from shutterwatch.runtime.small import create_small_df

Distribution = Callable[[np.random.Generator], object]
# Maps each metric name to a score matrix of shape (candidates, folds).
FoldScores = dict[str, np.ndarray]


def grid(learner: Learner, **param_grid: Sequence) -> list[Learner]:
    """Return a copy of the learner for each parameter combination, with the last parameter varying fastest."""
    combinations = itertools.product(*param_grid.values())
    return [
        replace(learner, **dict(zip(param_grid, values, strict=True)))
        for values in combinations
    ]


def log_uniform(low: float, high: float) -> Distribution:
    """Return a sampler for the log-uniform distribution between ``low`` and ``high``."""
    return lambda rng: float(np.exp(rng.uniform(np.log(low), np.log(high))))


def sample_candidates(
    learner: Learner, count: int, seed: int, **distributions: Distribution
) -> list[Learner]:
    """Return ``count`` copies of the learner with randomly sampled hyperparameters."""
    rng = np.random.default_rng(seed)
    return [
        replace(
            learner, **{name: sample(rng) for name, sample in distributions.items()}
        )
        for _ in range(count)
    ]


def compute_fold_scores(
    data: TrainingSet, folds: Sequence[Slots], models: Sequence[Sequence[Classifier]]
) -> FoldScores:
    """Evaluate each ``models[fold][candidate]`` on that fold's rows in a single job. An undefined AUC is NaN."""

    def predict_fold(fold: int) -> DataFrame:
        scored = with_scores(models[fold], data.vectors(folds[fold]), "scores").drop(
            "features"
        )
        return explode_scores(models[fold], scored, "scores").withColumn(
            "fold", lit(fold)
        )

    predictions = union_all(
        map_concurrently(data.spark, predict_fold, range(len(folds)))
    )
    metrics = compute_binary_metrics(
        predictions,
        ["model", "fold"],
        small_groups=data.size <= get_sort_rows(data.spark),
    )
    scores = {
        metric: np.full((len(models[0]), len(folds)), np.nan)
        for metric in METRIC_COLUMNS
    }
    for row in metrics.collect():
        for metric, column in METRIC_COLUMNS.items():
            scores[metric][row.model, row.fold] = row[column]
    return scores


def argmax_with_tolerance(values: np.ndarray) -> int:
    """Return the index of the first maximum, ranking NaN lowest and treating rounding differences as ties."""
    values = np.where(np.isnan(values), -np.inf, values)
    return int(np.argmax(values >= values.max() - 1e-13))


@dataclass(frozen=True)
class SearchResult:
    """Validation scores for every candidate, and the best candidate refitted on the full training set."""

    candidates: Sequence[Learner]
    scores: FoldScores
    fold_rows: list[int]
    best_index: int
    model: Classifier

    @property
    def best(self) -> Learner:
        """The best-scoring candidate."""
        return self.candidates[self.best_index]

    def records(self) -> Iterator[tuple[str, bool, str, list[float], float, float]]:
        """Yield ``(params_json, is_best, metric, fold_scores, mean, std)`` for each candidate and metric."""
        for i, candidate in enumerate(self.candidates):
            params_json = json.dumps(candidate.settings(), default=repr)
            for metric, values in self.scores.items():
                yield params_json, i == self.best_index, metric, values[
                    i
                ].tolist(), values[i].mean(), values[i].std()

    def table(self, spark: SparkSession, metric: str) -> DataFrame:
        """Return one row per candidate with the hyperparameters that vary and the fold scores for ``metric``."""
        param_maps = [candidate.settings() for candidate in self.candidates]
        choices = {
            name: [p.get(name) for p in param_maps]
            for name in dict.fromkeys(itertools.chain(*param_maps))
        }
        varying_params = (
            name for name, values in choices.items() if len(set(map(repr, values))) > 1
        )
        columns = dict(
            _infer_param_column(name, choices[name]) for name in varying_params
        )
        scores = self.scores[metric]
        count = len(param_maps)
        columns |= {
            "train_rows long": [sum(self.fold_rows)] * count,
            f"fold_{metric} array<double>": scores.tolist(),
            f"mean_{metric} double": scores.mean(axis=1),
            f"sd_{metric} double": scores.std(axis=1),
            "is_best boolean": [i == self.best_index for i in range(count)],
        }
        return create_small_df(
            spark, zip(*columns.values(), strict=True), ", ".join(columns)
        )


def _infer_param_column(name: str, values: list) -> tuple[str, list]:
    """Infer a hyperparameter's DDL column definition and return it with the values, stringified if not numeric."""
    value_types = {type(value) for value in values if value is not None}
    if value_types <= {int, float}:
        return f"{name} {'double' if float in value_types else 'int'}", values
    return f"{name} string", [None if value is None else str(value) for value in values]


@dataclass(frozen=True)
class HyperparameterSearch:
    """Compare candidates by the mean of one ``METRIC_COLUMNS`` metric over the same folds.

    Ties go to the first candidate. With a single candidate this is plain cross-validation.
    """

    candidates: Sequence[Learner]
    folds: int = 5
    measure: str = "f1"

    def run(self, data: TrainingSet) -> SearchResult:
        """Cross-validate all candidates and refit the best one on the full training set.

        All folds share their passes over the data, unless the training set is large and model size grows with it.
        In that case only one fold's models are kept in memory at a time, and only the best candidate is refitted.
        """
        if self.measure not in METRIC_COLUMNS:
            raise ValueError(
                f"Unknown measure {self.measure!r}; use one of: {', '.join(METRIC_COLUMNS)}"
            )
        folds = data.folds(self.folds)
        large_models = any(
            c.grows_with_data for c in self.candidates
        ) and data.size > get_subtree_vectors(data.spark)
        scores = (
            self._score_in_turn(data, folds)
            if large_models
            else self._score_together(data, folds)
        )
        best_index = argmax_with_tolerance(scores[self.measure].mean(axis=1))
        fold_rows = [data.row_count(fold) for fold in folds]
        return SearchResult(
            self.candidates,
            scores,
            fold_rows,
            best_index,
            self.candidates[best_index].train(data),
        )

    def cross_validator(self) -> CrossValidator:
        """Build the equivalent Spark ML ``CrossValidator`` for rows from :meth:`TrainingSet.with_folds`."""
        estimator = self.candidates[0]
        if any(type(candidate) is not type(estimator) for candidate in self.candidates):
            raise ValueError(
                "A CrossValidator compares the settings of one kind of learner"
            )
        return CrossValidator(
            estimator=estimator,
            estimatorParamMaps=[
                {param: getattr(c, param.name) for param in estimator.params}
                for c in self.candidates
            ],
            evaluator=BinaryMetricEvaluator(self.measure),
            numFolds=self.folds,
            foldCol="fold",
            parallelism=MAX_THREADS,
        )

    def _score_together(self, data: TrainingSet, folds: Sequence[Slots]) -> FoldScores:
        """Score all folds at once, also caching full-data fits so that the final refit needs no extra passes."""
        splits = [*(data.all_slots - fold for fold in folds), data.all_slots]
        count = len(self.candidates)
        models = train_all(
            data,
            [
                FitRequest(candidate, slots)
                for slots in splits
                for candidate in self.candidates
            ],
        )
        return compute_fold_scores(
            data,
            folds,
            [models[i * count : (i + 1) * count] for i in range(len(folds))],
        )

    def _score_in_turn(self, data: TrainingSet, folds: Sequence[Slots]) -> FoldScores:
        def score_fold(fold: Slots) -> FoldScores:
            requests = [
                FitRequest(candidate, data.all_slots - fold)
                for candidate in self.candidates
            ]
            return compute_fold_scores(
                data, [fold], [train_all(data, requests, remember=False)]
            )

        fold_scores = [score_fold(fold) for fold in folds]
        return {
            metric: np.hstack([scores[metric] for scores in fold_scores])
            for metric in METRIC_COLUMNS
        }
