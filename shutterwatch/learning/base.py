"""Base classes and shared helpers for learners and fitted classifiers."""

import dataclasses
from abc import abstractmethod
from collections import ChainMap
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, posexplode

from shutterwatch.features.rows import FeatureRows
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.params import FieldParams
from shutterwatch.learning.training_set import Slots, TrainingSet
from shutterwatch.runtime.batches import map_vectors
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.sources.stages import StoredStage

# Maps a matrix of feature vectors to one number per vector.
Kernel = Callable[[np.ndarray], np.ndarray]

# Above this many models (e.g. during tuning), one shared Python UDF is cheaper than compiling an expression for each.
MAX_EXPRESSIONS = 4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


def ordered_sum(terms: np.ndarray) -> np.ndarray:
    """Sum along the first axis in strict sequential order.

    Rounding in matrix products and NumPy sums depends on the batch shape. Identical vectors
    must get bit-identical scores, or ties in the AUC would be broken arbitrarily.
    """
    return np.cumsum(terms, axis=0)[-1] if len(terms) else np.zeros(terms.shape[1:])


def group_indices_by_key(keys: Iterable[Hashable]) -> dict[Hashable, list[int]]:
    """Map each distinct key to the indices at which it occurs."""
    indices_by_key: dict[Hashable, list[int]] = {}
    for i, key in enumerate(keys):
        indices_by_key.setdefault(key, []).append(i)
    return indices_by_key


class Classifier(StoredStage, Model):
    """Base model that adds ``score`` and ``prediction`` columns to a DataFrame with a ``features`` array.

    The score is the probability of class 1, or a signed margin if ``gives_probability`` is false.
    """

    gives_probability = True

    @property
    def cutoff(self) -> float:
        """The decision threshold above which the prediction is 1."""
        return 0.5 if self.gives_probability else 0.0

    @staticmethod
    @abstractmethod
    def add_scores(
        models: Sequence["Classifier"], df: DataFrame, output_col: str
    ) -> DataFrame:
        """Add an array column of scores from several models of this type, sharing computation where possible."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.add_scores([self], dataset, "score").withColumn(
            "score", col("score")[0]
        )
        return scored_df.withColumn(
            "prediction", (col("score") > self.cutoff).cast("int")
        )


class ArrayClassifier(Classifier):
    """A classifier backed by in-memory arrays. Scoring needs no shuffle and supports streaming DataFrames."""

    @abstractmethod
    def kernel(self) -> Kernel:
        """Return the scoring function that is sent to the executors."""

    def column(self) -> Column | None:
        """Return the score as an expression over ``features`` that needs no Python worker, or None if unsupported."""
        return None

    @staticmethod
    def add_scores(
        models: Sequence["ArrayClassifier"], df: DataFrame, output_col: str
    ) -> DataFrame:
        score_exprs = (
            [model.column() for model in models]
            if len(models) <= MAX_EXPRESSIONS
            else [None]
        )
        if all(expr is not None for expr in score_exprs):
            return df.withColumn(output_col, array(*score_exprs))
        kernels = [model.kernel() for model in models]

        def score_vectors(vectors: np.ndarray) -> np.ndarray:
            return np.column_stack([kernel(vectors) for kernel in kernels])

        return df.withColumn(
            output_col, map_vectors(score_vectors, "features", "array<double>")
        )


class LogOddsClassifier(ArrayClassifier):
    """A classifier that derives its probabilities from log-odds."""

    @abstractmethod
    def log_odds_kernel(self) -> Kernel:
        """Return the function that maps feature vectors to the log-odds of class 1."""

    def log_odds_column(self) -> Column | None:
        """Return the log-odds as an expression over ``features``, or None if unsupported."""
        return None

    def kernel(self) -> Kernel:
        log_odds = self.log_odds_kernel()
        return lambda vectors: sigmoid(log_odds(vectors))

    def column(self) -> Column | None:
        log_odds = self.log_odds_column()
        return None if log_odds is None else 1 / (1 + exp(-log_odds))


def with_scores(
    models: Sequence[Classifier], df: DataFrame, output_col: str
) -> DataFrame:
    """Add an array column with one score per model, in input order. The models may be of different types."""
    groups = group_indices_by_key(model.add_scores for model in models)
    if len(groups) == 1:
        return models[0].add_scores(models, df, output_col)
    scores, temp_cols = {}, [f"_{output_col}_{i}" for i in range(len(groups))]
    for temp_col, (add_scores, indices) in zip(temp_cols, groups.items(), strict=True):
        df = add_scores([models[i] for i in indices], df, temp_col)
        scores |= {i: col(temp_col)[offset] for offset, i in enumerate(indices)}
    return df.withColumn(
        output_col, array(*(scores[i] for i in sorted(scores))).cast("array<double>")
    ).drop(*temp_cols)


def explode_scores(
    models: Sequence[Classifier], df: DataFrame, scores_col: str
) -> DataFrame:
    """Explode an array of scores into one row per ``model`` index, with ``score`` and ``prediction`` columns."""
    cutoffs = array_of((model.cutoff for model in models), "double")
    exploded_df = df.select("*", posexplode(scores_col).alias("model", "score")).drop(
        scores_col
    )
    return exploded_df.withColumn(
        "prediction", (col("score") > cutoffs[col("model")]).cast("int")
    )


class FitRequest(NamedTuple):
    """A request to train a learner on the rows in the given slots."""

    learner: "Learner"
    slots: Slots


class Learner(StoredStage, FieldParams, Estimator):
    """Base estimator holding hyperparameters. ``fit`` expects ``row_id``, ``features`` and a 0/1 ``label`` column."""

    def __post_init__(self) -> None:
        super().__post_init__()
        self._declare_params()

    @property
    def grows_with_data(self) -> bool:
        """Whether the fitted model's size is bounded only by the size of the training data."""
        return False

    @staticmethod
    @abstractmethod
    def train_batch(data: TrainingSet, fits: Sequence[FitRequest]) -> list[Classifier]:
        """Train several learners of this type, sharing passes over the data."""

    def settings(self) -> dict[str, object]:
        """Return this learner's hyperparameters by name."""
        return {
            field.name: getattr(self, field.name) for field in dataclasses.fields(self)
        }

    def train(self, data: TrainingSet) -> Classifier:
        """Train on all rows of a training set."""
        return train_all(data, [FitRequest(self, data.all_slots)])[0]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict[Param, object]]
    ) -> Iterator[tuple[int, Classifier]]:
        """Fit all param maps with one aggregation and shared data passes. Spark's validators call this per fold."""
        with TrainingSet.of(
            FeatureRows.from_arrays(dataset.select("row_id", "features", "label"))
        ) as data:
            return enumerate(
                train_all(
                    data,
                    [
                        FitRequest(self.copy(params), data.all_slots)
                        for params in paramMaps
                    ],
                )
            )

    def _fit(self, dataset: DataFrame) -> Classifier:
        ((_, model),) = self.fitMultiple(dataset, [{}])
        return model


def train_all(
    data: TrainingSet, fits: Sequence[FitRequest], remember: bool = True
) -> list[Classifier]:
    """Train the requested learners in one batch per learner type.

    If ``remember`` is true, new models are cached on the training set so that identical fits are not repeated.
    """
    cache = data.shared if remember else ChainMap({}, data.shared)
    keys = [(repr(fit.learner), fit.slots) for fit in fits]
    pending = list(
        {
            key: fit for key, fit in zip(keys, fits, strict=True) if key not in cache
        }.items()
    )

    def train_group(group: tuple[Callable, list[int]]) -> None:
        train_batch, indices = group
        batch_keys, batch = zip(*(pending[i] for i in indices), strict=True)
        cache.update(zip(batch_keys, train_batch(data, batch), strict=True))

    map_concurrently(
        data.spark,
        train_group,
        group_indices_by_key(fit.learner.train_batch for _, fit in pending).items(),
    )
    return [cache[key] for key in keys]
