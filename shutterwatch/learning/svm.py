"""A linear support vector classifier.

With indicator features, most rows lie exactly at the non-differentiable point of the hinge loss, where the line
search in Spark's ``LinearSVC`` needs many hundreds of passes. The hinge loss is the limit of increasingly sharp
logistic losses (Zhang, Jin, Yang and Hauptmann 2003), so this module uses a short sequence of logistic fits instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from shutterwatch.learning.base import ArrayClassifier, FitRequest, Kernel, Learner
from shutterwatch.learning.compiled import compile_linear_model
from shutterwatch.learning.logistic import (
    LogisticModel,
    LogitProblem,
    fit_penalised,
    linear_kernel,
)
from shutterwatch.learning.training_set import TrainingSet

# Sharpness grows by this factor per stage. After the final stage, the per-row loss error is at most 0.00005.
_SHARPNESS_GROWTH_FACTOR = 4
_NUM_STAGES = 8


@dataclass(eq=False)
class MarginModel(ArrayClassifier):
    """A linear classifier whose score is a signed margin."""

    weights: np.ndarray
    intercept: float

    gives_probability = False

    def kernel(self) -> Kernel:
        return linear_kernel(self.weights, self.intercept)

    def column(self) -> Column | None:
        return compile_linear_model(self.weights, self.intercept)


def _extrapolate(before: LogisticModel, last: LogisticModel) -> LogisticModel:
    """Extrapolate a warm start for the next stage, since the optimum is nearly linear in the sharpness."""
    return LogisticModel(
        last.weights + _SHARPNESS_GROWTH_FACTOR * (last.weights - before.weights),
        last.intercept + _SHARPNESS_GROWTH_FACTOR * (last.intercept - before.intercept),
    )


@dataclass(eq=False)
class LinearSvmLearner(Learner):
    """Linear SVM learner that minimises ``0.5 * ||weights||**2 + c * sum(hinge_loss)``."""

    c: float = 1.0

    @staticmethod
    def train_batch(data: TrainingSet, fits: Sequence[FitRequest]) -> list[MarginModel]:
        models: list[LogisticModel] = []
        warm_starts = [None] * len(fits)
        for sharpness in (
            _SHARPNESS_GROWTH_FACTOR**stage for stage in range(_NUM_STAGES)
        ):
            problems = [
                LogitProblem(
                    range(data.width),
                    slots,
                    1 / (learner.c * sharpness),
                    warm_start,
                    margin=sharpness,
                )
                for (learner, slots), warm_start in zip(fits, warm_starts, strict=True)
            ]
            previous_models, models = models, fit_penalised(data, problems)
            warm_starts = list(map(_extrapolate, previous_models or models, models))
        return [
            MarginModel(model.weights / sharpness, model.intercept / sharpness)
            for model in models
        ]
