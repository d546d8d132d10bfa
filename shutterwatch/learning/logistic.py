"""Logistic regression by Newton's method, batched across feature subsets, folds and penalties.

Spark's ``LogisticRegression`` takes dozens of passes for one model. Feature selection needs hundreds of
small models, so each pass here aggregates the gradients and Hessians of all of them, and the whole batch
converges in about seven passes. The Hessian also yields the standard errors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column

from shutterwatch.learning.base import (
    FitRequest,
    Kernel,
    Learner,
    LogOddsClassifier,
    ordered_sum,
    sigmoid,
)
from shutterwatch.learning.compiled import compile_linear_model
from shutterwatch.learning.training_set import (
    Slots,
    TrainingSet,
    class_counts,
    with_intercept,
)
from shutterwatch.runtime.batches import Batch, split_by_sizes

_MAX_PASSES = 100
# Unpenalised fits test convergence on step size, since their loss also plateaus when the weights diverge.
_STEP_TOLERANCE = 1e-8
# Penalised fits converge once a step's predicted gain falls below this fraction of the loss.
_GAIN_TOLERANCE = 1e-13
# An information matrix eigenvalue below this per-row threshold indicates collinearity or class separation.
_MIN_INFORMATION = 1e-12


def linear_kernel(weights: np.ndarray, intercept: float) -> Kernel:
    """Return a kernel that computes the weighted sum of the features plus an intercept."""
    return lambda vectors: ordered_sum(vectors.T * weights[:, None]) + intercept


@dataclass(eq=False)
class LogisticModel(LogOddsClassifier):
    """A logistic regression model with one weight per feature and an intercept."""

    weights: np.ndarray
    intercept: float

    def log_odds_kernel(self) -> Kernel:
        return linear_kernel(self.weights, self.intercept)

    def log_odds_column(self) -> Column | None:
        return compile_linear_model(self.weights, self.intercept)


class LogitProblem(NamedTuple):
    """An objective to minimise: the log loss over ``slots`` plus ``ridge / 2`` times each squared weight.

    Only the features in ``columns`` are fitted. The intercept is never penalised. ``margin`` is
    subtracted from each row's log-odds for its true class.
    """

    columns: Sequence[int]
    slots: Slots
    ridge: float | np.ndarray = 0.0
    start: LogisticModel | None = None
    margin: float = 0.0


class LogitSolution(NamedTuple):
    """A converged fit. ``estimates`` and ``std_errors`` follow the problem's column order, with the intercept last."""

    model: LogisticModel
    estimates: np.ndarray
    std_errors: np.ndarray


class _SolverState:
    """Newton solver state for one problem, carried between passes."""

    def __init__(self, problem: LogitProblem, data: TrainingSet):
        self.columns = list(problem.columns)
        self.slots = problem.slots
        self.margin = problem.margin
        self._width = data.width
        self._ridge = np.append(np.broadcast_to(problem.ridge, len(self.columns)), 0.0)
        self._rows = data.row_count(self.slots)
        initial_model = problem.start or LogisticModel(
            np.zeros(data.width), data.prior_log_odds(self.slots)
        )
        self.point = np.append(
            initial_model.weights[self.columns], initial_model.intercept
        )
        self._best_point = self.point
        self._best_loss = np.inf
        self.is_running = True
        self.solution: LogitSolution | None = None

    def advance(self, sums: np.ndarray) -> None:
        n_params = len(self.point)
        loss = sums[0] + self._ridge @ self.point**2 / 2
        if loss > self._best_loss * (1 + 1e-10):
            self.point = self._best_point + (self.point - self._best_point) / 3
            return
        self._best_point, self._best_loss = self.point, loss
        information = sums[1 + n_params :].reshape(n_params, n_params) + np.diag(
            self._ridge
        )
        is_penalised = self._ridge.any()
        if is_penalised:
            information += np.eye(n_params) * self._rows * np.finfo(float).eps
        elif np.linalg.eigvalsh(information)[0] <= _MIN_INFORMATION * self._rows:
            self.is_running = False
            return
        neg_gradient = sums[1 : 1 + n_params] - self._ridge * self.point
        step = np.linalg.solve(information, neg_gradient)
        gain = neg_gradient @ step / 2
        # Damp the step if its predicted gain exceeds the total loss, since the loss cannot go below zero.
        self.point = self.point + step * (loss / max(gain, loss))
        has_converged = (
            gain < _GAIN_TOLERANCE * loss
            if is_penalised
            else np.abs(step).max() < _STEP_TOLERANCE
        )
        if has_converged:
            weights = np.zeros(self._width)
            weights[self.columns] = self.point[:-1]
            std_errors = np.sqrt(np.linalg.inv(information).diagonal())
            self.solution = LogitSolution(
                LogisticModel(weights, float(self.point[-1])), self.point, std_errors
            )
            self.is_running = False


def _aggregate_newton_sums(
    data: TrainingSet, states: Sequence[_SolverState]
) -> list[np.ndarray]:
    """Aggregate every problem's log loss, negative gradient and Hessian in one pass."""
    requests = [
        ([*state.columns, -1], state.slots, state.margin, state.point)
        for state in states
    ]

    def compute_batch_sums(batch: Batch) -> np.ndarray:
        terms = with_intercept(batch["features"]).T.copy()
        counts = {
            slots: np.array(class_counts(batch, slots))
            for slots in {slots for _, slots, *_ in requests}
        }
        sums = []
        for columns, slots, margin, coefficients in requests:
            design = terms[columns]
            log_odds = coefficients @ design
            shifted = np.array([-log_odds, log_odds]) - margin
            p_correct = sigmoid(shifted)
            p_incorrect = sigmoid(-shifted)
            loss = np.vdot(
                counts[slots],
                np.maximum(-shifted, 0) - np.log(np.maximum(p_correct, p_incorrect)),
            )
            residuals = counts[slots] * p_incorrect
            hessian = (design * (residuals * p_correct).sum(axis=0)) @ design.T
            sums += [[loss], design @ (residuals[1] - residuals[0]), hessian.ravel()]
        return np.concatenate(sums)

    sizes = [
        1 + len(coefficients) + len(coefficients) ** 2 for *_, coefficients in requests
    ]
    return split_by_sizes(data.sum(compute_batch_sums, sum(sizes)), sizes)


def solve_logits(
    data: TrainingSet, problems: Sequence[LogitProblem]
) -> list[LogitSolution | None]:
    """Solve all problems together, returning None for any that has no unique finite optimum."""
    states = [_SolverState(problem, data) for problem in problems]
    for _ in range(_MAX_PASSES):
        running = [state for state in states if state.is_running]
        if not running:
            return [state.solution for state in states]
        for state, sums in zip(
            running, _aggregate_newton_sums(data, running), strict=True
        ):
            state.advance(sums)
    raise ArithmeticError(
        "A logistic fit did not converge; are the features finite and standardised?"
    )


def fit_penalised(
    data: TrainingSet, problems: Sequence[LogitProblem]
) -> list[LogisticModel]:
    """Fit models for problems with a positive ridge penalty, which always have an optimum."""
    return [solution.model for solution in solve_logits(data, problems)]


@dataclass(eq=False)
class LogisticLearner(Learner):
    """L2-regularised logistic regression. Minimises half the squared weights plus ``c`` times the summed log loss."""

    c: float = 1.0

    @staticmethod
    def train_batch(
        data: TrainingSet, fits: Sequence[FitRequest]
    ) -> list[LogisticModel]:
        return fit_penalised(
            data,
            [
                LogitProblem(range(data.width), slots, 1 / learner.c)
                for learner, slots in fits
            ],
        )
