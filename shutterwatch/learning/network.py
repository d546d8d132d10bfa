"""A neural network with one hidden ReLU layer.

Spark's multilayer perceptron uses sigmoid units and lacks regularisation, row weights and early stopping. This
implementation takes one full-batch Adam step per pass, so its result does not depend on partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from shutterwatch.census import SEED
from shutterwatch.learning.base import (
    FitRequest,
    Kernel,
    Learner,
    LogOddsClassifier,
    ordered_sum,
    sigmoid,
)
from shutterwatch.learning.training_set import (
    Slots,
    TrainingSet,
    class_counts,
    with_intercept,
)
from shutterwatch.runtime.batches import Batch, sum_and_finalize, iter_row_chunks

# Stop early once the loss on a 10% validation split has not improved by the tolerance for this many passes.
_PATIENCE = 10
_TOLERANCE = 1e-4
# Adam's decay rates; see Kingma and Ba (2015).
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


@dataclass(eq=False)
class NetworkModel(LogOddsClassifier):
    """A fitted network. ``in_weights`` has one row per feature and one column per hidden unit."""

    in_weights: np.ndarray
    biases: np.ndarray
    out_weights: np.ndarray
    intercept: float = 0.0

    def log_odds_kernel(self) -> Kernel:
        in_weights = self.in_weights
        biases = self.biases
        out_weights = self.out_weights
        intercept = self.intercept

        def compute_log_odds(vectors: np.ndarray) -> np.ndarray:
            result = np.empty(len(vectors))
            for chunk in iter_row_chunks(len(vectors), len(biases)):
                pre_activations = np.repeat(
                    biases[:, None], len(vectors[chunk]), axis=1
                )
                for weights, values in zip(
                    in_weights, vectors[chunk].T.copy(), strict=True
                ):
                    pre_activations += weights[:, None] * values
                result[chunk] = (
                    ordered_sum(out_weights[:, None] * np.maximum(pre_activations, 0))
                    + intercept
                )
            return result

        return compute_log_odds


def _unpack_layers(parameters: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """Split a flat parameter vector into the hidden and output layers, each with its biases last."""
    return parameters[: -units - 1].reshape(-1, units), parameters[-units - 1 :]


class _TrainingState:
    """Optimiser and early-stopping state for one network, carried between passes."""

    def __init__(self, learner: "NetworkLearner", slots: Slots, data: TrainingSet):
        self.learner = learner
        self.watched = frozenset(sorted(slots)[: round(len(slots) / 10)])
        self.fitted = slots - self.watched
        if not (data.row_count(self.watched) and data.row_count(self.fitted)):
            self.watched = self.fitted = slots
        self._watched_rows, self._fitted_rows = data.row_count(
            self.watched
        ), data.row_count(self.fitted)

        rng = np.random.default_rng(learner.seed)
        units = learner.units
        hidden = rng.uniform(-1, 1, (data.width + 1) * units) * np.sqrt(
            6 / (data.width + units)
        )
        output = rng.uniform(-1, 1, units) * np.sqrt(6 / (units + 1))
        self.parameters = np.concatenate([hidden, output, [data.prior_log_odds(slots)]])
        self._is_weight = np.repeat(
            [1.0, 0.0, 1.0, 0.0], [data.width * units, units, units, 1]
        )
        self._momentum = self._energy = np.zeros_like(self.parameters)
        self._best = self.parameters
        self._best_loss = np.inf
        self._passes = self._idle_passes = 0

    @property
    def is_running(self) -> bool:
        return self._passes < self.learner.max_passes and self._idle_passes < _PATIENCE

    def advance(self, sums: np.ndarray) -> None:
        validation_loss = sums[0] / self._watched_rows
        self._idle_passes = (
            0
            if validation_loss < self._best_loss - _TOLERANCE
            else self._idle_passes + 1
        )
        if validation_loss < self._best_loss:
            self._best, self._best_loss = self.parameters, validation_loss
        self._passes += 1
        gradient = (
            sums[1:] / self._fitted_rows
            + self.learner.penalty * self._is_weight * self.parameters
        )
        self._momentum = _ADAM_BETA1 * self._momentum + (1 - _ADAM_BETA1) * gradient
        self._energy = _ADAM_BETA2 * self._energy + (1 - _ADAM_BETA2) * gradient**2
        m_hat = self._momentum / (1 - _ADAM_BETA1**self._passes)
        v_hat = self._energy / (1 - _ADAM_BETA2**self._passes)
        self.parameters = self.parameters - self.learner.learning_rate * m_hat / (
            np.sqrt(v_hat) + 1e-8
        )

    def model(self) -> NetworkModel:
        hidden, output = _unpack_layers(self._best, self.learner.units)
        return NetworkModel(hidden[:-1], hidden[-1], output[:-1], float(output[-1]))


def _aggregate_gradients(
    data: TrainingSet, states: Sequence[_TrainingState]
) -> list[np.ndarray]:
    """Aggregate every network's validation log loss and training gradient in one pass.

    Per-partition gradients are summed on the executors, so the driver collects only one per network.
    """
    requests = [
        (state.parameters, state.learner.units, state.watched, state.fitted)
        for state in states
    ]

    def compute_sums(batch: Batch) -> Iterator[np.ndarray]:
        inputs = with_intercept(batch["features"])
        for parameters, units, validation_slots, train_slots in requests:
            hidden, output = _unpack_layers(parameters, units)
            activations = np.maximum(inputs @ hidden, 0)
            log_odds = activations @ output[:-1] + output[-1]
            p, q = sigmoid(log_odds), sigmoid(-log_odds)
            negatives, positives = class_counts(batch, validation_slots)
            loss = -(positives @ np.log(p) + negatives @ np.log(q))
            negatives, positives = class_counts(batch, train_slots)
            error = negatives * p - positives * q
            hidden_gradient = (inputs.T * error) @ np.sign(activations) * output[:-1]
            yield np.concatenate(
                [[loss], hidden_gradient.ravel(), error @ activations, [error.sum()]]
            )

    sizes = [1 + len(state.parameters) for state in states]
    return [
        sums
        for (sums,) in sum_and_finalize(
            data.tallies, compute_sums, lambda _, x: [x], data.partitions, sizes
        )
    ]


@dataclass(eq=False)
class NetworkLearner(Learner):
    """Minimises the mean log loss plus ``penalty`` times half the squared weights, with early stopping."""

    units: int = 100
    penalty: float = 1e-4
    max_passes: int = 200
    learning_rate: float = 0.01
    seed: int = SEED

    @staticmethod
    def train_batch(
        data: TrainingSet, fits: Sequence[FitRequest]
    ) -> list[NetworkModel]:
        states = [_TrainingState(learner, slots, data) for learner, slots in fits]
        while running := [state for state in states if state.is_running]:
            for state, sums in zip(
                running, _aggregate_gradients(data, running), strict=True
            ):
                state.advance(sums)
        return [state.model() for state in states]
