"""A flat, per-leaf representation of additive tree ensembles, used to exchange and explain boosted models."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from shutterwatch.learning.base import Kernel, LogOddsClassifier, ordered_sum
from shutterwatch.learning.trees import PathCondition
from shutterwatch.runtime.batches import iter_row_chunks

_MAX_CONDITIONS = 62


@dataclass(frozen=True)
class Leaves:
    """Leaves as interval rules: a leaf's ``value`` applies to rows that satisfy every ``low < feature <= high``.

    The matrices have one row per leaf and one column per condition. A leaf has one condition for each
    feature that its path splits on, and is padded with conditions that are always true.
    """

    value: np.ndarray
    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def from_paths(
        cls, leaves: Iterable[tuple[float, Sequence[PathCondition]]]
    ) -> "Leaves":
        """Build from ``(value, path)`` pairs, merging splits on the same feature into one condition."""
        values, rules = [], []
        for value, path in leaves:
            intervals: dict[int, tuple[float, float]] = {}
            for feature, threshold, is_above in path:
                low, high = intervals.get(feature, (-np.inf, np.inf))
                intervals[feature] = (
                    (max(low, threshold), high)
                    if is_above
                    else (low, min(high, threshold))
                )
            values.append(value)
            rules.append([(feature, *bounds) for feature, bounds in intervals.items()])
        width = max(map(len, rules), default=0)
        if width > _MAX_CONDITIONS:
            raise ValueError(
                f"A path may test at most {_MAX_CONDITIONS} different features"
            )
        padded = [rule + [(0, -np.inf, np.inf)] * (width - len(rule)) for rule in rules]
        feature, low, high = (
            np.array(padded, dtype=float)
            .reshape(len(rules), width, 3)
            .transpose(2, 0, 1)
        )
        return cls(
            np.array(values, dtype=float), feature.astype(int), low.copy(), high.copy()
        )

    def failures(self, vectors: np.ndarray, leaf_slice: slice) -> np.ndarray:
        """Return a bitmask of failed conditions for each selected leaf (row) and each vector (column)."""
        feature = self.feature[leaf_slice]
        low = self.low[leaf_slice]
        high = self.high[leaf_slice]
        failure_masks = np.zeros((len(feature), len(vectors)), dtype=np.int64)
        for bit in range(feature.shape[1]):
            values = vectors.T[feature[:, bit]]
            failure_masks += ((values <= low[:, [bit]]) | (values > high[:, [bit]])) * (
                1 << bit
            )
        return failure_masks

    def total(self, vectors: np.ndarray) -> np.ndarray:
        """Sum the values of the matching leaves for each vector."""
        totals = np.empty(len(vectors))
        for chunk in iter_row_chunks(len(vectors), len(self.value)):
            in_leaf = self.failures(np.asfortranarray(vectors[chunk]), slice(None)) == 0
            totals[chunk] = ordered_sum(in_leaf * self.value[:, None])
        return totals


@dataclass(eq=False)
class LeafModel(LogOddsClassifier):
    """A boosted model defined only by its leaves, whose values sum to the log-odds."""

    leaves: Leaves

    def log_odds_kernel(self) -> Kernel:
        return self.leaves.total
