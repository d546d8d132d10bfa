"""Feature correlations and screening of low-variance and highly correlated features."""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

from shutterwatch.learning.training_set import TrainingSet

KEPT = "kept"


class ScreeningResult(NamedTuple):
    """A feature's screening outcome and its maximum absolute correlation with any preceding feature."""

    feature: str
    verdict: str
    max_abs_r: float | None


def _nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


@dataclass(frozen=True)
class Correlations:
    """Absolute Pearson correlation matrix of the features, with NaN for constant features."""

    names: list[str]
    absolute: np.ndarray

    @classmethod
    def of(cls, data: TrainingSet, min_variance: float = 1e-5) -> "Correlations":
        """Correlate standardised features in one pass, treating variance <= ``min_variance`` as constant."""
        covariance = data.covariance(data.all_slots)
        variances = covariance.diagonal()
        std_devs = np.sqrt(np.where(variances > min_variance, variances, np.nan))
        return cls(
            data.names,
            np.minimum(np.abs(covariance) / np.outer(std_devs, std_devs), 1.0),
        )

    @classmethod
    def undefined(cls, names: list[str]) -> "Correlations":
        """Return an all-NaN correlation matrix for an empty dataset."""
        return cls(names, np.full((len(names), len(names)), np.nan))

    def pairs(self) -> list[tuple[str, str, float | None]]:
        """Return each pair of distinct features with its absolute correlation, in feature order."""
        index_pairs = combinations(range(len(self.names)), 2)
        return [
            (self.names[i], self.names[j], _nan_to_none(self.absolute[i, j]))
            for i, j in index_pairs
        ]

    def against(
        self, reference: str, threshold: float = 0.7
    ) -> list[tuple[str, float | None, bool]]:
        """Return every other feature's correlation with ``reference`` and whether it exceeds ``threshold``."""
        correlations = zip(
            self.names, self.absolute[self.names.index(reference)], strict=True
        )
        return [
            (name, _nan_to_none(r), bool(r > threshold))
            for name, r in correlations
            if name != reference
        ]

    def screen(self, threshold: float = 0.95) -> list[ScreeningResult]:
        """Flag constant features and those correlated above ``threshold`` with any preceding feature."""
        results = []
        for i, name in enumerate(self.names):
            max_abs_r = np.fmax.reduce(self.absolute[i, :i], initial=np.nan)
            if np.isnan(self.absolute[i, i]):
                results.append(ScreeningResult(name, "low_variance", None))
            else:
                results.append(
                    ScreeningResult(
                        name,
                        "correlated" if max_abs_r > threshold else KEPT,
                        _nan_to_none(max_abs_r),
                    )
                )
        return results


def get_retained_indices(data: TrainingSet) -> list[int]:
    """Return the indices of the features that pass screening."""
    return [
        i
        for i, result in enumerate(Correlations.of(data).screen())
        if result.verdict == KEPT
    ]
