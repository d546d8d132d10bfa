"""Load externally trained models from tables of booster leaves or network units."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shutterwatch.learning.base import Kernel, LogOddsClassifier
from shutterwatch.learning.leaves import LeafModel, Leaves
from shutterwatch.learning.network import NetworkModel
from shutterwatch.learning.trees import PathCondition
from shutterwatch.operators.columns import require_columns
from shutterwatch.runtime.small import collect_bounded

_MAX_MODEL_ROWS = 1_000_000


class InvalidModelError(ValueError):
    """Raised when a model table contains a null or non-finite value."""


class NamedModel(NamedTuple):
    """A model and the names of the features that it expects, in order."""

    model: LogOddsClassifier
    names: list[str]

    def reading(self, feature_names: Sequence[str]) -> LogOddsClassifier:
        """Adapt the model to vectors with the given features, which must include all that it expects."""
        return FeatureSubsetModel(
            self.model, [feature_names.index(name) for name in self.names]
        )


@dataclass(eq=False)
class FeatureSubsetModel(LogOddsClassifier):
    """A model that selects its features from the given positions of a wider vector."""

    model: LogOddsClassifier
    positions: list[int]

    def log_odds_kernel(self) -> Kernel:
        log_odds = self.model.log_odds_kernel()
        positions = self.positions
        return lambda vectors: log_odds(vectors[:, positions])


def align_model_features(
    models: Mapping[str, NamedModel],
) -> tuple[dict[str, LogOddsClassifier], list[str]]:
    """Adapt the models to a shared feature vector and return them with its feature names."""
    feature_names = sorted({name for model in models.values() for name in model.names})
    return {
        key: model.reading(feature_names) for key, model in models.items()
    }, feature_names


def _is_valid_parameter(value: object) -> bool:
    if isinstance(value, dict | list):
        return all(
            map(
                _is_valid_parameter,
                value.values() if isinstance(value, dict) else value,
            )
        )
    return value is not None and not (
        isinstance(value, float) and not math.isfinite(value)
    )


def _read_parameters(
    table: DataFrame, description: str, id_column: str, *columns: str
) -> list[dict]:
    params_df = require_columns(
        table, [id_column, *columns], f"The table of {description}"
    ).select(id_column, *columns)
    rows = collect_bounded(params_df, _MAX_MODEL_ROWS, description).to_pylist()
    if not _is_valid_parameter(rows):
        raise InvalidModelError(
            f"The {description} hold a null or a number that is not finite"
        )
    return sorted(rows, key=lambda row: row[id_column])


def _build_feature_index(feature_refs: Iterable[list[dict]]) -> dict[str, int]:
    return {
        name: i
        for i, name in enumerate(
            sorted({ref["feature"] for group in feature_refs for ref in group})
        )
    }


def booster_from_leaves(table: DataFrame) -> NamedModel:
    """Load a booster from rows of ``leaf_id``, ``leaf_value`` and ``path_tests`` (feature, threshold, is_above)."""
    leaves = _read_parameters(
        table, "booster leaves", "leaf_id", "leaf_value", "path_tests"
    )
    feature_index = _build_feature_index(leaf["path_tests"] for leaf in leaves)

    def parse_path(conditions: list[dict]) -> list[PathCondition]:
        return [
            PathCondition(
                feature_index[cond["feature"]], cond["threshold"], cond["is_above"]
            )
            for cond in conditions
        ]

    model = LeafModel(
        Leaves.from_paths(
            (leaf["leaf_value"], parse_path(leaf["path_tests"])) for leaf in leaves
        )
    )
    return NamedModel(model, list(feature_index))


def network_from_units(table: DataFrame) -> NamedModel:
    """Load a network from rows of ``unit_id``, ``bias``, ``out_weight`` and ``in_weights`` (feature, weight)."""
    units = _read_parameters(
        table, "network units", "unit_id", "bias", "out_weight", "in_weights"
    )
    feature_index = _build_feature_index(unit["in_weights"] for unit in units)
    in_weights = np.zeros((len(feature_index), len(units)))
    for i, unit in enumerate(units):
        for connection in unit["in_weights"]:
            in_weights[feature_index[connection["feature"]], i] += connection["weight"]
    biases, out_weights = (
        np.array([unit[field] for unit in units], dtype=float)
        for field in ("bias", "out_weight")
    )
    return NamedModel(
        NetworkModel(in_weights, biases, out_weights), list(feature_index)
    )
