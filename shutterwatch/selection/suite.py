"""Run multiple feature selection methods on one training set."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.runtime.small import create_small_df
from shutterwatch.selection.backward import backward
from shutterwatch.selection.boosted import by_shapley
from shutterwatch.selection.boruta import boruta
from shutterwatch.selection.elimination import recursive_elimination
from shutterwatch.selection.lists import METHODS
from shutterwatch.selection.result import Selection
from shutterwatch.selection.significance import stepwise

log = logging.getLogger(__name__)

# A selector takes the training set and unlabelled rows for computing model explanations.
Selector = Callable[[TrainingSet, FeatureRows], Selection]

SELECTORS: dict[str, Selector] = {
    "Boruta": lambda data, _: boruta(data),
    "RFECV": lambda data, _: recursive_elimination(data),
    "Stepwise": lambda data, _: stepwise(data),
    "SBF": lambda data, _: backward(data),
    "SHAP": by_shapley,
}


@dataclass(frozen=True)
class SelectionRun:
    """The result or exception from each selection method, in priority order."""

    names: list[str]
    outcomes: dict[str, Selection | Exception]

    @property
    def selections(self) -> dict[str, Selection]:
        """The results of the methods that succeeded."""
        return {
            method: outcome
            for method, outcome in self.outcomes.items()
            if isinstance(outcome, Selection)
        }

    @property
    def lists(self) -> dict[str, list[str]]:
        """The selected features by method, with an empty list for failed methods."""
        successful = self.selections
        return {
            method: successful[method].features if method in successful else []
            for method in self.outcomes
        }

    @property
    def chosen(self) -> list[str]:
        """The first non-empty feature list. Test scores are ignored to avoid leakage from the test period."""
        return next(filter(None, self.lists.values()), [])

    @property
    def common(self) -> list[str]:
        """The features that two or more methods selected."""
        feature_lists = self.lists.values()
        return [
            name
            for name in self.names
            if sum(name in selected for selected in feature_lists) >= 2
        ]

    def statuses(self, spark: SparkSession) -> DataFrame:
        """Return each method's status (``ok`` or ``failed``), selected feature count and error, if any."""
        rows = [
            (
                (method, "ok", len(outcome.features), None)
                if isinstance(outcome, Selection)
                else (method, "failed", 0, f"{type(outcome).__name__}: {outcome}")
            )
            for method, outcome in self.outcomes.items()
        ]
        return create_small_df(
            spark,
            rows,
            "method_name string, status string, feature_count int, error string",
        )

    def membership(self, spark: SparkSession) -> DataFrame:
        """Return which and how many methods selected each feature, with ``is_common`` and ``is_chosen`` flags."""
        feature_lists = self.lists
        common = self.common
        chosen = self.chosen
        flags = {
            name: [name in selected for selected in feature_lists.values()]
            for name in self.names
        }
        rows = [
            (name, *flags[name], sum(flags[name]), name in common, name in chosen)
            for name in self.names
        ]
        flags_ddl = ", ".join(
            f"in_{method.lower()} boolean" for method in feature_lists
        )
        schema = f"feature string, {flags_ddl}, methods_count int, is_common boolean, is_chosen boolean"
        return create_small_df(spark, rows, schema)


def run_selectors(
    data: TrainingSet,
    explanation_rows: FeatureRows,
    methods: Sequence[str] = METHODS,
    selectors: Mapping[str, Selector] = SELECTORS,
) -> SelectionRun:
    """Run the selection methods concurrently. Failures are recorded and do not stop the other methods."""
    if not methods or not set(methods) <= set(selectors):
        raise ValueError(
            f"Choose one or more methods of {tuple(selectors)}; got {list(methods)}"
        )

    def run_selector(method: str) -> Selection | Exception:
        try:
            return selectors[method](
                data, explanation_rows.map(lambda df: df.drop("label"))
            )
        except Exception as error:
            log.exception("Selection by %s failed", method)
            return error

    ordered = [method for method in selectors if method in methods]
    return SelectionRun(
        data.names,
        dict(
            zip(
                ordered,
                map_concurrently(data.spark, run_selector, ordered),
                strict=True,
            )
        ),
    )
