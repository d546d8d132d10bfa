"""Yearly out-of-time validation with an expanding training window."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from shutterwatch.features.rows import FeatureRows
from shutterwatch.features.scaling import Standardizer
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.logistic import LogitProblem, fit_penalised
from shutterwatch.learning.training_set import Slots, TrainingSet
from shutterwatch.learning.tuning import compute_fold_scores
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.runtime.small import collect_bounded, create_small_df

_RESULT_SCHEMA = (
    "test_year int, train_rows long, test_rows long, accuracy double, auc double"
)
_MAX_YEARS = 1000
_MIN_VARIANCE = 1e-12


def _build_standardised_problem(
    data: TrainingSet, slots: Slots, c: float
) -> LogitProblem:
    """Scale each weight's penalty by its feature's variance in ``slots``, equivalent to standardising on those rows."""
    variances = data.covariance(slots).diagonal()
    non_constant_indices = np.flatnonzero(variances > _MIN_VARIANCE)
    return LogitProblem(
        non_constant_indices, slots, variances[non_constant_indices] / c
    )


def backtest_by_year(rows: FeatureRows, c: float = 1.0) -> DataFrame:
    """Score each ``year`` with a logistic model that is standardised and fitted on all earlier years.

    ``rows`` must contain ``year``, ``label`` and unscaled features. Years whose training data lacks a class
    are skipped. Rows are aggregated once, with one slot per year, and all models are fitted in one batch.
    """
    spark = rows.frame.sparkSession
    years = sorted(
        collect_bounded(rows.frame.select("year").distinct(), _MAX_YEARS, "years")[
            "year"
        ].to_pylist()
    )
    if len(years) < 2:
        return create_small_df(spark, [], _RESULT_SCHEMA)
    # This scaling is only for numerical stability; it cancels out of every year's model.
    scaled_rows = Standardizer().learn(rows).apply(rows)
    year_index = array_position(array_of(years, "int"), col("year")) - 1
    with TrainingSet(
        scaled_rows.map(lambda df: df.withColumn("slot", year_index)), len(years)
    ) as data:
        train_windows = {slot: frozenset(range(slot)) for slot in range(1, len(years))}
        train_windows = {
            slot: window
            for slot, window in train_windows.items()
            if all(data.class_totals(window))
        }
        if not train_windows:
            return create_small_df(spark, [], _RESULT_SCHEMA)
        problems = map_concurrently(
            spark,
            lambda window: _build_standardised_problem(data, window, c),
            train_windows.values(),
        )
        test_slots = [frozenset({slot}) for slot in train_windows]
        scores = compute_fold_scores(
            data, test_slots, [[model] for model in fit_penalised(data, problems)]
        )
    result_rows = [
        (
            years[slot],
            data.row_count(window),
            data.row_count(test_slots[i]),
            scores["accuracy"][0, i],
            scores["auc"][0, i],
        )
        for i, (slot, window) in enumerate(train_windows.items())
    ]
    return create_small_df(spark, result_rows, _RESULT_SCHEMA)
