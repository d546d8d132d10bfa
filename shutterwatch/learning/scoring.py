"""Score and compare several models at once."""

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, exp, posexplode_outer, when

from shutterwatch.evaluation.metrics import compute_binary_metrics, is_best
from shutterwatch.features.rows import PROFILE, FeatureRows
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.base import (
    Classifier,
    LogOddsClassifier,
    explode_scores,
    with_scores,
)
from shutterwatch.runtime.batches import map_vectors
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.small import create_small_df

log = logging.getLogger(__name__)


def score_without_shuffle(
    models: Mapping[str, LogOddsClassifier], df: DataFrame, is_scorable: Column
) -> DataFrame:
    """Return ``(model_name, row_id, log_odds, score, prediction)`` for every model and row, without a shuffle.

    The last three columns are null for rows that do not satisfy ``is_scorable``.
    """
    kernels = [model.log_odds_kernel() for model in models.values()]

    def score_batch(vectors: np.ndarray) -> np.ndarray:
        finite = np.where(np.isfinite(vectors), vectors, 0.0)
        return (
            np.array([kernel(finite) for kernel in kernels])
            .reshape(len(kernels), len(vectors))
            .T
        )

    exploded_df = df.select(
        "row_id",
        is_scorable.alias("is_scorable"),
        map_vectors(score_batch, "features", "array<double>").alias("all"),
    ).select("row_id", "is_scorable", posexplode_outer("all").alias("model", "value"))
    log_odds = when(col("is_scorable"), col("value"))
    return exploded_df.where(col("model").isNotNull()).select(
        array_of(models)[col("model")].alias("model_name"),
        "row_id",
        log_odds.alias("log_odds"),
        (1 / (1 + exp(-log_odds))).alias("score"),
        (log_odds > 0).cast("int").alias("prediction"),
    )


class ScoredRows:
    """Rows with a ``row_id`` and a ``label``, scored by named models.

    Each distinct vector is scored once. Predictions and metrics both come from those materialized scores,
    so they are always consistent, and the metrics never rescan the individual rows. With ``skip_failures``,
    models that fail to score are excluded, and ``skipped`` maps their names to their errors.
    """

    def __init__(
        self,
        models: Mapping[str, Classifier],
        rows: FeatureRows,
        skip_failures: bool = False,
    ):
        label = col("label")
        count_exprs = [
            count_if(label == 0).alias("negatives"),
            count_if(label == 1).alias("positives"),
        ]
        vectors_df = materialize(rows.aggregate(*count_exprs))
        self._rows, self.skipped = rows, {}
        try:
            self._score(models, vectors_df)
        except Exception:
            if not skip_failures:
                raise
            for name, model in models.items():
                try:
                    self._score({name: model}, vectors_df)
                except Exception as error:
                    self.skipped[name] = f"{type(error).__name__}: {error}"
                    log.warning("Skipping %s, which cannot score: %s", name, error)
            self._score(
                {
                    name: model
                    for name, model in models.items()
                    if name not in self.skipped
                },
                vectors_df,
            )

    def _score(self, models: Mapping[str, Classifier], vectors_df: DataFrame) -> None:
        self._names, self._models = list(models), list(models.values())
        self._vectors = materialize(
            with_scores(self._models, vectors_df, "scores").drop("features")
        )

    def _by_model(self, scored_df: DataFrame) -> DataFrame:
        model_name = array_of(self._names)[col("model")]
        return explode_scores(
            self._models, scored_df.drop(PROFILE), "scores"
        ).withColumn("model_name", model_name)

    def predictions(self) -> DataFrame:
        """Return ``(model_name, row_id, label, prediction, score)`` for every model and row."""
        scored_df = self._rows.attach(self._vectors.select(PROFILE, "scores"))
        return self._by_model(scored_df).select(
            "model_name", "row_id", "label", "prediction", "score"
        )

    def outcomes(self) -> DataFrame:
        """Return predictions with class counts per model and vector, the input format for metrics and curves."""
        return self._by_model(self._vectors)

    def metrics(self) -> DataFrame:
        """Return counts, rates and AUC per model. ``is_best`` marks the highest AUC; ties go to the earlier model."""
        # Add a zero-count row for each model so that it appears in the result even if the input is empty.
        schema = "model_name string, prediction int, negatives long, positives long"
        zero_df = create_small_df(
            self._vectors.sparkSession,
            [(name, 0, 0, 0) for name in self._names],
            schema,
        )
        metrics_df = compute_binary_metrics(
            self.outcomes().unionByName(zero_df, allowMissingColumns=True),
            ["model_name"],
        )
        return metrics_df.withColumn("is_best", is_best("auc", self._names))
