"""Standardisation by the population standard deviation.

Spark's ``StandardScaler`` divides by the sample standard deviation and zeroes constant features. Here a
feature that is constant in training is only centred, which preserves any variation in later data.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shutterwatch.features.rows import FeatureRows
from shutterwatch.sources.stages import StoredStage


class NoTrainingRowsError(ValueError):
    """Raised when the training data is empty."""


@dataclass(eq=False)
class StandardizerModel(StoredStage, Model):
    """Scales each element of an array column as ``(value - mean) / scale``."""

    means: list[float]
    scales: list[float]
    input_col: str = "raw"
    output_col: str = "features"

    def _scaled(self, terms: Iterable[str]) -> list[str]:
        statistics = zip(terms, self.means, self.scales, strict=True)
        return [f"({term} - ({mean}D)) / {scale}D" for term, mean, scale in statistics]

    def apply(self, rows: FeatureRows) -> FeatureRows:
        """Apply the same scaling as ``transform`` to compact :class:`FeatureRows`."""
        return replace(rows, terms=self._scaled(rows.terms))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_terms = self._scaled(
            f"`{self.input_col}`[{i}]" for i in range(len(self.means))
        )
        return dataset.withColumn(
            self.output_col, expr(f"array({', '.join(scaled_terms)})")
        )


@dataclass(eq=False)
class Standardizer(StoredStage, Estimator):
    """Learns each feature's mean and scale in one pass."""

    input_col: str = "raw"
    output_col: str = "features"

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return self.learn(FeatureRows.from_arrays(dataset, column=self.input_col))

    def learn(self, rows: FeatureRows) -> StandardizerModel:
        """Fit the same model as ``fit`` from compact :class:`FeatureRows`."""
        weight = col("weight")
        vectors_df = rows.aggregate(count("*").cast("double").alias("weight"))
        metrics = Summarizer.metrics("mean", "variance", "min", "max")
        summary = metrics.summary(array_to_vector(col("features")), weight)
        # Summarizer returns the weighted sample variance; this factor converts it to the population variance.
        population_factor = 1 - F.sum(weight * weight) / F.sum(weight) ** 2
        # Group by a constant so that empty input, which Summarizer cannot handle, yields no rows.
        summary_rows = (
            vectors_df.groupBy(lit(True)).agg(summary, population_factor).collect()
        )
        if not summary_rows:
            raise NoTrainingRowsError(
                "Cannot standardise features without training rows"
            )
        _, summary, population_factor = summary_rows[0]
        min_values = summary["min"].toArray()
        is_constant = min_values == summary["max"].toArray()
        stddevs = np.sqrt(summary["variance"].toArray() * population_factor)
        means = np.where(is_constant, min_values, summary["mean"].toArray())
        scales = np.where(is_constant, 1.0, stddevs)
        return StandardizerModel(
            means.tolist(), scales.tolist(), self.input_col, self.output_col
        )
