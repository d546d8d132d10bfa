"""Predict the risk of inactivity per record and aggregate it per area."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from shutterwatch.features.dataset import PanelLayout
from shutterwatch.learning.imported import NamedModel

AT_RISK_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.35


def with_risk(df: DataFrame, scorer: NamedModel, layout: PanelLayout) -> DataFrame:
    """Return the scorable records, regardless of label, with a ``risk`` column: 1 minus the probability of class 1."""
    scorable_df = layout.with_features(
        df.where(layout.has_numbers), scorer.names
    ).expanded()
    return (
        scorer.model.transform(scorable_df)
        .withColumn("risk", 1 - col("score"))
        .drop("features")
    )


def risk_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``row_count``, ``at_risk_rows`` and ``mean_risk``."""
    return [
        count("*").alias("row_count"),
        count_if(col("risk") >= AT_RISK_THRESHOLD).alias("at_risk_rows"),
        avg("risk").alias("mean_risk"),
    ]
