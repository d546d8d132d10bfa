"""Feature attributions for model scores, and their summaries.

Identical feature vectors have identical attributions, so each distinct vector is explained once and
weighted by its row count.
"""

from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    desc,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from shutterwatch.features.rows import FeatureRows, weighted_mean
from shutterwatch.functions.expressions import array_of
from shutterwatch.operators.ordering import top_k, with_rank
from shutterwatch.runtime.batches import compute_task_count
from shutterwatch.runtime.checkpoints import materialize

_MIN_ROWS_PER_TASK = 64
_MOST_PER_TASK = 1 << 14
_TIE_TOLERANCE = 1e-9


def count_vectors(rows: FeatureRows) -> DataFrame:
    """Return one row per distinct ``profile``, with its ``features``, row count (``weight``) and minimum ``row_id``.

    Explaining a vector costs far more than reading it, so the result is repartitioned across the cluster.
    """
    vectors = materialize(
        rows.aggregate(count("*").alias("weight"), F.min("row_id").alias("row_id"))
    )
    num_partitions = compute_task_count(
        vectors.sparkSession, vectors.count(), _MIN_ROWS_PER_TASK, _MOST_PER_TASK
    )
    return materialize(
        vectors.repartition(num_partitions, "row_id").sortWithinPartitions("row_id")
    )


def with_model_output(
    model: Transformer, rows: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Append the model's ``output_col`` as ``output``, leaving the input columns unchanged."""
    scored = model.transform(rows.withColumn("_input", col("features")))
    restored = scored.withColumn("features", col("_input"))
    return restored.select(
        *rows.columns, col(output_col).cast("double").alias("output")
    )


@dataclass(frozen=True)
class Attributions:
    """Weighted ``vectors`` with an attribution array ``phi``, which sums with ``base_value`` to each vector's score."""

    vectors: DataFrame
    names: list[str]
    base_value: float

    @classmethod
    def none(cls, vectors: DataFrame, feature_names: list[str]) -> "Attributions":
        """Return an empty result, for when there are no rows to explain or no background rows."""
        return cls(
            vectors.limit(0).withColumn("phi", col("features")), feature_names, 0.0
        )

    def _by_feature(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        error_cols = (
            [col("std_error")[col("at")].alias("std_error")]
            if "std_error" in df.columns
            else []
        )
        return df.select(
            *df.drop("phi").columns, posexplode("phi").alias("at", "phi")
        ).select(
            *extra_cols,
            array_of(self.names)[col("at")].alias("feature"),
            col("features")[col("at")].alias("feature_value"),
            "phi",
            lit(self.base_value).alias("base_value"),
            *error_cols,
        )

    def per_row(self, rows: FeatureRows, *extra_cols: str) -> DataFrame:
        """Return ``(row_id, feature, feature_value, phi, base_value)`` for each explained row and feature.

        Estimates also include ``std_error``. ``extra_cols`` selects additional columns of the rows or their vectors.
        """
        return self._by_feature(
            rows.attach(self.vectors.drop("row_id", "weight")), "row_id", *extra_cols
        )

    def importance(self) -> DataFrame:
        """Rank features by mean absolute SHAP value, and report each one's mean, standard deviation and direction."""
        shap_values = self._by_feature(self.vectors, "weight")
        phi = col("phi")
        # Broadcast the means (one row per feature). Centring on them keeps tiny standard deviations accurate.
        means = broadcast(
            shap_values.groupBy("feature").agg(weighted_mean(phi).alias("mean_shap"))
        )
        summary = (
            shap_values.join(means, "feature")
            .groupBy("feature", "mean_shap")
            .agg(
                weighted_mean(F.abs(phi)).alias("mean_abs_shap"),
                sqrt(weighted_mean((phi - col("mean_shap")) ** 2)).alias("std_shap"),
            )
            .select("feature", "mean_abs_shap", "mean_shap", "std_shap")
            .withColumn("direction", when(col("mean_shap") > 0, "up").otherwise("down"))
        )
        return with_rank(summary, "importance_rank", [desc("mean_abs_shap"), "feature"])

    def top_case(self, top_n: int = 15) -> DataFrame:
        """Return the top contributions of the row with the largest ``total_abs_phi`` (near ties: lowest ``row_id``)."""
        total_abs_phi = aggregate("phi", lit(0.0), lambda acc, phi: acc + F.abs(phi))
        totals = self.vectors.withColumn("total_abs_phi", total_abs_phi)
        max_total = self.vectors.agg(F.max(total_abs_phi)).scalar()
        top_row = (
            totals.where(col("total_abs_phi") >= max_total - _TIE_TOLERANCE)
            .orderBy("row_id")
            .limit(1)
        )
        order_by = [desc(F.abs("phi")), "feature"]
        top_features = top_k(
            self._by_feature(top_row, "row_id", "total_abs_phi"),
            top_n,
            "contribution_rank",
            order_by,
        )
        return top_features.select(
            "contribution_rank",
            "row_id",
            "feature",
            "feature_value",
            "phi",
            "base_value",
            "total_abs_phi",
        )

    def summary(self) -> DataFrame:
        """Return a one-row summary of the attributions, or an empty DataFrame if no rows were explained."""
        feature_totals = (
            self._by_feature(self.vectors, "weight")
            .groupBy("feature")
            .agg(
                F.sum("weight").alias("explained_rows"),
                F.sum(col("weight") * F.abs("phi")).alias("total"),
            )
        )
        return feature_totals.groupBy("explained_rows").agg(
            count("*").cast("int").alias("feature_count"),
            F.min(struct(-col("total"), "feature"))["feature"].alias("top_feature"),
            (F.max("total") / col("explained_rows")).alias("top_impact"),
            lit(self.base_value).alias("base_value"),
            F.sum("total").alias("total_abs_phi"),
        )
