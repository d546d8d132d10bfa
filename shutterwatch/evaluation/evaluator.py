"""Spark ML evaluator for this library's metrics, for use with ``CrossValidator`` and ``TrainValidationSplit``."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from shutterwatch.evaluation.metrics import (
    METRIC_COLUMNS,
    to_outcome_counts,
    compute_binary_metrics,
)
from shutterwatch.functions.expressions import named


class BinaryMetricEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluator for accuracy, exact AUC, or the precision, recall or F1 of class 1.

    Spark's built-in evaluators bin the scores and report on class 0 by default. ``scoreCol`` also accepts the
    probability or raw prediction vector of a Spark classifier. A metric that is undefined for the dataset raises
    ``ValueError``, because a validator would select NaN as the best value.
    """

    metricName = Param(
        Params._dummy(),
        "metricName",
        f"one of: {', '.join(METRIC_COLUMNS)}",
        TypeConverters.toString,
    )
    scoreCol = Param(
        Params._dummy(),
        "scoreCol",
        "the column that ranks rows for class 1",
        TypeConverters.toString,
    )

    def __init__(
        self,
        metricName: str = "f1",
        scoreCol: str = "score",
        labelCol: str = "label",
        predictionCol: str = "prediction",
    ):
        super().__init__()
        self._set(
            metricName=metricName,
            scoreCol=scoreCol,
            labelCol=labelCol,
            predictionCol=predictionCol,
        )

    def _evaluate(self, dataset: DataFrame) -> float:
        metric_name = self.getOrDefault(self.metricName)
        score_col = self.getOrDefault(self.scoreCol)
        if metric_name not in METRIC_COLUMNS:
            raise ValueError(
                f"Unknown measure {metric_name!r}; use one of: {', '.join(METRIC_COLUMNS)}"
            )
        is_vector = isinstance(dataset.schema[score_col].dataType, VectorUDT)
        predictions = dataset.select(
            (
                vector_to_array(named(score_col))[1] if is_vector else named(score_col)
            ).alias("score"),
            named(self.getPredictionCol()).alias("prediction"),
            named(self.getLabelCol()).alias("label"),
        )
        metrics = compute_binary_metrics(
            to_outcome_counts(predictions, "label"), []
        ).first()
        if not metrics.row_count or metrics[METRIC_COLUMNS[metric_name]] is None:
            raise ValueError(
                f"The {metric_name} is not defined for these rows; do they hold both classes?"
            )
        return metrics[METRIC_COLUMNS[metric_name]]
