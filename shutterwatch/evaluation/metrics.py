"""Confusion counts, rates and exact AUC, with class 1 as the positive class.

The input is a DataFrame of outcome counts: each row has a ``score``, a ``prediction`` and the number of
``negatives`` and ``positives`` with that score and prediction. A single prediction is represented by a
row with one of the two counts set to 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_last,
    inline,
    lit,
    nullif,
    posexplode,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from shutterwatch.functions.expressions import array_of
from shutterwatch.functions.numbers import finite_or_null
from shutterwatch.functions.text import display_name
from shutterwatch.operators.ordering import RANGE, sum_before, with_range, with_rank

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")
RATE_COLUMNS = ("accuracy", "precision_score", "recall", "f1", "specificity")
# The five metrics used to compare models, mapped to their column names.
METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall",
    "f1": "f1",
    "auc": "auc",
}


def to_outcome_counts(predictions: DataFrame, label_col: str) -> DataFrame:
    """Convert row-level predictions to outcome counts, dropping rows whose label is not 0 or 1."""
    label = col(label_col).cast("long")
    return predictions.where(col(label_col).isin(0, 1)).withColumns(
        {"negatives": 1 - label, "positives": label}
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _count_pairs(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, because the pair count overflows a long at a few billion rows."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _confusion_aggregates() -> list[Column]:
    cell_specs = {
        "tn": ("negatives", 0),
        "fp": ("negatives", 1),
        "fn": ("positives", 0),
        "tp": ("positives", 1),
    }
    return [
        F.sum(when(col("prediction") == predicted, col(count_col)).otherwise(0)).alias(
            cell
        )
        for cell, (count_col, predicted) in cell_specs.items()
    ]


def compute_confusion_counts(
    outcomes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn`` and ``tp`` per group, ignoring predictions other than 0 or 1."""
    return (
        outcomes.where(col("prediction").isin(0, 1))
        .groupBy(*group_cols)
        .agg(*_confusion_aggregates())
    )


def unpivot_confusion_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot confusion counts to four ``(actual, predicted, row_count)`` rows per group."""
    cells = counts.select(
        *group_cols, posexplode(array(*CONFUSION_COLUMNS)).alias("cell", "row_count")
    )
    cell = col("cell")
    return cells.select(
        *group_cols,
        shiftright(cell, 1).alias("actual"),
        (cell % 2).alias("predicted"),
        "row_count"
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the five ``RATE_COLUMNS`` to confusion counts; a rate with a zero denominator is 0."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    return counts.withColumns(
        {
            "accuracy": _safe_divide(tp + tn, tp + tn + fp + fn),
            "precision_score": _safe_divide(tp, tp + fp),
            "recall": _safe_divide(tp, tp + fn),
            "f1": _safe_divide(2 * tp, 2 * tp + fp + fn),
            "specificity": _safe_divide(tn, tn + fp),
        }
    )


def compute_binary_metrics(
    outcomes: DataFrame, group_cols: Sequence[str], small_groups: bool = False
) -> DataFrame:
    """Compute ``row_count``, confusion counts, rates and ``auc`` per group.

    The AUC is the exact fraction of positive-negative pairs with finite scores in which the positive
    scores higher, with ties counted as half; it is null if there are no such pairs. Outcomes are aggregated
    by score and range-partitioned. Pairs are counted within each range and then across ranges, so no single
    task sorts all of a model's scores. If every group is known to be bounded in size, set ``small_groups``
    to compute everything with a single shuffle.
    """
    if small_groups:
        outcomes = outcomes.repartition(
            outcomes.sparkSession.sparkContext.defaultParallelism, *group_cols
        )
    negatives = col("negatives")
    positives = col("positives")
    has_score = col("score").isNotNull()
    by_score = (
        outcomes.where(col("prediction").isin(0, 1))
        .groupBy(*group_cols, finite_or_null(col("score")).alias("score"))
        .agg(*_confusion_aggregates())
        .withColumns(
            {
                "negatives": when(has_score, col("tn") + col("fp")).otherwise(0),
                "positives": when(has_score, col("fn") + col("tp")).otherwise(0),
            }
        )
    )
    bucketed = (
        by_score.withColumn(RANGE, lit(0))
        if small_groups
        else with_range(by_score, group_cols, ["score"])
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in (*CONFUSION_COLUMNS, "negatives", "positives")
    ]
    by_range = (
        bucketed.withColumn(
            "below", sum_before(negatives, [*group_cols, RANGE], ["score"])
        )
        .groupBy(*group_cols, RANGE)
        .agg(
            *totals,
            F.sum(_count_pairs(positives, 2 * col("below") + negatives)).alias(
                "half_wins"
            )
        )
    )
    by_group = (
        by_range.withColumn("below", sum_before(negatives, group_cols, [RANGE]))
        .groupBy(*group_cols)
        .agg(
            *totals,
            F.sum(col("half_wins") + _count_pairs(positives, 2 * col("below"))).alias(
                "half_wins"
            )
        )
    )
    auc = try_divide(
        col("half_wins").cast("double"),
        _count_pairs(positives, 2 * negatives).cast("double"),
    )
    row_count = sum(map(col, CONFUSION_COLUMNS)).alias("row_count")
    return with_rates(by_group).select(
        *group_cols, row_count, *CONFUSION_COLUMNS, *RATE_COLUMNS, auc.alias("auc")
    )


def build_classification_report(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support from confusion counts, plus macro and weighted averages."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    total = tn + fp + fn + tp

    def compute_class_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "precision_score": _safe_divide(true_pos, true_pos + false_pos),
            "recall": _safe_divide(true_pos, true_pos + false_neg),
            "f1": _safe_divide(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    def build_row(name: str, metrics: dict[str, Column], support: Column) -> Column:
        metric_cols = (value.alias(key) for key, value in metrics.items())
        return struct(
            lit(name).alias("report_line"), *metric_cols, support.alias("support")
        )

    neg = compute_class_metrics(tn, fn, fp)
    pos = compute_class_metrics(tp, fp, fn)
    report_rows = array(
        build_row("0", neg, tn + fp),
        build_row("1", pos, tp + fn),
        build_row("macro", {key: (neg[key] + pos[key]) / 2 for key in pos}, total),
        build_row(
            "weighted",
            {
                key: _safe_divide(neg[key] * (tn + fp) + pos[key] * (tp + fn), total)
                for key in pos
            },
            total,
        ),
    )
    return counts.select(
        *group_cols, inline(report_rows), _safe_divide(tn + tp, total).alias("accuracy")
    )


def is_best(
    metric_col: str, precedence: Sequence[str], group_cols: Sequence[str] = ()
) -> Column:
    """Flag the model with the highest non-null metric, breaking ties by ``precedence`` and then ``model_name``."""
    priority = nullif(array_position(array_of(precedence), col("model_name")), lit(0))
    window = Window.partitionBy(*group_cols).orderBy(
        desc_nulls_last(metric_col), asc_nulls_last(priority), "model_name"
    )
    return (row_number().over(window) == 1) & col(metric_col).isNotNull()


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Return per-model metrics with a ``display_name`` and an ``auc_rank``; models with a null AUC rank last."""
    ranked = with_rank(metrics, "auc_rank", [desc_nulls_last("auc"), "model_name"])
    display_col = display_name("model_name").alias("display_name")
    return ranked.select(
        "model_name", display_col, *CONFUSION_COLUMNS, *RATE_COLUMNS, "auc", "auc_rank"
    )


def unpivot_metrics(metrics: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Unpivot per-model metrics to ``(model_name, metric, metric_value, is_best)`` rows."""
    metric_cols = [col(column).alias(name) for name, column in METRIC_COLUMNS.items()]
    unpivoted = metrics.unpivot("model_name", metric_cols, "metric", "metric_value")
    return unpivoted.withColumn(
        "is_best", is_best("metric_value", precedence, ["metric"])
    )
