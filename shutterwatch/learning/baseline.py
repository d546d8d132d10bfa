"""Baseline for model comparison: predict the mean training label of each category."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from shutterwatch.evaluation.metrics import compute_binary_metrics
from shutterwatch.features.dataset import SPLIT
from shutterwatch.functions.periods import TRAIN
from shutterwatch.runtime.checkpoints import materialize


def evaluate_category_baseline(df: DataFrame, category_col: str) -> DataFrame:
    """Return one row with the baseline's ``train_rows``, ``test_rows``, ``test_active``, ``accuracy`` and ``auc``.

    Null and unseen categories fall back to the global training mean. All test rows in a category get the
    same score, so a single aggregation is enough and no join back to the input is needed.
    """
    is_train = col(SPLIT) == TRAIN
    is_positive = col("label") == 1
    conditions = {
        "trained": is_train,
        "trained_positives": is_train & is_positive,
        "negatives": ~is_train & ~is_positive,
        "positives": ~is_train & is_positive,
    }
    counts_df = materialize(
        df.groupBy(category_col).agg(
            *(count_if(cond).alias(name) for name, cond in conditions.items())
        )
    )
    train_count, train_positives, negatives, positives = (
        total or 0 for total in counts_df.groupBy().sum(*conditions).first()
    )

    category_mean = when(
        col(category_col).isNotNull(), try_divide("trained_positives", "trained")
    )
    score = coalesce(category_mean, lit(train_positives / max(train_count, 1)))
    scored_df = counts_df.withColumns(
        {"score": score, "prediction": (score > 0.5).cast("int")}
    )

    def metric_or_null(name: str) -> Column:
        return when(
            lit(train_count > 0 and negatives + positives > 0), col(name)
        ).alias(name)

    row_counts = {
        "train_rows": train_count,
        "test_rows": negatives + positives,
        "test_active": positives,
    }
    return compute_binary_metrics(scored_df, []).select(
        *(lit(count).cast("long").alias(name) for name, count in row_counts.items()),
        metric_or_null("accuracy"),
        metric_or_null("auc"),
    )
