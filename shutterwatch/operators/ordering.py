"""Ranks and running totals that avoid moving a whole group into one task.

Rows are range-partitioned by their sort order. Each partition is processed independently, and the
totals of the preceding partitions are then added as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shutterwatch.runtime.checkpoints import materialize

RANGE = "_range"


def with_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_range``, a roughly balanced range partition id that is non-decreasing in ``order_by`` within a group."""
    return df.repartitionByRange(*by, *order_by).withColumn(RANGE, spark_partition_id())


def sum_before(
    value: Column | str, by: Sequence[Column | str], order_by: Sequence[Column | str]
) -> Column:
    """Return the sum of ``value`` over the preceding rows of the window, or 0 for the first row."""
    window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each named expression in ``totals``.

    The ``overall`` struct holds the same sums over the whole group. ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize to give both uses below the same partition assignment.
    partitioned = materialize(with_range(df, by, order_by)).withColumn(
        "_part", struct(*by, RANGE)
    )
    offsets = (
        partitioned.groupBy("_part", *by, RANGE)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            "_part",
            struct(
                *(sum_before(name, by, [RANGE]).alias(name) for name in totals)
            ).alias("_offset"),
            struct(
                *(
                    F.sum(name).over(Window.partitionBy(*by)).alias(name)
                    for name in totals
                )
            ).alias("overall"),
        )
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.sum(value).over(window) + col("_offset")[name]
        for name, value in totals.items()
    }
    return (
        partitioned.join(offsets, "_part")
        .withColumns(running_sums)
        .drop("_part", "_offset", RANGE)
    )


def with_rank(
    summary: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank a small summary (one row per model or feature) from 1. Use :func:`running_totals` for large tables."""
    return summary.withColumn(
        name, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_k(
    df: DataFrame, k: int, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``k`` rows of a DataFrame of any size, with a 1-based rank in the column ``name``."""
    return with_rank(df.orderBy(*order_by).limit(k), name, order_by)
