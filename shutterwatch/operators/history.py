"""Track entities and groups across periods."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lag,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

HISTORY_COLUMNS = ("months_seen", "active_share", "open_streak")


def latest_records(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last record by ``order_by``. Partial aggregation shuffles one row per group and task."""
    latest = max_by(struct(*df.columns), struct(*order_by)).alias("latest")
    return df.groupBy(*by).agg(latest).select("latest.*")


def with_history(
    monthly_df: DataFrame, entity: str, month: Column, active: Column, horizon: int
) -> DataFrame:
    """Add the ``HISTORY_COLUMNS`` as of each row, and ``later``: the 0/1 ``active`` exactly ``horizon`` months ahead.

    Expects one row per entity and ``month``, a calendar month index. The history columns hold the entity's running row
    count, its share of active rows and the number of rows since its last inactive one. Gaps do not reset the streak.
    """
    window = Window.partitionBy(entity).orderBy(month)
    count_col, share_col, streak_col = HISTORY_COLUMNS
    metrics = {
        count_col: row_number().over(window),
        share_col: avg(active).over(window),
        "later": F.max(active).over(window.rangeBetween(horizon, horizon)),
    }
    last_inactive = F.max(when(active == 0, col(count_col))).over(window)
    return monthly_df.withColumns(metrics).withColumn(
        streak_col, col(count_col) - zeroifnull(last_inactive)
    )


def count_transitions(
    df: DataFrame, entity: str, period: str, is_active: Column
) -> DataFrame:
    """Count ``entities``, ``active``, ``closures``, ``reopenings`` and ``first_seen`` per period.

    An entity is active in a period if any of its records is, and is compared with its own most recent
    earlier period. Records are aggregated per period first, so even a heavily skewed entity contributes
    only one row per period to the window.
    """
    states = (
        df.withColumn("now", is_active)
        .groupBy(entity, period)
        .agg(bool_or("now").alias("now"))
    )
    current, previous = col("now"), col("before")
    return (
        states.withColumn(
            "before", lag(current).over(Window.partitionBy(entity).orderBy(period))
        )
        .groupBy(period)
        .agg(
            count("*").alias("entities"),
            count_if(current).alias("active"),
            count_if(previous & ~current).alias("closures"),
            count_if(~previous & current).alias("reopenings"),
            count_if(previous.isNull()).alias("first_seen"),
        )
    )


def previous_year_value(value: str, by: Sequence[str], year: str) -> Column:
    """Return the previous year's value, or null if that year is missing. Expects one row per group and year."""
    window = Window.partitionBy(*by).orderBy(year)
    return when(lag(year).over(window) == col(year) - 1, lag(value).over(window))
