"""Deduplicate a manually maintained indicator sheet into a dimension table with unique join keys."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shutterwatch.functions.numbers import finite_or_null
from shutterwatch.operators.columns import all_not_null


def reconcile_indicators(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per fully non-null key, with ``source_rows`` and ``has_conflict``.

    A measure is null unless the key has exactly one distinct finite value for it; choosing between
    conflicting values could propagate a wrong one to every record in the area.
    """
    ranges = {
        name: (F.min(finite_or_null(col(name))), F.max(finite_or_null(col(name))))
        for name in measures
    }
    has_conflict = reduce(
        operator.or_, (~low.eqNullSafe(high) for low, high in ranges.values())
    )
    return (
        df.where(all_not_null(keys))
        .groupBy(*keys)
        .agg(
            *(
                when(low == high, low).alias(name)
                for name, (low, high) in ranges.items()
            ),
            count("*").alias("source_rows"),
            has_conflict.alias("has_conflict"),
        )
    )
