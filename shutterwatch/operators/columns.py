"""Column validation and projection helpers."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from shutterwatch.functions.expressions import named
from shutterwatch.operators.headers import header_of


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, required: Iterable[str], description: str = "The table"
) -> DataFrame:
    """Return ``df`` if it has all required headers; otherwise raise an error listing the missing ones."""
    headers = set(map(header_of, df.schema))
    missing = [name for name in required if name not in headers]
    if missing:
        raise MissingColumnsError(
            f"{description} lacks the required columns: {', '.join(missing)}"
        )
    return df


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the names that exist as columns in ``df``."""
    return [name for name in names if name in df.columns]


def has_columns(df: DataFrame, *names: str) -> bool:
    """Return whether ``df`` has all of the given columns."""
    return set(names) <= set(df.columns)


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the given columns is null."""
    return reduce(operator.and_, (named(name).isNotNull() for name in names), lit(True))


def lower_case_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lower case."""
    return df.toDF(*(name.lower() for name in df.columns))


def map_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``func`` to each named column that exists in ``df``."""
    return df.withColumns(
        {name: func(named(name)) for name in existing_columns(df, names)}
    )


def coalesce_alias_columns(
    df: DataFrame, primary: str, aliases: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``primary`` from columns that hold the same field under another name, then drop those aliases."""
    sources = existing_columns(df, [primary, *aliases])
    if not sources:
        return df
    return df.withColumn(primary, coalesce(*map(named, sources))).drop(*aliases)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
