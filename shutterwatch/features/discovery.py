"""Automatic feature discovery: all non-leaking numeric columns and the known categorical columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count_if
from pyspark.sql.types import FractionalType, StringType, StructField

from shutterwatch import census
from shutterwatch.features.encoding import learn_levels
from shutterwatch.functions.expressions import named
from shutterwatch.functions.numbers import finite_or_null
from shutterwatch.operators.headers import header_of
from shutterwatch.runtime.concurrency import run_concurrently

ENCODED, NUMERIC = "encoded", "numeric"


class ColumnAssessment(NamedTuple):
    """A column's classification, resulting feature count, and number of null or non-finite values."""

    column_name: str
    verdict: str
    feature_count: int
    missing_rows: int


def classify_column(field: StructField) -> str:
    """Return ``numeric`` if the column is directly usable as a feature, otherwise the first exclusion reason."""
    header = header_of(field)
    if header in census.LEAKY_COLUMNS:
        return "listed"
    if header.startswith(census.LEAKY_PREFIXES):
        return "prefix"
    if census.DISTRICT_SUBSTRING in header.lower():
        return "district"
    return "text" if isinstance(field.dataType, StringType) else NUMERIC


def assess_columns(
    panel: DataFrame,
    categories: Sequence[str] = census.CATEGORICAL_COLUMNS,
    max_levels: int = census.MAX_LEVELS,
) -> list[ColumnAssessment]:
    """Assess every column. String columns in ``categories`` with at most ``max_levels`` levels are ``encoded``."""

    def count_missing() -> Sequence[int]:
        values = (
            (
                finite_or_null(named(field.name))
                if isinstance(field.dataType, FractionalType)
                else named(field.name)
            )
            for field in panel.schema
        )
        return panel.agg(
            array(*(count_if(value.isNull()) for value in values))
        ).first()[0]

    fields = {header_of(field): field for field in panel.schema}
    categorical = [
        name
        for name, field in fields.items()
        if name in categories and isinstance(field.dataType, StringType)
    ]
    levels, missing_counts = run_concurrently(
        panel.sparkSession,
        lambda: learn_levels(panel, categorical, max_levels),
        count_missing,
    )
    return [
        (
            ColumnAssessment(name, ENCODED, len(levels[name][1:]), missing_count)
            if name in levels
            else ColumnAssessment(
                name,
                classify_column(field),
                int(classify_column(field) == NUMERIC),
                missing_count,
            )
        )
        for (name, field), missing_count in zip(
            fields.items(), missing_counts, strict=True
        )
    ]
