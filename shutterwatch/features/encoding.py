"""Assemble numeric columns and one-hot encoded categories into a single feature array."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    concat,
    lit,
    when,
)

from shutterwatch.features.rows import PROFILE, FeatureRows, build_profile
from shutterwatch.functions.expressions import array_of
from shutterwatch.operators.headers import Headers, header_of
from shutterwatch.operators.profiling import stack_values
from shutterwatch.sources.stages import StoredStage


def learn_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code point order.

    Columns with more than ``max_levels`` values are omitted. Detecting this only requires
    collecting ``max_levels + 1`` values per column.
    """
    levels: dict[str, list[str]] = {column: [] for column in columns}
    if levels:
        row_number = F.row_number().over(
            Window.partitionBy("column_name").orderBy("value")
        )
        headers = dict(zip(map(Headers.of(df).physical, columns), columns, strict=True))
        ranked_df = (
            stack_values(df, list(headers))
            .distinct()
            .withColumn("position", row_number)
        )
        for row in ranked_df.where(F.col("position") <= max_levels + 1).collect():
            levels[headers[row.column_name]].append(row.value)
    return {
        column: sorted(values)
        for column, values in levels.items()
        if len(values) <= max_levels
    }


class Feature(NamedTuple):
    """A numeric column, an indicator for one category ``level``, or a constant 0 if ``column`` is None."""

    name: str
    column: str | None = None
    level: str | None = None

    @classmethod
    def parse(
        cls, name: str, numeric: Sequence[str], categories: Sequence[str]
    ) -> "Feature":
        """Parse a feature name. Indicator names have the form ``<column>_<level>``."""
        if name in numeric:
            return cls(name, name)
        for column in categories:
            if name.startswith(f"{column}_"):
                return cls(name, column, name.removeprefix(f"{column}_"))
        return cls(name)


def _encode_level(value: Column, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``levels``, or 0 for null and unknown values."""
    return coalesce(array_position(array_of(levels), value), lit(0))


def encode_features(df: DataFrame, features: Sequence[Feature]) -> FeatureRows:
    """Encode the given features. All indicators of a column share one category code in the profile."""
    levels = {feature.column: [] for feature in features if feature.column is not None}
    terms = []
    for _, column, level in features:
        if column is None:
            terms.append("0D")
            continue
        term = f"{PROFILE}._{list(levels).index(column)}"
        if level is not None:
            levels[column].append(level)
            term = f"double({term} = {len(levels[column])})"
        terms.append(term)
    inputs = zip(map(Headers.of(df).column, levels), levels.values(), strict=True)
    fields = [
        _encode_level(col, col_levels) if col_levels else col.cast("double")
        for col, col_levels in inputs
    ]
    return FeatureRows(
        df.withColumn(PROFILE, build_profile(fields)),
        [feature.name for feature in features],
        terms,
    )


@dataclass(eq=False)
class FeatureEncoderModel(StoredStage, Model):
    """Assembles the numeric columns followed by one-hot indicators, dropping each column's first level.

    Nulls, the first level and unseen values encode as all zeros, so every input gets the same feature set.
    """

    numeric: list[str]
    levels: dict[str, list[str]]
    output_col: str = "raw"

    @property
    def features(self) -> list[Feature]:
        """All features, in order."""
        encoded_levels = (
            (column, level)
            for column, levels in self.levels.items()
            for level in levels[1:]
        )
        indicators = (
            Feature(f"{column}_{level}", column, level)
            for column, level in encoded_levels
        )
        return [*(Feature(name, name) for name in self.numeric), *indicators]

    def encode(self, df: DataFrame) -> FeatureRows:
        """Encode the same features as ``transform``, as compact :class:`FeatureRows`."""
        return encode_features(df, self.features)

    def hot_names(self, headers: Headers = Headers()) -> Column:
        """Return an array with the names of the indicators set to 1 in each row."""
        active_names = [
            when(
                _encode_level(headers.column(name), levels[1:]) > 0,
                concat(lit(f"{name}_"), headers.column(name)),
            )
            for name, levels in self.levels.items()
        ]
        return array_compact(array(*active_names).cast("array<string>"))

    def has_unseen(self, headers: Headers = Headers()) -> Column:
        """Check whether any encoded column has a non-null value that was not seen during fitting."""
        inputs = zip(
            map(headers.column, self.levels), self.levels.values(), strict=True
        )
        unseen_flags = (
            col.isNotNull() & ~col.isin(col_levels) for col, col_levels in inputs
        )
        return reduce(operator.or_, unseen_flags, lit(False))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode(dataset).expanded(self.output_col)


@dataclass(eq=False)
class FeatureEncoder(StoredStage, Estimator):
    """Learns the levels of ``categories``, skipping columns that are missing or exceed ``max_levels``."""

    numeric: Sequence[str]
    categories: Sequence[str]
    max_levels: int = 30
    output_col: str = "raw"

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        headers = set(map(header_of, dataset.schema))
        levels = learn_levels(
            dataset,
            [name for name in self.categories if name in headers],
            self.max_levels,
        )
        return FeatureEncoderModel(list(self.numeric), levels, self.output_col)
