"""Preserve exact source column names (headers), even when they would collide in Spark.

Spark resolves names case-insensitively, but source files may contain both ``Fecha_Reporte`` and ``fecha_reporte``, or a
column with the same name as one that a job adds. Such a column gets a unique physical name and stores its header in
column metadata, which survives projections, checkpoints and table writes. Rules, layouts, features and reports refer to
columns by header.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField

from shutterwatch.functions.expressions import named

_HEADER_KEY = "header"


def header_of(column: StructField) -> str:
    """Return the column's original name in the source data."""
    return column.metadata.get(_HEADER_KEY, column.name)


def _fold_case(name: str) -> str:
    return name.upper().lower()


@dataclass(frozen=True)
class Headers:
    """Mapping from headers to physical column names. Headers not in ``renamed`` map to themselves."""

    renamed: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame) -> "Headers":
        """Read the header mapping from a DataFrame's column metadata."""
        return cls(
            {
                header_of(column): column.name
                for column in df.schema
                if header_of(column) != column.name
            }
        )

    @classmethod
    def assign(cls, headers: Iterable[str], reserved: Iterable[str] = ()) -> "Headers":
        """Append underscores to each header that is empty or collides with a ``reserved`` or earlier name.

        Appending headers never changes earlier physical names, so columns can be added to a stored table.
        """
        used_names = {"", *map(_fold_case, reserved)}
        renamed = {}
        for header in headers:
            name = header
            while _fold_case(name) in used_names:
                name = renamed[header] = f"{name}_"
            used_names.add(_fold_case(name))
        return cls(renamed)

    def physical(self, header: str) -> str:
        """Return the physical Spark column name for ``header``."""
        return self.renamed.get(header, header)

    def column(self, header: str) -> Column:
        """Return the column for ``header``."""
        return named(self.physical(header))

    def label(self, expr: Column, header: str) -> Column:
        """Alias ``expr`` to the physical name for ``header``, storing the header in metadata if it was renamed."""
        return expr.alias(
            self.physical(header),
            metadata={_HEADER_KEY: header} if header in self.renamed else {},
        )


def rename_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Rename existing columns that collide with the new column ``names``, preserving their headers."""
    if not (mapping := Headers.assign(df.columns, names)).renamed:
        return df
    return df.select(
        [
            named(col.name).alias(
                mapping.physical(col.name), metadata={_HEADER_KEY: header_of(col)}
            )
            for col in df.schema
        ]
    )


def restore_header_names(df: DataFrame) -> DataFrame:
    """Rename columns back to their headers, for case-sensitive consumers such as pandas and Arrow."""
    return df.toDF(*map(header_of, df.schema))
