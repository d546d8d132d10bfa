"""Donor imputation: fill a record's missing fields from another record of the same entity.

A record is complete if none of the fields is null. An entity's donor is its complete record with
the lowest order value across the whole table. An incomplete record takes all fields from
the donor, so that they stay consistent with each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct, when

from shutterwatch.operators.columns import all_not_null
from shutterwatch.operators.joins import lookup_join

DONOR = "donor"
DONOR_ID = "donor_row_id"


@dataclass(frozen=True)
class DonorFill:
    """Donor imputer configured with an entity key, the fields to fill and a unique ordering column."""

    entity: str
    fields: Sequence[str]
    order: str

    @property
    def is_complete(self) -> Column:
        """True for records in which none of the fields is null."""
        return all_not_null(self.fields)

    def _variants(self, df: DataFrame) -> DataFrame:
        """Return each entity's distinct combinations of field values, with the lowest order value of each.

        This hash aggregation reduces an entity's monthly records to a row or two; selecting a whole
        record directly from the table would require a sort.
        """
        keyed_df = df.where(col(self.entity).isNotNull())
        return keyed_df.groupBy(self.entity, *self.fields).agg(
            F.min(self.order).alias(self.order)
        )

    def _first_complete(self) -> Column:
        return F.min(when(self.is_complete, struct(self.order, *self.fields))).alias(
            DONOR
        )

    def donors(self, df: DataFrame) -> DataFrame:
        """Return one row per entity with a donor: the entity key and a struct of the donor's order and fields."""
        return (
            self._variants(df.where(self.is_complete))
            .groupBy(self.entity)
            .agg(self._first_complete())
        )

    def _needed_donors(self, df: DataFrame) -> DataFrame:
        """Like :meth:`donors`, but only for entities with incomplete records."""
        grouped = self._variants(df).groupBy(self.entity)
        candidates = grouped.agg(
            self._first_complete(), bool_or(~self.is_complete).alias("has_gap")
        )
        return candidates.where(col("has_gap") & col(DONOR).isNotNull()).drop("has_gap")

    def take_donor(self, df: DataFrame) -> DataFrame:
        """Overwrite the fields from the donor struct where present, and store its order value in ``donor_row_id``."""
        donor = col(DONOR)
        imputed = {name: coalesce(donor[name], col(name)) for name in self.fields}
        return df.withColumns({**imputed, DONOR_ID: donor[self.order]}).drop(DONOR)

    def apply(self, df: DataFrame, donors: DataFrame | None = None) -> DataFrame:
        """Impute incomplete records from ``donors``, which defaults to the donors found in ``df``.

        Complete records and records without an entity or a donor are unchanged and never shuffled.
        """
        donors = self._needed_donors(df) if donors is None else donors
        keyed_df = df.withColumn("_wants", when(~self.is_complete, col(self.entity)))
        joined = lookup_join(
            keyed_df,
            donors.withColumnRenamed(self.entity, "_wants"),
            ["_wants"],
            self.order,
        )
        return self.take_donor(joined.drop("_wants"))

    def status(self) -> Column:
        """Classify each row returned by :meth:`apply` as ``filled``, ``complete`` or ``no_donor``."""
        return (
            when(col(DONOR_ID).isNotNull(), "filled")
            .when(self.is_complete, "complete")
            .otherwise("no_donor")
        )
