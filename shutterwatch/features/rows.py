"""A compact DataFrame representation of feature vectors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from shutterwatch.operators.joins import lookup_join
from shutterwatch.operators.sampling import ShuffledRows
from shutterwatch.runtime.checkpoints import materialize

PROFILE = "profile"


def build_profile(fields: Sequence[Column]) -> Column:
    """Pack columns into a struct with fields named ``_0``, ``_1`` and so on."""
    return struct(*(field.alias(f"_{i}") for i, field in enumerate(fields or [lit(0)])))


def weighted_mean(value: Column) -> Column:
    """Compute the mean over all rows from distinct vectors whose ``weight`` is their row count."""
    return F.sum(col("weight") * value) / F.sum("weight")


@dataclass(frozen=True)
class FeatureRows:
    """A DataFrame with a ``profile`` struct column, and one SQL expression over that struct per feature.

    A profile stores numeric values and category codes, whereas the full vector has an entry per level.
    Grouping and joining by profile is about ten times cheaper than by array, so vectors are
    expanded only after deduplication.
    """

    frame: DataFrame
    names: list[str]
    terms: list[str]

    @classmethod
    def from_arrays(
        cls, df: DataFrame, names: Sequence[str] | None = None, column: str = "features"
    ) -> "FeatureRows":
        """Build feature rows from an array column. Features are numbered if ``names`` is omitted."""
        if names is None:
            size_row = df.select(F.size(column)).first()
            names = [f"feature_{i}" for i in range(size_row[0] if size_row else 0)]
        rows = cls(df, list(names), [f"`{column}`[{i}]" for i in range(len(names))])
        return rows._with_profile(range(len(names))).map(
            lambda profile_df: profile_df.drop(column)
        )

    def _with_profile(self, indices: Sequence[int]) -> "FeatureRows":
        profile = build_profile([expr(f"double({self.terms[i]})") for i in indices])
        terms = [f"{PROFILE}._{i}" for i in range(len(indices))]
        return FeatureRows(
            self.frame.withColumn(PROFILE, profile),
            [self.names[i] for i in indices],
            terms,
        )

    def keep(self, names: Sequence[str]) -> "FeatureRows":
        """Select the named features. Rows that differ only in dropped features get the same profile."""
        return self._with_profile([self.names.index(name) for name in names])

    def map(self, step: Callable[[DataFrame], DataFrame]) -> "FeatureRows":
        """Apply a DataFrame transformation, which must leave the profiles unchanged."""
        return replace(self, frame=step(self.frame))

    def where(self, condition: Column) -> "FeatureRows":
        """Filter rows by a condition."""
        return self.map(lambda df: df.where(condition))

    def sample(
        self, size: int, seed: int, stratify_by: str | None = None
    ) -> "FeatureRows":
        """Draw a reproducible sample for experiments: exactly ``size`` rows, or all rows if there are fewer."""
        return self.map(
            lambda df: ShuffledRows(df, "row_id", seed, stratify_by).sample(size)
        )

    @property
    def vector(self) -> Column:
        """The expression that expands a row's profile into its feature array."""
        return expr(f"CAST(array({', '.join(self.terms)}) AS array<double>)")

    def expanded(self, column: str = "features") -> DataFrame:
        """Return the DataFrame with the profile replaced by a feature array column."""
        return self.frame.withColumn(column, self.vector).drop(PROFILE)

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Group by ``profile``, compute the aggregates and add the ``features`` array."""
        return (
            self.frame.groupBy(PROFILE)
            .agg(*aggregates)
            .withColumn("features", self.vector)
        )

    def distinct(self) -> DataFrame:
        """Return the distinct ``profile`` values with their ``features``."""
        return self.frame.select(PROFILE).distinct().withColumn("features", self.vector)

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Join ``results_df`` to the rows on ``profile``."""
        salt_by = (
            "row_id" if "row_id" in self.frame.columns else struct(*self.frame.columns)
        )
        return lookup_join(self.frame, results_df, [PROFILE], salt_by)

    def per_vector(self, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``step``, such as a model's ``transform``, to the distinct vectors and join the results back."""
        return self.attach(step(materialize(self.distinct())).drop("features"))

    def first_of_each(self, k: int, *group_cols: str) -> "FeatureRows":
        """Keep the ``k`` rows with the lowest ``row_id`` for each combination of profile and ``group_cols``.

        Spark also applies the limit before the shuffle, so even a heavily skewed profile shuffles only
        ``k`` rows per partition.
        """
        row_number = F.row_number().over(
            Window.partitionBy(PROFILE, *group_cols).orderBy("row_id")
        )
        return self.map(
            lambda df: df.withColumn("_at", row_number)
            .where(col("_at") <= k)
            .drop("_at")
        )
