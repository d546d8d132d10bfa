"""The modelling dataset: a panel's usable rows as feature vectors, split by time."""

import logging
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from shutterwatch import census
from shutterwatch.features.discovery import NUMERIC, classify_column
from shutterwatch.features.encoding import Feature, FeatureEncoder, encode_features
from shutterwatch.features.rows import PROFILE, FeatureRows
from shutterwatch.features.scaling import Standardizer, StandardizerModel
from shutterwatch.functions.expressions import named
from shutterwatch.functions.numbers import is_finite
from shutterwatch.functions.periods import TEST, TRAIN, assign_time_split
from shutterwatch.operators.columns import require_columns
from shutterwatch.operators.headers import (
    Headers,
    header_of,
    rename_conflicting_columns,
)
from shutterwatch.runtime.checkpoints import materialize

log = logging.getLogger(__name__)

SPLIT = "split_name"
# Duplicates the split as a simple comparison on the period to allow predicate pushdown.
IS_TEST = "is_test"

_ADDED_COLUMNS = (PROFILE, SPLIT, IS_TEST)


def in_split(split: str) -> Column:
    """Return the filter condition for the train or test split."""
    return {TRAIN: ~col(IS_TEST), TEST: col(IS_TEST)}[split]


@dataclass(frozen=True)
class PanelLayout:
    """Column roles for a panel, by exact header. Only ``numeric`` and ``categories`` are used as features."""

    row_id: str = census.ROW_ID
    label: str = census.LABEL
    period: str = census.PERIOD
    numeric: Sequence[str] = census.INDICATORS
    categories: Sequence[str] = census.CATEGORICAL_COLUMNS
    max_levels: int = census.MAX_LEVELS
    first_test_period: int = census.FIRST_TEST_PERIOD
    headers: Headers = Headers()

    def bound_to(self, panel: DataFrame) -> "PanelLayout":
        """Return a copy that resolves headers to the panel's physical column names."""
        return replace(self, headers=Headers.of(panel))

    def with_all_numeric(self, panel: DataFrame) -> "PanelLayout":
        """Use every numeric column as a feature, except the label and ID, location and date columns."""
        # Match case-insensitively so the exclusions also apply to panels with lower-cased column names.
        excluded = {
            name.lower()
            for name in (
                self.row_id,
                self.label,
                self.period,
                census.YEAR,
                *census.LEAKY_COLUMNS,
            )
        }
        numeric_headers = (
            header_of(field)
            for field in panel.schema
            if classify_column(field) == NUMERIC
        )
        return replace(
            self,
            numeric=tuple(
                header for header in numeric_headers if header.lower() not in excluded
            ),
        )

    def check(self, panel: DataFrame) -> DataFrame:
        """Validate that the label, numeric feature and period columns exist, and return the panel."""
        return require_columns(
            panel, [self.label, *self.numeric, self.period], "The panel"
        )

    @property
    def split(self) -> Column:
        """The row's split: ``train``, ``test`` or null."""
        return assign_time_split(
            self.headers.column(self.period), self.first_test_period
        )

    @property
    def has_label(self) -> Column:
        """True where the label is 0 or 1."""
        return self.headers.column(self.label).isin(0, 1)

    @property
    def has_numbers(self) -> Column:
        """True where all numeric features are finite, the only requirement for scoring."""
        values = map(self.headers.column, self.numeric)
        return reduce(
            operator.and_,
            (is_finite(value.cast("double")) for value in values),
            lit(True),
        )

    @property
    def is_usable(self) -> Column:
        """True for rows that are valid for training or testing."""
        return (
            self.headers.column(self.period).isNotNull()
            & self.has_label
            & self.has_numbers
        )

    def encoder(self) -> FeatureEncoder:
        """Create an unfitted feature encoder for this layout."""
        return FeatureEncoder(self.numeric, self.categories, self.max_levels)

    def with_split(self, panel: DataFrame) -> DataFrame:
        """Add ``split_name`` and ``is_test``; both are null if the period is null."""
        layout = self.bound_to(panel)
        is_test = layout.headers.column(self.period) >= self.first_test_period
        return panel.withColumns({SPLIT: layout.split, IS_TEST: is_test})

    def usable_rows(self, panel: DataFrame, *columns: Column | str) -> DataFrame:
        """Filter to usable rows and select ``row_id``, the split columns, ``label`` and ``columns``."""
        layout = self.bound_to(self.check(panel))
        row_id = named(self.row_id).cast("long").alias("row_id")
        label = layout.headers.column(self.label).cast("int").alias("label")
        return self.with_split(panel.where(layout.is_usable)).select(
            row_id, SPLIT, IS_TEST, label, *columns
        )

    def encode(self, panel: DataFrame, *columns: Column | str) -> FeatureRows:
        """Encode all features of the usable rows, without scaling.

        Category levels are learned from the whole panel. This does not use the label, and a level that
        first appears in the test period becomes a feature that is constant in training.
        """
        encoded = (
            self.encoder()
            .fit(self.check(panel))
            .encode(rename_conflicting_columns(panel, *_ADDED_COLUMNS))
        )
        return encoded.map(lambda df: self.usable_rows(df, PROFILE, *columns))

    def with_features(self, df: DataFrame, names: Sequence[str]) -> FeatureRows:
        """Encode all rows using a saved model's feature names, without scaling. Unknown features are set to 0."""
        return encode_features(
            df, [Feature.parse(name, self.numeric, self.categories) for name in names]
        )

    def split_with_features(
        self, panel: DataFrame, names: Sequence[str], split: str
    ) -> FeatureRows:
        """Apply :meth:`with_features` and filter to the usable rows of one split."""
        return (
            self.with_features(panel, names)
            .map(lambda df: self.usable_rows(df, PROFILE))
            .where(in_split(split))
        )


@dataclass(frozen=True)
class Dataset:
    """Rows of ``row_id``, ``split_name`` and ``label`` with their ``raw`` features, and the fitted scaler.

    When built by :meth:`prepare`, ``unusable`` holds the ``row_id`` of each excluded panel row.
    """

    raw: FeatureRows
    scaler: StandardizerModel
    unusable: DataFrame | None = None

    @classmethod
    def prepare(
        cls, panel: DataFrame, layout: PanelLayout = PanelLayout()
    ) -> "Dataset":
        """Encode the panel's usable rows and standardise them using training-period statistics.

        The panel is scanned twice, for category levels and for rows. Later steps read a compact materialised copy.
        """
        panel = rename_conflicting_columns(layout.check(panel), *_ADDED_COLUMNS)
        layout, encoded = layout.bound_to(panel), layout.encoder().fit(panel).encode(
            panel
        )
        label = when(
            layout.is_usable, layout.headers.column(layout.label).cast("int")
        ).alias("label")
        columns = [
            named(layout.row_id).cast("long").alias("row_id"),
            SPLIT,
            IS_TEST,
            label,
            PROFILE,
        ]
        rows = encoded.map(
            lambda df: materialize(layout.with_split(df).select(columns))
        )
        dataset = cls.standardize(rows.where(col("label").isNotNull()))
        return replace(
            dataset, unusable=rows.frame.where(col("label").isNull()).select("row_id")
        )

    @classmethod
    def standardize(cls, encoded: FeatureRows) -> "Dataset":
        """Build a dataset from :meth:`PanelLayout.encode` output, fitting the scaler on the training split."""
        return cls(encoded, Standardizer().learn(encoded.where(in_split(TRAIN))))

    @property
    def names(self) -> list[str]:
        """The feature names, in order."""
        return self.raw.names

    @property
    def train(self) -> FeatureRows:
        """The standardised rows of the training period."""
        return self.scaler.apply(self.raw).where(in_split(TRAIN))

    @property
    def test(self) -> FeatureRows:
        """The standardised rows of the test period."""
        return self.scaler.apply(self.raw).where(in_split(TEST))

    @property
    def rows(self) -> DataFrame:
        """Both splits, with unscaled ``raw`` and standardised ``features`` array columns."""
        array_columns = {
            "raw": self.raw.vector,
            "features": self.scaler.apply(self.raw).vector,
        }
        return self.raw.frame.withColumns(array_columns).drop(PROFILE, IS_TEST)

    def keep(self, requested: Iterable[str]) -> "Dataset":
        """Select the requested features in the given order, ignoring unknown and duplicate names."""
        requested = list(dict.fromkeys(requested))
        names = [name for name in requested if name in self.names]
        if not names:
            raise ValueError(f"None of the listed features was prepared: {requested}")
        if names != requested:
            log.warning(
                "Ignoring features that were not prepared: %s",
                sorted(set(requested) - set(names)),
            )
        indices = [self.names.index(name) for name in names]
        means, scales = (
            [values[i] for i in indices]
            for values in (self.scaler.means, self.scaler.scales)
        )
        return replace(
            self, raw=self.raw.keep(names), scaler=StandardizerModel(means, scales)
        )
