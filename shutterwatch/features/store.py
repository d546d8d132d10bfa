"""Persist a prepared dataset as separate artifacts that other tools can read independently."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bit_xor, bool_and, col, lit, xxhash64

from shutterwatch.features.dataset import IS_TEST, SPLIT, Dataset, in_split
from shutterwatch.features.rows import FeatureRows
from shutterwatch.features.scaling import StandardizerModel
from shutterwatch.functions.periods import TEST, TRAIN
from shutterwatch.operators.columns import union_all
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.sources import filesystem
from shutterwatch.sources.tables import TableStore

log = logging.getLogger(__name__)

_TABLE_SUFFIXES = {"raw": "raw", "features": "scaled", "label": "labels"}
_TABLES = {
    (split, column): f"{split}_{suffix}.parquet"
    for split in (TRAIN, TEST)
    for column, suffix in _TABLE_SUFFIXES.items()
}
_MANIFEST = "manifest.json"


def _validate_split_tables(
    tables: dict[tuple[str, str], DataFrame], num_features: int
) -> None:
    """Validate that each split's tables have the same row IDs and every vector has ``num_features`` elements.

    Row sets are compared by count and checksum to avoid shuffling the rows.
    """
    tagged_df = union_all(
        df.select(
            lit(split).alias("split"),
            lit(column).alias("piece"),
            xxhash64("row_id").alias("hash"),
            (
                lit(True)
                if column == "label"
                else array_size(column).eqNullSafe(num_features)
            ).alias("fits"),
        )
        for (split, column), df in tables.items()
    )
    stats = (
        tagged_df.groupBy("split", "piece")
        .agg(F.count("*"), bit_xor("hash"), bool_and("fits"))
        .collect()
    )
    if not all(has_expected_size for *_, has_expected_size in stats):
        raise ValueError(
            f"The stored splits do not all have the same {num_features} features"
        )
    fingerprints = {
        (split, column): (count, checksum)
        for split, column, count, checksum, _ in stats
    }
    for split in (TRAIN, TEST):
        if len({fingerprints.get((split, column)) for column in _TABLE_SUFFIXES}) > 1:
            raise ValueError(
                f"The stored features and labels of the {split} split hold different rows"
            )


@dataclass(frozen=True)
class DatasetStore:
    """Stores each split's raw features, scaled features and labels, plus the scaler and feature names."""

    spark: SparkSession
    root: str

    @property
    def _tables(self) -> TableStore:
        return TableStore(self.spark, self.root)

    def save(self, dataset: Dataset) -> None:
        """Overwrite all artifacts. The manifest is written last and serves as the commit marker."""

        def write_table(key: tuple[str, str]) -> None:
            split, column = key
            split_df = Dataset(dataset.raw.where(in_split(split)), dataset.scaler).rows
            self._tables.save(_TABLES[key], split_df.select("row_id", column))

        filesystem.write_note(self.spark, self._tables.path(_MANIFEST), {})
        map_concurrently(self.spark, write_table, _TABLES)
        dataset.scaler.write().session(self.spark).overwrite().save(
            self._tables.path("scaler")
        )
        manifest = {"feature_names": dataset.names, "version": uuid.uuid4().hex}
        filesystem.write_note(self.spark, self._tables.path(_MANIFEST), manifest)

    def _manifest(self) -> dict:
        path = self._tables.path(_MANIFEST)
        return (
            filesystem.read_json(self.spark, path)
            if filesystem.exists(self.spark, path)
            else {}
        )

    def version(self) -> str | None:
        """Return the version ID, which changes on every save."""
        return self._manifest().get("version")

    def load(self) -> Dataset | None:
        """Load and validate the dataset, joining its tables on ``row_id``. Return None if any artifact is missing."""
        tables = {key: self._tables.load(name) for key, name in _TABLES.items()}
        names = self._manifest().get("feature_names")
        scaler_path = self._tables.path("scaler")
        has_tables = all(df is not None for df in tables.values())
        if (
            names is None
            or not has_tables
            or not filesystem.exists(self.spark, f"{scaler_path}/metadata")
        ):
            log.warning("No complete prepared dataset in %s", self.root)
            return None
        _validate_split_tables(tables, len(names))
        raw = FeatureRows.from_arrays(
            self.matched("raw").withColumn(IS_TEST, col(SPLIT) == TEST), names, "raw"
        )
        return Dataset(
            raw, StandardizerModel.read().session(self.spark).load(scaler_path)
        )

    def matched(self, *columns: str) -> DataFrame:
        """Load ``row_id``, ``split_name`` and ``label`` for both splits, joined to ``raw``, ``features`` or both."""

        def load_split(split: str) -> DataFrame:
            df = self._tables.load(_TABLES[split, "label"]).select(
                "row_id", lit(split).alias(SPLIT), "label"
            )
            for column in columns:
                df = df.join(self._tables.load(_TABLES[split, column]), "row_id")
            return df

        return load_split(TRAIN).unionByName(load_split(TEST))
