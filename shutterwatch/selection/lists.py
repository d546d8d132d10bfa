"""Ordered feature lists as DataFrames with ``method_name``, ``list_pos`` and ``feature`` columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    desc,
    lit,
    nullif,
    size,
    sort_array,
    struct,
)

from shutterwatch.functions.expressions import array_of
from shutterwatch.operators.ordering import with_rank
from shutterwatch.runtime.small import collect_bounded, create_small_df
from shutterwatch.sources.tables import TableStore

# Feature selection methods, highest priority first.
METHODS = ("Boruta", "RFECV", "Stepwise", "SBF", "SHAP")
CHOSEN = "chosen"
COMMON = "common"

_MAX_LIST_ENTRIES = 1_000_000


def _method_priority() -> Column:
    return nullif(array_position(array_of(METHODS), col("method_name")), lit(0))


def lists_to_df(
    spark: SparkSession, feature_lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Convert feature lists keyed by method to a DataFrame with one row per list entry."""
    rows = [
        (method, position, name)
        for method, names in feature_lists.items()
        for position, name in enumerate(names, start=1)
    ]
    return create_small_df(
        spark, rows, "method_name string, list_pos int, feature string"
    )


def lists_from_df(lists_df: DataFrame) -> dict[str, list[str]]:
    """Collect a single run's feature lists, keyed by method; the inverse of :func:`lists_to_df`."""
    table = collect_bounded(
        lists_df.select("method_name", "list_pos", "feature"),
        _MAX_LIST_ENTRIES,
        "listed features",
    )
    feature_lists: dict[str, list[str]] = {}
    for row in table.sort_by(
        [("method_name", "ascending"), ("list_pos", "ascending")]
    ).to_pylist():
        feature_lists.setdefault(row["method_name"], []).append(row["feature"])
    return feature_lists


def get_latest_run(lists_df: DataFrame) -> DataFrame:
    """Return the rows with the highest ``run_id``."""
    return lists_df.where(col("run_id") == lists_df.agg(F.max("run_id")).scalar())


def consensus(
    lists_df: DataFrame, group_keys: Sequence[str] = (), min_votes: int = 2
) -> DataFrame:
    """Rank features by how many of the ``METHODS`` selected them, and list those methods.

    Features selected by at least ``min_votes`` methods are flagged ``is_common``.
    """
    votes_df = (
        lists_df.where(_method_priority().isNotNull())
        .groupBy(*group_keys, "feature")
        .agg(
            sort_array(collect_set(struct(_method_priority(), "method_name")))[
                "method_name"
            ].alias("voters")
        )
    )
    vote_count = size("voters")
    summary_df = votes_df.select(
        *group_keys,
        "feature",
        vote_count.alias("methods_count"),
        array_join("voters", ", ").alias("methods"),
        (vote_count >= min_votes).alias("is_common"),
    )
    return with_rank(
        summary_df, "consensus_rank", [desc("methods_count"), "feature"], group_keys
    )


def select_preferred_list(
    lists_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the first available feature list in ``METHODS`` order, deduplicated and with ``list_pos`` renumbered."""
    deduplicated_df = (
        lists_df.groupBy(*group_keys, "feature", "method_name")
        .agg(F.min("list_pos").alias("list_pos"))
        .withColumn(
            "is_preferred",
            _method_priority()
            == F.min(_method_priority()).over(Window.partitionBy(*group_keys)),
        )
    )
    return with_rank(
        deduplicated_df.where("is_preferred").drop("is_preferred"),
        "list_pos",
        ["list_pos", "feature"],
        group_keys,
    )


def get_remaining_features(features: DataFrame, included_df: DataFrame) -> DataFrame:
    """Return the rows of ``features`` whose feature is not in ``included_df``."""
    return features.join(included_df.select("feature"), "feature", "left_anti")


@dataclass(frozen=True)
class FeatureListStore:
    """Store for ordered feature lists, with one Parquet table per name under ``root``."""

    spark: SparkSession
    root: str

    def save(self, name: str, features: Sequence[str]) -> None:
        """Save the feature list, overwriting any existing list with the same name."""
        TableStore(self.spark, self.root).save(
            f"{name}.parquet", lists_to_df(self.spark, {name: features}).coalesce(1)
        )

    def load(self, name: str) -> list[str]:
        """Load the feature list in its saved order, or return an empty list if it does not exist."""
        df = TableStore(self.spark, self.root).load(f"{name}.parquet")
        return [] if df is None else lists_from_df(df).get(name, [])
