"""Training data aggregated into class counts per distinct feature vector."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    pmod,
    struct,
    xxhash64,
)

from shutterwatch.census import SEED
from shutterwatch.features.rows import PROFILE, FeatureRows
from shutterwatch.operators.sampling import ShuffledRows
from shutterwatch.runtime.batches import (
    Batch,
    Statistic,
    sum_batches,
    compute_task_count,
)
from shutterwatch.runtime.checkpoints import materialize

Slots = frozenset[int]

# 30 slots divide evenly into folds for 2-, 3-, 5- and 10-fold cross-validation.
DEFAULT_SLOTS = 30

_MIN_ROWS_PER_TASK = 1024
_MOST_PER_TASK = 1 << 17


def class_counts(batch: Batch, slots: Slots) -> tuple[np.ndarray, np.ndarray]:
    """Return the class 0 and class 1 row counts for each vector in the batch, summed over the given slots."""
    slot_ids = sorted(slots)
    return batch["negatives"][:, slot_ids].sum(axis=1), batch["positives"][
        :, slot_ids
    ].sum(axis=1)


def with_intercept(matrix: np.ndarray) -> np.ndarray:
    """Append an intercept column of ones to the matrix."""
    return np.column_stack([matrix, np.ones(len(matrix))])


def _count_by_profile(rows: DataFrame, slots: int) -> DataFrame:
    def build_slot_counts(label: int) -> Column:
        return expr(
            f"transform(sequence(0, {slots - 1}), slot -> coalesce(cells[2 * slot + {label}], 0L))"
        )

    return (
        rows.groupBy(
            PROFILE, (2 * col("slot") + col("label")).cast("int").alias("cell")
        )
        .count()
        .groupBy(PROFILE)
        .agg(map_from_entries(collect_list(struct("cell", "count"))).alias("cells"))
        .select(
            PROFILE,
            build_slot_counts(0).alias("negatives"),
            build_slot_counts(1).alias("positives"),
        )
        .withColumn("key", xxhash64(PROFILE))
    )


def _to_per_row_counts(rows: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    label = col("label").cast("long")
    count_cols = [array(1 - label).alias("negatives"), array(label).alias("positives")]
    bucket = pmod(xxhash64("row_id", lit(seed)), lit(num_buckets))
    return rows.select(
        PROFILE, *count_cols, xxhash64("row_id").alias("key"), bucket.alias("bucket")
    )


def _assign_single_slot(rows: DataFrame) -> DataFrame:
    return rows.withColumn("slot", lit(0))


class TrainingSet:
    """Training rows with a ``row_id``, a binary ``label`` and a ``slot``, plus their aggregated class counts.

    Slots are disjoint subsets of the rows, and a fold is a set of slots. ``tallies`` has one row per distinct
    vector, with its ``negatives`` and ``positives`` counts per slot and a pseudorandom ``key``. The aggregation
    preserves everything a classifier needs, combines counts before the shuffle, and avoids skew: even a vector
    shared by a third of all rows becomes a single row. Use as a context manager to cache ``tallies``.
    """

    def __init__(
        self,
        rows: FeatureRows,
        slots: int,
        counts: FeatureRows | None = None,
        together: str = "key",
    ):
        self.spark = rows.frame.sparkSession
        self.rows = rows
        self.names = rows.names
        self.all_slots: Slots = frozenset(range(slots))
        # Cache of results shared between learners, such as split candidates and fitted models.
        self.shared: dict = {}

        counts = counts or rows.map(
            lambda df: materialize(_count_by_profile(df, slots))
        )
        exploded_df = counts.frame.selectExpr(
            "posexplode(arrays_zip(negatives, positives)) AS (slot, cell)"
        )
        totals_df = exploded_df.groupBy("slot").agg(
            count("*"), F.sum("cell.negatives"), F.sum("cell.positives")
        )
        self.size = 0
        self._totals = np.zeros((2, slots), dtype=int)
        for slot, size, *slot_totals in totals_df.collect():
            self.size, self._totals[:, slot] = size, slot_totals
        self.partitions = compute_task_count(
            self.spark, self.size, _MIN_ROWS_PER_TASK, _MOST_PER_TASK
        )
        repartitioned = counts.map(
            lambda df: df.repartition(self.partitions, together).sortWithinPartitions(
                "key"
            )
        )
        self.tallies = materialize(repartitioned.expanded())

    @classmethod
    def of(
        cls, rows: FeatureRows, slots: int = DEFAULT_SLOTS, seed: int = SEED
    ) -> "TrainingSet":
        """Build a training set by randomly assigning rows to slots, stratified by their 0/1 label."""
        if slots == 1:
            return cls(rows.map(_assign_single_slot), slots)
        shuffled = ShuffledRows(rows.frame, "row_id", seed, stratify_by="label")
        if not set(shuffled.sizes) <= {0, 1}:
            raise ValueError(
                f"Labels must be 0 or 1, but include {sorted(shuffled.sizes)}"
            )
        return cls(
            replace(
                rows, frame=shuffled.with_folds(slots, "slot").dropna(subset="label")
            ),
            slots,
        )

    def unmerged(self, rows_per_bucket: int, seed: int) -> "TrainingSet":
        """Return an unaggregated, single-slot training set for methods that must distinguish duplicate rows.

        Each row is hashed to a ``bucket`` of about ``rows_per_bucket`` rows. A bucket's rows share one partition
        and are sorted by key.
        """
        num_buckets = max(1, -(-self.row_count() // rows_per_bucket))
        counts = self.rows.map(lambda rows: _to_per_row_counts(rows, num_buckets, seed))
        return TrainingSet(
            self.rows.map(_assign_single_slot), 1, counts, together="bucket"
        )

    def __enter__(self) -> "TrainingSet":
        self.tallies.persist()
        return self

    def __exit__(self, *_) -> None:
        self.tallies.unpersist()

    @property
    def width(self) -> int:
        """The number of features."""
        return len(self.names)

    def folds(self, num_folds: int, subset: Slots | None = None) -> list[Slots]:
        """Split the slots into ``num_folds`` folds. Over all slots, fold sizes differ by at most one row per class."""
        slots = sorted(self.all_slots if subset is None else subset)
        if not 2 <= num_folds <= len(slots) or (
            subset is None and len(slots) % num_folds
        ):
            raise ValueError(f"Cannot form {num_folds} folds from {len(slots)} slots")
        return [frozenset(slots[fold::num_folds]) for fold in range(num_folds)]

    def with_folds(self, num_folds: int) -> DataFrame:
        """Return ``row_id``, ``features``, ``label`` and a ``fold`` index consistent with :meth:`folds`."""
        fold = (col("slot") % len(self.folds(num_folds))).cast("int").alias("fold")
        return self.rows.expanded().select("row_id", "features", "label", fold)

    def class_totals(self, slots: Slots) -> tuple[int, int]:
        """Return the class 0 and class 1 row counts in the given slots."""
        negatives, positives = self._totals[:, sorted(slots)].sum(axis=1)
        return int(negatives), int(positives)

    def row_count(self, slots: Slots | None = None) -> int:
        """Return the number of rows in the given slots (all slots by default)."""
        return sum(self.class_totals(self.all_slots if slots is None else slots))

    def balanced_weights(self, slots: Slots) -> tuple[float, float]:
        """Return balanced class weights for the given slots. Raises ``ValueError`` if either class is missing."""
        negatives, positives = self.class_totals(slots)
        if not (negatives and positives):
            raise ValueError("The training rows must hold both classes")
        return (negatives + positives) / (2 * negatives), (negatives + positives) / (
            2 * positives
        )

    def prior_log_odds(self, slots: Slots) -> float:
        """Return the log-odds of class 1 in the given slots. Raises ``ValueError`` if either class is missing."""
        negative_weight, positive_weight = self.balanced_weights(slots)
        return float(np.log(negative_weight / positive_weight))

    def vectors(self, slots: Slots) -> DataFrame:
        """Return ``(features, negatives, positives)`` for each vector that occurs in the given slots."""

        def sum_slots(col_name: str) -> Column:
            return expr(
                " + ".join(f"{col_name}[{slot}]" for slot in sorted(slots))
            ).alias(col_name)

        counts_df = self.tallies.select(
            "features", sum_slots("negatives"), sum_slots("positives")
        )
        return counts_df.where(col("negatives") + col("positives") > 0)

    def sum(self, statistic: Statistic, size: int = 1) -> np.ndarray:
        """Sum ``statistic`` over all batches of ``tallies`` in a single pass and return the flattened result."""
        if not self.size:
            raise ValueError("There are no training rows")
        return sum_batches(self.tallies, statistic, self.partitions, size)

    def covariance(self, slots: Slots) -> np.ndarray:
        """Return the population covariance matrix, or zeros for empty slots. Assumes roughly centred features."""
        if not self.row_count(slots):
            return np.zeros((self.width, self.width))

        def compute_gram_matrix(batch: Batch) -> np.ndarray:
            design_matrix = with_intercept(batch["features"])
            return (design_matrix.T * sum(class_counts(batch, slots))) @ design_matrix

        moments = self.sum(compute_gram_matrix).reshape(
            self.width + 1, -1
        ) / self.row_count(slots)
        return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
