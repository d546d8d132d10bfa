"""Tests for checkpoints, bounded collection, concurrent jobs and distributed sums."""

import gc
from types import SimpleNamespace

import numpy as np
import pytest

from shutterwatch.runtime.batches import (
    FAN_IN,
    sum_and_finalize,
    map_vectors,
    sum_batches,
)
from shutterwatch.runtime.checkpoints import new_checkpoint_path, get_checkpoint_dir
from shutterwatch.runtime.concurrency import map_concurrently
from shutterwatch.runtime.small import collect_bounded, create_small_df
from tests.helpers import create_feature_df, fetched_bytes, collect_sorted_rows


def test_checkpoint_paths_are_unique_and_under_configured_dir(spark):
    assert new_checkpoint_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
    assert new_checkpoint_path(spark, "job") != new_checkpoint_path(spark, "job")


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_create_small_df_converts_nan_to_null(spark):
    assert collect_sorted_rows(
        create_small_df(spark, [("a", np.nan)], "name string, value double")
    ) == [("a", None)]


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


@pytest.mark.parametrize("partitions", [1, 3 * FAN_IN])
def test_sums_are_independent_of_partition_count(spark, partitions):
    vectors = np.arange(90).reshape(30, 3)
    df = create_feature_df(spark, vectors).repartition(partitions)
    total = sum_batches(df, lambda batch: batch["features"].sum(axis=0), partitions)
    np.testing.assert_array_equal(total, vectors.sum(axis=0))


@pytest.mark.parametrize("partitions", [6, FAN_IN + 2])
def test_large_sum_is_collected_once_not_per_partition(spark, partitions):
    df = spark.range(40, numPartitions=partitions)
    multipliers = np.arange(200 * 200).reshape(200, 200)
    with fetched_bytes(df) as sizes:
        total = sum_batches(
            df,
            lambda batch: batch["id"].sum() * multipliers,
            partitions,
            multipliers.size,
        )
    np.testing.assert_array_equal(total, sum(range(40)) * multipliers.ravel())
    assert sum(sizes) < 1.01 * total.nbytes


def test_driver_and_executor_merges_round_identically(spark):
    def compute_statistic(batch) -> np.ndarray:
        return np.random.default_rng(batch["id"]).normal(size=40_000)

    df = spark.range(6, numPartitions=6)
    np.testing.assert_array_equal(
        sum_batches(df, compute_statistic, 6, 40_000),
        sum_batches(df, compute_statistic, 6),
    )


def test_large_sum_is_correct_when_partition_count_is_underestimated(spark):
    df = spark.range(40, numPartitions=FAN_IN + 2)
    assert set(
        sum_batches(df, lambda batch: np.full(40_000, len(batch["id"])), 6, 40_000)
    ) == {40}


def test_duplicate_vectors_are_evaluated_once_per_batch(spark):
    df = create_feature_df(
        spark, np.array([[1, 2], [3, 4], [1, 2], [1, 2]])
    ).repartition(1)
    result = map_vectors(
        lambda vectors: vectors.sum(axis=1) + 100 * len(vectors), "features", "double"
    )
    assert collect_sorted_rows(df.select("row_id", result.alias("result"))) == [
        (0, 203),
        (1, 207),
        (2, 203),
        (3, 203),
    ]


@pytest.mark.parametrize("partitions", [1, FAN_IN + 2])
def test_finalizer_receives_sums_over_all_partitions(spark, partitions):
    vectors = np.arange(90).reshape(30, 3)
    results = sum_and_finalize(
        create_feature_df(spark, vectors).repartition(partitions),
        lambda batch: [
            batch["features"].sum(axis=0),
            np.zeros(0),
            np.array([len(batch["row_id"])]),
        ],
        lambda index, total: [total + index],
        partitions,
        [3, 0, 1],
    )
    assert [total.tolist() for (total,) in results] == [
        vectors.sum(axis=0).tolist(),
        [],
        [32],
    ]


def test_workers_exclude_loaded_modules_from_gc_scans(spark):
    def is_numpy_gc_tracked(_) -> np.ndarray:
        return np.array([any(obj is np for obj in gc.get_objects())])

    assert sum_batches(
        spark.range(4, numPartitions=4), is_numpy_gc_tracked, 4
    ).tolist() == [0]
