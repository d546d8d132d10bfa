"""Tests for exact-size sampling and stratified fold assignment."""

import pytest

from shutterwatch.operators.sampling import (
    ShuffledRows,
    in_fraction,
    proportional_quotas,
    shuffle_key,
)
from tests.helpers import get_physical_plan, collect_sorted_rows


def create_labelled_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id", "int(id % 7 < 5) AS label", "id div 1000 AS month"
    )


@pytest.mark.parametrize("size", [0, 1, 777, 10_000, 50_000])
def test_sample_returns_first_rows_in_hash_order(spark, size):
    df = create_labelled_df(spark, 10_000)
    expected_df = df.orderBy(shuffle_key("id", 7)).limit(size)
    sample_df = ShuffledRows(df, "id", 7).sample(size)
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(expected_df)
    assert "Exchange" not in get_physical_plan(sample_df)


def test_oversized_hash_buckets_are_refined_to_exact_sample_size(spark):
    assert (
        ShuffledRows(spark.range(20_000_000), "id", 1).sample(12_345_678).count()
        == 12_345_678
    )


def test_samples_depend_on_seed_but_not_partitioning(spark):
    df = create_labelled_df(spark, 2000)
    sampled_rows = collect_sorted_rows(ShuffledRows(df, "id", 1, "label").sample(100))
    assert sampled_rows == collect_sorted_rows(
        ShuffledRows(df.repartition(5, "month"), "id", 1, "label").sample(100)
    )
    assert sampled_rows != collect_sorted_rows(
        ShuffledRows(df, "id", 2, "label").sample(100)
    )
    assert (
        sum(label for _, label, _ in sampled_rows)
        == proportional_quotas({0: 570, 1: 1430}, 100)[1]
        == 71
    )


def test_quotas_use_largest_remainder_and_break_ties_by_stratum_order():
    assert proportional_quotas({0: 3, 1: 7}, 4) == {0: 1, 1: 3}
    assert proportional_quotas({0: 5, 1: 5}, 3) == {0: 2, 1: 1}
    assert proportional_quotas({0: 1, 1: 2}, 9) == {0: 1, 1: 2}


def test_fractional_sample_is_uniform_across_months(spark):
    counts_df = (
        create_labelled_df(spark, 10_000)
        .where(in_fraction("id", 0.5, 42))
        .groupBy("month")
        .count()
    )
    assert [count for _, count in counts_df.collect()] == pytest.approx(
        [500] * 10, abs=80
    )


@pytest.mark.parametrize("size", [4, 10_007])
def test_folds_are_balanced_per_class_and_overall_for_divisors_of_fold_count(
    spark, size
):
    folds_pdf = (
        ShuffledRows(create_labelled_df(spark, size), "id", 3, "label")
        .with_folds(30)
        .toPandas()
    )
    for num_folds in (2, 3, 5, 30):
        for subset_pdf in (
            folds_pdf,
            folds_pdf[folds_pdf["label"] == 0],
            folds_pdf[folds_pdf["label"] == 1],
        ):
            fold_sizes = (
                (subset_pdf["fold"] % num_folds)
                .value_counts()
                .reindex(range(num_folds), fill_value=0)
            )
            assert fold_sizes.max() - fold_sizes.min() <= 1
    full_months_pdf = folds_pdf[folds_pdf["month"] < size // 1000]
    assert (
        full_months_pdf.groupby(["month", full_months_pdf["fold"] % 5])
        .size()
        .between(140, 260)
        .all()
    )


def test_empty_input_returns_empty_samples_and_folds(spark):
    shuffled = ShuffledRows(create_labelled_df(spark, 0), "id", 1, "label")
    assert shuffled.sample(5).count() == shuffled.with_folds(5).count() == 0
