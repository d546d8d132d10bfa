"""Tests for joins, donor imputation, column operators, profiling, running totals and state transitions."""

import math
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from shutterwatch import cleaning
from shutterwatch.operators import profiling
from shutterwatch.operators.columns import (
    MissingColumnsError,
    coalesce_alias_columns,
    require_columns,
)
from shutterwatch.operators.headers import Headers
from shutterwatch.operators.history import count_transitions
from shutterwatch.operators.imputation import DonorFill
from shutterwatch.operators.indicators import reconcile_indicators
from shutterwatch.operators.joins import Lookup, lookup_join
from shutterwatch.operators.ordering import running_totals, top_k
from shutterwatch.runtime.limits import BROADCAST_BYTES
from tests.helpers import configured, get_physical_plan, collect_sorted_rows, create_df


def create_skewed_facts(spark):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 400)
    return spark.range(12_000).withColumn("key", join_key)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    facts_df = create_skewed_facts(spark)
    lookup_df = spark.range(300).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], "id", how)
    assert joined_df.columns == ["key", "id", "name"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_skewed_key_is_distributed_across_all_partitions(spark, large_plans):
    joined_df = lookup_join(
        create_skewed_facts(spark), spark.range(400).toDF("key"), ["key"], "id", "inner"
    )
    partition_sizes = [
        size
        for _, size in joined_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    wide_df = spark.range(3).withColumn("texts", array(struct(repeat(lit("x"), 1000))))
    with configured(spark, {BROADCAST_BYTES: 2000}):
        assert Lookup(spark.range(100), ["id"]).is_small
        assert not Lookup(wide_df, ["id"]).is_small


def test_donor_fill(spark, either_plan):
    cases = [
        ((1, 1, 9, None), (1, "x", "filled", 2)),
        ((2, 1, 1, "x"), (1, "x", "complete", None)),
        ((3, 1, 0, ""), (0, "", "complete", None)),
        ((4, 2, None, "z"), (None, "z", "no_donor", None)),
        ((5, 2, 3, None), (3, None, "no_donor", None)),
        ((6, None, 4, "w"), (4, "w", "complete", None)),
        ((7, None, None, None), (None, None, "no_donor", None)),
    ]
    records_df = create_df(
        spark,
        [record for record, _ in cases[::-1]],
        "row_id long, shop long, code int, name string",
    )
    imputer = DonorFill("shop", ["code", "name"], "row_id")
    imputed_df = imputer.apply(records_df).select(
        "row_id", "code", "name", imputer.status().alias("status"), "donor_row_id"
    )
    assert [row[1:] for row in collect_sorted_rows(imputed_df)] == [
        expected for _, expected in cases
    ]


def test_reconcile_indicators_sets_conflicting_values_to_null(spark):
    rows = [
        (1, 5.0, 7.0),
        (1, 5.0, 8.0),
        (2, math.nan, math.inf),
        (2, 6.0, None),
        (None, 1.0, 1.0),
    ]
    reconciled_df = reconcile_indicators(
        create_df(spark, rows, "area int, a double, b double"), ["area"], ["a", "b"]
    )
    assert collect_sorted_rows(reconciled_df) == [
        (1, 5.0, None, 2, True),
        (2, 6.0, None, 2, False),
    ]


def test_cleaning_skips_steps_with_missing_columns(spark):
    schema = "`?id_local` long, desc_situacion_local string, num_acceso string"
    records_df = create_df(spark, [(7, " ABIERT0 ", "3")], schema)
    expected = {
        "id_local": 7,
        "desc_situacion_local": "abierto",
        "desc_situacion_recodificada": "Abierto",
        "actividad": 1,
    }
    assert cleaning.clean_records(records_df).first().asDict() == expected


def test_column_operators(spark):
    df = create_df(
        spark, [(None, 2, "x"), (1, 3, "y")], "id int, `twin.id` int, extra string"
    )
    assert collect_sorted_rows(
        coalesce_alias_columns(df, "id", ["twin.id", "absent"])
    ) == [(1, "y"), (2, "x")]
    headers = ["id", "ID", "Id_", "other"]
    assert list(map(Headers.assign(headers).physical, headers)) == [
        "id",
        "ID_",
        "Id__",
        "other",
    ]
    with pytest.raises(MissingColumnsError, match="label, period"):
        require_columns(df, ["label", "id", "period"])


def test_profile_counts_nan_as_missing_but_not_infinity_or_strings(spark):
    rows = [
        (1, math.nan, "NaN"),
        (2, None, "NaN"),
        (3, None, "NaN"),
        (4, math.inf, ""),
        (5, math.inf, None),
    ]
    df = create_df(spark, rows, "id int, number double, text string")
    expected = [
        ("id", 1, "int", 5, 0),
        ("number", 2, "double", 5, 3),
        ("text", 3, "string", 5, 1),
    ]
    assert collect_sorted_rows(profiling.profile(df)) == expected
    assert collect_sorted_rows(profiling.count_duplicates(df, ignore=["id"])) == [
        (5, 3, 2)
    ]
    assert (
        collect_sorted_rows(profiling.profile(df.limit(0)), "row_count", "null_count")
        == [(0, 0)] * 3
    )
    assert collect_sorted_rows(profiling.count_duplicates(df.limit(0))) == [(0, 0, 0)]
    assert collect_sorted_rows(
        profiling.count_distinct_values(df.limit(0), ["text"])
    ) == [("text", 0)]


def test_approximate_profile_is_within_error_bounds(spark):
    number_expr = when(col("id") < 50_000, col("id").cast("double")).otherwise(math.inf)
    df = spark.range(60_000).select(
        number_expr.alias("number"),
        F.hex(col("id") % 700).alias("text"),
        lit(math.nan).alias("void"),
    )
    number_stats, text_stats, nan_stats = collect_sorted_rows(
        profiling.approximate_profile(df)
    )
    assert number_stats[1:3] == (50_000, pytest.approx(50_000, rel=0.05))
    assert number_stats[3:] == pytest.approx((500, 25_000, 49_500), abs=250)
    assert text_stats[1:] == (60_000, pytest.approx(700, rel=0.05), None, None, None)
    assert nan_stats[1:] == (0, 0, None, None, None)


def test_balanced_class_weights(spark):
    weights_df = profiling.class_weights(
        create_df(spark, [(1,), (1,), (1,), (0,)], "label int"), "label"
    )
    assert collect_sorted_rows(weights_df) == [(0, 1, 0.25, 2.0), (1, 3, 0.75, 2 / 3)]


def test_running_totals_span_range_partitions_and_preserve_null_groups(
    spark, either_plan
):
    df = spark.range(900).withColumn("group", when(col("id") % 3 > 0, "hot"))
    totals_df = running_totals(df, ["group"], [desc("id")], {"sum": col("id")})
    for row in totals_df.collect():
        ids_in_group = [n for n in range(900) if (n % 3 > 0) == (row.group == "hot")]
        assert (row["sum"], row.overall["sum"]) == (
            sum(n for n in ids_in_group if n >= row.id),
            sum(ids_in_group),
        )
    assert totals_df.count() == 900


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(spark.range(1000), 2, "place", [desc("id")])
    assert collect_sorted_rows(top_df) == [(998, 2), (999, 1)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_transitions_compare_with_previous_reported_period(spark):
    rows = [
        (1, 1, True),
        (1, 1, False),
        (1, 4, False),
        (1, 5, True),
        (2, 4, False),
        (2, 4, False),
    ]
    records_df = create_df(spark, rows, "shop int, month int, open boolean")
    transitions_df = count_transitions(records_df, "shop", "month", col("open"))
    assert collect_sorted_rows(transitions_df) == [
        (1, 1, 1, 0, 0, 1),
        (4, 2, 0, 1, 0, 1),
        (5, 1, 1, 0, 1, 0),
    ]


def test_full_rows_are_shuffled_only_for_duplicate_candidates(spark, capsys):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id", "repeat(sha2(string(id % 19990), 256), 16) AS text"
    )
    counts_df = profiling.count_duplicates(df, ignore=["id"])
    assert [tuple(row) for row in counts_df.collect()] == [(20_000, 19_990, 10)]
    counts_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 22


def test_hash_collisions_are_not_counted_as_duplicates(spark, either_plan):
    # Spark's hash function skips nulls, so the first two rows collide.
    rows = [
        ("a", None, 1.0),
        (None, "a", 1.0),
        ("b", "", 0.0),
        ("b", "", -0.0),
        (None, None, None),
        ("c", "d", 2.0),
    ]
    df = create_df(
        spark,
        [*rows, (None, None, math.nan)],
        "hash string, count string, may_repeat double",
    )
    assert collect_sorted_rows(profiling.count_duplicates(df)) == [(7, 5, 2)]
    assert collect_sorted_rows(profiling.count_duplicates(df, ignore=df.columns)) == [
        (7, 1, 6)
    ]
