"""Data profiling: row counts, nulls, duplicates and value distributions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnan,
    least,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from shutterwatch.functions.expressions import named
from shutterwatch.functions.numbers import finite_or_null
from shutterwatch.operators.joins import Lookup

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, DoubleType | FloatType)


def _nan_as_null(field: StructField) -> Column:
    value = named(field.name)
    return when(~isnan(value), value) if _is_floating(field) else value


def aggregate_as_rows(
    frame: DataFrame, rows: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute several rows of global aggregates in one pass. The rows are returned even for empty input."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return frame.agg(array(*structs).alias("rows")).select(inline("rows"))


def stack_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot string columns into ``(column_name, value)`` rows, dropping nulls."""
    unpivoted = frame.unpivot(
        [], [named(name) for name in columns], "column_name", "value"
    )
    return unpivoted.where(col("value").isNotNull())


def profile(frame: DataFrame) -> DataFrame:
    """Return each column's 1-based position, data type, row count and null count. NaN counts as null."""
    return aggregate_as_rows(
        frame,
        [
            {
                "column_name": lit(field.name),
                "column_pos": lit(position),
                "data_type": lit(field.dataType.simpleString()),
                "row_count": count("*"),
                "null_count": count("*") - count(_nan_as_null(field)),
            }
            for position, field in enumerate(frame.schema, start=1)
        ],
    )


def approximate_profile(frame: DataFrame) -> DataFrame:
    """Return each column's count of finite values, with their approximate distinct count and percentiles."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = named(field.name)
        percentiles = lit(None).cast("array<double>")
        if _is_floating(field):
            value = finite_or_null(value.cast("double"))
            percentiles = percentile_approx(value, [0.01, 0.5, 0.99], _RANK_ACCURACY)
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return {
            "column_name": lit(field.name),
            "value_count": count(value),
            "approx_distinct": least(hll_sketch_estimate(sketch), count(value)),
            "percentiles": percentiles,
        }

    summary = aggregate_as_rows(
        frame, [build_aggregates(field) for field in frame.schema]
    )
    percentile_columns = {
        name: get("percentiles", i) for i, name in enumerate(["p01", "p50", "p99"])
    }
    return summary.withColumns(percentile_columns).drop("percentiles")


def _row_hash(fields: Sequence[StructField]) -> Column:
    """Hash only the numeric and binary-collated string columns, so that equal rows always have equal hashes."""
    hashable = (
        field
        for field in fields
        if isinstance(field.dataType, NumericType) or field.dataType == StringType()
    )
    return xxhash64(lit(0), *(named(field.name) for field in hashable))


def count_duplicates(frame: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Return one row with the exact total, distinct and duplicate row counts. Null and NaN are treated as equal.

    The first pass shuffles only a hash per row, and the second fully compares the rows that share a hash; both passes
    must read the same input rows. If there are too many shared hashes to broadcast, all rows are compared.
    """
    fields = [field for field in frame.schema if field.name not in ignore]
    values = frame.select(
        *(_nan_as_null(field).alias(f"_{i}") for i, field in enumerate(fields))
    )
    rows = values.withColumn("hash", _row_hash(values.schema.fields))
    dup_hashes = Lookup(
        rows.groupBy("hash")
        .count()
        .where("count > 1")
        .selectExpr("hash", "true AS may_repeat"),
        ["hash"],
    )
    rows = (
        dup_hashes.attach(rows, "hash")
        if dup_hashes.is_small
        else values.withColumn("may_repeat", lit(True))
    )
    # Null out rows with a unique hash, so that each task aggregates them into a single group.
    grouped = rows.groupBy(
        "may_repeat", *(when(col("may_repeat"), col(name)) for name in values.columns)
    )
    totals = grouped.count().selectExpr(
        "coalesce(sum(count), 0) AS row_count",
        "coalesce(sum(if(may_repeat, 1, count)), 0) AS distinct_rows",
    )
    return totals.withColumn("duplicate_rows", col("row_count") - col("distinct_rows"))


def count_distinct_values(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each of the given string columns."""
    return aggregate_as_rows(
        stack_values(frame, columns).distinct(),
        [
            {
                "column_name": lit(name),
                "distinct_values": count_if(col("column_name") == name),
            }
            for name in columns
        ],
    )


def class_weights(frame: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, share and balanced weight (equal total per class) for each group and class."""
    window = Window.partitionBy(*by)
    rows = col("row_count")
    total = F.sum("row_count").over(window)
    return (
        frame.groupBy(*by, label)
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "class_share": rows / total,
                "class_weight": total / (count("*").over(window) * rows),
            }
        )
    )


def count_violations(
    frame: DataFrame, splits: Mapping[str, Column], rules: Mapping[str, Column]
) -> DataFrame:
    """Return the row count and violation count for each combination of named split and rule."""
    counts = aggregate_as_rows(
        frame,
        [
            {
                "split_name": lit(split),
                "check_name": lit(rule),
                "row_count": count_if(in_split),
                "violations": count_if(in_split & is_violation),
            }
            for split, in_split in splits.items()
            for rule, is_violation in rules.items()
        ],
    )
    return counts.withColumn("passed", col("violations") == 0)


def summarize_spelling_variants(
    frame: DataFrame, columns: Sequence[str], clean: Callable[[Column], Column]
) -> DataFrame:
    """Return the row count, number of raw spellings and most frequent spelling per column and cleaned value.

    Spellings are aggregated first, so ``clean`` runs once per distinct spelling rather than once per row.
    """
    spellings = stack_values(frame, columns).groupBy("column_name", "value").count()
    return (
        spellings.withColumn("clean_value", clean(col("value")))
        .groupBy("column_name", "clean_value")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("raw_spellings"),
            F.min(struct(-col("count"), "value"))["value"].alias("top_spelling"),
        )
    )
