"""Data quality profiling jobs for the raw census and the panel."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnan, lit

from shutterwatch import census
from shutterwatch.cleaning import cleaned
from shutterwatch.functions.periods import TEST, TRAIN
from shutterwatch.operators import profiling
from shutterwatch.operators.columns import existing_columns, union_all
from shutterwatch.plans.inputs import CENSUS, LAYOUT, PANEL, read_panel
from shutterwatch.sources.tables import read_input, read_inputs


def _profile_census_and_panel(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = zip(
        (CENSUS, PANEL), read_inputs(spark, data_dir, CENSUS, PANEL), strict=True
    )
    return union_all(
        profile_fn(df).select(lit(name).alias("table_name"), "*") for name, df in tables
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw census and the panel: row counts, column types and missing values."""
    return _profile_census_and_panel(spark, data_dir, profiling.profile)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in the raw census and the panel, ignoring the row ID."""
    return _profile_census_and_panel(
        spark,
        data_dir,
        lambda df: profiling.count_duplicates(df, ignore=[census.ROW_ID]),
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each panel column's distinct count and percentiles in one pass, to find categoricals and outliers."""
    return profiling.approximate_profile(read_input(spark, data_dir, PANEL))


def count_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spelling variants of each cleaned value, to help identify missing corrections."""
    census_df = read_input(spark, data_dir, CENSUS)
    return profiling.summarize_spelling_variants(
        census_df, existing_columns(census_df, census.TEXT_COLUMNS), cleaned
    )


def compute_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and balanced class weights, overall and for the train and test splits."""
    labelled_df = read_panel(spark, data_dir).where(LAYOUT.has_label)
    splits = explode(array(lit("all"), LAYOUT.split))
    return profiling.class_weights(
        labelled_df.withColumn("split_name", splits).dropna(subset="split_name"),
        LAYOUT.label,
        by=["split_name"],
    )


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag low-cardinality string columns to one-hot encode. Counts are exact, as estimates could cross the limit."""
    panel_df = read_input(spark, data_dir, PANEL)
    counts_df = profiling.count_distinct_values(
        panel_df, [name for name, dtype in panel_df.dtypes if dtype == "string"]
    )
    is_candidate = col("column_name").isin(*LAYOUT.categories)
    is_encoded = is_candidate & (col("distinct_values") <= LAYOUT.max_levels)
    return counts_df.withColumns(
        {"is_candidate": is_candidate, "is_encoded": is_encoded}
    )


def validate_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each model input rule per split. Invalid rows do not fail the job."""

    def any_numeric_matches(predicate: Callable[[Column], Column]) -> Column:
        return reduce(operator.or_, (predicate(col(name)) for name in LAYOUT.numeric))

    split_filters = {
        TRAIN: LAYOUT.split == TRAIN,
        TEST: LAYOUT.split == TEST,
        "none": LAYOUT.split.isNull(),
    }
    rules = {
        "period_missing": col(LAYOUT.period).isNull(),
        "label_missing": col(LAYOUT.label).isNull(),
        "label_not_binary": ~LAYOUT.has_label,
        "feature_missing": any_numeric_matches(
            lambda value: value.isNull() | isnan(value)
        ),
        "feature_infinite": any_numeric_matches(
            lambda value: F.abs(value) == float("inf")
        ),
    }
    return profiling.count_violations(read_panel(spark, data_dir), split_filters, rules)
