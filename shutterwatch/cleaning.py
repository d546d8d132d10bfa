"""Transformations that turn raw census records into a modelling panel, shared by batch and streaming jobs.

Every cleaning step takes and returns a DataFrame, and is a no-op if its input columns are missing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, struct, to_json, unhex

from shutterwatch import census
from shutterwatch.functions.expressions import named
from shutterwatch.functions.periods import extract_month, extract_year
from shutterwatch.functions.recoding import binary_label, override_by_key, recode
from shutterwatch.functions.spelling import matches_after_cleaning
from shutterwatch.functions.text import clean_text, strip_blanks
from shutterwatch.operators.columns import (
    has_columns,
    map_columns,
    coalesce_alias_columns,
    existing_columns,
)
from shutterwatch.operators.coordinates import add_degrees
from shutterwatch.operators.imputation import DONOR_ID, DonorFill
from shutterwatch.operators.indicators import reconcile_indicators
from shutterwatch.operators.joins import lookup_join

AREA_FILL = DonorFill(census.PREMISES_ID, census.AREA_COLUMNS, census.ROW_ID)


def cleaned(text: Column) -> Column:
    """Normalise census text to plain lower case and correct known errors."""
    return clean_text(text, census.TEXT_CORRECTIONS)


def is_active(raw_status: Column) -> Column:
    """Return whether a raw status matches an active status after cleaning. Null evaluates to false."""
    active_statuses = [
        status
        for status, recoded in census.STATUS_RECODING.items()
        if recoded == census.ACTIVE_STATUS
    ]
    matches = (
        matches_after_cleaning(raw_status, status, census.TEXT_CORRECTIONS)
        for status in active_statuses
    )
    return greatest(lit(False), *matches)


def coalesce_premises_ids(records: DataFrame) -> DataFrame:
    """Coalesce the premises id with the alias columns produced by malformed headers."""
    return coalesce_alias_columns(
        records, census.PREMISES_ID, census.PREMISES_ID_ALIASES
    )


def find_superseded_records(records: DataFrame) -> DataFrame:
    """Return the row id and period of every raw record that has a later duplicate, ignoring the status.

    Records with a null premises id cannot be matched to the same premises, so they are never superseded.
    """
    records = coalesce_premises_ids(records).where(col(census.PREMISES_ID).isNotNull())
    record_json = to_json(
        struct(*map(named, records.drop(census.ROW_ID, census.STATUS).columns))
    )
    # Group by hash to reduce shuffle size: a digest is a tenth of the size of a full record.
    latest_ids = records.groupBy(unhex(sha2(record_json, 256))).agg(
        F.max(census.ROW_ID).alias(census.ROW_ID)
    )
    # Force a sort-merge join: Spark underestimates this side and would broadcast it, but it has nearly every row id.
    return records.select(census.ROW_ID, census.PERIOD).join(
        latest_ids.hint("merge"), census.ROW_ID, "left_anti"
    )


def fill_missing_areas(
    records: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Impute a missing district or neighbourhood from the first complete record of the same premises."""
    area_cols = existing_columns(records, census.AREA_COLUMNS)
    if not (area_cols and has_columns(records, census.PREMISES_ID, census.ROW_ID)):
        return records
    return (
        DonorFill(census.PREMISES_ID, area_cols, census.ROW_ID)
        .apply(records, donors)
        .drop(DONOR_ID)
    )


def clean_texts(records: DataFrame) -> DataFrame:
    """Clean all text columns."""
    return map_columns(records, census.TEXT_COLUMNS, cleaned)


def locate(records: DataFrame) -> DataFrame:
    """Parse the UTM coordinates and add latitude and longitude."""
    utm_cols = (census.EASTING, census.NORTHING)
    if not has_columns(records, *utm_cols):
        return records
    return add_degrees(
        records, utm_cols, (census.LATITUDE, census.LONGITUDE), census.UTM_ZONE
    )


def add_label(records: DataFrame) -> DataFrame:
    """Derive the recoded status and the binary label (1 if active, otherwise 0) from the cleaned status."""
    if not has_columns(records, census.STATUS):
        return records
    recoded = records.withColumn(
        census.RECODED_STATUS, recode(col(census.STATUS), census.STATUS_RECODING)
    )
    return recoded.withColumn(
        census.LABEL, binary_label(col(census.RECODED_STATUS), census.ACTIVE_STATUS)
    )


def split_period(records: DataFrame) -> DataFrame:
    """Add the year and month of the report period."""
    if not has_columns(records, census.PERIOD):
        return records
    period = col(census.PERIOD)
    return records.withColumns(
        {census.YEAR: extract_year(period), census.MONTH: extract_month(period)}
    )


def trim_codes(records: DataFrame) -> DataFrame:
    """Convert the activity codes to trimmed strings, preserving leading zeros and nulls."""
    return map_columns(records, census.CODE_COLUMNS, strip_blanks)


def rename_areas(records: DataFrame) -> DataFrame:
    """Replace neighbourhood name variants with the canonical name."""
    if not has_columns(records, census.AREA_ID, census.AREA_NAME):
        return records
    canonical_name = override_by_key(
        col(census.AREA_NAME), col(census.AREA_ID), census.AREA_RENAMES
    )
    return records.withColumn(census.AREA_NAME, canonical_name)


def clean_records(records: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Apply all cleaning steps, then drop unused columns. No rows are removed.

    Text cleaning never adds or removes nulls, so imputation donors are selected from the raw text and all text is
    cleaned once, after imputation. If provided, ``donors`` overrides the donors derived from ``records``.
    """
    records = fill_missing_areas(coalesce_premises_ids(records), donors)
    for step in (
        clean_texts,
        locate,
        add_label,
        split_period,
        trim_codes,
        rename_areas,
    ):
        records = step(records)
    return records.drop(*census.UNUSED_COLUMNS)


def area_figures(indicators: DataFrame) -> DataFrame:
    """Reconcile the income and population indicators to one row per neighbourhood and year."""
    return reconcile_indicators(indicators, census.INDICATOR_KEYS, census.INDICATORS)


def add_area_indicators(records: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join income and population on neighbourhood and report year; ``is_matched`` flags whether the key was found."""
    lookup = area_figures(indicators).select(
        *census.INDICATOR_KEYS, *census.INDICATORS, lit(True).alias("is_matched")
    )
    joined = lookup_join(
        split_period(records), lookup, census.INDICATOR_KEYS, census.ROW_ID
    )
    return joined.fillna({"is_matched": False})
