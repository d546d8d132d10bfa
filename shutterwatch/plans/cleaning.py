"""Jobs that clean the raw census, as individual steps or end to end. Each returns one row per record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from shutterwatch import census, cleaning
from shutterwatch.functions import text
from shutterwatch.monthly_panel import ADDED_BY, REPAIRED_BY, WITHDRAWN_BY, MonthlyPanel
from shutterwatch.operators.columns import existing_columns
from shutterwatch.operators.imputation import DONOR_ID
from shutterwatch.operators.joins import lookup_join
from shutterwatch.plans.inputs import AREA_INDICATORS, CENSUS, LAYOUT
from shutterwatch.sources.period_table import PeriodTable
from shutterwatch.sources.tables import read_input, read_inputs
from shutterwatch.workspace import Workspace

_COORDINATE_COLUMNS = (
    census.EASTING,
    census.NORTHING,
    census.LATITUDE,
    census.LONGITUDE,
)
_CLEAN_COLUMNS = (
    census.ROW_ID,
    census.PREMISES_ID,
    census.PERIOD,
    census.YEAR,
    census.MONTH,
    census.DISTRICT_ID,
    census.AREA_ID,
    *census.TEXT_COLUMNS,
    *census.CODE_COLUMNS,
    *_COORDINATE_COLUMNS,
    census.RECODED_STATUS,
    census.LABEL,
)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise shop signs to unaccented ASCII so that variants of the same sign compare equal."""
    census_df = read_input(spark, data_dir, CENSUS)
    return census_df.select(
        census.ROW_ID,
        text.normalize_text(census.SIGN).alias(f"{census.SIGN}_normalized"),
    )


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the twelve text columns and fix known encoding and spelling errors."""
    return cleaning.clean_texts(
        read_input(spark, data_dir, CENSUS).select(census.ROW_ID, *census.TEXT_COLUMNS)
    )


def fill_area_from_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing districts and neighbourhoods from the premises' first complete record, adding the donor row id."""
    imputed_df = cleaning.AREA_FILL.apply(
        cleaning.coalesce_premises_ids(read_input(spark, data_dir, CENSUS))
    )
    status = cleaning.AREA_FILL.status().alias("fill_status")
    return imputed_df.select(
        census.ROW_ID, census.PREMISES_ID, *census.AREA_COLUMNS, status, DONOR_ID
    )


def project_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text coordinates and convert them from UTM to latitude and longitude."""
    return cleaning.locate(read_input(spark, data_dir, CENSUS)).select(
        census.ROW_ID, *_COORDINATE_COLUMNS
    )


def label_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each record's status and derive the label: 1 if the premises is open, otherwise 0."""
    status_df = cleaning.clean_texts(
        read_input(spark, data_dir, CENSUS).select(census.ROW_ID, census.STATUS)
    )
    return cleaning.add_label(status_df).drop(census.STATUS)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each record's join keys: coalesced premises id, year, month and trimmed activity codes."""
    census_df = cleaning.coalesce_premises_ids(read_input(spark, data_dir, CENSUS))
    keyed_df = cleaning.trim_codes(cleaning.split_period(census_df))
    return keyed_df.select(
        census.ROW_ID,
        census.PREMISES_ID,
        census.YEAR,
        census.MONTH,
        *census.CODE_COLUMNS,
    )


def enrich_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the neighbourhood's income and population for the report year to every census record."""
    enriched_df = cleaning.add_area_indicators(
        *read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    )
    return enriched_df.select(
        census.ROW_ID, *census.INDICATOR_KEYS, *census.INDICATORS, "is_matched"
    )


def clean_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw census (ids, text, areas, coordinates, label and codes) and write it partitioned by month."""
    workspace = Workspace.at(spark, out_dir)
    cleaned_df = cleaning.clean_records(read_input(spark, data_dir, CENSUS))
    table = PeriodTable(workspace.tables, "clean_census.parquet", census.PERIOD)
    saved_df = table.save(
        cleaned_df.select(existing_columns(cleaned_df, _CLEAN_COLUMNS))
    )
    if census.LABEL in saved_df.columns:
        workspace.record_labels(saved_df)
    return saved_df


def build_panel_from_census(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the modelling panel (cleaned census plus area income and population) and write it partitioned by month.

    Records with missing indicators are retained and counted in a report.
    """
    census_df, indicators_df = read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    workspace = Workspace.at(spark, out_dir)
    panel_df = LAYOUT.check(
        cleaning.add_area_indicators(cleaning.clean_records(census_df), indicators_df)
    )
    table = PeriodTable(workspace.tables, "built_panel.parquet", census.PERIOD)
    saved_df = table.save(
        panel_df.select(existing_columns(panel_df, census.PANEL_COLUMNS))
    )
    null_counts = [
        count_if(col(name).isNull()).alias(f"without_{name}")
        for name in census.INDICATORS
    ]
    workspace.reports.save(
        "missing_indicators.csv",
        saved_df.agg(count("*").alias("row_count"), *null_counts),
    )
    return saved_df


def _report_panel_update(
    workspace: Workspace, rewritten_df: DataFrame, update_id: str
) -> DataFrame:
    """Report the rewritten months and return the panel with each row's change type and a month-rewritten flag."""
    rewritten_df = workspace.reports.report(
        "rewritten_months", rewritten_df, [census.PERIOD]
    )
    # Wrap the join key in a struct to make the join null-safe.
    month_key = struct(census.PERIOD).alias("month")
    panel_df = LAYOUT.check(MonthlyPanel(workspace.tables).table.read()).select(
        "*", month_key
    )
    change_types = {
        ADDED_BY: "added",
        REPAIRED_BY: "repaired",
        WITHDRAWN_BY: "withdrawn",
    }
    row_change = coalesce(
        *(
            when(col(column) == update_id, kind)
            for column, kind in change_types.items()
        ),
        lit("kept"),
    )
    return lookup_join(
        panel_df, rewritten_df.select(month_key, "added_rows"), ["month"], census.ROW_ID
    ).select(
        *census.PANEL_COLUMNS,
        row_change.alias("row_change"),
        col("added_rows").isNotNull().alias("month_rewritten"),
    )


def refresh_panel_by_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_month: int = 202412,
) -> DataFrame:
    """Incrementally load a new month's delivery into the panel, rewriting only the affected month partitions.

    The delivery is every census record from the first record of ``new_month`` onward, including late-arriving records
    for other months. The initial panel is built from the preceding records. Every stored row is returned as ``added``,
    ``kept`` or ``repaired`` (changed by a newly arrived imputation donor). The rewritten months are reported.
    """
    census_df, indicators_df = read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    workspace = Workspace.at(spark, out_dir)
    update_id = str(new_month)
    (first_row_id,) = (
        census_df.where(col(census.PERIOD) == new_month)
        .agg(F.min(census.ROW_ID))
        .first()
    )
    is_new = lit(False) if first_row_id is None else col(census.ROW_ID) >= first_row_id
    panel = MonthlyPanel(workspace.tables)
    panel.start(census_df.where(~is_new), indicators_df, f"before {update_id}")
    return _report_panel_update(
        workspace,
        panel.apply(census_df.where(is_new), indicators_df, update_id),
        update_id,
    )


def retract_census_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retract records superseded by a later duplicate or status correction from the month-partitioned panel.

    They would otherwise count twice in training, possibly with conflicting labels. Every row is returned as ``kept``,
    ``withdrawn`` (id and month only) or ``repaired`` (changed because its imputation donor was retracted).
    """
    census_df, indicators_df = read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    workspace = Workspace.at(spark, out_dir)
    update_id = "superseded"
    panel = MonthlyPanel(workspace.tables)
    panel.start(census_df, indicators_df, "census")
    return _report_panel_update(
        workspace,
        panel.withdraw(
            cleaning.find_superseded_records(census_df), indicators_df, update_id
        ),
        update_id,
    )


def revise_area_figures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, new_year: int = 2024
) -> DataFrame:
    """Backfill the month-partitioned panel with a year's income and population, which are published after its census.

    The panel is built with indicators from before ``new_year``, then updated with the full indicator table. Every row
    is returned as ``kept`` or ``repaired``, and only partitions containing a repaired row are rewritten.
    """
    census_df, indicators_df = read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    workspace = Workspace.at(spark, out_dir)
    update_id = f"figures of {new_year}"
    panel = MonthlyPanel(workspace.tables)
    panel.start(census_df, indicators_df.where(col(census.YEAR) < new_year), "census")
    return _report_panel_update(
        workspace, panel.revise_figures(indicators_df, update_id), update_id
    )
