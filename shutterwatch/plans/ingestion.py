"""Jobs that ingest source files into tables.

When given a ``csv_dir``, a job reads the files in that directory using ``charset`` instead of the raw lines table in
``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, pmod, xxhash64

from shutterwatch import census
from shutterwatch.cleaning import area_figures
from shutterwatch.functions.numbers import parse_integer
from shutterwatch.operators.columns import all_not_null, lower_case_names, union_all
from shutterwatch.plans.inputs import (
    AREA_INDICATORS,
    CENSUS,
    CENSUS_LINES,
    PANEL_LINES,
    read_panel,
)
from shutterwatch.runtime.concurrency import map_concurrently, run_concurrently
from shutterwatch.sources import filesystem
from shutterwatch.sources.census_files import census_records, monthly_files, panel_files
from shutterwatch.sources.csv_files import CsvFiles, decode_lines, read_lines
from shutterwatch.sources.deliveries import DeliveryStore
from shutterwatch.sources.period_table import PeriodTable
from shutterwatch.sources.tables import FORMATS, TableStore, read_input
from shutterwatch.workspace import Workspace


def _read_census_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None, charset: str
) -> DataFrame:
    return (
        read_lines(spark, csv_dir, charset)
        if csv_dir
        else read_input(spark, data_dir, CENSUS_LINES)
    )


def _read_panel_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None, charset: str
) -> DataFrame:
    return (
        decode_lines(read_lines(spark, csv_dir, charset))
        if csv_dir
        else read_input(spark, data_dir, PANEL_LINES)
    )


def _drop_rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("NOT is_rejected").drop("is_rejected", "reject")


def _store_parsed(
    tables: TableStore, table_name: str, rejects_table_name: str, parsed_df: DataFrame
) -> DataFrame:
    """Write valid and rejected rows as two partitions in one pass, save a rejects table and return the valid rows."""
    saved_df = tables.save(table_name, parsed_df, partition_by=["is_rejected"])
    tables.save(rejects_table_name, saved_df.where("is_rejected").select("reject.*"))
    return _drop_rejected(saved_df)


def check_required_columns(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """Validate each panel file's header before loading, listing all missing required columns."""
    return panel_files(
        _read_panel_lines(spark, data_dir, csv_dir, charset)
    ).header_check()


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """Infer each panel file's column types from all its rows; a single nonconforming value changes the type."""
    return CsvFiles(_read_panel_lines(spark, data_dir, csv_dir, charset)).column_types()


def schema_drift(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """Return each column's common type across all panel files and its number of distinct inferred types."""
    return CsvFiles(_read_panel_lines(spark, data_dir, csv_dir, charset)).common_types()


def load_panel_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    force_reload: bool = False,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """Load the cleaned CSV files into a typed panel table, or reuse the existing table.

    Files missing required columns are rejected and reported, and malformed lines are quarantined with a
    reason, so a bad file neither fails the load nor is silently dropped. A previous load is reused only if
    it also finished writing these reports.
    """
    workspace = Workspace.at(spark, out_dir)
    marker_path = workspace.tables.path("loaded_panel.json")
    success_marker = {"is_finished": True, "csv_dir": csv_dir, "charset": charset}
    if (
        not force_reload
        and filesystem.exists(spark, marker_path)
        and filesystem.read_json(spark, marker_path) == success_marker
    ):
        if (saved_df := workspace.tables.load("loaded_panel.parquet")) is not None:
            return _drop_rejected(saved_df)
    files = panel_files(_read_panel_lines(spark, data_dir, csv_dir, charset))
    filesystem.write_note(spark, marker_path, {"is_finished": False})
    parsed_df = lower_case_names(files.parsed())
    panel_df = _store_parsed(
        workspace.tables,
        "loaded_panel.parquet",
        "rejected_panel_lines.parquet",
        parsed_df,
    )
    run_concurrently(
        spark,
        lambda: workspace.reports.report("refused_files", files.refused(), ["file_id"]),
        lambda: workspace.record_labels(panel_df),
    )
    filesystem.write_note(spark, marker_path, success_marker)
    return panel_df


def ingest_monthly_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """Union monthly census files with differing encodings, headers and column orders into one raw table.

    The table is fully overwritten, so reruns are idempotent. Unparseable lines are quarantined with a
    rejection reason.
    """
    parsed_df = monthly_files(
        _read_census_lines(spark, data_dir, csv_dir, charset)
    ).parsed(parse_integer)
    tables = Workspace.at(spark, out_dir).tables
    return _store_parsed(
        tables, "stacked_census.parquet", "rejected_census_lines.parquet", parsed_df
    )


def rejected_census_lines(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    charset: str = "utf-8",
) -> DataFrame:
    """List rejected census lines with their rejection reasons, to report back to the data provider."""
    rejected_df = monthly_files(
        _read_census_lines(spark, data_dir, csv_dir, charset)
    ).rejects()
    return rejected_df.select("line_id", "file_id", "file_name", "reason")


def replace_redelivered_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert delivered files into the census table, so that a corrected file replaces its previous version.

    Deliveries are committed in ``batches``, so an interruption loses at most one batch of work. Returns
    one row per file name with its current file id and its delivery, row and distinct premises counts.
    """
    lines_df = read_input(spark, data_dir, CENSUS_LINES)
    store = DeliveryStore(
        spark, Workspace.at(spark, out_dir).tables.path("current_census")
    )
    for batch in range(batches):
        in_batch = pmod(xxhash64("file_id"), lit(batches)) == batch
        store.apply(
            lines_df.where(in_batch),
            lambda current_df: census_records(monthly_files(current_df)),
        )
    file_counts = store.rows().groupBy("file_id")
    file_counts = file_counts.agg(
        count("*").alias("stored_rows"),
        count_distinct(census.PREMISES_ID).alias("premises"),
    )
    summary_df = (
        store.current_files()
        .join(file_counts, "file_id", "left")
        .fillna(0, ["stored_rows", "premises"])
    )
    return summary_df.select(
        "file_name", "file_id", "deliveries", "stored_rows", "premises"
    )


def load_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the income and population indicators, deduplicated to one row per neighbourhood and year.

    Rows with null keys and keys with conflicting values are reported for the data owner to correct.
    """
    raw_df = read_input(spark, data_dir, AREA_INDICATORS)
    reports = Workspace.at(spark, out_dir).reports
    indicators_df = area_figures(raw_df)
    run_concurrently(
        spark,
        lambda: reports.save(
            "indicators_without_key.csv",
            raw_df.where(~all_not_null(census.INDICATOR_KEYS)),
        ),
        lambda: reports.save(
            "conflicting_indicators.csv", indicators_df.where("has_conflict")
        ),
    )
    return indicators_df


def table_store_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw census as CSV and Parquet, then read both copies back and return their union."""
    census_df = read_input(spark, data_dir, CENSUS)
    tables = Workspace.at(spark, out_dir).tables

    def export(file_format: str) -> DataFrame:
        return tables.save(f"census.{file_format}", census_df).select(
            lit(file_format).alias("stored_format"), "*"
        )

    return union_all(map_concurrently(spark, export, FORMATS))


def read_stored_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: int | None = census.FIRST_TEST_PERIOD,
    last: int | None = None,
) -> DataFrame:
    """Write the panel partitioned by month and read a month range (default: the test period) with partition pruning."""
    table = PeriodTable(
        Workspace.at(spark, out_dir).tables, "panel_by_month.parquet", census.PERIOD
    )
    table.save(read_panel(spark, data_dir))
    return table.read(first, last)
