"""Jobs that backfill the streaming tables from the stored census and panel.

Rerun with the same ``out_dir`` to resume an interrupted backfill. For continuous ingestion, pass a stream from
:func:`shutterwatch.streaming.feeds.read_parquet_stream` to the functions in :mod:`shutterwatch.streaming.views`.
"""

from pyspark.sql import DataFrame, SparkSession

from shutterwatch.census import ROW_ID
from shutterwatch.plans.inputs import (
    AREA_INDICATORS,
    CENSUS,
    PANEL,
    SAVED_MODEL_LAYOUT,
    load_scoring_inputs,
)
from shutterwatch.sources.tables import (
    TableStore,
    get_input_path,
    read_input,
    require_inputs,
)
from shutterwatch.streaming import views
from shutterwatch.streaming.feeds import replay_table
from shutterwatch.workspace import Workspace


def _prepare_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    table_name: str,
    view_name: str,
) -> tuple[DataFrame, str]:
    """Return a stream that replays the stored table, and the target view's directory."""
    input_path = get_input_path(data_dir, table_name)
    view_dir = f"{Workspace.at(spark, out_dir).root}/streams/{view_name}"
    require_inputs(spark, input_path)
    return (
        replay_table(
            spark, input_path, TableStore(spark, f"{view_dir}/backfill"), ROW_ID
        ),
        view_dir,
    )


def stream_clean_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, label, geolocate and enrich incoming census records, and append them to a table."""
    indicators_df = read_input(spark, data_dir, AREA_INDICATORS)
    stream_df, view_dir = _prepare_backfill(
        spark, data_dir, out_dir, CENSUS, "clean_records"
    )
    return views.clean_records(stream_df, indicators_df, view_dir)


def stream_donor_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing area fields in incoming records, updating stored rows when their donor record arrives late."""
    return views.filled_areas(
        *_prepare_backfill(spark, data_dir, out_dir, CENSUS, "filled_areas")
    )


def stream_latest_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest status per premises as monthly records and late corrections arrive."""
    return views.latest_status(
        *_prepare_backfill(spark, data_dir, out_dir, CENSUS, "latest_status")
    )


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the active rate and the missing-area count per month and district as records arrive."""
    return views.monthly_activity(
        *_prepare_backfill(spark, data_dir, out_dir, CENSUS, "monthly_activity")
    )


def stream_risk_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming panel records with the saved network and flag neighbourhoods with high monthly risk."""
    stream_df, view_dir = _prepare_backfill(
        spark, data_dir, out_dir, PANEL, "risk_alerts"
    )
    return views.risk_alerts(
        *load_scoring_inputs(stream_df, data_dir, "network"),
        SAVED_MODEL_LAYOUT,
        view_dir,
    )
