"""Census and panel tables maintained incrementally from streams.

Each function takes a streaming DataFrame, updates the table under ``root`` with the available data
and returns that table. Call it again with the same ``root`` to resume. Corrections may arrive years
late and must still be applied, so no watermark is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from shutterwatch import census, cleaning
from shutterwatch.features.dataset import PanelLayout
from shutterwatch.learning.imported import NamedModel
from shutterwatch.learning.risk import ALERT_THRESHOLD, risk_aggregates, with_risk
from shutterwatch.operators.columns import all_not_null
from shutterwatch.sources.tables import TableStore
from shutterwatch.streaming.donor_fill import update_filled_table
from shutterwatch.streaming.feeds import run_available_now, state_on_disk
from shutterwatch.streaming.sinks import UpsertTable


def _append(stream_df: DataFrame, root: str) -> DataFrame:
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", f"{root}/table"),
        f"{root}/checkpoint",
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(f"{root}/table")


def _upsert(agg_df: DataFrame, keys: Sequence[str], root: str) -> DataFrame:
    table = UpsertTable(
        TableStore(agg_df.sparkSession, f"{root}/table"), agg_df.schema, keys
    )
    run_available_now(
        agg_df.writeStream.outputMode("update").foreachBatch(table.write),
        f"{root}/checkpoint",
    )
    return table.read()


def clean_records(
    records: DataFrame, area_indicators: DataFrame, root: str
) -> DataFrame:
    """Clean census records and add labels, coordinates and area indicators. Missing areas are not imputed."""
    cleaned = cleaning.add_label(
        cleaning.locate(cleaning.clean_texts(cleaning.coalesce_premises_ids(records)))
    )
    enriched = cleaning.add_area_indicators(cleaned, area_indicators).select(
        census.ROW_ID,
        census.PREMISES_ID,
        census.PERIOD,
        census.AREA_ID,
        census.ACCESS,
        census.SECTION,
        census.LABEL,
        census.LATITUDE,
        census.LONGITUDE,
        *census.INDICATORS,
    )
    return _append(enriched, root)


def filled_areas(records: DataFrame, root: str) -> DataFrame:
    """Impute missing census areas from each premises' first complete record, even if that record arrives later."""
    areas = cleaning.coalesce_premises_ids(records).select(
        census.ROW_ID, census.PREMISES_ID, *census.AREA_COLUMNS
    )
    return update_filled_table(areas, cleaning.AREA_FILL, root)


def latest_status(records: DataFrame, root: str) -> DataFrame:
    """Return each premises' latest record, by period and then row id, with its first period and record count.

    Only the latest status is cleaned, after the aggregation.
    """
    latest = F.max(struct(census.PERIOD, census.ROW_ID, census.SIGN, census.STATUS))
    statuses = (
        cleaning.coalesce_premises_ids(records)
        .where(all_not_null([census.PREMISES_ID, census.PERIOD]))
        .groupBy(census.PREMISES_ID)
        .agg(
            latest.alias("newest"),
            F.min(census.PERIOD).alias("first_period"),
            count("*").alias("record_count"),
        )
        .select(
            census.PREMISES_ID,
            *(f"newest.{name}" for name in (census.ROW_ID, census.PERIOD, census.SIGN)),
            cleaning.is_active(col("newest")[census.STATUS])
            .cast("int")
            .alias(census.LABEL),
            "first_period",
            "record_count",
        )
    )
    with state_on_disk(records.sparkSession):
        return _upsert(statuses, [census.PREMISES_ID], root)


def monthly_activity(records: DataFrame, root: str) -> DataFrame:
    """Count total, active and incomplete records by raw period and district, including null keys."""
    keys = [census.PERIOD, census.DISTRICT_ID]
    totals = (
        records.withColumn("is_active", cleaning.is_active(col(census.STATUS)))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_if("is_active").alias("active_rows"),
            count_if(~cleaning.AREA_FILL.is_complete).alias("incomplete_rows"),
        )
        .withColumn("active_rate", col("active_rows") / col("row_count"))
    )
    return _upsert(totals, keys, root)


def risk_alerts(
    records: DataFrame,
    model: NamedModel,
    layout: PanelLayout,
    root: str,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute the mean risk of panel records per period and neighbourhood, and flag means above ``threshold``.

    Records are scored once into a separate table, which is the streaming source for the alerts.
    """
    keys = [census.PERIOD, census.AREA_ID]
    scores = with_risk(records.where(all_not_null(keys)), model, layout).select(
        census.ROW_ID, *keys, "score", "risk"
    )
    _append(scores, f"{root}/scores")
    score_stream = records.sparkSession.readStream.schema(scores.schema).parquet(
        f"{root}/scores/table"
    )
    alerts = (
        score_stream.groupBy(*keys)
        .agg(*risk_aggregates())
        .withColumn("is_alert", col("mean_risk") > threshold)
    )
    return _upsert(alerts, keys, f"{root}/alerts")
