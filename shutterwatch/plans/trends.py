"""Jobs that analyse premises closures by area and over time."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, lit, when

from shutterwatch import census, cleaning
from shutterwatch.evaluation.metrics import to_outcome_counts, compute_binary_metrics
from shutterwatch.explain.locations import rank_locations
from shutterwatch.explain.watchlist import watchlist
from shutterwatch.functions.periods import is_calendar_month
from shutterwatch.learning.base import Learner
from shutterwatch.learning.forecast import CLOSURE_LABEL, forecast
from shutterwatch.learning.imported import NamedModel
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.risk import risk_aggregates, with_risk
from shutterwatch.operators.columns import all_not_null
from shutterwatch.operators.history import (
    HISTORY_COLUMNS,
    count_transitions,
    previous_year_value,
)
from shutterwatch.operators.ordering import running_totals
from shutterwatch.plans.inputs import (
    AREA_INDICATORS,
    CENSUS,
    LAYOUT,
    SAVED_MODEL_LAYOUT,
    read_panel,
    load_scoring_inputs,
)
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.concurrency import run_concurrently
from shutterwatch.sources.tables import read_input, read_inputs
from shutterwatch.workspace import Workspace


def closure_watchlist(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank each district's active premises by inactivity risk, with the top risk factor, to target and justify aid.

    Reads the raw census, then saves the watchlist and all feature attributions for the listed premises.
    """
    census_df, indicators_df = read_inputs(spark, data_dir, CENSUS, AREA_INDICATORS)
    panel_df = cleaning.add_area_indicators(
        cleaning.clean_records(census_df), indicators_df
    )
    result = watchlist(
        *load_scoring_inputs(panel_df, data_dir, "booster"), SAVED_MODEL_LAYOUT
    )
    table_store = Workspace.at(spark, out_dir).tables
    watchlist_df, _ = run_concurrently(
        spark,
        lambda: table_store.save("watchlist.parquet", result.premises),
        lambda: table_store.save("watchlist_attributions.parquet", result.attributions),
    )
    return watchlist_df


def forecast_closures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = 3,
    first_test_period: int = census.FIRST_TEST_PERIOD,
    learner: Learner | None = None,
) -> DataFrame:
    """Forecast the risk of inactivity ``horizon`` months ahead for each active premises and test month.

    ``learner`` defaults to logistic regression and is trained only on outcomes before ``first_test_period``. Saves the
    model as a new version, writes the forecasts, and reports metrics for those with a known outcome.
    """
    workspace = Workspace.at(spark, out_dir)
    layout = replace(LAYOUT, first_test_period=first_test_period)
    scored_df, train_count, model = forecast(
        read_panel(spark, data_dir), layout, horizon, learner or LogisticLearner()
    )
    if model is not None:
        workspace.models.save("closure_forecast", model)
    key_columns = [census.PREMISES_ID, census.PERIOD, census.ROW_ID]
    train_count_col = lit(train_count).cast("long")
    forecasts_df = scored_df.select(
        *key_columns,
        *HISTORY_COLUMNS,
        CLOSURE_LABEL,
        train_count_col.alias("train_cases"),
        "risk",
    )
    saved_df = workspace.tables.save("closure_forecasts.parquet", forecasts_df)
    outcome_counts = to_outcome_counts(
        saved_df.selectExpr(
            CLOSURE_LABEL, "risk AS score", "int(risk > 0.5) AS prediction"
        ),
        CLOSURE_LABEL,
    )
    workspace.reports.save(
        "forecast_quality.csv", compute_binary_metrics(outcome_counts, [])
    )
    return saved_df


def rank_vacant_locations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str | NamedModel = "network",
) -> DataFrame:
    """Rank currently inactive premises per activity section, and sections per premises, to guide investors.

    The score is the predicted probability of being active for the premises' latest record with only its section
    replaced. ``model`` is either the name of a saved model or any model that takes unscaled features.
    """
    panel_df = read_panel(spark, data_dir)
    panel_df, named_model = (
        load_scoring_inputs(panel_df, data_dir, model)
        if isinstance(model, str)
        else (panel_df, model)
    )
    ranked_df = rank_locations(panel_df, *named_model, SAVED_MODEL_LAYOUT)
    return Workspace.at(spark, out_dir).tables.save(
        "vacant_locations.parquet", ranked_df
    )


def rank_at_risk_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank neighbourhoods by mean test-period inactivity risk, as predicted by the saved network, to target aid."""
    test_df = read_panel(spark, data_dir).where(
        col(LAYOUT.period) >= LAYOUT.first_test_period
    )
    scoring_df, network = load_scoring_inputs(
        test_df.where(col(census.AREA_ID).isNotNull()), data_dir, "network"
    )
    risk_df = with_risk(scoring_df, network, SAVED_MODEL_LAYOUT)
    area_stats_df = risk_df.groupBy(census.AREA_ID).agg(
        *risk_aggregates(),
        count_distinct(census.PREMISES_ID).alias("premises"),
        avg(when(LAYOUT.has_label, 1 - col(LAYOUT.label))).alias(
            "observed_inactive_rate"
        ),
    )
    # Checkpoint first: a recomputed mean may round differently and cross a range partition boundary.
    ranked_df = running_totals(
        materialize(area_stats_df),
        [],
        [desc("mean_risk"), census.AREA_ID],
        {"risk_rank": lit(1)},
    )
    metric_columns = [
        "row_count",
        "premises",
        "at_risk_rows",
        "mean_risk",
        "observed_inactive_rate",
    ]
    return ranked_df.select(
        census.AREA_ID, *metric_columns, col("risk_rank").cast("int")
    )


def aggregate_activity_by_district_sector(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the active rate by district, activity section and year, along with the previous year's rate."""
    group_keys = [census.DISTRICT_ID, census.SECTION]
    census_df = cleaning.coalesce_premises_ids(read_input(spark, data_dir, CENSUS))
    filled_df = cleaning.split_period(cleaning.fill_missing_areas(census_df))
    # Text cleaning preserves nulls, so the null filter can run first.
    valid_df = filled_df.where(all_not_null([census.YEAR, *group_keys])).select(
        census.YEAR, *group_keys, census.PREMISES_ID, census.STATUS
    )
    return (
        cleaning.add_label(cleaning.clean_texts(valid_df))
        .groupBy(census.YEAR, *group_keys)
        .agg(
            count("*").alias("row_count"),
            F.sum(census.LABEL).alias("active_rows"),
            count_distinct(census.PREMISES_ID).alias("premises"),
        )
        .withColumn("active_rate", col("active_rows") / col("row_count"))
        .withColumn(
            "previous_rate", previous_year_value("active_rate", group_keys, census.YEAR)
        )
    )


def count_monthly_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly closures, reopenings and first appearances from each premises' status history."""
    census_df = cleaning.coalesce_premises_ids(read_input(spark, data_dir, CENSUS))
    valid_df = census_df.where(
        col(census.PREMISES_ID).isNotNull() & is_calendar_month(col(census.PERIOD))
    )
    transitions_df = count_transitions(
        valid_df,
        census.PREMISES_ID,
        census.PERIOD,
        cleaning.is_active(col(census.STATUS)),
    )
    return transitions_df.withColumnsRenamed(
        {"entities": "premises", "active": "active_premises"}
    )
