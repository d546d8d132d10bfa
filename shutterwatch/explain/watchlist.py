"""Rank active premises by their risk of inactivity and report the feature that increases each one's risk most."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    coalesce,
    col,
    exp,
    lit,
    max_by,
    struct,
)

from shutterwatch import census
from shutterwatch.explain.attributions import count_vectors
from shutterwatch.explain.tree_shapley import compute_tree_shap
from shutterwatch.features.dataset import PanelLayout
from shutterwatch.features.rows import PROFILE
from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.imported import NamedModel
from shutterwatch.operators.columns import all_not_null
from shutterwatch.operators.ordering import running_totals
from shutterwatch.runtime.batches import map_vectors
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.concurrency import map_concurrently

_TIE_TOLERANCE = 1e-9


class Watchlist(NamedTuple):
    """The ranked ``premises`` (one row each) and their ``attributions`` (one row per premises and feature)."""

    premises: DataFrame
    attributions: DataFrame


def watchlist(panel: DataFrame, booster: NamedModel, layout: PanelLayout) -> Watchlist:
    """Rank by risk, within each district, the premises whose latest record is active, scorable and in the test period.

    The latest record is selected by period, then row id. Attributions are exact and use all scorable records
    before the test period as the background. Ties for the main reason are broken by feature name.
    """
    id_cols = [census.PREMISES_ID, layout.row_id, layout.period, census.DISTRICT_ID]
    is_scorable = coalesce(layout.has_numbers, lit(False)).alias("is_scorable")
    records = layout.with_features(panel, booster.names)
    records = records.map(
        lambda df: materialize(df.select(*id_cols, layout.label, is_scorable, PROFILE))
    )
    in_test_period = col(layout.period) >= layout.first_test_period

    def find_active_premises(df: DataFrame) -> DataFrame:
        latest_row = max_by(
            struct(*df.columns), struct(layout.period, layout.row_id)
        ).alias("latest")
        latest = (
            df.where(all_not_null([census.PREMISES_ID, layout.period]))
            .groupBy(census.PREMISES_ID)
            .agg(latest_row)
        )
        is_active = col(layout.label) == 1
        return materialize(
            latest.select("latest.*").where(
                col("is_scorable") & in_test_period & is_active
            )
        )

    active = records.map(find_active_premises)
    background = records.where(col("is_scorable") & ~in_test_period)
    vector_counts = map_concurrently(
        panel.sparkSession, count_vectors, [active, background]
    )
    attributions = compute_tree_shap(
        booster.model.leaves, booster.names, *vector_counts
    )

    reasons = arrays_zip(
        array_of(booster.names).alias("main_reason"), col("phi").alias("reason_phi")
    )
    top_reason = array_min(
        F.filter(
            reasons, lambda x: x["reason_phi"] <= array_min("phi") + _TIE_TOLERANCE
        )
    )
    log_odds = map_vectors(booster.model.log_odds_kernel(), "features", "double")
    scored = active.attach(
        attributions.vectors.select(
            PROFILE, log_odds.alias("log_odds"), top_reason.alias("reason")
        )
    )
    ranked = running_totals(
        scored,
        [census.DISTRICT_ID],
        ["log_odds", census.PREMISES_ID],
        {"risk_rank": lit(1)},
    )
    risk = (1 / (1 + exp("log_odds"))).alias("risk")
    return Watchlist(
        ranked.select(*id_cols, risk, col("risk_rank").cast("int"), "reason.*"),
        active.frame.select(census.PREMISES_ID, layout.row_id).join(
            attributions.per_row(active), layout.row_id
        ),
    )
