"""Tests for closure forecasts: case generation, label leakage and model persistence."""

import pytest
from pyspark.sql.functions import expr

from shutterwatch.explain.locations import rank_locations
from shutterwatch.features.dataset import PanelLayout
from shutterwatch.learning.forecast import build_closure_cases, forecast
from shutterwatch.learning.forests import DecisionTreeLearner
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.svm import MarginModel
from shutterwatch.operators.history import HISTORY_COLUMNS
from shutterwatch.plans.trends import forecast_closures
from shutterwatch.sources.tables import read_input
from shutterwatch.workspace import Workspace
from tests.helpers import pairwise_auc, collect_sorted_rows, create_df

LAYOUT = PanelLayout(numeric=(), categories=())


def test_closure_cases_use_calendar_months_and_latest_record_per_month(spark):
    monthly_statuses = [
        (202310, 1),
        (202311, 1),
        (202311, 0),
        (202312, 1),
        (202313, 0),
        (202402, 1),
        (202404, 0),
        (202404, 2),
    ]
    rows = [(row_id, 7, *status) for row_id, status in enumerate(monthly_statuses)] + [
        (20, None, 202402, 1),
        (21, 8, 202402, 1),
    ]
    panel_df = create_df(
        spark, rows, "row_id long, id_local long, fecha_reporte int, actividad int"
    )
    cases = collect_sorted_rows(
        build_closure_cases(panel_df, LAYOUT, horizon=2),
        "row_id",
        *HISTORY_COLUMNS,
        "closes"
    )
    assert cases == [
        (0, 1, 1.0, 1, 0),
        (3, 3, 2 / 3, 1, 0),
        (5, 4, 3 / 4, 2, 1),
        (21, 1, 1.0, 1, None),
    ]
    result = forecast(panel_df, LAYOUT, 2, LogisticLearner())
    assert (collect_sorted_rows(result.cases, "row_id", "risk"), *result[1:]) == (
        [(5, None), (21, None)],
        1,
        None,
    )


def test_future_labels_do_not_leak_and_saved_model_reproduces_forecasts(
    spark, rough_dir, tmp_path
):
    learner = DecisionTreeLearner(max_depth=3)
    workspace = Workspace.at(spark, str(tmp_path))
    forecasts_df = forecast_closures(
        spark,
        rough_dir,
        str(tmp_path),
        horizon=6,
        first_test_period=202307,
        learner=learner,
    )
    labelled = forecasts_df.dropna(subset="closes").toPandas()
    assert labelled["fecha_reporte"].min() == 202307
    metrics = workspace.reports.load("forecast_quality.csv").first()
    assert metrics.auc == pytest.approx(
        pairwise_auc(labelled["closes"], labelled["risk"])
    )

    panel_df = read_input(spark, rough_dir, "premises_panel")
    layout = PanelLayout(first_test_period=202307)
    saved_model = workspace.models.load("closure_forecast")
    rescored_df = saved_model.with_risk(
        build_closure_cases(panel_df, layout, saved_model.horizon).where(
            "fecha_reporte >= 202307"
        )
    )
    assert collect_sorted_rows(rescored_df, "row_id", "risk") == collect_sorted_rows(
        forecasts_df, "row_id", "risk"
    )
    flipped_df = panel_df.withColumn(
        "actividad", expr("if(fecha_reporte >= 202307, 1 - actividad, actividad)")
    )
    trees = [
        model.classifier.trees
        for model in (forecast(flipped_df, layout, 6, learner).model, saved_model)
    ]
    assert trees[0].value.tolist() == trees[1].value.tolist()


def test_rank_locations_rejects_margin_model(spark):
    with pytest.raises(ValueError, match="probabilities"):
        rank_locations(spark.range(0), MarginModel([], 0.0), [], LAYOUT)
