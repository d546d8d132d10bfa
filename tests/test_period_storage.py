"""Tests for period-partitioned tables and incremental updates to the monthly panel."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

from shutterwatch import census, cleaning
from shutterwatch.monthly_panel import MonthlyPanel
from shutterwatch.plans.cleaning_sql import BUILT_PANEL
from shutterwatch.sources.tables import TableStore, read_inputs
from shutterwatch.sources.versions import VersionStore
from tests.helpers import (
    assert_same_rows,
    files_under,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    create_df,
)

SCHEMA = "month int, sign string"
ROWS = [
    (None, "undated"),
    (-5, "odd"),
    (202312, "old"),
    (202401, "first"),
    (202401, "first"),
    (202402, "second"),
]


def stop(*_):
    raise OSError("stopped")


def test_out_of_order_and_retried_batches_match_full_rebuild(
    spark, rough_dir, tmp_path, monkeypatch
):
    census_df, indicators_df = read_inputs(
        spark, rough_dir, "census_raw", "area_indicators"
    )
    # Most imputation donors are in the earliest months, so loading those late replaces donors already in use.
    is_late = coalesce(col(census.PERIOD) <= 202003, lit(True))
    panel = MonthlyPanel(TableStore(spark, str(tmp_path)))
    with pytest.raises(FileNotFoundError, match="start one first"):
        panel.apply(census_df, indicators_df, "too early")
    panel.start(census_df.where(~is_late), indicators_df, "recent")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionStore, "publish", stop)
        panel.apply(census_df.where(is_late), indicators_df, "late")
    files_before = files_under(tmp_path / "monthly_panel.parquet")
    assert (
        collect_sorted_rows(
            panel.apply(census_df.where(is_late), indicators_df, "late")
        )
        == []
    )
    assert files_under(tmp_path / "monthly_panel.parquet") == files_before
    assert panel.table.read().where("repaired_by = 'late'").count() > 0
    assert_same_rows(
        panel.table.read().select(*census.PANEL_COLUMNS).toArrow(),
        run_sql(rough_dir, BUILT_PANEL),
    )


def create_census_df(spark, data_dir: str, rows: list[tuple]):
    """Build raw census records from (row ID, premises, month, neighbourhood) tuples, all in one district."""
    df = create_df(
        spark,
        rows,
        "row_id long, id_local long, fecha_reporte int, id_barrio_local long",
    )
    df = df.selectExpr(
        "*", "1L AS id_distrito_local", "concat('Área ', row_id) AS desc_barrio_local"
    )
    (template_df,) = read_inputs(spark, data_dir, "census_raw")
    return template_df.limit(0).unionByName(
        df.withColumn("desc_distrito_local", lit("SUR")), True
    )


def test_withdrawn_donors_are_permanently_replaced_and_revisions_rewrite_only_affected_partitions(
    spark, rough_dir, tmp_path, monkeypatch
):
    relocated_rows = [(1, 7, 202212, 11), (2, 7, 202301, None), (3, 7, 202401, 12)]
    rows = [*relocated_rows, (4, 8, None, 11), (5, 8, 202301, None), (6, 9, 202302, 11)]
    census_df = create_census_df(spark, rough_dir, rows)
    panel = MonthlyPanel(TableStore(spark, str(tmp_path)))
    indicator_rows = [(11, 2023, 1100.0, 5.0), (12, 2023, 1200.0, 6.0)]
    indicators_df = create_df(
        spark,
        indicator_rows,
        "id_barrio_local long, anio int, renta_media double, total_poblacion double",
    )
    panel.start(census_df, indicators_df, "all")
    unaffected_partitions = [
        tmp_path / "monthly_panel.parquet" / f"fecha_reporte={month}"
        for month in (202302, 202401)
    ]
    files_before = list(map(files_under, unaffected_partitions))

    withdrawals_df = create_df(
        spark,
        [(1, 202212), (1, 202212), (4, None), (99, 209901)],
        "row_id long, fecha_reporte int",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionStore, "publish", stop)
        panel.withdraw(withdrawals_df, indicators_df, "mistakes")
    assert (
        collect_sorted_rows(panel.withdraw(withdrawals_df, indicators_df, "mistakes"))
        == []
    )
    redelivered_df = create_census_df(
        spark, rough_dir, [*rows, (7, 7, 202303, None), (8, 8, 202303, None)]
    )
    assert collect_sorted_rows(panel.apply(redelivered_df, indicators_df, "again")) == [
        (202303, 2, 0, 0)
    ]
    assert collect_sorted_rows(
        panel.read(), "row_id", "id_barrio_local", "desc_barrio_local", "renta_media"
    ) == [
        (2, 12, "area 3", 1200.0),
        (3, 12, "area 3", None),
        (5, None, "area 5", None),
        (6, 11, "area 6", 1100.0),
        (7, 12, "area 3", 1200.0),
        (8, None, "area 8", None),
    ]
    tombstones_df = panel.table.read().where("withdrawn_by = 'mistakes'")
    assert collect_sorted_rows(tombstones_df, "row_id", "id_local", "own_area") == [
        (1, None, None),
        (4, None, None),
    ]

    changes_df = panel.revise_figures(
        indicators_df.replace(1200.0, 1250.0), "second edition"
    )
    assert collect_sorted_rows(changes_df) == [(202301, 0, 1, 0), (202303, 0, 1, 0)]
    assert collect_sorted_rows(panel.read().where("renta_media = 1250"), "row_id") == [
        (2,),
        (7,),
    ]
    assert (
        all(files_before)
        and list(map(files_under, unaffected_partitions)) == files_before
    )


def test_find_superseded_records_avoids_broadcast(spark):
    df = spark.range(50).selectExpr(
        "id AS row_id", f"id % 48 AS {census.PREMISES_ID}", f"202401 AS {census.PERIOD}"
    )
    superseded_df = cleaning.find_superseded_records(df)
    assert "Broadcast" not in get_physical_plan(superseded_df)
    assert collect_sorted_rows(superseded_df) == [(0, 202401), (1, 202401)]
