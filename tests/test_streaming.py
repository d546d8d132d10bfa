"""Tests for streaming tables with late records, restarts and replayed batches."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shutterwatch.plans import streams_sql
from shutterwatch.plans.inputs import SAVED_MODEL_LAYOUT, load_available_models
from shutterwatch.sources.tables import TableStore, read_input
from shutterwatch.streaming import views
from shutterwatch.streaming.feeds import (
    run_available_now,
    read_parquet_stream,
    replay_table,
)
from shutterwatch.streaming.sinks import UpsertTable
from tests.helpers import assert_same_rows, collect_sorted_rows, run_sql, create_df


def delete_last_commits(root: Path) -> None:
    """Delete each query's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in root.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "view",
    [
        "clean_records",
        "filled_areas",
        "latest_status",
        "monthly_activity",
        "risk_alerts",
    ],
)
def test_view_matches_sql_after_out_of_order_data_and_crash_recovery(
    spark, rough_dir, tmp_path, large_plans, view
):
    get_extra_args, reference_sql = {
        "clean_records": (
            lambda: [read_input(spark, rough_dir, "area_indicators")],
            streams_sql.CLEAN_RECORDS,
        ),
        "filled_areas": (list, streams_sql.REPAIRED_AREAS),
        "latest_status": (list, streams_sql.LATEST_STATUS),
        "monthly_activity": (list, streams_sql.MONTHLY_ACTIVITY),
        "risk_alerts": (
            lambda: [
                load_available_models(spark, rough_dir)["network"],
                SAVED_MODEL_LAYOUT,
            ],
            streams_sql.RISK_ALERTS,
        ),
    }[view]
    source_path = f"{rough_dir}/{'premises_panel' if view == 'risk_alerts' else 'census_raw'}.parquet"
    records = pq.read_table(source_path).sort_by("row_id")
    landing_dir = tmp_path / "landing"
    view_dir = tmp_path / "view"
    landing_dir.mkdir()

    def refresh_view():
        stream_df = read_parquet_stream(
            spark,
            str(landing_dir),
            spark.read.parquet(source_path).schema,
            files_per_batch=1,
        )
        return getattr(views, view)(stream_df, *get_extra_args(), str(view_dir))

    pq.write_table(records[len(records) // 2 :], landing_dir / "recent.parquet")
    refresh_view()
    pq.write_table(records[: len(records) // 2], landing_dir / "late.parquet")
    refresh_view()
    delete_last_commits(view_dir)
    assert_same_rows(refresh_view().toArrow(), run_sql(rough_dir, reference_sql))


def test_upserts_across_snapshots_and_replayed_batches(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(
        TableStore(spark, str(tmp_path)),
        create_df(spark, [], schema).schema,
        ["key"],
        snapshot_every=2,
    )
    assert collect_sorted_rows(table.read()) == []
    batches = {
        0: [(None, 0), (1, 0), (2, 0)],
        1: [(1, 1)],
        2: [(None, 2), (3, 2)],
        3: [(3, 3)],
    }
    for batch_id in (0, 1, 2, 2, 3):
        table.write(create_df(spark, batches[batch_id], schema), batch_id)
    assert collect_sorted_rows(table.read()) == [(None, 2), (1, 1), (2, 0), (3, 3)]
    assert collect_sorted_rows(table.read(before=2)) == [(None, 0), (1, 1), (2, 0)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "2.parquet",
        "3.parquet",
    }


@pytest.mark.parametrize(("files", "partition_by"), [(1, []), (6, []), (1, ["part"])])
def test_replay_delivers_each_row_exactly_once_across_batches(
    spark, tmp_path, files, partition_by
):
    path, batches = str(tmp_path / "table"), []
    df = spark.range(60).selectExpr("id", "int(id % 3) AS part")
    df.repartition(files).write.parquet(path, partitionBy=partition_by)
    for _ in range(2):
        stream_df = replay_table(
            spark, path, TableStore(spark, str(tmp_path / "staging")), "id"
        )
        run_available_now(
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: batches.append(collect_sorted_rows(batch_df))
            ),
            str(tmp_path / "state"),
        )
    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == [
        (n, n % 3) for n in range(60)
    ]


def test_replay_respects_max_files_per_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shutterwatch.streaming.feeds.MAX_FILES_PER_BATCH", 2)
    path, batch_sizes = str(tmp_path / "table"), []
    spark.range(0, 100, numPartitions=10).write.parquet(path)
    stream_df = replay_table(
        spark, path, TableStore(spark, str(tmp_path / "staging")), "id"
    )
    run_available_now(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        ),
        str(tmp_path / "state"),
    )
    assert batch_sizes == [20] * 5
