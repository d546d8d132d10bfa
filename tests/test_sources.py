"""Tests for table storage, CSV ingestion and redelivered files."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from shutterwatch.plans.ingestion import ingest_monthly_files, load_panel_files
from shutterwatch.sources import filesystem
from shutterwatch.sources.csv_files import CsvFiles, decode_lines, read_lines
from shutterwatch.sources.deliveries import DeliveryStore
from shutterwatch.sources.tables import TableStore, read_inputs
from shutterwatch.workspace import Workspace
from tests.helpers import configured, get_physical_plan, collect_sorted_rows, create_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "007",
        " padded\t",
        "#comment",
        "a,b",
        '"',
        '""',
        'say "hi"',
        '"quoted"',
    ),
    *(
        "\\",
        '\\"',
        "ends in \\",
        "\\N",
        "two\nlines",
        "dos\r\nlines",
        "bare\rreturn",
        "\n",
        "\r",
        "ends in\r",
    ),
    *("\N{BYTE ORDER MARK}marked", "nul\0inside", "\0", "店🏪", "x" * 200_000),
]


@pytest.mark.parametrize("name", ["signs.csv", "signs.parquet"])
def test_table_round_trip_preserves_schema_and_rows(spark, tmp_path, name):
    rows = [
        (text, index, None if index % 2 else index / 7, text)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_df(
        spark,
        [*rows, (None, None, None, None)],
        "first string, at int, share double, last string",
    )
    TableStore(spark, str(tmp_path)).save(name, df.repartition(3))
    loaded_df = TableStore(spark, str(tmp_path)).load(name)
    assert loaded_df.dtypes == df.dtypes
    assert collect_sorted_rows(loaded_df) == collect_sorted_rows(df)


def test_save_can_overwrite_its_source_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "with space"))
    saved_df = store.save(
        "ids.parquet",
        spark.range(6).select((col("id") % 2).alias("half"), "id"),
        ["half"],
    )
    assert saved_df.columns == ["half", "id"]
    assert collect_sorted_rows(
        store.save("ids.parquet", saved_df.where("id = 3"), ["half"])
    ) == [(1, 3)]


def test_store_handles_missing_and_empty_tables_and_rejects_invalid_names(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    assert store.load("nothing.csv") is None
    assert store.save("empty.csv", spark.range(0)).count() == 0
    with pytest.raises(ValueError, match="Unknown table format"):
        store.load("table.pickle")
    with pytest.raises(ValueError, match="Not a valid name"):
        store.save("../outside.parquet", spark.range(1))


def test_read_inputs_reports_all_missing_inputs(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="first.parquet.*second.parquet"):
        read_inputs(spark, str(tmp_path), "first", "second")


def deliveries(spark, *files: tuple):
    """Build a DataFrame of raw lines from ``(file_id, file_name, day, charset, lines)`` tuples."""
    rows = [
        (file_id * 100 + index, file_id, name, datetime(2024, 1, day), charset, line)
        for file_id, name, day, charset, lines in files
        for index, line in enumerate(lines)
    ]
    delivery_schema = (
        "file_id long, file_name string, delivered_at timestamp, file_charset string"
    )
    return create_df(
        spark, rows[::-1], f"line_id long, {delivery_schema}, line_bytes binary"
    )


def create_lines_df(spark, *files: list[str]):
    rows = [
        (100 * file_id + index, file_id, "f", line)
        for file_id, lines in enumerate(files)
        for index, line in enumerate(lines)
    ]
    return create_df(
        spark, rows, "line_id long, file_id long, file_name string, line_text string"
    )


def test_header_check_reports_all_missing_columns(spark):
    lines_df = create_lines_df(
        spark, ['"b",a', "1,2", "", "1"], ["A, b"], ['a,b,"c', "1,2,3"]
    )
    checks_df = CsvFiles(lines_df, required=["a", "b"]).header_check()
    assert collect_sorted_rows(checks_df.drop("file_name")) == [
        (0, "", True, 2),
        (1, "a, b", False, 0),
        (2, "a, b", False, 1),
    ]


def test_single_incompatible_value_widens_inferred_type(spark):
    lines_df = create_lines_df(
        spark,
        ["a,b,c,d,e", " 1,1,1,NA,1", "2,9223372036854775808,-inf,,s.d.", "too,short"],
        ["z"],
    )
    types = collect_sorted_rows(
        CsvFiles(lines_df).column_types(),
        "column_name",
        "inferred_type",
        "value_count",
        "null_count",
    )
    assert types == [
        ("a", "bigint", 2, 0),
        ("b", "double", 2, 0),
        ("c", "double", 2, 0),
        ("d", "double", 0, 2),
        ("e", "string", 2, 0),
        ("z", "double", 0, 0),
    ]


def test_input_splits_are_parsed_with_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b"n,name\r\n" + b"".join(b"%d,caf\xe9\r\n" % n for n in range(3000))
    )
    (tmp_path / "b.csv").write_bytes(b"name,n\nNA,0.5\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 5000}):
        lines_df = decode_lines(read_lines(spark, str(tmp_path), charset="iso-8859-1"))
    records_df = CsvFiles(lines_df, {"n": "double", "name": "string"}).records()
    assert collect_sorted_rows(records_df, "n", "name") == sorted(
        [(0.5, None), *((n, "café") for n in range(3000))]
    )


def test_panel_load_reconciles_row_counts_and_reuses_saved_output(
    spark, rough_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    loaded_count = load_panel_files(spark, rough_dir, output_dir).count()
    workspace = Workspace.at(spark, output_dir)
    lines_df = spark.read.parquet(f"{rough_dir}/panel_lines.parquet")
    data_line_count = (
        lines_df.where("line_text <> ''").count()
        - lines_df.select("file_id").distinct().count()
    )
    assert (
        loaded_count + workspace.tables.load("rejected_panel_lines.parquet").count()
        == data_line_count
    )
    assert (
        workspace.reports.load("rows_per_label.csv").agg(F.sum("row_count")).first()[0]
        == loaded_count
    )
    assert workspace.reports.load("refused_files.csv").count() > 0
    assert (
        load_panel_files(spark, str(tmp_path / "gone"), output_dir).count()
        == loaded_count
    )
    with pytest.raises(FileNotFoundError):
        load_panel_files(spark, str(tmp_path / "gone"), output_dir, force_reload=True)


def test_panel_load_reruns_if_interrupted_before_writing_reports(
    spark, rough_dir, tmp_path, monkeypatch
):
    original_save = TableStore.save

    def fail_on_rejects_table(store, name, *args, **kwargs):
        if name.startswith("rejected"):
            raise OSError("stopped after writing the panel")
        return original_save(store, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "save", fail_on_rejects_table)
        load_panel_files(spark, rough_dir, str(tmp_path))
    load_panel_files(spark, rough_dir, str(tmp_path))
    workspace = Workspace.at(spark, str(tmp_path))
    assert workspace.tables.load("rejected_panel_lines.parquet").count() > 0
    assert workspace.reports.names() == ["refused_files.csv", "rows_per_label.csv"]


def test_ingest_monthly_files_parses_each_line_once(spark, tmp_path, monkeypatch):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "2024-01.csv").write_bytes(
        b"id_local,rotulo\n8,caf\xe9\ntoo,many,fields\n"
    )
    original_save, plans = TableStore.save, []

    def record_plan_and_save(store, name, df, **kwargs):
        plans.append(get_physical_plan(df))
        return original_save(store, name, df, **kwargs)

    monkeypatch.setattr(TableStore, "save", record_plan_and_save)
    records_df = ingest_monthly_files(
        spark, "unused", str(tmp_path / "out"), str(input_dir), "iso-8859-1"
    )
    assert collect_sorted_rows(records_df, "id_local", "rotulo") == [(8, "café")]
    assert ["regexp_extract_all" in plan for plan in plans] == [True, False]


def test_store_keeps_latest_delivery_after_failures_replays_and_late_batches(
    spark, tmp_path, monkeypatch
):
    def parse(lines_df):
        return lines_df.where("line_id % 100 > 0").select("line_id", "file_id")

    def fail_commit(*_):
        raise OSError("stopped after writing the rows")

    initial_df = deliveries(
        spark,
        (1, "a", 2, "utf-8", [b"h", b"1", b"2"]),
        (2, "b", 2, "utf-8", [b"h", b"1"]),
    )
    corrections_df = deliveries(
        spark, (3, "a", 2, "utf-8", [b"h"]), (4, "b", 1, "utf-8", [b"h", b"1", b"2"])
    )
    store = DeliveryStore(spark, str(tmp_path))
    store.apply(initial_df, parse)
    interrupted_df = deliveries(spark, (5, "c", 9, "utf-8", [b"h", b"1"]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_note", fail_commit)
        store.apply(interrupted_df, parse)
    assert collect_sorted_rows(store.rows(), "line_id") == [(101,), (102,), (201,)]
    for batch_df in (corrections_df, initial_df, interrupted_df):
        store.apply(batch_df, parse)
    assert collect_sorted_rows(store.rows(), "line_id") == [(201,), (501,)]
    assert collect_sorted_rows(store.current_files()) == [
        ("a", 3, 2),
        ("b", 2, 2),
        ("c", 5, 1),
    ]
