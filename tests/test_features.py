"""Tests for feature encoding, scaling, dataset preparation and dataset storage."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shutterwatch.features.dataset import Dataset, PanelLayout
from shutterwatch.features.encoding import FeatureEncoder, learn_levels
from shutterwatch.features.scaling import NoTrainingRowsError, Standardizer
from shutterwatch.features.store import DatasetStore
from shutterwatch.learning.logistic import LogisticLearner
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.sources.tables import TableStore
from shutterwatch.workspace import Workspace
from tests.helpers import configured, get_physical_plan, collect_sorted_rows, create_df

LAYOUT = PanelLayout(
    "id",
    "open",
    "month",
    numeric=["income"],
    categories=["sector", "absent"],
    first_test_period=10,
)


@pytest.fixture
def panel(spark):
    rows = [
        (1, 1, 1, 1.0, "b"),
        (2, 0, 9, 3.0, "a"),
        (3, 1, 10, 5.0, "it's, new"),
        (4, 1, None, 1.0, "b"),
        (5, 2, 1, 1.0, "b"),
        (6, 1, 1, math.nan, "b"),
        (7, None, 1, -math.inf, None),
    ]
    return create_df(
        spark, rows, "id long, open int, month int, income double, sector string"
    )


def test_learn_levels_sorts_by_code_point_and_respects_max_levels(spark):
    values = ["é", "Z", "a", "", "a ", "😀", "\N{FULLWIDTH TILDE}", None]
    df = create_df(
        spark,
        [(value, str(i), None) for i, value in enumerate(values)],
        "a string, b string, c string",
    )
    assert learn_levels(df, ["a", "b", "c"], max_levels=7) == {
        "a": sorted(values[:-1]),
        "c": [],
    }


def test_reference_null_and_unseen_levels_encode_as_zeros(spark):
    train_df = create_df(
        spark, [("b", None), ("a", None), ("c", None)], "kind string, void string"
    )
    encoder = FeatureEncoder([], ["kind", "void"]).fit(train_df)
    rows = [
        (0, "a", None),
        (1, "c", None),
        (2, None, None),
        (3, "B", None),
        (4, "b", "new"),
    ]
    encoded_df = encoder.transform(
        create_df(spark, rows, "at int, kind string, void string")
    )
    result_df = encoded_df.select(
        "at",
        "raw",
        encoder.hot_names().alias("hot"),
        encoder.has_unseen().alias("unseen"),
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        ([0, 0], [], False),
        ([0, 1], ["kind_c"], False),
        ([0, 0], [], False),
        ([0, 0], [], True),
        ([1, 0], ["kind_b"], True),
    ]


def test_prepare_filters_invalid_rows_and_fits_scaler_on_training_period(panel):
    dataset = Dataset.prepare(panel, LAYOUT)
    assert dataset.names == ["income", "sector_b", "sector_it's, new"]
    assert collect_sorted_rows(dataset.rows) == [
        (1, "train", 1, [1, 1, 0], [-1, 1, 0]),
        (2, "train", 0, [3, 0, 0], [1, -1, 0]),
        (3, "test", 1, [5, 0, 1], [3, -1, 1]),
    ]
    assert "Exchange" not in get_physical_plan(dataset.rows)


def test_time_split_uses_predicate_pushdown_and_column_pruning(spark, panel, tmp_path):
    panel.withColumn("notes", lit("unused")).write.parquet(str(tmp_path / "panel"))
    dataset = Dataset.standardize(
        LAYOUT.encode(spark.read.parquet(str(tmp_path / "panel")))
    )
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        train_plan = get_physical_plan(dataset.train.frame)
        test_plan = get_physical_plan(dataset.test.frame)
    assert "LessThan(month,10)" in train_plan
    assert "GreaterThanOrEqual(month,10)" in test_plan
    assert "notes" not in train_plan


def test_feature_selection_ignores_unknown_and_duplicate_names(panel):
    dataset = Dataset.prepare(panel, LAYOUT)
    selected = dataset.keep(["sector_b", "floor_space", "income", "sector_b"])
    assert selected.names == ["sector_b", "income"]
    assert collect_sorted_rows(selected.test.expanded(), "features") == [([-1, 3],)]
    with pytest.raises(ValueError, match="None of the listed"):
        dataset.keep(["floor_space"])


def test_prepare_requires_training_rows(panel):
    with pytest.raises(NoTrainingRowsError):
        Dataset.prepare(panel.where("month >= 10"), LAYOUT)


def test_scaler_weights_duplicate_rows_and_is_stable_with_large_offsets(spark):
    values = np.array([1e9 + 1] * 997 + [1e9 + 2, 1e9 + 5, 1e9 + 5])
    scaler = Standardizer().fit(
        create_df(spark, [([value, 0.1],) for value in values], "raw array<double>")
    )
    assert scaler.means == [pytest.approx(values.mean(), rel=1e-15), 0.1]
    assert scaler.scales == [pytest.approx(values.std(), rel=1e-4), 1.0]


def test_inferred_numeric_features_exclude_leakage_columns(spark):
    schema = (
        "row_id long, actividad int, fecha_reporte int, id_barrio_local long, latitud_local double, mes int, "
        "renta_Distrito double, renta_media double, floor_space int, rotulo string, notes string"
    )
    assert PanelLayout().with_all_numeric(create_df(spark, [], schema)).numeric == (
        "renta_media",
        "floor_space",
    )


def test_prepare_and_save_scans_panel_twice(spark, panel, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    dataset = Dataset.prepare(panel.mapInArrow(count_rows_read, panel.schema), LAYOUT)
    workspace = Workspace.at(spark, str(tmp_path))
    workspace.record_preparation(dataset, TrainingSet.of(dataset.train), "income")
    valid_count = dataset.rows.count()
    assert rows_read.value == 2 * panel.count()
    assert (
        workspace.reports.load("row_usage.csv").first().unusable_rows
        == panel.count() - valid_count
        > 0
    )


def test_builds_features_from_saved_model_feature_names(panel):
    rows = LAYOUT.with_features(
        panel.where("id < 3"), ["sector_a", "floor_space", "income", "sector_z"]
    )
    assert collect_sorted_rows(rows.expanded(), "id", "features") == [
        (1, [0, 0, 1, 0]),
        (2, [1, 0, 3, 0]),
    ]


def test_stages_compose_and_persist_in_spark_pipeline(panel, tmp_path):
    df = panel.where("id <= 4").withColumnsRenamed({"id": "row_id", "open": "label"})
    model = Pipeline(stages=[LAYOUT.encoder(), Standardizer(), LogisticLearner()]).fit(
        df
    )
    model.save(str(tmp_path / "model"))
    assert collect_sorted_rows(
        PipelineModel.load(str(tmp_path / "model")).transform(df)
    ) == collect_sorted_rows(model.transform(df))


def test_store_round_trips_dataset_and_detects_corruption(spark, panel, tmp_path):
    dataset = Dataset.prepare(panel, LAYOUT)
    store = DatasetStore(spark, str(tmp_path))
    tables = TableStore(spark, str(tmp_path))
    assert store.load() is None
    store.save(dataset)
    assert (
        collect_sorted_rows(store.load().rows)
        == collect_sorted_rows(store.matched("raw", "features"))
        == collect_sorted_rows(dataset.rows)
    )

    tables.save(
        "train_labels.parquet",
        tables.load("train_labels.parquet").withColumn("row_id", col("row_id") + 1),
    )
    with pytest.raises(ValueError, match="different rows"):
        store.load()
    tables.save(
        "test_raw.parquet",
        tables.load("test_raw.parquet").withColumn("raw", F.slice("raw", 1, 2)),
    )
    with pytest.raises(ValueError, match="same 3 features"):
        store.load()
    (tmp_path / "test_scaled.parquet" / "_schema.json").unlink()
    assert store.load() is None
