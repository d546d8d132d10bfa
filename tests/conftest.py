"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shutterwatch.features.rows import FeatureRows
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.limits import BROADCAST_BYTES, SORT_ROWS, SUBTREE_VECTORS
from shutterwatch.session import build_session
from tests.helpers import SyntheticDataset, configured, create_feature_df

# Tables to inject nulls into, mapped to the columns that must stay non-null.
_NON_NULL_COLUMNS = {
    "census_raw": ["row_id"],
    "premises_panel": ["row_id"],
    "holdout_scores": ["case_id", "model_name", "prediction"],
    "area_indicators": [],
}
_UNMODIFIED_TABLES = [
    "census_lines",
    "panel_lines",
    "feature_lists",
    "booster_leaves",
    "network_units",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(data_root, tmp_path_factory) -> str:
    """Write the small tables with about 5% of each nullable column set to null, and return their folder.

    The other tables are copied unchanged from a larger scale factor, which has more source files.
    """
    folder = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(0)
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        columns = dict(zip(table.column_names, table.columns, strict=True))
        for column in table.drop_columns(non_null_columns).column_names:
            columns[column] = pc.if_else(
                rng.random(len(table)) < 0.05, None, table[column]
            )
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    for name in _UNMODIFIED_TABLES:
        pq.write_table(
            pq.read_table(data_root / "sf0.01" / f"{name}.parquet"),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture
def large_plans(spark):
    """Force large-table query plans on small tables: no broadcasts and no coalescing into a single task."""
    settings = {
        BROADCAST_BYTES: -1,
        SORT_ROWS: 0,
        SUBTREE_VECTORS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test once with small-table query plans and once with large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("large_plans")


@pytest.fixture(scope="session")
def planted(spark) -> SyntheticDataset:
    """Build a synthetic dataset whose label depends on the first two of five features.

    The last feature is constant, and many rows are duplicates.
    """
    rng = np.random.default_rng(1)
    num_rows = 3000
    vectors = np.column_stack(
        [
            rng.choice([-0.5, 2.0], num_rows, p=[0.8, 0.2]),
            rng.normal(size=num_rows).round(1),
            rng.integers(-1, 2, num_rows),
            rng.choice([-1.0, 1.0], num_rows),
            np.zeros(num_rows),
        ]
    )
    labels = (
        rng.random(num_rows)
        < 1 / (1 + np.exp(1.5 * vectors[:, 0] - 1.2 * vectors[:, 1] - 1))
    ).astype(int)
    names = ["sector", "income", "noise", "coin", "constant"]
    train, test = (
        FeatureRows.from_arrays(
            materialize(
                create_feature_df(spark, vectors[split], labels[split]).coalesce(2)
            ),
            names,
        )
        for split in (slice(2000), slice(2000, None))
    )
    return SyntheticDataset(vectors[:2000], labels[:2000], TrainingSet.of(train), test)
