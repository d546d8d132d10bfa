"""Shared test utilities, assertions and brute-force reference implementations."""

import itertools
import math
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterwatch.features.rows import FeatureRows
from shutterwatch.functions.expressions import named
from shutterwatch.learning.training_set import TrainingSet
from shutterwatch.runtime.batches import to_arrow


class SyntheticDataset(NamedTuple):
    """A synthetic dataset: training data as both arrays and a ``TrainingSet``, plus a test set."""

    vectors: np.ndarray
    labels: np.ndarray
    data: TrainingSet
    test: FeatureRows

    def test_auc(self, model: Transformer) -> float:
        """Return the model's AUC on the test set."""
        scored = (
            model.transform(self.test.expanded()).select("label", "score").toPandas()
        )
        return pairwise_auc(scored["label"], scored["score"])


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, preserving NaN values."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: list,
    dtype: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, list(enumerate(values)), f"at int, value {dtype}"
    ).repartition(2)
    return [
        row[0] for row in df.orderBy("at").select(column_fn(col("value"))).collect()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> str:
        return repr(
            [value for value in row.values() if not isinstance(value, float | list)]
        )

    return sorted(table.to_pylist(), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        for name, value in expected_row.items():
            if actual_row[name] != value:
                assert isinstance(value, float | list), (name, actual_row, expected_row)
                assert actual_row[name] == pytest.approx(
                    value, rel=0, abs=1e-9, nan_ok=True
                ), (name, actual_row, expected_row)


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted by their columns from left to right."""
    selected_df = frame.select(*columns) if columns else frame
    return [
        tuple(row)
        for row in selected_df.orderBy(*map(named, selected_df.columns)).collect()
    ]


def create_feature_df(
    spark: SparkSession, vectors: np.ndarray, labels: np.ndarray | None = None
) -> DataFrame:
    """Convert a feature matrix to a DataFrame with ``row_id``, ``features`` and ``label`` columns."""
    labels = np.zeros(len(vectors)) if labels is None else labels
    columns = {
        "row_id": np.arange(len(vectors)),
        "features": vectors.astype(float),
        "label": labels.astype(np.int32),
    }
    return spark.createDataFrame(
        pa.table({name: to_arrow(values) for name, values in columns.items()})
    )


def files_under(folder: Path) -> dict[Path, int]:
    """Map each file in a folder and its subfolders to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def fetched_bytes(frame: DataFrame) -> Iterator[list[int]]:
    """Track the size of each ``collect`` or ``toArrow`` result in this context by patching the class of ``frame``."""
    df_class, sizes = type(frame), []

    def track_size(fetch: Callable, size_fn: Callable) -> Callable:
        def wrapper(*args):
            sizes.append(size_fn(result := fetch(*args)))
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            track_size(df_class.collect, lambda rows: len(repr(rows))),
        )
        patch.setattr(
            df_class,
            "toArrow",
            track_size(df_class.toArrow, lambda table: table.nbytes),
        )
        yield sizes


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def exact_shapley(
    score: Callable[[np.ndarray], np.ndarray],
    vector: np.ndarray,
    background: np.ndarray,
) -> np.ndarray:
    """Compute exact Shapley values by enumerating every feature coalition."""
    num_features = len(vector)
    coalitions = list(itertools.product([False, True], repeat=num_features))
    masked_inputs = np.where(np.array(coalitions)[:, None], vector, background).reshape(
        -1, num_features
    )
    payoffs = dict(
        zip(
            coalitions,
            score(masked_inputs).reshape(len(coalitions), -1).mean(axis=1),
            strict=True,
        )
    )
    phi = np.zeros(num_features)
    for mask, i in itertools.product(coalitions, range(num_features)):
        if not mask[i]:
            with_feature = (*mask[:i], True, *mask[i + 1 :])
            phi[i] += (payoffs[with_feature] - payoffs[mask]) / (
                num_features * math.comb(num_features - 1, sum(mask))
            )
    return phi


def training_set(
    spark: SparkSession, vectors: np.ndarray, labels: np.ndarray, slots: int = 1
) -> TrainingSet:
    """Build a training set with numbered features from a feature matrix and its labels."""
    return TrainingSet.of(
        FeatureRows.from_arrays(create_feature_df(spark, vectors, labels)), slots
    )


def fit_newton_logistic(
    vectors: np.ndarray, labels: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a logistic regression in memory with Newton's method and return its weights, with the intercept last."""
    design = np.column_stack([vectors, np.ones(len(vectors))])
    penalty = np.diag([ridge] * vectors.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * p * (1 - p)) @ design + penalty
        weights += np.linalg.solve(hessian, design.T @ (labels - p) - penalty @ weights)
    return weights


@contextmanager
def running_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, folder: str
) -> Iterator[dict[Callable, Future]]:
    """Run the ``job`` of each selected test in a module concurrently, since small jobs mostly wait on Spark."""
    tests = (item for item in request.session.items if item.module is request.module)
    jobs = [item.callspec.params["job"] for item in tests if "job" in item.fixturenames]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)
