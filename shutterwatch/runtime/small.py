"""Create and collect DataFrames of bounded size, such as model parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it starts no Python worker. NaN is converted to null."""
    spark_schema, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        field.name: pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(to_arrow_schema(spark_schema))
    }
    return spark.createDataFrame(pa.table(columns), spark_schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``ValueError`` above ``max_rows`` to avoid exhausting driver memory."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows} {description}")
    return table
