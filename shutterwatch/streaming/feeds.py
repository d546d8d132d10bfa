"""Streaming sources over folders of Parquet files, and helpers for running streaming queries."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shutterwatch.sources.tables import TableStore

_PARTS = "parts.parquet"
MAX_FILES_PER_BATCH = 256
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files that arrive in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_table(
    spark: SparkSession,
    path: str,
    staging: TableStore,
    id_col: str,
    num_batches: int = 3,
) -> DataFrame:
    """Backfill from a stored table in about ``num_batches`` micro-batches, or more if they would be too large.

    A table with enough files is read in place. A file source cannot split one file across batches, so a
    table with too few files is first hash-partitioned by ``id_col`` and written once to ``staging``.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < num_batches:
        partitioned_df = df.withColumn(
            "_part", pmod(xxhash64(id_col), lit(num_batches))
        )
        path = staging.path(_PARTS)
        df = staging.load(_PARTS)
        if df is None:
            df = staging.save(_PARTS, partitioned_df, partition_by=["_part"])
    files_per_batch = min(
        max(1, math.ceil(len(df.inputFiles()) / num_batches)), MAX_FILES_PER_BATCH
    )
    return read_parquet_stream(spark, path, df.schema, files_per_batch).drop("_part")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, so state can exceed the executor heap."""
    previous_provider = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, previous_provider)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
