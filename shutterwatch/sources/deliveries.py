"""Incremental file ingestion in which a redelivered file supersedes earlier deliveries of the same name."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, min_by, struct
from pyspark.sql.types import StructType

from shutterwatch.operators.joins import lookup_join
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.small import create_small_df
from shutterwatch.sources import filesystem

_LEDGER_SCHEMA = "file_id long, file_name string, delivered_at timestamp, batch string"


def list_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``file_id``, with the file name and delivery time from its first line."""
    first_line = min_by(
        struct(
            "file_name", col("delivered_at").cast("timestamp").alias("delivered_at")
        ),
        "line_id",
    )
    return (
        lines_df.groupBy("file_id")
        .agg(first_line.alias("first"))
        .select("file_id", "first.*")
    )


def _latest(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.groupBy("file_name").agg(
        F.max(struct("delivered_at", "file_id"))["file_id"].alias("file_id"),
        count_distinct("file_id").alias("deliveries"),
    )


@dataclass(frozen=True)
class DeliveryStore:
    """Store parsed rows under ``root``, partitioned by batch, with a ledger of ingested deliveries.

    The latest delivery of each file name is current, with ties broken by the highest ``file_id``. Rows are
    written before their ledger entry, so each delivery becomes visible atomically and interrupted or
    duplicate batches can be replayed idempotently. Rows from other files are never rewritten.
    """

    spark: SparkSession
    root: str

    def _ledger(self) -> DataFrame:
        if not filesystem.exists(self.spark, f"{self.root}/ledger"):
            return create_small_df(self.spark, [], _LEDGER_SCHEMA)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.root}/ledger")

    def apply(
        self, lines_df: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Ingest a batch of complete deliveries. Only those that become current are parsed and stored."""
        ledger_df = self._ledger()
        new_files_df = materialize(
            list_deliveries(lines_df).join(ledger_df, "file_id", "left_anti")
        )
        latest_df = _latest(ledger_df.drop("batch").unionByName(new_files_df))
        files_to_parse_df = latest_df.join(new_files_df, "file_id", "left_semi").select(
            "file_id"
        )
        parsed_df = parse(
            lookup_join(lines_df, files_to_parse_df, ["file_id"], "line_id", "inner")
        )
        batch_id = f"b{uuid.uuid4().hex}"
        parsed_df.write.parquet(f"{self.root}/rows/batch={batch_id}")
        filesystem.write_note(
            self.spark, f"{self.root}/schema.json", parsed_df.schema.jsonValue()
        )
        new_files_df.withColumn("batch", lit(batch_id)).write.mode("append").parquet(
            f"{self.root}/ledger"
        )

    def current_files(self) -> DataFrame:
        """Return the current ``file_id`` and the number of ``deliveries`` for each ``file_name``."""
        return _latest(self._ledger())

    def rows(self) -> DataFrame:
        """Return the rows from the latest delivery of each file."""
        schema = StructType.fromJson(
            filesystem.read_json(self.spark, f"{self.root}/schema.json")
        )
        stored_df = self.spark.read.schema(schema.add("batch", "string")).parquet(
            f"{self.root}/rows"
        )
        current_df = (
            self._ledger()
            .join(self.current_files(), "file_id", "left_semi")
            .select("file_id", "batch")
        )
        return lookup_join(
            stored_df, current_df, ["file_id", "batch"], "line_id", "inner"
        ).drop("batch")
