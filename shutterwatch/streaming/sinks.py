"""Idempotent append and upsert sinks on plain Parquet for ``foreachBatch``.

Each batch writes only to a folder named after its id. A batch that is retried after a failure therefore
overwrites its own output, and can read the table as of the previous batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from shutterwatch.runtime.small import create_small_df
from shutterwatch.sources.tables import TableStore

_BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the rows of every batch."""

    store: TableStore
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's rows, tagged with the batch id."""
        versioned_df = df.select(
            *self.schema.names, lit(batch_id).cast("long").alias(_BATCH_COLUMN)
        )
        self.store.save(f"{batch_id}.parquet", versioned_df)

    def _batch_ids(self, before: int | None) -> list[int]:
        committed_ids = sorted(
            int(name.removesuffix(".parquet")) for name in self.store.names()
        )
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self.schema.toNullable().toDDL()}, {_BATCH_COLUMN} long"
        if not batch_ids:
            return create_small_df(self.store.spark, [], schema)
        return self.store.spark.read.schema(schema).parquet(
            *(self.store.path(f"{n}.parquet") for n in batch_ids)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one batch."""
        return self._read_batches([batch_id]).drop(_BATCH_COLUMN)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._read_batches(self._batch_ids(before)).drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read table containing the latest row for each value of ``keys``.

    A batch writes only its changed rows. Every ``snapshot_every`` batches, a full snapshot is written
    instead, which bounds the number of folders and row versions that a reader has to merge.
    """

    keys: Sequence[str]
    snapshot_every: int = 16

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), _BATCH_COLUMN)
        return (
            versioned_df.groupBy(*self.keys)
            .agg(latest_row.alias("row"))
            .select("row.*")
        )

    def _since_snapshot(self, before: int | None) -> list[int]:
        batch_ids = self._batch_ids(before)
        snapshot_id = max(
            (batch_id for batch_id in batch_ids if batch_id % self.snapshot_every == 0),
            default=0,
        )
        return [batch_id for batch_id in batch_ids if batch_id >= snapshot_id]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's rows, which must be unique by key."""
        if batch_id and batch_id % self.snapshot_every == 0:
            updates_df = df.select(
                *self.schema.names, lit(batch_id).alias(_BATCH_COLUMN)
            )
            df = self._latest(
                updates_df.unionByName(
                    self._read_batches(self._since_snapshot(batch_id))
                )
            )
        super().write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        batch_ids = self._since_snapshot(before)
        versioned_df = self._read_batches(batch_ids)
        return (
            self._latest(versioned_df)
            if len(batch_ids) > 1
            else versioned_df.drop(_BATCH_COLUMN)
        )

    def read_some(
        self, key_filter: Callable[[DataFrame], DataFrame], before: int | None = None
    ) -> DataFrame:
        """Return the same rows as ``key_filter(read())``, but filter before merging row versions.

        The filter must keep or drop all versions of a key together.
        """
        return self._latest(
            key_filter(self._read_batches(self._since_snapshot(before)))
        )
