"""Cogroup arbitrarily large groups, block by block, with a small set of lookup rows per key."""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterwatch.runtime.batches import Batch, compute_task_count, to_arrow, to_batch
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.limits import get_broadcast_bytes

# Maps one block of a key's probe rows and all of its lookup rows to output batches.
CogroupFunction = Callable[[Batch, Batch], Iterable[Batch]]

_MAX_BLOCKS_PER_TASK = 256


def cogroup_in_blocks(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    func: CogroupFunction,
    schema: str,
    block_rows: int = 2048,
) -> DataFrame:
    """Call ``func`` on up to ``block_rows`` probe rows of a key at a time, with all lookup rows for that key.

    Keys must be numeric, each with a bounded number of rows in ``lookup_df``, possibly zero. Both sides are shuffled
    once. Hot keys, whose probe rows would fill over half a task, are salted by the hash of ``spread_by`` and their
    lookup rows are replicated. There are at most two hot keys per task, so the list of them is safe to broadcast.
    """
    spark = probe_df.sparkSession
    key_counts = materialize(probe_df.groupBy(*keys).count())
    aggregates = [
        count("*"),
        F.sum("count"),
        F.max("count"),
        F.sum(ceil(col("count") / block_rows)),
    ]
    num_keys, total_rows, max_key_rows, num_blocks = key_counts.agg(
        *map(zeroifnull, aggregates)
    ).first()
    num_tasks = compute_task_count(spark, num_blocks, 1, _MAX_BLOCKS_PER_TASK)
    limit = max(block_rows, total_rows // (2 * num_tasks))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    hot_keys = key_counts.where(col("count") > limit).select(
        *keys, ceil(col("count") / limit).alias("_copies")
    )
    if 8 * (len(keys) + 1) * num_keys <= get_broadcast_bytes(spark):
        lookup_df = lookup_df.join(broadcast(key_counts), list(keys), "left_semi")

    def salt_and_group(df: DataFrame, salt: Column) -> GroupedData:
        # Alias the columns to get new expression IDs, because both sides may derive from the same DataFrame.
        columns = [col(name).alias(name) for name in df.columns]
        if max_key_rows > limit:
            df = df.join(broadcast(hot_keys), list(keys), "left").fillna(1, "_copies")
        df = df.select(
            *columns, (salt if max_key_rows > limit else lit(0)).alias("_copy")
        )
        return df.repartition(num_tasks, *keys, "_copy").groupBy(*keys, "_copy")

    def process_group(probes: pa.Table, lookup: pa.Table) -> pa.Table:
        blocks = (
            to_batch(probes[start : start + block_rows])
            for start in range(0, len(probes), block_rows)
        )
        results = (
            result for block in blocks for result in func(block, to_batch(lookup))
        )
        columns = (
            [to_arrow(result[name]) for name in arrow_schema.names]
            for result in results
        )
        return pa.Table.from_batches(
            [pa.record_batch(arrays, schema=arrow_schema) for arrays in columns],
            arrow_schema,
        )

    grouped = salt_and_group(probe_df, pmod(xxhash64(spread_by), "_copies"))
    return grouped.cogroup(
        salt_and_group(lookup_df, expr("explode(sequence(0L, _copies - 1))"))
    ).applyInArrow(process_group, schema)
