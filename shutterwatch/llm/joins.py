"""Join helpers that choose a join strategy based on measured data sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shutterwatch.operators.joins import Lookup
from shutterwatch.runtime.checkpoints import materialize

# A key is hot if its row count exceeds both this fraction of an average shuffle partition and this minimum.
_HOT_KEY_FRACTION = 0.5
_HOT_KEY_MIN_ROWS = 128


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its measured size is within the session's threshold."""
    lookup = Lookup(df, [])
    return broadcast(lookup.table) if lookup.is_small else lookup.table


def join_summary(
    facts: DataFrame,
    summary: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join ``facts`` to a ``summary`` that has one row per join key, with the key's fact row count in ``count``.

    To handle skew, hot keys are salted by the hash of ``spread_by``, each in proportion to its count. Every hot key
    exceeds a fixed fraction of a partition, so there are at most two per partition and they are safe to broadcast.
    """
    join_keys = list(join_keys)
    summary = materialize(summary)
    total_rows, max_key_rows = summary.agg(F.sum("count"), F.max("count")).first()
    skew_threshold = max(
        _HOT_KEY_MIN_ROWS,
        int(
            (total_rows or 0)
            * _HOT_KEY_FRACTION
            / shuffle_partitions(facts.sparkSession)
        ),
    )
    if (max_key_rows or 0) <= skew_threshold:
        return facts.join(summary, join_keys)
    hot_keys = summary.where(col("count") > skew_threshold).withColumn(
        "_salts", ceil(col("count") / skew_threshold)
    )
    salt = pmod(xxhash64(*spread_by), coalesce("_salts", lit(1)))
    salted_facts = facts.join(
        broadcast(hot_keys.select(*join_keys, "_salts")), join_keys, "left"
    ).withColumn("_salt", salt)
    replicated_summary = hot_keys.withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    ).drop("_salts")
    unskewed_summary = summary.where(col("count") <= skew_threshold).withColumn(
        "_salt", expr("0L")
    )
    return salted_facts.join(
        unskewed_summary.unionByName(replicated_summary), [*join_keys, "_salt"]
    ).drop("_salt", "_salts")
