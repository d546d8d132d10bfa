"""A many-to-one lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shutterwatch.functions.expressions import named
from shutterwatch.operators.columns import all_not_null
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.limits import get_broadcast_bytes

_WORD_BYTES = 8
# The salts a stream will use are not known in advance, so every lookup row is replicated across all of them.
_STREAM_SALTS = 32


def _estimate_size(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_size(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value) * _WORD_BYTES
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _estimate_size(x, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        payload_bytes = octet_length(to_json(value))
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES


class Lookup:
    """A materialized table with one row per key, whose estimated size determines the join strategy."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table = materialize(table)
        row_bytes = sum(
            _estimate_size(named(field.name), field.dataType) for field in table.schema
        )
        total_bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0
        self.is_small = total_bytes <= get_broadcast_bytes(table.sparkSession)

    def attach(
        self, facts: DataFrame, spread_by: Column | str, how: str = "left"
    ) -> DataFrame:
        """Join ``facts`` to the lookup table; ``how`` is ``left`` or ``inner``, and null keys never match.

        A small table is broadcast to avoid shuffling the facts. Otherwise the facts are salted by the
        hash of ``spread_by``, a high-cardinality column such as a row id. A lookup row is replicated
        only to the salts that its facts use, so a hot key is spread across all partitions while a rare
        key gets at most one replica per fact row. Facts with a null key skip the shuffle.
        """
        if how not in ("left", "inner"):
            raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
        if self.is_small:
            return facts.join(broadcast(self.table), self.keys, how)

        salts = (
            _STREAM_SALTS
            if facts.isStreaming
            else int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        has_key = all_not_null(self.keys)
        salted = facts.where(has_key).withColumn(
            "_salt", pmod(xxhash64(spread_by), lit(salts))
        )
        salted_keys = [*self.keys, "_salt"]
        if facts.isStreaming:
            replicated = self.table.withColumn(
                "_salt", explode(sequence(lit(0), lit(salts - 1)))
            )
        else:
            replicated = (
                salted.select(salted_keys)
                .distinct()
                .join(self.table.hint("merge"), self.keys)
            )
        joined = salted.join(replicated.hint("merge"), salted_keys, how).drop("_salt")
        return (
            joined
            if how == "inner"
            else joined.unionByName(facts.where(~has_key), allowMissingColumns=True)
        )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Run a one-off join against a table with one row per key; see :meth:`Lookup.attach`."""
    return Lookup(table, keys).attach(facts, spread_by, how)
