"""Split a table into shards of nearly equal byte size, by range partitioning on sampled splitters.

Keys are sampled in proportion to record size. The sample's quantiles split the key space into ranges, whose sizes are
then computed exactly. Oversized ranges are sampled and split again. A range is oversized if it is too large for one
task to sort, or if it spans the ideal boundary between two shards and is too large to assign to either. Each shard
consists of consecutive ranges.

A key is a hash of the record's text followed by a hash of its id. Shards are therefore random mixes of the sources,
and duplicate texts are adjacent. Duplicates are split up only if they fill a range on their own.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    floor,
    from_json,
    get,
    length,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shutterwatch.functions.expressions import named
from shutterwatch.llm.arrays import lengths_to_offsets
from shutterwatch.llm.corpus import encode_utf8
from shutterwatch.llm.joins import shuffle_partitions
from shutterwatch.runtime.batches import to_batch
from shutterwatch.runtime.checkpoints import materialize

_ID_BITS = 24
_SAMPLES_PER_RANGE = 8
_MIN_PARTS = 16


class _Ranges(NamedTuple):
    """Consecutive non-empty key ranges, with their minimum and maximum keys, byte sizes and row counts."""

    lows: np.ndarray
    highs: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray


def record_size() -> Column:
    """Return a record's size in a shard: the byte length of its text (0 for null) plus one separator byte."""
    return length(encode_utf8()).cast("long") + 1


def _record_key() -> Column:
    text_hash = shiftleft(
        shiftrightunsigned(xxhash64(encode_utf8()), _ID_BITS + 2), _ID_BITS
    )
    return text_hash.bitwiseOR(shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS))


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(values.tolist())), "array<long>")


def _find_range(key: Column, lower_bounds: np.ndarray) -> Column:
    """Binary search the ascending ``lower_bounds`` for the index of the last bound that is at most ``key``."""
    steps = lit(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))]
    ).cast("array<int>")
    splitters = _array_literal(lower_bounds)

    def advance(state: Column, step: Column) -> Column:
        candidate = state["at"] + step
        return when(
            get(splitters, candidate) <= state["key"], state.withField("at", candidate)
        ).otherwise(state)

    return aggregate(steps, struct(key.alias("key"), lit(0).alias("at")), advance)["at"]


def _collect_range_stats(keys: DataFrame, lower_bounds: np.ndarray) -> _Ranges:
    ranges = keys.groupBy(_find_range(col("key"), lower_bounds)).agg(
        F.min("key").alias("lows"),
        F.max("key").alias("highs"),
        F.sum("size").alias("sizes"),
        F.sum("rows").alias("rows"),
    )
    return _Ranges(
        **to_batch(ranges.select(*_Ranges._fields).toArrow().sort_by("lows"))
    )


def _sample_splitters(
    keys: DataFrame, ranges: _Ranges, split_counts: np.ndarray, seed: int
) -> np.ndarray:
    """Sample keys that split each range into roughly the number of equal-sized subranges given in ``split_counts``."""
    # Sample each key once per `stride` bytes, with stochastic rounding; a stride of 0 samples nothing.
    strides = np.where(
        split_counts > 1,
        np.maximum(ranges.sizes // (split_counts * _SAMPLES_PER_RANGE), 1),
        0,
    )
    jitter = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2**53
    draws = floor(
        try_divide(
            "size", _array_literal(strides)[_find_range(col("key"), ranges.lows)]
        )
        + jitter
    )
    sample = to_batch(
        keys.select("key", draws.alias("draws"))
        .where("draws > 0")
        .toArrow()
        .sort_by("key")
    )
    quantiles = np.repeat(sample["key"], sample["draws"])[
        _SAMPLES_PER_RANGE // 2 :: _SAMPLES_PER_RANGE
    ]

    range_ids = np.searchsorted(ranges.lows, quantiles, "right") - 1
    shift_bits = np.where(
        ranges.lows[range_ids] >> _ID_BITS == ranges.highs[range_ids] >> _ID_BITS,
        0,
        _ID_BITS,
    )
    prefixes, counts = np.unique(
        np.stack([quantiles >> shift_bits, shift_bits]), axis=1, return_counts=True
    )
    # A text or key that spans several quantiles is a heavy hitter and gets its own range.
    return np.concatenate(
        [prefixes[0] << prefixes[1], (prefixes[0] + 1 << prefixes[1])[counts > 1]]
    )


def _split_key_space(keys: DataFrame, shards: int, tolerance: float) -> _Ranges:
    ranges = _collect_range_stats(keys, np.zeros(1, dtype=int))
    total_bytes = ranges.sizes.sum()
    boundaries = total_bytes / shards * np.arange(1, shards)
    task_limit = total_bytes / max(shuffle_partitions(keys.sparkSession), shards)
    boundary_limit = min(task_limit, tolerance * total_bytes / shards)
    for seed in range(64):
        limits = np.full(len(ranges.sizes), task_limit)
        limits[
            np.diff(np.searchsorted(boundaries, lengths_to_offsets(ranges.sizes))) > 0
        ] = boundary_limit
        is_oversized = (ranges.sizes > limits) & (ranges.lows < ranges.highs)
        if not is_oversized.any():
            return ranges
        split_counts = np.where(
            is_oversized,
            np.maximum(np.ceil(4 * ranges.sizes / task_limit), _MIN_PARTS),
            1,
        )
        ranges = _collect_range_stats(
            keys,
            np.union1d(
                ranges.lows,
                _sample_splitters(keys, ranges, split_counts.astype(int), seed),
            ),
        )
    raise RuntimeError("Sampling did not divide the overfull key ranges")


def assign_shards(
    documents: DataFrame,
    shards: int = 16,
    tolerance: float = 0.01,
    carry: Sequence[Column] | None = None,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Existing columns with those names are replaced. Only the columns in ``carry`` (all by default) are shuffled and
    returned.

    A shard's size differs from the mean by at most ``tolerance`` times the mean or by the size of the largest
    record, whichever is greater. All rows are kept, including those with nulls. Rows with the same ``doc_id`` and
    ``text`` count as one record for that bound and get consecutive slots. Empty input returns an empty result,
    and some shards stay empty if there are fewer records than shards.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("There must be a shard, and a tolerance above 0")
    keys = documents.groupBy(_record_key().alias("key"))
    keys = materialize(
        keys.agg(F.sum(record_size()).alias("size"), count("*").alias("rows"))
    )
    ranges = _split_key_space(keys, shards, tolerance)

    midpoints = lengths_to_offsets(ranges.sizes)[:-1] + ranges.sizes / 2
    shard_ids = (midpoints / max(ranges.sizes.sum(), 1) * shards).astype(int)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    carry = carry or [
        named(column) for column in documents.drop("shard", "slot").columns
    ]
    keyed = documents.select(
        struct(*carry).alias("row"), "doc_id", _record_key().alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("key", "doc_id")
    )
    return keyed.withColumn("range", _find_range(col("key"), ranges.lows)).select(
        "row.*",
        _array_literal(shard_ids)[col("range")].cast("int").alias("shard"),
        (_array_literal(first_slots)[col("range")] + row_number - 1).alias("slot"),
    )


def write_shards(
    documents: DataFrame, path: str, shards: int = 16, tolerance: float = 0.01
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    assigned = assign_shards(documents, shards, tolerance)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
