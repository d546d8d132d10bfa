"""Shuffle small records as compressed binary payloads (parcels), at a few bytes per record instead of a Spark row."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard

from shutterwatch.llm.arrays import find_run_starts, iter_runs

MESSAGE_SCHEMA = "address int, parcel binary"
# Target number of records to unpack and process per batch.
WORKING_RECORDS = 1 << 19

# Records in columnar form: equal-length arrays of 64-bit integers.
Columns = Sequence[np.ndarray]


def pack(columns: Columns) -> bytes:
    """Compress each byte plane of each column as a separate block, omitting unused high-order bytes."""
    widths = [
        max(1, -(-int(column.view(np.uint64).max()).bit_length() // 8))
        for column in columns
    ]
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(widths) * len(columns[0])
    )
    blocks = [
        stream.compress((column >> 8 * byte).astype(np.uint8))
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column, width in zip(columns, widths, strict=True)
        for byte in range(width)
    ]
    return b"".join([bytes([len(widths), *widths]), *blocks, stream.flush()])


def unpack(parcel: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into an array of shape ``(columns, records)``."""
    widths = parcel[1 : 1 + parcel[0]]
    compressed = parcel[1 + parcel[0] :]
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        sum(widths), -1
    )
    columns = np.zeros((len(widths), planes.shape[1], 8), dtype=np.uint8)
    positions = (
        (column, byte) for column, width in enumerate(widths) for byte in range(width)
    )
    for (column, byte), plane in zip(positions, planes, strict=True):
        columns[column, :, byte] = plane
    return columns.view("<i8")[..., 0]


def pack_mixed(columns: Columns) -> bytes:
    """Like :func:`pack`, but store the few negative values separately so they do not widen small values to 8 bytes."""
    packed_small = pack([np.maximum(column, -1) + 1 for column in columns])
    negatives = np.concatenate([column[column < 0] for column in columns])
    return (
        len(packed_small).to_bytes(4, "little")
        + packed_small
        + (pack([negatives]) if len(negatives) else b"")
    )


def unpack_mixed(parcel: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_mixed` into an array of shape ``(columns, records)``."""
    negatives_offset = 4 + int.from_bytes(parcel[:4], "little")
    columns = unpack(parcel[4:negatives_offset])
    columns -= 1
    if negatives_offset < len(parcel):
        columns[columns < 0] = unpack(parcel[negatives_offset:])[0]
    return columns


def pack_messages(
    addresses: np.ndarray, columns: Columns, packer: Callable = pack
) -> pa.RecordBatch:
    """Group records by address and pack each group into one row, preserving record order."""
    sort_order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    addresses = addresses[sort_order].astype(np.int32)
    parcels = [
        packer([column[sort_order[rows]] for column in columns])
        for rows in iter_runs(addresses)
    ]
    return pa.record_batch(
        {
            "address": addresses[find_run_starts(addresses)],
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def _unpack_in_batches(
    parcels: Iterable[pa.BinaryScalar], unpacker: Callable
) -> Iterator[np.ndarray]:
    buffer, num_records = [], 0
    for parcel in parcels:
        buffer.append(unpacker(parcel.as_py()))
        num_records += buffer[-1].shape[1]
        if num_records >= WORKING_RECORDS:
            yield np.hstack(buffer)
            buffer, num_records = [], 0
    if buffer:
        yield np.hstack(buffer)


def unpack_messages(
    batches: Iterable[pa.RecordBatch], unpacker: Callable = unpack
) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
    """Yield each address with an iterator over batches of its records. Input rows must be grouped by address."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["address"].to_pylist(), batch["parcel"], strict=True)
    )
    for address, group in groupby(rows, lambda row: row[0]):
        yield address, _unpack_in_batches((parcel for _, parcel in group), unpacker)


def sum_runs(keys: np.ndarray, *value_columns: np.ndarray) -> Columns:
    """Sum the value columns over each run of consecutive equal keys, returning one record per run."""
    run_starts = find_run_starts(keys)
    return [
        keys[run_starts],
        *(np.add.reduceat(column, run_starts) for column in value_columns),
    ]


def sum_by_key(batches: Iterable[Columns]) -> Columns:
    """Group by the first column and sum the others, sorted by key. Memory scales only with the distinct keys."""
    totals = []
    for batch in batches:
        columns = (
            [np.concatenate(pair) for pair in zip(totals, batch, strict=True)]
            if totals
            else batch
        )
        sort_order = np.argsort(columns[0], kind="stable")
        totals = sum_runs(*(column[sort_order] for column in columns))
    return totals
