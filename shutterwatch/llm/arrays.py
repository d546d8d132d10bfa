"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once; the arrays derived from it take about twenty times as much.
CHUNK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each length, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def iter_runs(*columns: np.ndarray) -> Iterator[slice]:
    """The runs of equal rows."""
    return (
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(*columns).tolist(), len(columns[0])])
    )


def sliding_long_view(data: np.ndarray) -> np.ndarray:
    """A view of bytes whose element ``i`` is the little-endian number in bytes ``i`` to ``i + 7``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow column of the lists that ``offsets`` cut out of ``values``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``size`` bytes of ``text``; a text is never divided."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        yield from (batch[rows] for rows in iter_runs(starts // size))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``keys`` anew, so that no group is divided."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last = find_run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last:
            yield pa.Table.from_batches([*waiting, batch[:last]])
            waiting = []
        waiting.append(batch[last:])
    if waiting:
        yield pa.Table.from_batches(waiting)
