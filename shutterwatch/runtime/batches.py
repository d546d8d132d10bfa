"""Convert between Arrow batches and NumPy arrays, and aggregate per-batch statistics over a DataFrame."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

Batch = dict[str, np.ndarray]
Statistic = Callable[[Batch], np.ndarray]

# Maximum number of partial sums merged at once by a task or the driver, and of their elements collected to the driver.
FAN_IN = 16
_MAX_RECEIVED = 1 << 17
# Target minimum and maximum number of partial-sum elements per merge task.
_MIN_MERGE_ITEMS = 1 << 21
_MAX_MERGE_ITEMS = 1 << 29
_PART_SCHEMA = "part long, source long, size long, packed binary"
# Elements per temporary array; small enough to fit in the CPU cache.
CHUNK_CELLS = 1 << 16


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric Arrow column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not (pa.types.is_list(column.type) or pa.types.is_large_list(column.type)):
        return column.to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), values.size // max(len(column), 1))


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array; the inverse of :func:`to_numpy`."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def to_batch(columns: pa.RecordBatch | pa.Table) -> Batch:
    """Convert each Arrow column with :func:`to_numpy` and return the arrays keyed by column name."""
    return {name: to_numpy(columns[name]) for name in columns.column_names}


def to_record_batch(batch: Batch) -> pa.RecordBatch:
    """Convert a dict of NumPy arrays to an Arrow record batch; the inverse of :func:`to_batch`."""
    return pa.record_batch({name: to_arrow(values) for name, values in batch.items()})


def iter_row_chunks(
    num_rows: int, cells_per_row: int, cells: int = CHUNK_CELLS
) -> Iterator[slice]:
    """Return slices that split ``num_rows`` rows into chunks of about ``cells`` elements."""
    step = max(1, cells // max(cells_per_row, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def compute_task_count(
    spark: SparkSession, num_items: int, min_per_task: int, max_per_task: int
) -> int:
    """Return the default parallelism, adjusted so each task gets roughly ``min_per_task`` to ``max_per_task`` items."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, math.ceil(num_items / min_per_task)),
        math.ceil(num_items / max_per_task),
    )


def concat_partition_batches(batches: Iterable[pa.RecordBatch]) -> list[pa.Table]:
    """Concatenate a bounded-size partition's batches into one table; return an empty list if there are none."""
    batches = list(batches)
    return [pa.Table.from_batches(batches)] if batches else []


def _freeze_worker_gc() -> None:
    """Freeze the GC once per worker, so the collection after each task skips imported modules.

    Scanning them takes longer than most passes over the data.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _read(batches: Iterator[pa.RecordBatch], whole_partitions: bool) -> Iterator[Batch]:
    _freeze_worker_gc()
    return map(
        to_batch, concat_partition_batches(batches) if whole_partitions else batches
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Batch], Iterable[Batch]],
    schema: str,
    whole_partitions: bool = False,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes and yields batches of NumPy columns.

    ``whole_partitions`` passes each partition as a single batch; use it only when partition size is bounded.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _read(batches, whole_partitions):
            yield from map(to_record_batch, func(batch))

    return df.mapInArrow(map_partition, schema)


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows of a matrix, and the position of every row among them."""
    if matrix.size == 0:
        return matrix[:1], np.zeros(len(matrix), dtype=int)
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    binary_rows = pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )
    encoded = binary_rows.dictionary_encode()
    inverse_indices = encoded.indices.to_numpy()
    distinct_indices = np.empty(len(encoded.dictionary), dtype=int)
    distinct_indices[inverse_indices] = np.arange(len(matrix))
    return matrix[distinct_indices], inverse_indices


def map_vectors(
    func: Callable[[np.ndarray], np.ndarray], vectors: Column | str, return_type: str
) -> Column:
    """Apply a matrix function to an array column, evaluating each distinct vector once per batch."""

    def apply(column: pa.Array) -> pa.Array:
        distinct, inverse_indices = distinct_rows(to_numpy(column))
        return to_arrow(func(distinct)[inverse_indices])

    return arrow_udf(apply, return_type)(vectors)


def _emit_partial_sum(vectors: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = None
    for vector in vectors:
        total = vector if total is None else total + vector
    if total is not None:
        yield pa.record_batch(
            {"total": pa.array([total.astype(np.float64).tobytes()], pa.binary())}
        )


def _read_partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(total.as_py()) for batch in batches for total in batch["total"]
    )


def split_by_sizes(vector: np.ndarray, sizes: Iterable[int]) -> list[np.ndarray]:
    """Split a vector into consecutive subarrays of the given sizes."""
    return np.split(vector, np.cumsum(list(sizes))[:-1])


def sum_batches(
    df: DataFrame,
    statistic: Statistic,
    num_partitions: int,
    size: int = 1,
    whole_partitions: bool = False,
) -> np.ndarray:
    """Sum a fixed-size statistic over all batches of a non-empty DataFrame and return it flattened.

    Each partition yields one partial sum. If these are few and small, they are collected directly to avoid a
    shuffle. Otherwise they are merged on the executors and only the total is collected, so pass ``size`` for
    a large statistic.
    """
    if num_partitions > max(1, min(FAN_IN, _MAX_RECEIVED // size)):
        ((total,),) = sum_and_finalize(
            df,
            lambda batch: [statistic(batch)],
            lambda _, sums: [sums],
            num_partitions,
            [size],
            whole_partitions,
        )
        return total
    partial_sums_df = df.mapInArrow(
        lambda batches: _emit_partial_sum(
            map(statistic, _read(batches, whole_partitions))
        ),
        "total binary",
    )
    return sum(_read_partial_sums(partial_sums_df.toArrow().to_batches()))


def _serialize_partial_sum(part: int, source: int, total: np.ndarray) -> pa.RecordBatch:
    compressed = pa.compress(total.astype(np.float64).tobytes(), "zstd", asbytes=True)
    return pa.record_batch(
        {
            "part": [part],
            "source": [source],
            "size": [total.size],
            "packed": [compressed],
        }
    )


def _merge_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Merge each part's partial sums in groups of ``FAN_IN`` sources. Rows must be sorted by part and source."""
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for (part, source), group in groupby(
        rows, lambda row: (row["part"], row["source"] // FAN_IN)
    ):
        yield part, source, sum(
            np.frombuffer(pa.decompress(row["packed"], 8 * row["size"], "zstd"))
            for row in group
        )


def sum_and_finalize(
    df: DataFrame,
    statistics: Callable[[Batch], Iterable[np.ndarray]],
    finalize: Callable[[int, np.ndarray], list[np.ndarray]],
    num_partitions: int,
    sizes: Sequence[int],
    whole_partitions: bool = False,
) -> list[list[np.ndarray]]:
    """Sum vectors of the given ``sizes`` over all batches of a non-empty DataFrame and collect the finalised results.

    The sums stay on the executors, where ``finalize`` receives each one with its index. The tree aggregation merges
    partial sums in partition order, ``FAN_IN`` at a time, so floating-point rounding is deterministic.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in _read(batches, whole_partitions):
            for part, vector in enumerate(statistics(batch)):
                totals[part] = totals[part] + vector if part in totals else vector
        yield from (
            _serialize_partial_sum(part, 0, total) for part, total in totals.items()
        )

    def finalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if results := {
            part: finalize(part, total) for part, _, total in _merge_parts(batches)
        }:
            yield pa.record_batch({"found": [pickle.dumps(results)]})

    def repartition_for_merge(
        partial_sums_df: DataFrame, num_sources: int
    ) -> DataFrame:
        num_tasks = compute_task_count(
            df.sparkSession,
            num_sources * sum(sizes),
            _MIN_MERGE_ITEMS,
            _MAX_MERGE_ITEMS,
        )
        num_tasks = min(num_tasks, len(sizes) * math.ceil(num_sources / FAN_IN))
        partition_id = expr(
            f"int((source DIV {FAN_IN} * {len(sizes)} + part) % {num_tasks})"
        )
        return partial_sums_df.repartitionById(
            num_tasks, partition_id
        ).sortWithinPartitions("part", "source")

    partial_sums_df = df.mapInArrow(sum_partition, _PART_SCHEMA).withColumn(
        "source", spark_partition_id()
    )
    while num_partitions > FAN_IN:
        partial_sums_df = repartition_for_merge(
            partial_sums_df, num_partitions
        ).mapInArrow(
            lambda batches: (
                _serialize_partial_sum(*merged) for merged in _merge_parts(batches)
            ),
            _PART_SCHEMA,
        )
        num_partitions = math.ceil(num_partitions / FAN_IN)
    # Clamp the source so the final merge covers all remaining partial sums, even if num_partitions was too low.
    partial_sums_df = partial_sums_df.withColumn(
        "source", expr(f"least(source, {FAN_IN - 1})")
    )
    payloads = (
        repartition_for_merge(partial_sums_df, num_partitions)
        .mapInArrow(finalize_partition, "found binary")
        .toArrow()["found"]
        .to_pylist()
    )
    results_by_part = {
        part: result
        for payload in payloads
        for part, result in pickle.loads(payload).items()
    }
    return [results_by_part[part] for part in range(len(sizes))]
