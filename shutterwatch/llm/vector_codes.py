"""Compress embeddings with product quantisation, trained by Lloyd's k-means with active-centroid pruning.

Components are converted to integers, so all distances and means are exact and results do not depend on partitioning.
Each subvector stores its assigned centroid and the distance to it. If that centroid did not move in an iteration, no
other unmoved centroid can have become closer, so only the moved ones are compared (Kaukoranta, Fränti and
Nevalainen 2000).

Vectors are never shuffled. Each iteration writes them with their assignments to the shared directory. Only the
per-centroid sums, which are the same size as the codebooks, are collected from the executors.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    count,
    expr,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from shutterwatch.functions.expressions import named
from shutterwatch.runtime.batches import (
    map_vectors,
    iter_row_chunks,
    to_arrow,
    to_batch,
    to_numpy,
)
from shutterwatch.runtime.checkpoints import as_parquet

_DISTANCE_CELLS = 1 << 17


class Assignment(NamedTuple):
    """The index of each subvector's assigned centroid and the squared distance to it."""

    codes: np.ndarray
    distances: np.ndarray


def find_nearest_centroids(parts: np.ndarray, entries: np.ndarray) -> Assignment:
    """Find the nearest centroid for each subvector by exhaustive search, breaking ties by lowest index."""
    max_abs = int(max(np.abs(parts).max(initial=0), np.abs(entries).max()))
    # Matrix multiplication is much faster on doubles than on integers, and is exact while all sums stay below 2^53.
    dtype = np.float64 if 3 * entries.shape[1] * max_abs**2 < 2**53 else np.int64
    weights = (-2 * entries.T).astype(dtype)
    norms = np.square(entries).sum(axis=1).astype(dtype)
    codes = np.empty(len(parts), dtype=np.int64)
    for chunk in iter_row_chunks(len(parts), len(entries), _DISTANCE_CELLS):
        codes[chunk] = (parts[chunk].astype(dtype) @ weights + norms).argmin(axis=1)
    return Assignment(codes, np.square(parts - entries[codes]).sum(axis=1))


def reassign(
    parts: np.ndarray, before: Assignment, entries: np.ndarray, has_moved: np.ndarray
) -> Assignment:
    """Compute the result of :func:`find_nearest_centroids` incrementally from the previous assignment, ``before``."""
    codes = before.codes.copy()
    distances = before.distances.copy()
    is_stale = has_moved[codes]
    codes[is_stale], distances[is_stale] = find_nearest_centroids(
        parts[is_stale], entries
    )
    if has_moved.any():
        stable_rows = np.flatnonzero(~is_stale)
        moved_codes = np.flatnonzero(has_moved)
        nearest, new_distances = find_nearest_centroids(
            parts[stable_rows], entries[moved_codes]
        )
        candidates = moved_codes[nearest]
        old_distances = distances[stable_rows]
        is_better = (new_distances < old_distances) | (
            (new_distances == old_distances) & (candidates < codes[stable_rows])
        )
        codes[stable_rows[is_better]], distances[stable_rows[is_better]] = (
            candidates[is_better],
            new_distances[is_better],
        )
    return Assignment(codes, distances)


def _to_integer_vectors(
    vectors: DataFrame, scale: int, parts: int, carry: Sequence[str]
) -> DataFrame:
    """Scale valid vectors to integer ``components``, with passthrough columns in ``row`` and all codes set to 0."""
    is_valid = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    # Clamp values that would overflow a long; they are rejected later along with all other oversized values.
    limit = lit(2.0**62)
    scaled = transform(
        "embedding",
        lambda x: floor(greatest(-limit, least(limit, x.cast("double") * scale))),
    )
    return vectors.where(is_valid & (size("embedding") > 0)).select(
        struct("vec_id", *map(named, carry)).alias("row"),
        scaled.alias("components"),
        array_repeat(lit(0), parts).alias("codes"),
        array_repeat(lit(0).cast("long"), parts).alias("distances"),
    )


def _cut(components: pa.ListArray, parts: int, subvector_dim: int) -> np.ndarray:
    """Validate the vectors and split them into an array of shape ``(num_vectors, parts, subvector_dim)``."""
    if np.any(components.value_lengths().to_numpy() != parts * subvector_dim):
        raise ValueError(
            f"All vectors must have the same length, and it must be a multiple of {parts}"
        )
    values = to_numpy(components)
    if parts * subvector_dim * (2 * int(np.abs(values).max(initial=0))) ** 2 >= 2**63:
        raise ValueError(
            "The squared distances of these vectors could exceed a long; use a smaller scale"
        )
    return values.reshape(len(components), parts, subvector_dim)


def _select_codes(state: DataFrame) -> DataFrame:
    error = aggregate(
        "distances", lit(0).cast("long"), lambda total, distance: total + distance
    )
    return state.select("row.*", "codes", error.alias("error"))


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``) indexed by subspace, code and dimension, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all components as comma-separated decimals, to trace codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors with these codebooks. Row handling and output schema match :func:`compress_vectors`."""
        return _select_codes(
            self._assign(
                _to_integer_vectors(vectors, self.scale, len(self.entries), carry)
            )
        )

    def decode(self, codes: Column | str = "codes") -> Column:
        """Reconstruct a vector from its codes, in the original units."""
        centroids = self.entries / self.scale
        subspaces = np.arange(len(self.entries))
        return map_vectors(
            lambda indices: centroids[subspaces, indices].reshape(len(indices), -1),
            codes,
            "array<double>",
        )

    def _assign(
        self, state: DataFrame, previous: "Codebooks | None" = None
    ) -> DataFrame:
        """Update assignments made with the ``previous`` codebooks, or compute the initial assignments."""
        centroids, (parts, num_centroids, subvector_dim) = (
            self.entries,
            self.entries.shape,
        )
        has_moved = (
            (centroids != previous.entries).any(axis=2)
            if previous
            else np.ones((parts, num_centroids), dtype=bool)
        )

        def update_assignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                subvectors = _cut(batch["components"], parts, subvector_dim).swapaxes(
                    0, 1
                )
                before = map(
                    Assignment,
                    to_numpy(batch["codes"]).T,
                    to_numpy(batch["distances"]).T,
                )
                after = zip(
                    *map(reassign, subvectors, before, centroids, has_moved),
                    strict=True,
                )
                assigned = (to_arrow(np.column_stack(columns)) for columns in after)
                yield pa.record_batch(
                    [batch["row"], batch["components"], *assigned], batch.column_names
                )

        return state.mapInArrow(update_assignments, state.schema.toNullable())

    def _recentred(self, state: DataFrame) -> "Codebooks":
        """Recompute each centroid as the floored mean of its subvectors. Empty clusters keep their centroid."""
        subvector_dim = self.entries.shape[2]
        values = state.select("codes", posexplode("components").alias("at", "value"))
        groups = values.groupBy(
            "at", expr(f"codes[at div {subvector_dim}]").alias("code")
        )
        sums = to_batch(
            groups.agg(
                F.sum("value").alias("total"), count("*").alias("members")
            ).toArrow()
        )
        centroids, (subspace, dim) = self.entries.copy(), np.divmod(
            sums["at"], subvector_dim
        )
        centroids[subspace, sums["code"], dim] = sums["total"] // sums["members"]
        return replace(self, entries=centroids)


class CompressedVectors(NamedTuple):
    """The codebooks, and one row per vector with its ``codes`` and ``error`` (the sum of squared distances)."""

    codebooks: Codebooks
    rows: DataFrame


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    iterations: int = 4,
    scale: int = 1024,
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Split ``embedding`` into ``parts`` equal-length subvectors, train a codebook for each, and encode every row.

    Each component ``x`` is converted to ``floor(scale * x)``. The codebooks are initialised from the ``entries``
    vectors with the smallest ``vec_id``, or from all vectors if there are fewer. Each of the ``iterations`` uses all
    rows. Distance ties are broken by lowest centroid index. The result keeps ``vec_id`` and the ``carry`` columns and
    drops all other input columns.

    Vectors that are null or empty, or contain a null or non-finite component, are dropped. Duplicate rows are kept in
    both training and output. Rows with equal ids are ordered by their components, and null ids sort last. Empty input
    returns empty codebooks and no rows. Vectors that differ in length or are too large for exact distances raise an
    error.
    """
    if min(parts, entries, scale) < 1 or iterations < 0:
        raise ValueError(
            "Parts, entries and scale must be positive, and rounds must not be negative"
        )
    state = _to_integer_vectors(vectors, scale, parts, carry)
    seed_rows = (
        state.select("row.vec_id", "components")
        .orderBy(asc_nulls_last("vec_id"), "components")
        .limit(entries)
    )
    seeds = seed_rows.toArrow()["components"].combine_chunks()
    subvector_dim = len(seeds[0]) // parts if len(seeds) else 0
    codebooks = Codebooks(_cut(seeds, parts, subvector_dim).swapaxes(0, 1), scale)
    previous = None
    for _ in range(iterations if len(seeds) else 0):
        state = as_parquet(codebooks._assign(state, previous), "assignments")
        codebooks, previous = codebooks._recentred(state), codebooks
    return CompressedVectors(
        codebooks,
        as_parquet(_select_codes(codebooks._assign(state, previous)), "codes"),
    )
