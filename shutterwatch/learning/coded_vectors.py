"""Sparse, binned encoding of feature vectors, used to send them to the tasks that grow subtrees.

Features at their minimum value, as most indicators are, are omitted. The rest are stored as split grid bin indices,
plus the exact value if the feature's bins can hold multiple distinct values. The encoding is lossless for tree training.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shutterwatch.learning.histograms import SplitGrid

CODED_SCHEMA = "cells array<int>, exact array<double>"


def _group_by_row(
    values: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def encode(
    grid: SplitGrid, vectors: np.ndarray, columns: Sequence[int]
) -> dict[str, pa.ListArray]:
    """Encode the selected features as bin indices (``cells``) and ``exact`` values.

    The vectors must come from the data used to build the grid.
    """
    bin_matrix = grid.locate(vectors).T
    row_indices, col_indices = np.nonzero(
        np.append(np.isin(grid.feature, columns), False)[bin_matrix]
    )
    bins = bin_matrix[row_indices, col_indices]
    exact_idx = np.flatnonzero(grid.is_crowded[grid.feature[bins]])
    return {
        "cells": _group_by_row(bins.astype(np.int32), row_indices, len(vectors)),
        "exact": _group_by_row(
            vectors[row_indices[exact_idx], grid.feature[bins[exact_idx]]],
            row_indices[exact_idx],
            len(vectors),
        ),
    }


def decode(grid: SplitGrid, encoded: pa.Table) -> np.ndarray:
    """Rebuild dense vectors from the output of :func:`encode`, filling omitted features with their minimum value."""
    bins = pc.list_flatten(encoded["cells"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(encoded)), pc.list_value_length(encoded["cells"]).to_numpy()
    )
    features = grid.feature[bins]
    values = grid.top[bins]
    values[grid.is_crowded[features]] = pc.list_flatten(encoded["exact"]).to_numpy()
    vectors = np.tile(grid.lowest, (len(encoded), 1))
    vectors[row_indices, features] = values
    return vectors
