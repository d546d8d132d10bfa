"""Learned binary codes for unit vectors, and an index for exact Hamming radius search."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from shutterwatch.llm.arrays import lengths_to_offsets, concat_ranges

MAX_BITS = 64
_ROTATION_STEPS = 30


@dataclass(frozen=True)
class BinaryCoder:
    """Encode vectors as the signs of their rotated principal components.

    Implements iterative quantisation (ITQ; Gong and Lazebnik, 2011).
    """

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> "BinaryCoder":
        """Learn a rotation of the principal axes that minimises the quantisation error on ``sample``."""
        centre = sample.mean(axis=0)
        bits = min(MAX_BITS, sample.shape[1])
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
        components = centred @ axes
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits))).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vt = np.linalg.svd(
                components.T @ np.where(components @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vt
        return cls(centre, axes @ rotation)

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.projection.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as an unsigned 64-bit code."""
        signs = (vectors - self.centre) @ self.projection > 0
        return signs @ (1 << np.arange(self.bits, dtype=np.uint64))


@dataclass(frozen=True)
class Substrings:
    """Layout for splitting codes into hash table keys (multi-index hashing; Norouzi, Punjani and Fleet, 2012).

    Substring ``i`` covers bits ``[cuts[i], cuts[i + 1])``. Its leading ``cell_bits`` bits select a cell, the partition
    of its hash table held by one task. The remaining bits select a bucket within that cell.
    """

    cuts: tuple[int, ...]
    cell_bits: int

    @classmethod
    def sized_for(cls, num_rows: int, bits: int, cell_rows: int) -> "Substrings":
        """Choose substrings of about ``log2(num_rows)`` bits.

        This targets about one row per bucket and up to ``cell_rows`` rows per cell.
        """
        num_tables = -(-bits // max(num_rows.bit_length(), 8))
        cell_bits = min(
            bits // num_tables, (max(num_rows - 1, 0) // cell_rows).bit_length()
        )
        return cls(
            tuple(bits * i // num_tables for i in range(num_tables + 1)), cell_bits
        )

    def radii(self, radius: int) -> list[int]:
        """Return probe radii for the leading tables that guarantee every code within ``radius`` is found.

        This follows from the pigeonhole principle: the sum of ``r + 1`` over the probe radii exceeds ``radius``.
        """
        num_tables = len(self.cuts) - 1
        if radius // num_tables >= self.cuts[1]:
            return [self.cuts[1]]
        return [(radius - i) // num_tables for i in range(min(num_tables, radius + 1))]


class HashCell:
    """A bucket index over codes that belong to the same cell of one substring's hash table."""

    def __init__(
        self, codes: np.ndarray, substrings: Substrings, table_index: int, radius: int
    ):
        self._codes = codes
        self._radius = radius
        radii = substrings.radii(radius)
        masks = [(1 << high) - (1 << low) for low, high in pairwise(substrings.cuts)]
        self._earlier = list(zip(masks[:table_index], radii, strict=False))
        self._low = substrings.cuts[table_index]
        self._reach = radii[table_index]
        self._bucket_mask = masks[table_index] >> self._low + substrings.cell_bits
        self._cell_mask = masks[table_index] ^ self._bucket_mask << self._low

        buckets = (codes >> self._low & self._bucket_mask).astype(np.intp)
        self._rows, self._counts = np.argsort(buckets), np.bincount(
            buckets, minlength=self._bucket_mask + 1
        )
        self._starts = lengths_to_offsets(self._counts)
        popcounts = np.bitwise_count(np.arange(self._bucket_mask + 1)).astype(int)
        self._flips = np.argsort(popcounts, kind="stable")
        self._flip_weights = np.sort(popcounts)

    def within_radius(self, code: int) -> np.ndarray:
        """Return the indices of rows this table finds within the radius of ``code`` that no earlier table finds."""
        remaining_radius = (
            self._reach - ((int(self._codes[0]) ^ code) & self._cell_mask).bit_count()
        )
        flip_masks = self._flips[
            : np.searchsorted(self._flip_weights, remaining_radius, "right")
        ]
        buckets = flip_masks ^ (code >> self._low & self._bucket_mask)
        rows = self._rows[concat_ranges(self._starts[buckets], self._counts[buckets])]
        diff_bits = self._codes[rows] ^ code
        is_match = np.bitwise_count(diff_bits) <= self._radius
        for mask, probe_radius in self._earlier:
            is_match &= np.bitwise_count(diff_bits & mask) > probe_radius
        return rows[is_match]
