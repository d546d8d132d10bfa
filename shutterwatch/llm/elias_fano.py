"""Elias-Fano encoding of non-decreasing integers, with vectorised random access."""

from functools import cached_property

import numpy as np

from shutterwatch.llm.arrays import sliding_long_view

_HEADER_BYTES = 24
# The widest field that always fits in a single unaligned 64-bit read.
_MAX_LOW_BITS = 56


class EliasFano:
    """A view over Elias-Fano encoded bytes, which may be memory-mapped.

    ``n`` values below ``u`` take ``2 + log2(u / n)`` bits each. A value's low bits are stored in a packed array and
    read in place. Its high part ``h`` sets bit ``h + position`` of a bit vector, which is indexed lazily on first use.
    """

    def __init__(self, data: np.ndarray):
        self.length, self.low_bits, low_bytes = (
            data[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._lows = sliding_long_view(data[_HEADER_BYTES : _HEADER_BYTES + low_bytes])
        self._high_bits = data[_HEADER_BYTES + low_bytes :]

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode a non-empty, non-decreasing sequence of non-negative 64-bit integers as bytes."""
        positions = np.arange(len(values))
        low_bits = min(
            max((int(values[-1]) // len(values)).bit_length() - 1, 0), _MAX_LOW_BITS
        )
        lows = (values & (1 << low_bits) - 1).view(np.uint64)
        bit_offsets = positions * low_bits
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        packed = np.zeros(word_indices[-1] + 2, dtype="<u8")
        np.add.at(packed, word_indices, lows << shifts)
        np.add.at(packed, word_indices + 1, lows >> 1 >> 63 - shifts)
        high_bits = np.zeros((values[-1] >> low_bits) + len(values) + 1, dtype=bool)
        high_bits[(values >> low_bits) + positions] = True
        header = np.array([len(values), low_bits, packed.nbytes], dtype="<i8")
        return np.concatenate(
            [header.view(np.uint8), packed.view(np.uint8), np.packbits(high_bits)]
        )

    @cached_property
    def _highs(self) -> np.ndarray:
        """The high part of each value, decoded as the number of zeros before its set bit."""
        return (
            np.flatnonzero(np.unpackbits(self._high_bits).view(bool))
            - np.arange(self.length)
        ).astype(np.uint32)

    @cached_property
    def _bucket_starts(self) -> np.ndarray:
        """The start offset of each bucket of values that share a high part. The last bucket is empty."""
        zeros = np.flatnonzero(np.unpackbits(~self._high_bits).view(bool))
        return np.concatenate(
            [[0], zeros - np.arange(len(zeros)), [self.length]]
        ).astype(np.uint32)

    def _low(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.low_bits
        return (
            self._lows[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7)
            & (1 << self.low_bits) - 1
        )

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._highs[positions].astype(np.int64) << self.low_bits | self._low(
            positions
        )

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the position of the first value >= each target, or the sequence length if there is none."""
        buckets = np.minimum(targets >> self.low_bits, len(self._bucket_starts) - 2)
        positions = self._bucket_starts[buckets].astype(np.int64)
        ends = self._bucket_starts[buckets + 1]
        active = np.flatnonzero(positions < ends)
        low = positions[active]
        high = ends[active]
        target_lows = targets[active] & (1 << self.low_bits) - 1
        while len(active):
            middle = low + high >> 1
            is_below = self._low(middle) < target_lows
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            positions[active] = low
            pending = np.flatnonzero(low < high)
            active = active[pending]
            low = low[pending]
            high = high[pending]
            target_lows = target_lows[pending]
        return positions
