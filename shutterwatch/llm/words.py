"""Vectorized 64-bit hashing of words and word n-grams over batches of texts.

Words are split on ASCII whitespace (space and the control characters from tab to carriage return). Only A to Z are
lowercased.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shutterwatch.llm.arrays import lengths_to_offsets, sliding_long_view, concat_ranges
from shutterwatch.runtime.hashing import mix64

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)
_NGRAM_HASH_BASE = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """The concatenated word hashes of all texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start positions of all windows of ``width`` words that fit within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def padded(self, pad_width: np.ndarray | int, fill_value: int) -> "Words":
        """Return the words with ``pad_width`` copies of ``fill_value`` appended to each text."""
        offsets = lengths_to_offsets(self.counts + pad_width)
        hashes = np.full(offsets[-1], fill_value, dtype=np.uint64)
        hashes[concat_ranges(offsets[:-1], self.counts)] = self.hashes
        return Words(hashes, offsets)


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash slices of ``data`` in eight-byte blocks."""
    longs = sliding_long_view(np.concatenate([data, np.zeros(8, dtype=np.uint8)]))
    hashes = mix64(longs[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    )
    multiblock_ids = np.flatnonzero(lengths > 8)
    if len(multiblock_ids):
        extra_blocks = (lengths[multiblock_ids] - 1) // 8
        slice_ids = np.repeat(multiblock_ids, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        blocks = (
            longs[starts[slice_ids] + byte_offsets]
            & _BYTE_MASKS[np.minimum(lengths[slice_ids] - byte_offsets, 8)]
        )
        hashes[multiblock_ids] += np.add.reduceat(
            mix64(mix64(blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(extra_blocks)[:-1],
        )
    return mix64(hashes)


def split_words(texts: pa.Array) -> Words:
    """Split a binary column into hashed words. The column must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    in_word = (data != 0x20) & (data - 0x09 > 4)
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    lowercased = data + (data - ord("A") < 26) * np.uint8(0x20)
    return Words(
        _hash_slices(lowercased, starts, ends - starts),
        np.searchsorted(starts, offsets),
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = np.zeros(count, dtype=np.uint64)
    for offset in range(width):
        ngrams *= _NGRAM_HASH_BASE
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


def shingle_sets(texts: pa.Array, width: int) -> Words:
    """Return the sorted, distinct hashes of each text's shingles of ``width`` words.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts)
    words = words.padded(
        np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0), 0
    )
    shingles = hash_ngrams(words.hashes, width)[words.window_starts(width)]
    offsets = lengths_to_offsets(np.maximum(words.counts - width + 1, 0))
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, dtype=bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return Words(shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets])
