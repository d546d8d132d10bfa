"""Word-level sparse suffix arrays: select the suffixes to index and find repeated passages around them.

A passage is ``passage_length`` consecutive words. Its anchor is its minimiser, the leftmost n-gram with the lowest
hash. Identical passages have their anchor at the same offset, so only suffixes that start at anchors are needed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shutterwatch.llm.arrays import concat_ranges, find_run_starts
from shutterwatch.llm.words import Words, hash_ngrams
from shutterwatch.runtime.hashing import mix64


class Anchors(NamedTuple):
    """The n-gram hash and position of each anchor, and the span of words covered by its passages."""

    seeds: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def seed_length(passage_length: int) -> int:
    """Return the anchor n-gram length in words: a quarter of a passage, which makes chance matches rare."""
    return max(1, passage_length // 4)


def find_anchors(words: Words, passage_length: int) -> Anchors:
    """Find the anchors of all passages. Positions are word offsets into the concatenated texts."""
    ngrams = hash_ngrams(words.hashes, seed_length(passage_length))
    window_size = passage_length - seed_length(passage_length) + 1
    minima = ngrams >> 32 << 32 | np.arange(len(ngrams), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    passage_starts = words.window_starts(passage_length)
    positions = (minima[passage_starts] & 0xFFFFFFFF).view(np.int64)
    run_starts = find_run_starts(positions)
    counts = np.diff(run_starts, append=len(positions))
    return Anchors(
        ngrams[positions[run_starts]].view(np.int64),
        positions[run_starts],
        passage_starts[run_starts],
        counts + passage_length - 1,
    )


class _SortedRows:
    """Lexicographic ranks and longest common prefix (LCP) array for rows of word codes, sorted within groups."""

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        rows = np.ascontiguousarray(np.column_stack([groups.astype(np.uint32), codes]))
        order = np.argsort(rows.view(f"S{rows.shape[1] * 4}").ravel(), kind="stable")
        rows = rows[order]
        mismatches = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
        mismatches[1:, :-1] = rows[1:] != rows[:-1]
        self.common = mismatches.argmax(axis=1) - 1
        self.ranks = np.argsort(order)

    def intervals(self, depth: int) -> np.ndarray:
        """Return each row's LCP interval id, shared by rows with the same group and first ``depth`` words."""
        return np.cumsum(self.common < depth)[self.ranks]


class SparseSuffixArray:
    """Suffixes at a set of anchors, sorted separately by their right and left context.

    ``codes`` holds the concatenated word spans of the suffixes. ``lengths`` gives the length of each span, and
    ``before`` the number of its words that precede the anchor. Only suffixes in the same group are compared.
    """

    def __init__(
        self,
        groups: np.ndarray,
        codes: np.ndarray,
        lengths: np.ndarray,
        before: np.ndarray,
        passage_length: int,
    ):
        self.length = passage_length
        self.reach = passage_length - seed_length(passage_length)
        self.before, self.after = before, lengths - before
        self.words = np.zeros(
            (len(groups), self.reach + passage_length), dtype=np.uint32
        )
        self.words[
            np.repeat(np.arange(len(groups)), lengths),
            concat_ranges(self.reach - before, lengths),
        ] = codes
        self.right = _SortedRows(groups, self.words[:, self.reach :])
        self.left = _SortedRows(groups, self.words[:, : self.reach][:, ::-1])

    def passages(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find identical passages by sliding the passage window left from the anchor, one word at a time.

        Yields the number of words before the anchor, the suffixes that anchor a passage at that offset, and for each
        of them the first suffix with an identical passage.
        """
        for offset in range(self.reach + 1):
            rows = np.flatnonzero(
                (self.before >= offset) & (self.after >= self.length - offset)
            )
            passage_keys = self.right.intervals(self.length - offset) * (
                len(self.words) + 1
            ) + self.left.intervals(offset)
            _, first_indices, inverse = np.unique(
                passage_keys[rows], return_index=True, return_inverse=True
            )
            yield offset, rows, rows[first_indices][inverse]

    def fingerprints(self, rows: np.ndarray, offset: int) -> np.ndarray:
        """Return a 64-bit hash of the passage that starts ``offset`` words before each anchor in ``rows``."""
        passages = self.words[rows, self.reach - offset :][:, : self.length]
        return (passages @ mix64(np.arange(1, self.length + 1, dtype=np.uint64))).view(
            np.int64
        )
