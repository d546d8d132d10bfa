"""A prefix tree over sorted token sets for batched Jaccard similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from shutterwatch.runtime.batches import iter_row_chunks

# Probes are processed in chunks whose token membership matrix has about this many cells.
_TABLE_CELLS = 1 << 23


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return mismatches[0] if len(mismatches) else length


class PrefixTree:
    """A path-compressed trie. Sets are sorted lexicographically, so a node is an index range and a depth.

    The tokens of each set must be in ascending order. A set's size may exceed its array length when tokens
    known to have no match are omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self.tokens = np.unique(np.concatenate(sets))
        paths = [np.searchsorted(self.tokens, tokens) for tokens in sets]
        self.members = sorted(
            range(len(sets)), key=lambda member: paths[member].astype(">u4").tobytes()
        )
        self.paths = [paths[member] for member in self.members]
        self.sizes = sizes[self.members]
        self.lengths = np.array([len(path) for path in self.paths])
        self.forks = np.array(
            [_common_prefix_length(*neighbours) for neighbours in pairwise(self.paths)],
            dtype=int,
        )

    def matches(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        threshold: Fraction,
        allowed_first_tokens: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set index, probe indices)`` for pairs with a Jaccard similarity of at least ``threshold``.

        A pair is emitted only if its first common token is in ``allowed_first_tokens``. This avoids duplicate
        results when several trees contain the same pair.
        """
        is_allowed_first = np.isin(self.tokens, allowed_first_tokens)
        for chunk in iter_row_chunks(len(probes), len(self.tokens), _TABLE_CELLS):
            for member, matched in self._walk(
                self._held_tokens(probes[chunk]),
                sizes[chunk],
                threshold,
                is_allowed_first,
            ):
                yield member, matched + chunk.start

    def _held_tokens(self, probes: Sequence[np.ndarray]) -> np.ndarray:
        """Build a boolean membership matrix with one row per tree token and one column per probe."""
        tokens = np.concatenate(probes)
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe) for probe in probes]
        )
        rows = np.searchsorted(self.tokens, tokens).clip(max=len(self.tokens) - 1)
        in_tree = self.tokens[rows] == tokens
        membership = np.zeros((len(self.tokens), len(probes)), dtype=bool)
        membership[rows[in_tree], probe_indices[in_tree]] = True
        return membership

    def _walk(
        self,
        membership: np.ndarray,
        sizes: np.ndarray,
        threshold: Fraction,
        is_allowed_first: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree with all probes at once, computing each edge's overlap once for its whole subtree."""
        suffix_counts = np.zeros((len(membership) + 1, len(sizes)), dtype=np.int32)
        np.cumsum(membership[::-1], axis=0, out=suffix_counts[-2::-1])
        # Similarity t needs an overlap of t / (1 + t) times the sum of both sizes.
        min_ratio = threshold / (1 + threshold)
        stack = [
            (
                0,
                len(self.paths),
                0,
                np.arange(len(sizes)),
                np.zeros(len(sizes), dtype=int),
            )
        ]
        while stack:
            low, high, parent_depth, probes, overlaps = stack.pop()
            path, is_leaf = self.paths[low], high - low == 1
            depth = len(path) if is_leaf else self.forks[low : high - 1].min()
            edge = path[parent_depth:depth]
            hits = (
                membership[edge]
                if len(probes) == len(sizes)
                else membership[edge].take(probes, axis=1)
            )
            edge_overlaps = hits.sum(axis=0, dtype=np.int32)

            remaining = suffix_counts[path[depth - 1] + 1 if depth else 0, probes]
            max_overlaps = (
                overlaps
                + edge_overlaps
                + np.minimum(remaining, self.lengths[low:high].max() - depth)
            )
            is_candidate = (
                max_overlaps * min_ratio.denominator
                >= (sizes[probes] + self.sizes[low:high].min()) * min_ratio.numerator
            )
            newly_overlapping = np.flatnonzero(
                is_candidate & (overlaps == 0) & (edge_overlaps > 0)
            )
            if len(newly_overlapping):
                is_candidate[newly_overlapping] = is_allowed_first[
                    edge[hits[:, newly_overlapping].argmax(axis=0)]
                ]
            probes, overlaps = (
                probes[is_candidate],
                (overlaps + edge_overlaps)[is_candidate],
            )

            if len(probes) and is_leaf:
                yield self.members[low], probes
            elif len(probes):
                splits = low + 1 + np.flatnonzero(self.forks[low : high - 1] == depth)
                stack.extend(
                    (*child, depth, probes, overlaps)
                    for child in pairwise([low, *splits, high])
                )
