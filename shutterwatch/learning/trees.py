"""Binary decision trees stored as flat node arrays."""

import dataclasses
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shutterwatch.learning.base import ordered_sum
from shutterwatch.runtime.batches import iter_row_chunks


class PathCondition(NamedTuple):
    """One condition on a decision path, satisfied when ``value > threshold`` equals ``is_above``."""

    feature: int
    threshold: float
    is_above: bool


@dataclass(frozen=True)
class Trees:
    """One or more trees stored as parallel arrays with one entry per node.

    A row is routed to node ``left`` if its feature value is at most ``threshold``, and to ``left + 1`` otherwise.
    A leaf's ``left`` points to itself and its threshold is infinite, so further traversal steps are no-ops.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    weight: np.ndarray

    @classmethod
    def unsplit(
        cls, tree: np.ndarray, depth: np.ndarray, value: np.ndarray, weight: np.ndarray
    ) -> "Trees":
        """Create node arrays in which every node is a leaf."""
        size = len(tree)
        return cls(
            tree,
            depth,
            np.zeros(size, dtype=int),
            np.full(size, np.inf),
            np.arange(size),
            value,
            weight,
        )

    @classmethod
    def concat(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate node arrays in order, offsetting their child indices."""
        combined = {
            name: np.concatenate([getattr(part, name) for part in parts])
            for name in vars(parts[0])
        }
        sizes = np.array([len(part.left) for part in parts])
        combined["left"] += np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(**combined)

    @property
    def roots(self) -> np.ndarray:
        """Root node indices, in tree order."""
        return np.flatnonzero(self.depth == 0)

    @property
    def is_leaf(self) -> np.ndarray:
        """Boolean mask of the leaf nodes."""
        return self.left == np.arange(len(self.left))

    def step(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the next node for each of the ``rows`` of ``vectors``, given its current node in ``nodes``."""
        values = vectors.take(rows * vectors.shape[1] + self.feature.take(nodes))
        return self.left.take(nodes) + (values > self.threshold.take(nodes))

    def descend(
        self, vectors: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the leaf reached by each of the ``rows`` of ``vectors``, starting from its node in ``nodes``."""
        vectors = np.ascontiguousarray(vectors)
        for _ in range(self.depth.max()):
            nodes = self.step(vectors, rows, nodes)
        return nodes

    def total(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf values summed over all trees."""
        roots = self.roots
        totals = np.empty(len(vectors))
        for chunk in iter_row_chunks(len(vectors), len(roots)):
            rows = np.arange(len(vectors[chunk]))
            leaves = self.descend(
                vectors[chunk], rows, np.repeat(roots[:, None], len(rows), axis=1)
            )
            totals[chunk] = ordered_sum(self.value[leaves])
        return totals

    def gains(self, num_trees: int, num_features: int) -> np.ndarray:
        """Return a tree-by-feature matrix of the total weighted variance reduction from splits."""
        parents = np.flatnonzero(~self.is_leaf)
        left = self.left[parents]
        gains = np.zeros((num_trees, num_features))
        weight_factor = self.weight[left] * self.weight[left + 1] / self.weight[parents]
        np.add.at(
            gains,
            (self.tree[parents], self.feature[parents]),
            weight_factor * np.diff(self.value)[left] ** 2,
        )
        return gains

    def silenced(self, nodes: np.ndarray) -> "Trees":
        """Return a copy with the values of the given nodes set to 0."""
        value = self.value.copy()
        value[nodes] = 0
        return dataclasses.replace(self, value=value)

    def graft(self, replacements: Sequence[tuple[np.ndarray, "Trees"]]) -> "Trees":
        """Replace leaves with subtrees.

        Each replacement is a ``(leaves, subtrees)`` pair, where the first nodes of ``subtrees`` replace ``leaves``.
        """
        combined = Trees.concat([self, *(subtrees for _, subtrees in replacements)])
        offset = len(self.left)
        source_idx = np.arange(len(combined.left))
        for leaves, subtrees in replacements:
            source_idx[leaves], source_idx[offset : offset + len(leaves)] = (
                offset + np.arange(len(leaves)),
                -1,
            )
            offset += len(subtrees.left)
        source_idx, target_idx = source_idx[source_idx >= 0], np.arange(len(source_idx))
        target_idx[source_idx] = np.arange(len(source_idx))
        reindexed = dataclasses.replace(combined, left=target_idx[combined.left])
        return Trees(
            **{name: values[source_idx] for name, values in vars(reindexed).items()}
        )

    def prune(
        self, num_trees: int, max_depth: float = np.inf, min_split: float = 0
    ) -> "Trees":
        """Return the first ``num_trees`` trees, pruned as if grown with stricter depth and node size limits."""
        node_ids = np.arange(len(self.left))
        is_terminal = (
            self.is_leaf | (self.depth >= max_depth) | (self.weight < min_split)
        )
        keep_mask, left_children = (
            np.ones(len(node_ids), dtype=bool),
            self.left[~self.is_leaf],
        )
        keep_mask[left_children] = keep_mask[left_children + 1] = False
        keep_mask[self.left[~is_terminal]] = keep_mask[self.left[~is_terminal] + 1] = (
            True
        )
        keep_mask &= self.tree < num_trees
        left = (np.cumsum(keep_mask) - 1)[np.where(is_terminal, node_ids, self.left)]
        pruned = dataclasses.replace(
            self, left=left, threshold=np.where(is_terminal, np.inf, self.threshold)
        )
        return Trees(
            **{name: values[keep_mask] for name, values in vars(pruned).items()}
        )

    def describe(self, feature_names: Sequence[str]) -> Iterator[tuple]:
        """Yield each node's path, depth, feature, threshold, class 0 and class 1 row counts, and Gini impurity.

        A path is ``T`` followed by one letter per split: ``L`` for ``value <= threshold`` and ``R`` otherwise.
        """
        for (node, path), is_leaf in zip(self.walk(), self.is_leaf, strict=True):
            prob = float(self.value[node])
            num_rows = round(self.weight[node])
            split = (
                (None, None)
                if is_leaf
                else (feature_names[self.feature[node]], float(self.threshold[node]))
            )
            steps = "".join("R" if condition.is_above else "L" for condition in path)
            positives = round(prob * num_rows)
            yield f"T{steps}", len(
                path
            ), *split, num_rows - positives, positives, 2 * prob * (1 - prob)

    def walk(self) -> Iterator[tuple[int, tuple[PathCondition, ...]]]:
        """Yield each node with the conditions on its decision path, parents before children."""
        paths = dict.fromkeys(self.roots.tolist(), ())
        for node, left in enumerate(self.left.tolist()):
            path = paths.pop(node)
            yield node, path
            if left != node:
                for is_above in (False, True):
                    condition = PathCondition(
                        int(self.feature[node]), float(self.threshold[node]), is_above
                    )
                    paths[left + is_above] = (*path, condition)
