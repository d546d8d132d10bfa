"""Exact interventional Shapley values (TreeSHAP) for additive tree ensembles, with a background dataset of any size.

A leaf's contribution depends only on a row's failure pattern: the bitmask of the leaf's conditions that
the row fails. Spark therefore aggregates the background to counts per leaf and pattern, whose size depends
only on the model. The values for a pair of patterns have a closed form (Lundberg et al. 2020), which avoids
a cross join between explained rows and background rows.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shutterwatch.explain.attributions import Attributions
from shutterwatch.learning.leaves import Leaves
from shutterwatch.runtime.batches import (
    Batch,
    map_batches,
    map_vectors,
    iter_row_chunks,
    to_batch,
)
from shutterwatch.runtime.checkpoints import materialize
from shutterwatch.runtime.small import collect_bounded

_MAX_PATTERNS = 1 << 23


def _count_patterns(leaves: Leaves, background: DataFrame) -> Batch:
    """Sum the background ``weight`` per ``leaf`` and ``pattern``, sorted by both."""

    def count_batch(batch: Batch) -> Iterator[Batch]:
        vectors = np.asfortranarray(batch["features"])
        for chunk in iter_row_chunks(len(leaves.value), len(vectors)):
            uniques = [
                np.unique(failure_masks, return_inverse=True)
                for failure_masks in leaves.failures(vectors, chunk)
            ]
            yield {
                "leaf": np.repeat(
                    chunk.start + np.arange(len(uniques)),
                    [len(patterns) for patterns, _ in uniques],
                ),
                "pattern": np.concatenate([patterns for patterns, _ in uniques]),
                "weight": np.concatenate(
                    [np.bincount(inverse, batch["weight"]) for _, inverse in uniques]
                ),
            }

    counts = map_batches(
        background.select("features", "weight"),
        count_batch,
        "leaf long, pattern long, weight double",
    )
    totals = counts.groupBy("leaf", "pattern").agg(F.sum("weight").alias("weight"))
    table = collect_bounded(
        totals, _MAX_PATTERNS, "patterns over all leaves; the model is too large"
    )
    return to_batch(table.sort_by([("leaf", "ascending"), ("pattern", "ascending")]))


def _compute_leaf_shapley_values(
    fg_patterns: np.ndarray,
    bg_patterns: np.ndarray,
    bg_weights: np.ndarray,
    order_probs: np.ndarray,
) -> np.ndarray:
    """Compute the Shapley value per foreground (explained) pattern and condition, for a leaf of value 1.

    A hybrid row reaches the leaf if it takes from the foreground row every condition that the background
    row fails, and none that the foreground row fails. The leaf is unreachable if both fail the same condition.
    """
    bits = np.arange(len(order_probs) - 1)
    fg_failures = fg_patterns[:, None] >> bits & 1
    bg_failures = bg_patterns[:, None] >> bits & 1
    num_fg_failures = fg_failures.sum(axis=1, keepdims=True)
    num_bg_failures = bg_failures.sum(axis=1, keepdims=True)
    reach_prob = (
        ((fg_patterns[:, None] & bg_patterns) == 0)
        * bg_weights
        * order_probs[num_fg_failures, num_bg_failures.T]
    )
    positive_phi = reach_prob @ (bg_failures / np.maximum(num_bg_failures, 1))
    return positive_phi - reach_prob.sum(
        axis=1, keepdims=True
    ) * fg_failures / np.maximum(num_fg_failures, 1)


def compute_tree_shap(
    leaves: Leaves,
    feature_names: list[str],
    foreground: DataFrame,
    background: DataFrame,
) -> Attributions:
    """Compute the ensemble's SHAP values for the weighted ``foreground`` vectors, against all ``background`` rows."""
    counts = _count_patterns(leaves, background)
    if not len(counts["leaf"]):
        return Attributions.none(foreground, feature_names)
    bg_patterns = counts["pattern"]
    bg_weights = counts["weight"] / counts["weight"][counts["leaf"] == 0].sum()
    leaf_offsets = np.searchsorted(counts["leaf"], np.arange(len(leaves.value) + 1))
    set_sizes = range(leaves.feature.shape[1] + 1)
    # Probability that a random permutation places all m features of one set before all n of another.
    order_probs = np.array(
        [[1 / math.comb(m + n, m) for n in set_sizes] for m in set_sizes]
    )

    def compute_phi(vectors: np.ndarray) -> np.ndarray:
        vectors = np.asfortranarray(vectors)
        phi = np.zeros(vectors.shape[::-1])
        for chunk in iter_row_chunks(len(leaves.value), len(vectors)):
            for leaf, failure_masks in enumerate(
                leaves.failures(vectors, chunk), chunk.start
            ):
                fg_patterns, inverse = np.unique(failure_masks, return_inverse=True)
                leaf_slice = slice(leaf_offsets[leaf], leaf_offsets[leaf + 1])
                leaf_phi = leaves.value[leaf] * _compute_leaf_shapley_values(
                    fg_patterns,
                    bg_patterns[leaf_slice],
                    bg_weights[leaf_slice],
                    order_probs,
                )
                for feature, feature_phi in zip(
                    leaves.feature[leaf], leaf_phi.T, strict=True
                ):
                    phi[feature] += feature_phi[inverse]
        return phi.T

    base_value = float(((bg_patterns == 0) * bg_weights) @ leaves.value[counts["leaf"]])
    vectors = materialize(
        foreground.withColumn(
            "phi", map_vectors(compute_phi, "features", "array<double>")
        )
    )
    return Attributions(vectors, feature_names, base_value)
