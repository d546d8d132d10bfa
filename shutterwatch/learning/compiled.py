"""Compile models to column expressions over ``features`` so that scoring runs entirely in the JVM.

The expressions add terms in the same order as the NumPy kernels, so both produce bit-identical sums.
A model falls back to its kernel if its query plan would be too large or NumPy would score it faster.
"""

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aggregate, col, expr, lit, nanvl, when

from shutterwatch.functions.expressions import array_of
from shutterwatch.learning.trees import Trees
from shutterwatch.runtime.limits import get_jvm_tree_steps

MAX_WEIGHTS = 128
MAX_NODES = 1 << 14


def compile_linear_model(weights: np.ndarray, intercept: float) -> Column | None:
    """Build an expression for the weighted feature sum plus intercept, or return None if there are too many weights.

    The expression raises an error if the feature vector's length differs from the number of weights.
    """
    if len(weights) > MAX_WEIGHTS:
        return None
    terms = [f"features[{i}] * {weight}D" for i, weight in enumerate(weights.tolist())]
    error_message = f"'The model takes {len(weights)} features, not ' || size(features)"
    sum_sql = " + ".join([*terms, f"{intercept}D"])
    return expr(
        f"if(size(features) != {len(weights)}, raise_error({error_message}), {sum_sql})"
    )


def compile_trees(trees: Trees) -> Column | None:
    """Build an expression that sums a row's leaf values across trees, or return None if the model is too large.

    Nodes are stored as array literals, so the generated code does not grow with the node count.
    """
    steps = np.arange(trees.depth.max())
    if len(trees.left) > MAX_NODES or len(trees.roots) * len(
        steps
    ) > get_jvm_tree_steps(SparkSession.active()):
        return None
    roots, steps, feature, left = (
        array_of(arr.tolist(), "int")
        for arr in (trees.roots, steps, trees.feature, trees.left)
    )
    threshold, value = (
        array_of(arr.tolist(), "double") for arr in (trees.threshold, trees.value)
    )

    def select_child(node: Column, _: Column) -> Column:
        # Replace NaN with -inf because Spark treats NaN as greater than every threshold.
        feature_value = nanvl(col("features")[feature[node]], lit(-np.inf))
        return left[node] + when(feature_value > threshold[node], 1).otherwise(0)

    return aggregate(
        roots,
        lit(0.0),
        lambda acc, root: acc + value[aggregate(steps, root, select_child)],
    )
