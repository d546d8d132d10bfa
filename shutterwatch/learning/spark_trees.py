"""Convert Spark ML tree classifiers to ``Leaves`` by reading their saved node tables."""

import math
from collections.abc import Iterator
from itertools import groupby

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shutterwatch.learning.leaves import Leaves
from shutterwatch.learning.trees import PathCondition
from shutterwatch.runtime.checkpoints import new_checkpoint_path
from shutterwatch.runtime.small import collect_bounded

_TREE_CLASS_NAME = "DecisionTreeClassificationModel"
_FOREST_CLASS_NAME = "RandomForestClassificationModel"
_GBT_CLASS_NAME = "GBTClassificationModel"
_MAX_NODES = 1_000_000


def _read_node_table(spark: SparkSession, path: str, class_name: str) -> DataFrame:
    """Read a saved model's nodes, adding the ``tree`` ID and tree ``weight`` to each."""
    nodes_df = spark.read.parquet(f"{path}/data")
    if class_name == _TREE_CLASS_NAME:
        return nodes_df.withColumns({"tree": lit(0), "weight": lit(1.0)})
    weights_df = (
        spark.read.parquet(f"{path}/treesMetadata")
        .toDF("tree", "settings", "weight")
        .drop("settings")
    )
    return nodes_df.selectExpr("treeID AS tree", "nodeData.*").join(weights_df, "tree")


def _iter_branches(node: dict) -> Iterator[tuple[int, list[PathCondition]]]:
    """Yield the child ID and path conditions for each branch of a node.

    A categorical split yields one branch per run of consecutive categories that go to the same child.
    """
    split = node["split"]
    feature = split["featureIndex"]
    values = split["leftCategoriesOrThreshold"]
    num_categories = split["numCategories"]
    if num_categories < 0:
        yield node["leftChild"], [PathCondition(feature, values[0], False)]
        yield node["rightChild"], [PathCondition(feature, values[0], True)]
    for goes_left, categories in groupby(range(num_categories), values.__contains__):
        run = list(categories)
        conditions = [
            PathCondition(feature, run[0] - 0.5, True),
            PathCondition(feature, run[-1] + 0.5, False),
        ]
        yield node["leftChild" if goes_left else "rightChild"], conditions


def read_spark_trees(spark: SparkSession, path: str) -> Leaves:
    """Read the leaves of a saved ``pyspark.ml.classification`` binary decision tree, random forest or GBT model.

    Leaf values sum to the log-odds of class 1 for GBT models, and to its probability for the other two.
    """
    metadata = spark.read.json(f"{path}/metadata").first().asDict()
    class_name = metadata["class"].rpartition(".")[2]
    if (
        class_name not in (_TREE_CLASS_NAME, _FOREST_CLASS_NAME, _GBT_CLASS_NAME)
        or metadata.get("numClasses", 2) != 2
    ):
        raise ValueError(f"The saved {class_name} is not a tree model of two classes")
    rows = collect_bounded(
        _read_node_table(spark, path, class_name), _MAX_NODES, "tree nodes"
    ).to_pylist()
    nodes = {(node["tree"], node["id"]): node for node in rows}
    roots = [nodes[key] for key in sorted(nodes) if key[1] == 0]

    def compute_leaf_value(leaf: dict) -> float:
        if class_name == _GBT_CLASS_NAME:
            # Spark's GBT models estimate half the log-odds.
            return 2 * leaf["weight"] * leaf["prediction"]
        return leaf["impurityStats"][1] / math.fsum(leaf["impurityStats"]) / len(roots)

    def iter_leaves(
        node: dict, conditions: list[PathCondition]
    ) -> Iterator[tuple[float, list[PathCondition]]]:
        if node["leftChild"] < 0:
            yield compute_leaf_value(node), conditions
            return
        for child_id, branch_conditions in _iter_branches(node):
            yield from iter_leaves(
                nodes[node["tree"], child_id], conditions + branch_conditions
            )

    return Leaves.from_paths(leaf for root in roots for leaf in iter_leaves(root, []))


def extract_leaves(spark: SparkSession, model: Model) -> Leaves:
    """Save an in-memory model to the shared checkpoint directory and read it with :func:`read_spark_trees`."""
    path = new_checkpoint_path(spark, "spark-trees")
    model.write().session(spark).save(path)
    return read_spark_trees(spark, path)
