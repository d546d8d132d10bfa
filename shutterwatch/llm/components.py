"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count, and the edges of high-degree nodes are distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from shutterwatch.llm.joins import join_summary
from shutterwatch.runtime.batches import compute_task_count
from shutterwatch.runtime.checkpoints import as_parquet, materialize

_MIN_EDGES_PER_TASK = 1 << 9
_MOST_PER_TASK = 1 << 21


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``lowest`` column holding the minimum of each edge's ``node`` and all that node's ``other`` endpoints."""
    min_neighbour = least(F.min("other"), col("node")).alias("lowest")
    nodes = (
        edges.groupBy("node")
        .agg(min_neighbour, count("*").alias("count"))
        .coalesce(num_partitions)
    )
    return join_summary(edges, nodes, ["node"], ["other"]).coalesce(num_partitions)


def _large_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger = _with_min_neighbour(_symmetrize_edges(edges), num_partitions).where(
        "other > node"
    )
    return materialize(
        larger.selectExpr("other AS node", "lowest AS other")
        .distinct()
        .coalesce(num_partitions)
    )


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired = _with_min_neighbour(edges, num_partitions).selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
    return as_parquet(rewired.distinct().coalesce(num_partitions), "links")


def _is_star_forest(edges: DataFrame, num_partitions: int) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("lowest"), count("*").alias("degree"))
    )
    return (
        nodes.where("lowest < node AND degree > 1").coalesce(num_partitions).count()
        == 0
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest node reachable from it.

    The smallest node of each component has no row in the result.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("other")
    )
    edges = materialize(edges.where("other < node").distinct())
    # The edge list is usually much smaller than the data the session's partition count was tuned for.
    num_partitions = compute_task_count(
        edges.sparkSession, edges.count(), _MIN_EDGES_PER_TASK, _MOST_PER_TASK
    )
    edges = edges.coalesce(num_partitions)
    while not _is_star_forest(edges, num_partitions):
        edges = _small_star(_large_star(edges, num_partitions), num_partitions)
    return edges.withColumnRenamed("other", "component")
