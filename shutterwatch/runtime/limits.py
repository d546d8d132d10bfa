"""Size thresholds for choosing between equivalent execution plans. All can be set in the session config."""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.shutterwatch.broadcastBytes"
JVM_TREE_STEPS = "spark.shutterwatch.jvmTreeSteps"
SORT_ROWS = "spark.shutterwatch.sortRows"
SPLIT_BYTES = "spark.shutterwatch.splitBytes"
SUBTREE_VECTORS = "spark.shutterwatch.subtreeVectors"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast rather than shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_jvm_tree_steps(spark: SparkSession) -> int:
    """Return the maximum ``trees * depth`` scored as a Spark expression; NumPy is faster above roughly the default."""
    return int(spark.conf.get(JVM_TREE_STEPS, "64"))


def get_sort_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group sorted in a single task; larger groups are range-partitioned."""
    return int(spark.conf.get(SORT_ROWS, str(1 << 20)))


def get_split_bytes(spark: SparkSession) -> int:
    """Return the input split size, in bytes, for text files whose encoding Spark's built-in reader cannot split."""
    return int(spark.conf.get(SPLIT_BYTES, str(64 << 20)))


def get_subtree_vectors(spark: SparkSession) -> int:
    """Return the maximum number of distinct vectors in a node whose subtree is built by a single task.

    Splitting of larger nodes is distributed across all tasks.
    """
    return int(spark.conf.get(SUBTREE_VECTORS, str(1 << 17)))
