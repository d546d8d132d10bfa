"""Reliable checkpoints in a directory shared across the cluster."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_SETUP_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
        if checkpoint_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shutterwatch-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to reliable storage, so an executor failure cannot change or lose its rows."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` as Parquet in the checkpoint directory and read it back; an alternative to :func:`materialize`.

    Parquet is more compact and gives Spark accurate size statistics. A checkpoint inherits a size estimate that every
    join multiplies, so with iterative joins the estimate alone soon takes longer to compute than the data.
    """
    path = new_checkpoint_path(frame.sparkSession, prefix)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
