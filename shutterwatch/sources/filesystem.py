"""Hadoop file system helpers for paths, directory listings and small JSON metadata files."""

import json
import re

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

# Exceptions raised when reading a missing, truncated or corrupt stored object.
READ_ERRORS = (
    PySparkException,
    Py4JJavaError,
    OSError,
    ValueError,
    LookupError,
    TypeError,
)


def child_path(root: str, name: str) -> str:
    """Return the path of ``name`` directly under ``root``, validating the name to prevent path traversal."""
    if not re.fullmatch(r"[^\W_][\w.=-]*", name):
        raise ValueError(f"Not a valid name for a stored object: {name!r}")
    return f"{root.rstrip('/')}/{name}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without the scheme and host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each file name directly under ``folder`` to its size in bytes, skipping files Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Missing folder: {folder}")
    sizes = (
        (status.getPath().getName(), status.getLen())
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return {name: size for name, size in sizes if not name.startswith(("_", "."))}


def ensure_directory(spark: SparkSession, folder: str) -> str:
    """Create the directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path for use in a Python task."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the recursive file count, total size and modification time of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getFileCount(),
        summary.getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def write_note(spark: SparkSession, path: str, note: object) -> None:
    """Write a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Read a JSON document written by :func:`write_note`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
