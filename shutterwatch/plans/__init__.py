"""Predefined jobs that run on a directory of census tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables, reports or
models accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_TOPICS = (
    "ingestion",
    "cleaning",
    "profiling",
    "preparation",
    "sampling",
    "selection",
    "training",
    "evaluation",
    "explanation",
    "trends",
    "streams",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
