"""Column references and literals for arbitrary names and values."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def named(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def array_of(values: Iterable, element_type: str = "string") -> Column:
    """Build a typed array literal. Unlike ``lit``, this sends all elements to the JVM in one call."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
