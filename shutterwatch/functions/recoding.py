"""Column expressions for recoding values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when


def override_by_key(value: Column, key: Column, replacements: Mapping) -> Column:
    """Look up ``key`` in ``replacements``, falling back to ``value``."""
    if not replacements:
        return value
    (first_key, first_value), *remaining = replacements.items()
    result = when(key == first_key, first_value)
    for match_key, replacement in remaining:
        result = result.when(key == match_key, replacement)
    return result.otherwise(value)


def recode(value: Column, mapping: Mapping) -> Column:
    """Replace exact matches in a single pass, leaving nulls and unmapped values unchanged."""
    return override_by_key(value, value, mapping)


def binary_label(value: Column, positive_value: object) -> Column:
    """Return 1 where the value equals ``positive_value`` and 0 otherwise, including for nulls."""
    return value.eqNullSafe(positive_value).cast("int")
