"""Strict numeric parsing. Spark's built-in casts also accept strings such as ``1d`` or ``NaN``."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    when,
)

SPACES_PATTERN = " *+"
ASCII_WHITESPACE_PATTERN = r"\s*+"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _matches(text: Column, pattern: str, padding: str) -> Column:
    return text.rlike(rf"\A{padding}{pattern}{padding}\z")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite; null stays null. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_decimal(text: Column, padding: str = SPACES_PATTERN) -> Column:
    """Check whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return _matches(text, _DECIMAL_PATTERN, padding)


def parse_decimal(text: Column, padding: str = SPACES_PATTERN) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return when(is_decimal(text, padding), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it is invalid or overflows ``integer_type``."""
    return when(
        _matches(text, _INTEGER_PATTERN, SPACES_PATTERN), text.try_cast(integer_type)
    )


def parse_whole_number(text: Column, integer_type: str = "bigint") -> Column:
    """Parse any integer-valued decimal that fits ``integer_type``, such as ``1.0`` or ``2e3``.

    The fractional part is checked on the digits, because casting long values to double loses precision.
    """
    digits = regexp_replace(text, r"[eE].*|[^0-9]", "")
    significant_length = length(rtrim(digits, lit("0")))
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1)) - (
        length(digits) - significant_length
    )
    exponent = coalesce(
        regexp_extract(text, r"[eE](\S+)", 1).try_cast("double"), lit(0.0)
    )
    return (
        when(
            _matches(text, _INTEGER_PATTERN, SPACES_PATTERN),
            text.try_cast(integer_type),
        )
        .when(~is_decimal(text), None)
        .when(significant_length == 0, lit(0).cast(integer_type))
        .when(
            (exponent - scale).between(0, 19),
            text.try_cast("decimal(38, 0)").try_cast(integer_type),
        )
    )
