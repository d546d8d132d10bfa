"""Column expressions for reporting periods, stored as YYYYMM integers."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, when

TRAIN = "train"
TEST = "test"


def extract_year(period: Column) -> Column:
    """Extract the year by floor-dividing the period by 100."""
    return floor(period / 100).cast("int")


def extract_month(period: Column) -> Column:
    """Extract the month as the non-negative remainder modulo 100, without validating its range."""
    return pmod(period, lit(100)).cast("int")


def to_month_index(period: Column) -> Column:
    """Convert the period to months since year 0, for calendar month arithmetic."""
    return extract_year(period) * 12 + extract_month(period)


def is_calendar_month(period: Column) -> Column:
    """Check whether the period is non-negative with a month from 1 to 12."""
    return (period >= 0) & extract_month(period).between(1, 12)


def assign_time_split(period: Column, first_test_period: int) -> Column:
    """Assign ``train`` before ``first_test_period`` and ``test`` from then on; null periods stay null."""
    return when(period < first_test_period, TRAIN).when(
        period >= first_test_period, TEST
    )
