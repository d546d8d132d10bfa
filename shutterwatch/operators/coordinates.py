"""Convert UTM coordinate strings to latitude and longitude."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shutterwatch.functions.geo import (
    sphere_to_latitude,
    sphere_to_longitude,
    utm_to_sphere,
)
from shutterwatch.functions.numbers import ASCII_WHITESPACE_PATTERN, parse_decimal
from shutterwatch.operators.columns import map_columns


def add_degrees(
    df: DataFrame,
    grid: tuple[str, str],
    output_columns: tuple[str, str],
    zone: int,
    northern: bool = True,
) -> DataFrame:
    """Parse the ``(easting, northing)`` columns in place and add the ``(latitude, longitude)`` columns.

    Non-numeric strings become null. Latitude and longitude are both null for missing or off-grid coordinates.
    """
    easting, northing = map(col, grid)
    latitude, longitude = output_columns
    point = col("_point")
    # One projection per step, so that the parsed numbers and the point are each computed once per row.
    return (
        map_columns(
            df,
            grid,
            lambda value: parse_decimal(value.cast("string"), ASCII_WHITESPACE_PATTERN),
        )
        .withColumn("_point", utm_to_sphere(easting, northing, northern))
        .withColumns(
            {
                latitude: sphere_to_latitude(point),
                longitude: sphere_to_longitude(point, zone),
            }
        )
        .drop("_point")
    )
