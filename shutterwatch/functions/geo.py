"""Convert UTM coordinates to WGS84 degrees using the fourth-order Krüger series.

See Karney (2011), "Transverse Mercator with an accuracy of a few nanometers".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    cosh,
    degrees,
    sin,
    sinh,
    struct,
    when,
)

# WGS84 ellipsoid and UTM grid parameters; lengths are in metres.
_EQUATORIAL_RADIUS = 6_378_137.0
_FLATTENING = 1 / 298.257223563
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING = 500_000.0
_SOUTHERN_FALSE_NORTHING = 10_000_000.0
_MAX_EASTING = 1_000_000.0
_MAX_FROM_EQUATOR = 9_400_000.0

_THIRD_FLATTENING = _FLATTENING / (2 - _FLATTENING)
_GRID_RADIUS = (
    _CENTRAL_SCALE
    * _EQUATORIAL_RADIUS
    / (1 + _THIRD_FLATTENING)
    * (1 + _THIRD_FLATTENING**2 / 4 + _THIRD_FLATTENING**4 / 64)
)

# Series coefficients keyed by harmonic: grid to conformal sphere, then conformal sphere to ellipsoid.
_TO_SPHERE_COEFFICIENTS = {
    2: _THIRD_FLATTENING / 2
    - 2 * _THIRD_FLATTENING**2 / 3
    + 37 * _THIRD_FLATTENING**3 / 96
    - _THIRD_FLATTENING**4 / 360,
    4: _THIRD_FLATTENING**2 / 48
    + _THIRD_FLATTENING**3 / 15
    - 437 * _THIRD_FLATTENING**4 / 1440,
    6: 17 * _THIRD_FLATTENING**3 / 480 - 37 * _THIRD_FLATTENING**4 / 840,
    8: 4397 * _THIRD_FLATTENING**4 / 161280,
}
_TO_ELLIPSOID_COEFFICIENTS = {
    2: 2 * _THIRD_FLATTENING
    - 2 * _THIRD_FLATTENING**2 / 3
    - 2 * _THIRD_FLATTENING**3
    + 116 * _THIRD_FLATTENING**4 / 45,
    4: 7 * _THIRD_FLATTENING**2 / 3
    - 8 * _THIRD_FLATTENING**3 / 5
    - 227 * _THIRD_FLATTENING**4 / 45,
    6: 56 * _THIRD_FLATTENING**3 / 15 - 136 * _THIRD_FLATTENING**4 / 35,
    8: 4279 * _THIRD_FLATTENING**4 / 630,
}


def utm_to_sphere(easting: Column, northing: Column, northern: bool = True) -> Column:
    """Convert UTM coordinates to transverse angles ``(along, across)`` on the conformal sphere.

    Return null if a coordinate is null or 0 (the sentinel for unknown), or if the point is outside the grid.
    """
    equator_offset = northing if northern else northing - _SOUTHERN_FALSE_NORTHING
    in_bounds = (
        (easting > 0)
        & (easting <= _MAX_EASTING)
        & (northing > 0)
        & (F.abs(equator_offset) <= _MAX_FROM_EQUATOR)
    )
    xi = equator_offset / _GRID_RADIUS
    eta = (easting - _FALSE_EASTING) / _GRID_RADIUS
    along = xi - sum(
        coeff * sin(k * xi) * cosh(k * eta)
        for k, coeff in _TO_SPHERE_COEFFICIENTS.items()
    )
    across = eta - sum(
        coeff * cos(k * xi) * sinh(k * eta)
        for k, coeff in _TO_SPHERE_COEFFICIENTS.items()
    )
    return when(in_bounds, struct(along.alias("along"), across.alias("across")))


def sphere_to_latitude(point: Column) -> Column:
    """Return the latitude, in degrees north, of a point from :func:`utm_to_sphere`."""
    conformal_lat = asin(sin(point["along"]) / cosh(point["across"]))
    return degrees(
        conformal_lat
        + sum(
            coeff * sin(k * conformal_lat)
            for k, coeff in _TO_ELLIPSOID_COEFFICIENTS.items()
        )
    )


def sphere_to_longitude(point: Column, zone: int) -> Column:
    """Return the longitude, in degrees east, of a point from :func:`utm_to_sphere`."""
    return degrees(atan2(sinh(point["across"]), cos(point["along"]))) + (6 * zone - 183)
