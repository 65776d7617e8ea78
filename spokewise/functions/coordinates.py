"""Checks and conversions of WGS-84 coordinates, all in built-in expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from spokewise.functions.geodesic import (
    ECCENTRICITY_SQUARED,
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
)

MEAN_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING / 3)


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """True if the latitude is within ±90 and the longitude is finite. NaN passes neither test."""
    return latitude.between(-90, 90) & (F.abs(longitude) < math.inf)


def wrap_longitude(longitude: Column) -> Column:
    """The same meridian within [-180, 180). A value already in that range keeps every bit."""
    rest = longitude % 360
    return when(rest >= 180, rest - 360).when(rest < -180, rest + 360).otherwise(rest)


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Number of the map grid row or column that holds a latitude or longitude."""
    return floor(degrees * cells_per_degree).cast("int")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a spherical Earth, within 0.6% of the ellipsoidal one, between usable points."""
    north = sin(radians(lat2 - lat1) / 2)
    east = sin(radians(wrap_longitude(lon2) - wrap_longitude(lon1)) / 2)
    haversine = north**2 + _cos_latitude(lat1) * _cos_latitude(lat2) * east**2
    return 2 * MEAN_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_ecef(latitude: Column, longitude: Column) -> Column:
    """A point of the ellipsoid as a struct of ``x``, ``y`` and ``z``, in km from its centre."""
    sine = sin(radians(latitude))
    normal = EQUATORIAL_RADIUS_KM / sqrt(1 - ECCENTRICITY_SQUARED * sine**2)
    from_axis = normal * _cos_latitude(latitude)
    meridian = radians(wrap_longitude(longitude))
    return struct(
        (from_axis * cos(meridian)).alias("x"),
        (from_axis * sin(meridian)).alias("y"),
        (normal * (1 - ECCENTRICITY_SQUARED) * sine).alias("z"),
    )


def _cos_latitude(latitude: Column) -> Column:
    """The cosine of a latitude, written so that it is exactly 0 at the poles."""
    return sin(radians(90 - F.abs(latitude)))
