"""Geodesic distance between two points on the WGS-84 ellipsoid.

Spark has no built-in equivalent and long distances need an iterative solver, so this runs in NumPy
on Arrow batches. The auxiliary sphere formulation follows C. F. F. Karney, "Algorithms for
geodesics", Journal of Geodesy 87 (2013).
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DoubleType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The two defining constants of the WGS-84 ellipsoid.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = ECCENTRICITY_SQUARED / (1 - ECCENTRICITY_SQUARED)

# Up to this length a geodesic equals a circular arc to within double precision.
_SHORT_LINE_KM = 30.0
_BISECTIONS = 30
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(12)


def geodesic_km(
    start_latitude: Column | str = "start_latitude",
    start_longitude: Column | str = "start_longitude",
    end_latitude: Column | str = "end_latitude",
    end_longitude: Column | str = "end_longitude",
) -> Column:
    """Return the geodesic distance in km between two points given in decimal degrees.

    Accurate to well under a micrometre anywhere on Earth, and exactly 0 for identical points.
    Longitudes wrap around. Returns null if a coordinate is null or non-finite, or if a latitude
    is outside [-90, 90].
    """
    coordinates = (start_latitude, start_longitude, end_latitude, end_longitude)
    columns = (col(value) if isinstance(value, str) else value for value in coordinates)
    return _geodesic_km(*(column.cast("double") for column in columns))


@arrow_udf(DoubleType())
def _geodesic_km(
    lat1: pa.Array, lon1: pa.Array, lat2: pa.Array, lon2: pa.Array
) -> pa.Array:
    arrays = (
        values.to_numpy(zero_copy_only=False) for values in (lat1, lon1, lat2, lon2)
    )
    lengths = geodesic_lengths(*arrays)
    return pa.array(lengths, mask=np.isnan(lengths))


def geodesic_lengths(
    lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray
) -> np.ndarray:
    """Compute ``geodesic_km`` for one batch of NumPy arrays, with NaN in place of null."""
    with np.errstate(invalid="ignore"):
        dlon = np.radians(
            np.abs(_wrap_degrees(_wrap_degrees(lon2) - _wrap_degrees(lon1)))
        )
        line_args = (*_reduced_latitude(lat1), *_reduced_latitude(lat2), dlon)
        lengths = _short_line_km(*line_args)
    is_long = lengths > _SHORT_LINE_KM
    if is_long.any():
        lengths[is_long] = _long_line_km(
            *(arg[is_long] for arg in np.broadcast_arrays(*line_args))
        )
    return lengths


def _wrap_degrees(degrees):
    remainder = np.fmod(degrees, 360)
    return remainder - 360 * np.rint(remainder / 360)


def _reduced_latitude(degrees):
    """Return the sine and cosine of the latitude on the auxiliary sphere; NaN outside [-90, 90]."""
    radians = np.radians(np.where(np.abs(degrees) <= 90, degrees, np.nan))
    sine = (1 - FLATTENING) * np.sin(radians)
    cosine = np.where(np.abs(degrees) == 90, 0.0, np.cos(radians))
    norm = np.sqrt(sine**2 + cosine**2)
    return sine / norm, cosine / norm


def _short_line_km(sin1, cos1, sin2, cos2, dlon):
    """Convert chord length to arc length using the ellipsoid's curvature along the chord."""
    dz_squared = (1 - ECCENTRICITY_SQUARED) * (sin1 - sin2) ** 2
    chord_squared = (
        (cos1 - cos2) ** 2 + dz_squared + 4 * (cos1 * cos2) * np.sin(dlon / 2) ** 2
    )
    normal_radius_squared = 1 + _SECOND_ECCENTRICITY_SQUARED * (sin1 * sin2)
    slope_squared = dz_squared / np.maximum(chord_squared, np.finfo(float).tiny)
    curvature_factor = 1 + _SECOND_ECCENTRICITY_SQUARED * slope_squared
    angle_sq = chord_squared * curvature_factor**2 / normal_radius_squared
    return (
        EQUATORIAL_RADIUS_KM
        * np.sqrt(chord_squared)
        * (1 + angle_sq / 24 + 3 * angle_sq**2 / 640)
    )


def _long_line_km(sin1, cos1, sin2, cos2, dlon):
    """Solve for the geodesic's initial azimuth by bisection, then integrate its length.

    Starting from the point closer to a pole, the longitude at which a geodesic crosses the other
    point's parallel increases monotonically with azimuth. Bisection therefore needs no special
    case for antipodes, poles or the equator. The longitude residual is corrected using Clairaut's
    relation, leaving a second-order error.
    """
    sin_from = np.maximum(np.abs(sin1), np.abs(sin2))
    cos_from = np.minimum(cos1, cos2)
    sin_to = np.minimum(np.abs(sin1), np.abs(sin2)) * np.sign(sin1) * np.sign(sin2)
    cos_squared_diff = np.abs((cos1 - cos2) * (cos1 + cos2))

    def trace_geodesic(azimuth):
        clairaut = cos_from * np.sin(azimuth)
        south_from = cos_from * np.cos(azimuth)
        south_to = np.sqrt(south_from**2 + cos_squared_diff)
        arc_from = np.arctan2(sin_from, south_from)
        arc_to = np.arctan2(sin_to, south_to)
        sphere_lon_from = np.arctan2(clairaut * sin_from, south_from)
        return (
            clairaut,
            arc_from,
            arc_to,
            sphere_lon_from - np.arctan2(clairaut * sin_to, south_to),
        )

    azimuth, step = np.full_like(dlon, np.pi / 2), np.pi / 4
    for _ in range(_BISECTIONS):
        clairaut, arc_from, arc_to, sphere_dlon = trace_geodesic(azimuth)
        arc = arc_from - arc_to
        k_squared = _SECOND_ECCENTRICITY_SQUARED * (1 - clairaut**2)
        lon_integral = arc - k_squared / 8 * (
            arc - np.sin(arc) * np.cos(arc_from + arc_to)
        )
        azimuth += np.where(
            sphere_dlon - FLATTENING * clairaut * lon_integral < dlon, step, -step
        )
        step /= 2

    clairaut, arc_from, arc_to, sphere_dlon = trace_geodesic(azimuth)
    k_squared = _SECOND_ECCENTRICITY_SQUARED * (1 - clairaut**2)
    mid_arc = (arc_from + arc_to) / 2
    half_arc = (arc_from - arc_to) / 2
    length = clairaut * (dlon - sphere_dlon)
    for node, weight in zip(_NODES, _WEIGHTS):
        scale = (1 - FLATTENING) * np.sqrt(
            1 + k_squared * np.sin(mid_arc + node * half_arc) ** 2
        )
        length += (
            weight
            * half_arc
            * (scale + ECCENTRICITY_SQUARED * clairaut**2 / (1 + scale))
        )
    return EQUATORIAL_RADIUS_KM * length
