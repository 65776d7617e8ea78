"""Find the stations near each point using a grid-based spatial join instead of a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asin, col, explode, floor, sqrt

from spokewise.functions.coordinates import MEAN_RADIUS_KM, to_ecef
from spokewise.operators.evaluation import with_columns_no_pushdown

# Up to this radius, distances are within 0.02 mm of the geodesic (within 20 nm at 1 km).
MAX_RADIUS_KM = 10.0
_AXES = ("x", "y", "z")


def stations_within(
    points: DataFrame, locations: DataFrame, radius_km: float
) -> DataFrame:
    """Join points to all stations within ``radius_km``, adding ``nearby_id`` and ``distance_km``.

    ``points`` must have a valid ``latitude`` and ``longitude``, and ``locations`` is the output of
    ``station_locations``. Positions are bucketed into a 3D grid with cells as wide as the radius.
    Each station is replicated to its own cell and the 26 adjacent ones, so points can be matched
    with an equi-join on cell. Unlike a 2D grid, this needs no special handling at the poles or
    the antimeridian.
    """
    if not 0 < radius_km <= MAX_RADIUS_KM:
        raise ValueError(f"the radius must be above 0 and at most {MAX_RADIUS_KM} km")
    position = to_ecef(col("latitude"), col("longitude"))
    sites = locations.select(
        col("station_id").alias("nearby_id"), position.alias("_site")
    )
    probes = with_columns_no_pushdown(points, _point=position)
    for axis in _AXES:
        cell = floor(col("_site")[axis] / radius_km)
        sites = sites.withColumn(
            f"_cube_{axis}", explode(array(cell - 1, cell, cell + 1))
        )
        probes = probes.withColumn(
            f"_cube_{axis}", floor(col("_point")[axis] / radius_km)
        )

    chord = sqrt(sum((col("_point")[axis] - col("_site")[axis]) ** 2 for axis in _AXES))
    arc = 2 * MEAN_RADIUS_KM * asin(chord / (2 * MEAN_RADIUS_KM))
    candidates = probes.join(sites, [f"_cube_{axis}" for axis in _AXES])
    return candidates.select(
        *points.columns, "nearby_id", arc.alias("distance_km")
    ).filter(col("distance_km") <= radius_km)
