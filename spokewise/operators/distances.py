"""Join station pairs to their locations and compute the distances between them.

The station joins use no hints. Spark broadcasts the stations table when it is below the broadcast
threshold, and uses a shuffle join otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokewise.functions.geodesic import geodesic_km
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.rides import count_by_pair, current_rentals, moving_rides
from spokewise.operators.stations import LOCATION, known_stations, station_locations
from spokewise.schemas import COORDINATES, END, END_POINT, PAIR, START, START_POINT


def attach_locations(
    pairs: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the four ``COORDINATES`` columns for each pair's start and end stations.

    ``locations`` is the output of ``station_locations``. Pairs missing either location are
    dropped unless ``how`` is ``"left"``.
    """
    lookup = locations.select("station_id", *LOCATION)
    return (
        pairs.join(lookup.toDF(START, *START_POINT), START, how)
        .join(lookup.toDF(END, *END_POINT), END, how)
        .select(*pairs.columns, *COORDINATES)
    )


def with_distance(
    pairs: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``attach_locations`` and add the geodesic ``distance_km`` between the stations."""
    return with_columns_no_pushdown(
        attach_locations(pairs, locations, how), distance_km=geodesic_km()
    )


def with_total_distance(
    counts: DataFrame, locations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply ``with_distance`` and add ``total_distance``: unrounded km for ``ride_count`` rides."""
    total_km = col("ride_count") * col("distance_km")
    return with_distance(counts, locations, how).withColumn("total_distance", total_km)


def pair_distances(
    rides: DataFrame, stations: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    """Aggregate ride counts and kilometres by directed station pair and ``extra_keys``.

    Only pairs of distinct stations with known locations are included. Rides are counted first, so
    the joins and distance calculation process one row per group regardless of ride volume.
    """
    counts = count_by_pair(moving_rides(rides), *extra_keys)
    return with_total_distance(counts, station_locations(stations))


def ride_totals() -> list[Column]:
    """Return aggregate expressions for rolling up ``pair_distances`` into coarser groups."""
    return [F.sum(name).alias(name) for name in ("ride_count", "total_distance")]


def rentals_with_distance(
    rides: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Return ``current_rentals`` with both station ids and ``distance_km``.

    The distance is null if either location is missing. It is computed per rental because
    shuffling by pair would send all rows for the busiest pair to a single task.
    """
    rentals = current_rentals(rides, *PAIR, *columns)
    enriched = with_distance(rentals, station_locations(stations), "left")
    return enriched.select(*rentals.columns, "distance_km")


def with_location_rejection_reason(
    pairs: DataFrame, stations: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the reason ``attach_locations`` would drop a pair, or null."""
    lookup = known_stations(stations)
    start_located = col("_start_located")
    end_located = col("_end_located")
    reason = (
        when(start_located.isNull(), "missing_start")
        .when(end_located.isNull(), "missing_end")
        .when(~(start_located & end_located), "bad_coordinates")
    )
    return (
        pairs.join(lookup.toDF(START, "_start_located"), START, "left")
        .join(lookup.toDF(END, "_end_located"), END, "left")
        .select(*pairs.columns, reason.alias(output_col))
    )
