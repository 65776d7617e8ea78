"""Jobs for dockless trips, which use coordinates instead of stations. Duplicates count once."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    stack,
    struct,
    when,
)

from spokewise.functions import utc
from spokewise.functions.coordinates import great_circle_km, grid_index, is_valid_point
from spokewise.functions.geodesic import geodesic_km
from spokewise.operators.components import connected_components
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.nearby import stations_within
from spokewise.operators.ranking import grand_total
from spokewise.operators.stations import LOCATION, station_locations
from spokewise.schemas import COORDINATES, END, END_POINT, PAIR, START, START_POINT
from spokewise.sources import tables
from spokewise.workspace import materialise

MIN_STRAIGHT_KM = 0.001


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start-to-end geodesic distance of every dockless trip, anywhere on Earth."""
    return compute_trip_distances(tables.read_gps_trips(spark, data_dir))


def compute_trip_distances(trips: DataFrame) -> DataFrame:
    """Return each trip's ``distance_km``, which is null if either endpoint is invalid."""
    distances = trips.select("trip_id", geodesic_km(*COORDINATES).alias("distance_km"))
    return distances.dropDuplicates(["trip_id"])


def approx_trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily dockless trip distances using a fast great-circle approximation."""
    return estimate_daily_km(tables.read_gps_trips(spark, data_dir))


def estimate_daily_km(trips: DataFrame) -> DataFrame:
    """Aggregate the trip count, total km and longest trip per UTC day.

    Distances are accurate to within 0.6% and are computed entirely in the JVM.
    """
    distances = trips.filter(
        _has_valid_endpoints() & col("start_date").isNotNull()
    ).select(
        "trip_id",
        utc.day("start_date").alias("trip_day"),
        great_circle_km(*map(col, COORDINATES)).alias("km"),
    )
    return (
        distances.dropDuplicates(["trip_id"])
        .groupBy("trip_day")
        .agg(
            count("*").alias("trip_count"),
            F.sum("km").alias("total_km"),
            F.max("km").alias("longest_km"),
        )
    )


def snapped_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dockless trips per station pair, snapping each endpoint to its nearest station."""
    return count_snapped_trips(
        tables.read_gps_trips(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def count_snapped_trips(
    trips: DataFrame, stations: DataFrame, radius_km: float = 0.25
) -> DataFrame:
    """Aggregate trips with a station within ``radius_km`` of each endpoint, by station pair.

    Distances use the trips' original coordinates. Ties for the nearest station go to the lowest
    id, so co-located stations are deduplicated to that id before the search.
    """
    unique_locations = (
        station_locations(stations)
        .groupBy(*LOCATION)
        .agg(F.min("station_id").alias("station_id"))
    )
    valid_trips = trips.filter(_has_valid_endpoints()).select("trip_id", *COORDINATES)
    stacked_points = stack(lit(2), lit(True), *START_POINT, lit(False), *END_POINT)
    endpoints = valid_trips.dropDuplicates(["trip_id"]).select(
        "*", stacked_points.alias("is_start", *LOCATION)
    )

    def nearest_station_id(condition: Column) -> Column:
        return F.min(when(condition, struct("distance_km", "nearby_id")))["nearby_id"]

    snapped = (
        stations_within(endpoints, unique_locations, radius_km)
        .groupBy("trip_id", *COORDINATES)
        .agg(
            nearest_station_id(col("is_start")).alias(START),
            nearest_station_id(~col("is_start")).alias(END),
        )
        .dropna(subset=PAIR)
        .withColumn("km", geodesic_km(*COORDINATES))
    )
    return snapped.groupBy(*PAIR).agg(
        count("*").alias("trip_count"), F.sum("km").alias("total_distance")
    )


def track_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each GPS track's length with the straight-line distance between its endpoints."""
    return compute_detours(tables.read_gps_trips(spark, data_dir))


def compute_detours(trips: DataFrame) -> DataFrame:
    """Compute track and straight-line distances for trips with at least two valid GPS fixes.

    Each fix is paired with the previous one to form a segment. The first is paired with the last,
    which gives the straight-line distance. Segment lengths are summed map-side and divided by the
    number of copies of the trip, so duplicates are handled without shuffling the track arrays.
    """
    valid_fixes = F.filter(
        "track", lambda fix: is_valid_point(fix["latitude"], fix["longitude"])
    )
    tracks = with_columns_no_pushdown(
        trips.filter(size("track") >= 2), fixes=valid_fixes
    )
    previous_fixes = concat(
        F.slice("fixes", -1, 1), F.slice("fixes", 1, col("fix_count") - 1)
    )
    fix_pairs = posexplode(
        arrays_zip(previous_fixes.alias("from"), col("fixes").alias("to"))
    )
    segments = (
        tracks.withColumn("fix_count", size("fixes"))
        .filter(col("fix_count") >= 2)
        .select("trip_id", "fix_count", fix_pairs.alias("position", "leg"))
        .select("trip_id", "fix_count", "position", "leg.*")
    )
    is_straight_line = col("position") == 0
    segment_km = geodesic_km(
        "from.latitude", "from.longitude", "to.latitude", "to.longitude"
    )
    copy_count = count_if(is_straight_line)
    distances = (
        segments.withColumn("km", segment_km)
        .groupBy("trip_id", "fix_count")
        .agg(
            (F.sum(when(~is_straight_line, col("km"))) / copy_count).alias("track_km"),
            F.max(when(is_straight_line, col("km"))).alias("straight_km"),
        )
    )
    valid_straight_km = when(col("straight_km") >= MIN_STRAIGHT_KM, col("straight_km"))
    return distances.withColumn("detour_ratio", col("track_km") / valid_straight_km)


def parking_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where many dockless trips end, as candidate sites for new or larger stations."""
    return find_hotspots(tables.read_gps_trips(spark, data_dir))


def find_hotspots(
    trips: DataFrame,
    cells_per_degree: int = 1_000,
    min_trips: int = 3,
    share_denominator: int = 5_000,
) -> DataFrame:
    """Cluster adjacent dense grid cells, identifying each cluster by its minimum cell index.

    A cell is dense if the trips ending in it number at least ``min_trips`` and make up at least
    ``1 / share_denominator`` of all trips with a valid end point.
    """
    latitude = col("end_latitude")
    longitude = col("end_longitude")
    cell = struct(
        grid_index(latitude, cells_per_degree).alias("cell_y"),
        grid_index(longitude, cells_per_degree).alias("cell_x"),
    )
    valid_trips = trips.filter(latitude.between(-90, 90) & longitude.between(-180, 180))
    cell_counts = (
        valid_trips.select("trip_id", cell.alias("node"))
        .distinct()
        .groupBy("node")
        .count()
    )
    has_min_share = col("count") * share_denominator >= grand_total(
        cell_counts, "count"
    )
    dense_cells = materialise(
        cell_counts.filter((col("count") >= min_trips) & has_min_share)
    )

    y, x = col("node.cell_y"), col("node.cell_x")
    forward_neighbours = (
        struct((y + dy).alias("cell_y"), (x + dx).alias("cell_x"))
        for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    candidate_edges = dense_cells.select(
        col("node").alias("a"), explode(array(*forward_neighbours)).alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("b")), "b", "left_semi"
    )
    return (
        dense_cells.join(
            connected_components(dense_cells.select("node"), edges), "node"
        )
        .groupBy("component")
        .agg(count("*").alias("cell_count"), F.sum("count").alias("trip_count"))
        .select("component.*", "cell_count", "trip_count")
    )


def _has_valid_endpoints() -> Column:
    lat1, lon1, lat2, lon2 = map(col, COORDINATES)
    return is_valid_point(lat1, lon1) & is_valid_point(lat2, lon2)
