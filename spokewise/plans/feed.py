"""Station feed jobs: location history, point-in-time distances, outages and lost demand."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.functions.fields import coerce_id
from spokewise.functions.geodesic import geodesic_km
from spokewise.operators.as_of import History
from spokewise.operators.distances import (
    attach_locations,
    ride_totals,
    with_total_distance,
)
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.merging import overwrite
from spokewise.operators.rides import count_by_pair, dated_rides, moving_rides
from spokewise.operators.stations import (
    LOCATION,
    latest_readings,
    station_locations,
    usable_stations,
)
from spokewise.operators.timelines import find_runs, with_next
from spokewise.schemas import COORDINATES, END, END_POINT, PAIR, START, START_POINT
from spokewise.sources import tables
from spokewise.sources.stored_table import VersionedTable
from spokewise.workspace import materialise, new_scratch_path


def station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed to one location per station and report conflicting locations."""
    return summarise_locations(tables.read_station_feed(spark, data_dir))


def summarise_locations(stations: DataFrame) -> DataFrame:
    """Return ``station_locations`` output plus counts of usable rows and distinct locations."""
    location_counts = usable_stations(stations).groupBy("station_id", *LOCATION).count()
    lookup = location_counts.groupBy("station_id").agg(
        F.min(struct(*LOCATION)).alias("location"),
        F.sum("count").alias("usable_rows"),
        count("*").alias("location_count"),
    )
    return lookup.select("station_id", "location.*", "usable_rows", "location_count")


def station_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of station locations from the feed."""
    return build_location_history(tables.read_station_feed(spark, data_dir))


def build_location_history(feed: DataFrame) -> DataFrame:
    """Return one row per period a station spent at a location. ``valid_to`` is null if current."""
    readings = _deduplicate_readings(usable_stations(feed), *LOCATION)
    return find_runs(readings, "station_id", "reported_at", LOCATION).select(
        "station_id",
        col("began_at").alias("valid_from"),
        col("ended_at").alias("valid_to"),
        *LOCATION,
    )


def pair_distances_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum kilometres per station pair, using station locations as of each ride's start time."""
    return compute_pair_distances_as_of(
        tables.read_rides(spark, data_dir), tables.read_station_feed(spark, data_dir)
    )


def compute_pair_distances_as_of(rides: DataFrame, feed: DataFrame) -> DataFrame:
    """Sum rides and kilometres per pair, for rides that started once both stations had reported.

    Rides are pre-aggregated by location pair before distances are computed.
    """
    history = History(build_location_history(feed), "station_id")
    located = dated_rides(moving_rides(rides)).select(*PAIR, "start_date")
    for station_col, point_cols in ((START, START_POINT), (END, END_POINT)):
        located = history.attach(
            located, station_col, "start_date", **dict(zip(point_cols, LOCATION))
        )
    return (
        count_by_pair(located, *COORDINATES)
        .withColumn("total_distance", col("ride_count") * geodesic_km())
        .groupBy(*PAIR)
        .agg(*ride_totals())
    )


def distance_refresh_after_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pair distances from the station list, refresh from the feed and return the changes."""
    listed = station_locations(tables.read_stations(spark, data_dir))
    pair_counts = count_by_pair(moving_rides(tables.read_rides(spark, data_dir)))
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "refreshed-distances")
    )
    table.replace(with_total_distance(pair_counts, listed, "left").drop("distance_km"))
    feed = tables.read_station_feed(spark, data_dir)
    reported = latest_readings(feed).select("station_id", *LOCATION)
    return refresh_distances(
        table, materialise(overwrite(listed, reported, ["station_id"]))
    )


def refresh_distances(table: VersionedTable, locations: DataFrame) -> DataFrame:
    """Recompute and upsert distances for stored pairs where a station moved or gained a location.

    ``table`` holds every pair's count, coordinates and total, with nulls for missing locations,
    so rides are not re-read. Returns the changed pairs with their old and new totals.
    """
    stored = table.read().select(
        *PAIR,
        "ride_count",
        struct(*COORDINATES).alias("old_coordinates"),
        col("total_distance").alias("old_total"),
    )
    has_moved = ~struct(*COORDINATES).eqNullSafe(col("old_coordinates"))
    moved = (
        attach_locations(stored, locations).filter(has_moved).drop("old_coordinates")
    )
    changes = materialise(
        moved.withColumn("total_distance", col("ride_count") * geodesic_km())
    )
    table.merge(changes.drop("old_total"), partial(overwrite, keys=PAIR))
    new_total = col("total_distance").alias("new_total")
    return changes.select(*PAIR, "ride_count", "old_total", new_total)


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a station was empty, full or offline, leaving demand unobserved."""
    return find_outages(tables.read_station_feed(spark, data_dir))


def find_outages(feed: DataFrame) -> DataFrame:
    """Return one row per run of consecutive readings in the same outage state.

    A station is empty with no bikes, full with no free docks, and offline with neither. An outage
    lasts until a reading reports a different state; a gap in the feed does not end it.
    """
    readings = with_columns_no_pushdown(feed, station_id=coerce_id(feed, "id")).filter(
        col("station_id").isNotNull()
        & (col("bikes_count") >= 0)
        & (col("empty_docks") >= 0)
    )
    no_bikes = col("bikes_count") == 0
    no_docks = col("empty_docks") == 0
    state = (
        when(no_bikes & no_docks, "offline")
        .when(no_bikes, "empty")
        .when(no_docks, "full")
    )
    states = _deduplicate_readings(readings, "bikes_count", "empty_docks").withColumn(
        "state", state
    )
    outages = find_runs(states, "station_id", "reported_at", ["state"]).filter(
        col("state").isNotNull()
    )
    return outages.select(
        "station_id", "began_at", "ended_at", "state", "reading_count"
    )


def lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides lost because a station was empty, by station and hour of the day."""
    return estimate_lost_rides(
        tables.read_rides(spark, data_dir), tables.read_station_feed(spark, data_dir)
    )


def estimate_lost_rides(rides: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute stocked and empty hours, and served and lost rides, per station and UTC hour.

    Each stock reading is valid until the station's next one; the last has zero duration.
    Demand while a station is empty is assumed to match its departure rate while stocked.
    ``lost_rides`` is null for any hour of the day in which the station was never stocked.
    """
    readings = with_columns_no_pushdown(feed, station_id=coerce_id(feed, "id")).filter(
        col("station_id").isNotNull() & (col("bikes_count") >= 0)
    )
    stock = _deduplicate_readings(readings, "bikes_count").select(
        "station_id",
        col("reported_at").alias("valid_from"),
        (col("bikes_count") > 0).alias("stocked"),
    )
    periods = with_next(
        stock, "station_id", "valid_from", "stocked", "valid_from", "valid_to"
    )
    history = History(periods.filter(col("valid_to").isNotNull()), "station_id")
    join_keys = ["station_id", "hour_of_day"]
    served_counts = (
        history.attach(
            rides.select(START, "start_date"), START, "start_date", stocked="stocked"
        )
        .filter("stocked")
        .groupBy(START, utc.hour_of_day("start_date"))
        .count()
        .toDF(*join_keys, "served_rides")
    )
    return (
        _sum_stock_time_by_hour(history.periods)
        .join(served_counts, join_keys, "left")
        .withColumn("served_rides", zeroifnull("served_rides"))
        .withColumn(
            "lost_rides", expr("try_divide(served_rides * empty_hours, stocked_hours)")
        )
    )


def _sum_stock_time_by_hour(periods: DataFrame) -> DataFrame:
    """Sum stocked and empty time per station and hour of the day.

    Each period explodes into at most 24 rows.
    """
    micros_per_hour = utc.SECONDS_PER_HOUR * utc.MICROS_PER_SECOND

    def cumulative_micros_in_hour(timestamp_col: str) -> Column:
        offset_micros = (
            pmod(unix_micros(timestamp_col), lit(24 * micros_per_hour))
            - col("hour_of_day") * micros_per_hour
        )
        same_day_micros = least(greatest(offset_micros, lit(0)), lit(micros_per_hour))
        return unix_date(utc.day(timestamp_col)) * micros_per_hour + same_day_micros

    first_hour = utc.epoch_hour("valid_from")
    last_hour = utc.epoch_hour("valid_to")
    overlap_micros = cumulative_micros_in_hour("valid_to") - cumulative_micros_in_hour(
        "valid_from"
    )
    return (
        periods.withColumn(
            "hour", explode(sequence(first_hour, least(last_hour, first_hour + 23)))
        )
        .withColumn("hour_of_day", pmod("hour", lit(24)).cast("int"))
        .withColumn("held", overlap_micros)
        .filter("held > 0")
        .groupBy("station_id", "hour_of_day")
        .agg(
            (expr("sum(if(stocked, held, 0))") / micros_per_hour).alias(
                "stocked_hours"
            ),
            (expr("sum(if(stocked, 0, held))") / micros_per_hour).alias("empty_hours"),
        )
    )


def _deduplicate_readings(readings: DataFrame, *value_cols: str) -> DataFrame:
    """Keep the reading with the highest id per station and timestamp, dropping null timestamps."""
    return (
        readings.filter(col("reported_at").isNotNull())
        .groupBy("station_id", "reported_at")
        .agg(*(max_by(name, "reading_id").alias(name) for name in value_cols))
    )
