"""Intermediate steps of the two reports as standalone jobs, for tracing a result to its input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokewise.operators.distances import attach_locations, pair_distances
from spokewise.operators.exports import parse_exports
from spokewise.operators.rides import count_by_pair, moving_rides, valid_rides
from spokewise.operators.stations import (
    FIELDS,
    LOCATION,
    complete_stations,
    station_locations,
    usable_stations,
)
from spokewise.plans import reports
from spokewise.schemas import PAIR
from spokewise.sources import tables
from spokewise.sources.inputs import Source
from spokewise.sources.report_file import write_report
from spokewise.workspace import new_scratch_path


def scan_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the start and end station ids of every ride, unfiltered."""
    return tables.read_rides(spark, data_dir).select(*PAIR)


def scan_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the id and coordinates of every station feed record, unfiltered."""
    return tables.read_station_feed(spark, data_dir).select(*FIELDS)


def scan_query(
    spark: SparkSession, data_dir: str, query: str = reports.RIDES_QUERY
) -> DataFrame:
    """Read the rides through a SQL query instead of from files."""
    tables.register_views(spark, data_dir)
    return Source(query, "sql").rides(spark)


def checked_export_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station ids of each exported record, returning null for non-integer values."""
    return parse_exports(tables.read_ride_exports(spark, data_dir)).select(
        "line_id", *PAIR
    )


def valid_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station ids of each ride included in the count report."""
    return valid_rides(scan_rides(spark, data_dir))


def moving_ride_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station ids of each ride whose start and end stations differ."""
    return moving_rides(scan_rides(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per directed station pair, including round trips."""
    return count_by_pair(valid_ride_pairs(spark, data_dir))


def moving_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per directed station pair, excluding round trips."""
    return count_by_pair(moving_ride_pairs(spark, data_dir))


def coerced_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's id and coordinate strings to numbers, dropping records that fail."""
    records = complete_stations(tables.read_station_feed(spark, data_dir))
    return records.select("reading_id", "station_id", *LOCATION)


def complete_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station table and feed records that have an id and both coordinates."""
    return _apply_to_stations_and_feed(spark, data_dir, complete_stations)


def usable_station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station table and feed records that have valid coordinates."""
    return _apply_to_stations_and_feed(spark, data_dir, usable_stations)


def located_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pair counts to station locations, keeping pairs where both locations are known."""
    locations = station_locations(tables.read_stations(spark, data_dir))
    return attach_locations(moving_pair_counts(spark, data_dir), locations)


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and unrounded total kilometres of each pair with known locations."""
    pairs = pair_distances(
        scan_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )
    return pairs.select(*PAIR, "ride_count", "total_distance")


def count_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the count report without publishing it."""
    return reports.build_count_lines(scan_rides(spark, data_dir))


def distance_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the distance report without publishing it."""
    stations = tables.read_stations(spark, data_dir)
    return reports.build_distance_lines(scan_rides(spark, data_dir), stations)


def named_count_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "ride_counts.txt",
) -> DataFrame:
    """Publish the count report under a custom file name, so both reports can share a directory."""
    report_dir = output_dir or new_scratch_path(spark, "named-report")
    return spark.read.text(
        write_report(count_report_lines(spark, data_dir), report_dir, name)
    )


def published_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    task: str = reports.DISTANCE_TASK,
) -> DataFrame:
    """Run one task on SQL inputs, write ``results.txt``, and return the lines of that file."""
    tables.register_views(spark, data_dir)
    rides = Source(reports.RIDES_QUERY, "sql")
    stations = Source(reports.STATIONS_QUERY, "sql")
    report_dir = output_dir or new_scratch_path(spark, "report")
    return spark.read.text(reports.run_report(spark, task, rides, stations, report_dir))


def published_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count report and return its first five lines, ordered by station ids."""
    return reports.get_preview_lines(
        reports.ride_count_report(spark, data_dir, output_dir)
    )


def _apply_to_stations_and_feed(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    station_records, feed_records = (
        transform(records).select(lit(source).alias("source"), "station_id", *LOCATION)
        for source, records in (
            ("stations", tables.read_stations(spark, data_dir)),
            ("station_feed", tables.read_station_feed(spark, data_dir)),
        )
    )
    return station_records.union(feed_records)
