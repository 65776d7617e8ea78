"""The two published reports: rides per station pair, and kilometres per station pair."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size, split, zeroifnull

from spokewise.functions.text import format_count_line, format_distance_line
from spokewise.operators.distances import pair_distances, with_total_distance
from spokewise.operators.ranking import top_rows
from spokewise.operators.rides import count_by_pair, moving_rides, valid_rides
from spokewise.operators.stations import station_locations
from spokewise.schemas import COORDINATES, PAIR
from spokewise.sources import tables
from spokewise.sources.catalog import save_table
from spokewise.sources.export_files import (
    read_station_csv,
    write_ride_lines,
    write_station_csv,
)
from spokewise.sources.inputs import Source
from spokewise.sources.report_file import (
    REPORT_NAME,
    read_distance_report,
    write_report,
)
from spokewise.workspace import materialise, new_scratch_path

COUNT_TASK = "easy"
DISTANCE_TASK = "hard"
TASKS = (COUNT_TASK, DISTANCE_TASK)

RIDES_QUERY = "SELECT start_station_id, end_station_id FROM rides"
STATIONS_QUERY = "SELECT id, latitude, longitude FROM stations"
PREVIEW_LINES = 5


class TaskError(ValueError):
    """Raised for an invalid report request, before any data is read or written."""


def build_count_lines(rides: DataFrame) -> DataFrame:
    """Build one ``start,end,count`` line per directed station pair, including round trips."""
    return count_by_pair(valid_rides(rides)).select(format_count_line())


def build_distance_lines(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Build one ``start,end,count,total`` line per directed station pair.

    Round trips and stations without a location are excluded.
    """
    return pair_distances(rides, stations).select(format_distance_line())


def get_preview_lines(lines: DataFrame, num_lines: int = PREVIEW_LINES) -> DataFrame:
    """Return a report's first lines in station id order, with a 1-based ``line_number``."""
    fields = split("value", ",")
    id_cols = {name: fields[index].cast("long") for index, name in enumerate(PAIR)}
    first_lines = top_rows(lines.withColumns(id_cols), PAIR, num_lines, "line_number")
    return first_lines.select("line_number", "value")


def validate_task(task: str | None, stations: Source | None) -> None:
    """Raise ``TaskError`` for a missing or unknown task, or a distance task without stations."""
    if task not in TASKS:
        raise TaskError(f"unknown task {task!r}; choose from {', '.join(TASKS)}")
    if task == DISTANCE_TASK and stations is None:
        raise TaskError(f"task {task!r} needs stations")


def run_report(
    spark: SparkSession,
    task: str | None,
    rides: Source,
    stations: Source | None,
    output_dir: str,
) -> str:
    """Build the task's report, overwrite ``results.txt`` in ``output_dir`` and return its path.

    The stations are read for the distance task only.
    """
    validate_task(task, stations)
    if task == COUNT_TASK:
        return write_report(build_count_lines(rides.rides(spark)), output_dir)
    return write_report(
        build_distance_lines(rides.rides(spark), stations.stations(spark)), output_dir
    )


def ride_count_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rides per directed station pair as ``results.txt``, and return its lines."""
    lines = build_count_lines(tables.read_rides(spark, data_dir))
    return spark.read.text(
        write_report(lines, output_dir or new_scratch_path(spark, "ride-counts"))
    )


def ride_distance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish rides and kilometres per station pair as ``results.txt``, and return its lines."""
    lines = build_distance_lines(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )
    path = write_report(lines, output_dir or new_scratch_path(spark, "ride-distances"))
    return read_distance_report(spark, path)


def export_count_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the count report from JSON-lines exports, accepting only integer ids."""
    lines = build_count_lines(_load_rides_via_export_files(spark, data_dir))
    return spark.read.text(
        write_report(lines, output_dir or new_scratch_path(spark, "export-counts"))
    )


def export_distance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the distance report from JSON-lines exports and the station feed as CSV files."""
    station_csv_dir = new_scratch_path(spark, "station-csv")
    write_station_csv(tables.read_station_feed(spark, data_dir), station_csv_dir)
    lines = build_distance_lines(
        _load_rides_via_export_files(spark, data_dir),
        read_station_csv(spark, station_csv_dir),
    )
    path = write_report(
        lines, output_dir or new_scratch_path(spark, "export-distances")
    )
    return read_distance_report(spark, path).drop("value")


def pair_distance_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rides_query: str = RIDES_QUERY,
    stations_query: str = STATIONS_QUERY,
    table: str = "pair_distances",
) -> DataFrame:
    """Save unrounded pair distances, with both locations, as a catalog table.

    The inputs are two SQL queries. They can read any table in the catalog, and the views
    ``rides`` and ``stations`` over ``data_dir``.
    """
    tables.register_views(spark, data_dir)
    rides = Source(rides_query, "sql").rides(spark)
    stations = Source(stations_query, "sql").stations(spark)
    pairs = pair_distances(rides, stations).select(
        *PAIR, *COORDINATES, "ride_count", "distance_km", "total_distance"
    )
    return save_table(
        pairs, table, output_dir or new_scratch_path(spark, "pair-distances")
    )


def run_report_task(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tasks: tuple[str, ...] = (*TASKS, "other"),
) -> DataFrame:
    """Run tasks sequentially in one output directory, summarising ``results.txt`` after each.

    An invalid task is logged as failed, with the metrics of the existing, unchanged report.
    The first task must be valid, so that there is a report to summarise.
    """
    output_dir = output_dir or new_scratch_path(spark, "report-runs")
    rides, stations = (
        Source(tables.path(data_dir, name)) for name in ("rides", "stations")
    )
    log_entries = []
    for run_number, task in enumerate(tasks, start=1):
        try:
            run_report(spark, task, rides, stations, output_dir)
            succeeded = True
        except TaskError:
            succeeded = False
        entry = _summarise_report(
            spark.read.text(f"{output_dir}/{REPORT_NAME}")
        ).select(
            lit(run_number).alias("run_number"),
            lit(task).alias("task"),
            lit(succeeded).alias("succeeded"),
            "*",
        )
        log_entries.append(materialise(entry))
    return reduce(DataFrame.unionByName, log_entries)


def report_preview(
    spark: SparkSession, data_dir: str, num_lines: int = PREVIEW_LINES
) -> DataFrame:
    """Return the first lines of each report in station id order, without publishing either."""
    counts = materialise(count_by_pair(valid_rides(tables.read_rides(spark, data_dir))))
    locations = station_locations(tables.read_stations(spark, data_dir))
    distances = with_total_distance(moving_rides(counts), locations)

    def build_preview(task: str, pairs: DataFrame, line: Column) -> DataFrame:
        first_pairs = top_rows(pairs, PAIR, num_lines, "line_number")
        return first_pairs.select(lit(task).alias("task"), "line_number", line)

    return build_preview(COUNT_TASK, counts, format_count_line()).union(
        build_preview(DISTANCE_TASK, distances, format_distance_line())
    )


def _load_rides_via_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    export_dir = new_scratch_path(spark, "ride-json")
    write_ride_lines(tables.read_ride_exports(spark, data_dir), export_dir)
    return Source(export_dir, "json").rides(spark)


def _summarise_report(lines: DataFrame) -> DataFrame:
    fields = split("value", ",")
    return lines.agg(
        count("*").alias("line_count"),
        zeroifnull(F.max(size(fields))).alias("field_count"),
        zeroifnull(F.sum(fields[2].cast("long"))).alias("ride_total"),
    )
