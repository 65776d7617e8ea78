"""Data quality jobs: rejected records, reconciliation, duplicates and anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from spokewise.functions import utc
from spokewise.functions.text import clean_name
from spokewise.operators.distances import (
    rentals_with_distance,
    with_location_rejection_reason,
)
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.exports import export_rejection_reason, parse_exports
from spokewise.operators.rides import (
    count_by_pair,
    current_rentals,
    moving_rides,
    ride_ends,
    ride_rejection_reason,
    valid_rides,
)
from spokewise.operators.stations import FIELDS, station_rejection_reason
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.sources.published_table import publish_table
from spokewise.workspace import materialise, new_scratch_path

MAX_DURATION_ERROR_SECONDS = 60
MAX_RIDE_SECONDS = utc.SECONDS_PER_DAY
MAX_SPEED_KMH = 40
MIN_ROUND_TRIP_SECONDS = 60


def rejected_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every exported ride record that a report skips, with the reason.

    The reasons are ``malformed``, ``null_id``, ``non_integer_id`` and ``same_station``; the first
    that applies is recorded. Only the distance report skips ``same_station`` records.
    """
    records = parse_exports(tables.read_ride_exports(spark, data_dir))
    rejected = _filter_with_reason(records, export_rejection_reason())
    quarantine_dir = output_dir or new_scratch_path(spark, "rejected-rides")
    return publish_table(
        rejected.select("line_id", "reason", "payload"), quarantine_dir
    )


def rejected_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every station feed record without a valid location, with the reason.

    The reasons are ``null_field``, ``unparsable_field`` and ``bad_coordinates``; the first that
    applies is recorded.
    """
    feed = tables.read_station_feed(spark, data_dir)
    rejected = _filter_with_reason(feed, station_rejection_reason(feed))
    quarantine_dir = output_dir or new_scratch_path(spark, "rejected-stations")
    return publish_table(
        rejected.select("reading_id", "reason", *FIELDS), quarantine_dir
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows of the ride and station tables that the distance report skips, and why."""
    rides = tables.read_rides(spark, data_dir)
    stations = tables.read_stations(spark, data_dir)
    ride_rejections = _filter_with_reason(rides, ride_rejection_reason(rides)).select(
        lit("rides").alias("source"), col("rental_id").alias("record_id"), "reason"
    )
    station_rejections = _filter_with_reason(
        stations, station_rejection_reason(stations)
    ).select(lit("stations").alias("source"), col("id").alias("record_id"), "reason")
    return ride_rejections.unionByName(station_rejections)


def unmatched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station pairs that the distance report drops, with the reason and ride count."""
    return find_unmatched_pairs(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def find_unmatched_pairs(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the pairs that fail the location lookup, with the first reason that applies.

    The reasons, in order, are ``missing_start``, ``missing_end`` and ``bad_coordinates``.
    """
    pairs = with_location_rejection_reason(
        count_by_pair(moving_rides(rides)), stations, "reason"
    )
    return pairs.filter(col("reason").isNotNull())


def ride_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly ride counts with the distance report, giving reasons for dropped rides."""
    return reconcile_rides(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def reconcile_rides(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Count rides by month and ``outcome``, with each outcome's ``share`` of the monthly total."""
    counts = count_by_pair(rides, utc.month("start_date").alias("month"))
    validated = with_location_rejection_reason(counts, stations, "problem")
    outcome = coalesce(ride_rejection_reason(validated), "problem", lit("measured"))
    outcome_counts = validated.groupBy(
        utc.month_label("month").alias("ride_month"), outcome.alias("outcome")
    ).agg(F.sum("ride_count").alias("ride_count"))
    month_total = F.sum("ride_count").over(Window.partitionBy("ride_month"))
    return outcome_counts.withColumn("share", col("ride_count") / month_total)


def repeated_rental_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reloaded and corrected rows inflate each pair's published ride count."""
    return compute_duplicate_impact(tables.read_rides(spark, data_dir))


def compute_duplicate_impact(rides: DataFrame) -> DataFrame:
    """Return pairs whose raw ``reported_count`` exceeds their deduplicated ``current_count``."""
    reported = rides.select(*PAIR, lit(False).alias("is_current"))
    current = current_rentals(rides, *PAIR).select(*PAIR, lit(True).alias("is_current"))
    counts = (
        valid_rides(reported.unionByName(current))
        .groupBy(*PAIR)
        .agg(
            count_if(~col("is_current")).alias("reported_count"),
            count_if("is_current").alias("current_count"),
        )
    )
    excess = col("reported_count") - col("current_count")
    return counts.withColumn("excess", excess).filter(col("excess") > 0)


def implausible_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rentals with implausible timestamps, duration or straight-line speed."""
    return flag_implausible_rentals(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def flag_implausible_rentals(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each suspect rental with the first ``reason`` that applies to its current version."""
    rentals = rentals_with_distance(
        rides, stations, "start_date", "end_date", "duration"
    )
    seconds = utc.seconds_between("start_date", "end_date")
    max_distance_km = MAX_SPEED_KMH * seconds / utc.SECONDS_PER_HOUR
    reason = (
        when(seconds.isNull(), "missing_time")
        .when(seconds < 0, "ends_before_start")
        .when(
            F.abs(col("duration") - seconds) > MAX_DURATION_ERROR_SECONDS,
            "duration_mismatch",
        )
        .when(seconds > MAX_RIDE_SECONDS, "too_long")
        .when(col("distance_km") > max_distance_km, "too_fast")
        .when(
            (col(START) == col(END)) & (seconds < MIN_ROUND_TRIP_SECONDS), "false_start"
        )
    )
    return _filter_with_reason(rentals, reason).select("rental_id", "reason")


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names under which each station appears in the rides, to detect renamed stations."""
    return find_name_variants(tables.read_rides(spark, data_dir))


def find_name_variants(rides: DataFrame) -> DataFrame:
    """Return each station's cleaned names with counts and date ranges, flagging the most frequent.

    Mentions are aggregated before cleaning, so each spelling is cleaned only once.
    """
    raw_names = (
        ride_ends(rides, name=("start_station_name", "end_station_name"))
        .groupBy("station_id", "name")
        .agg(
            count("*").alias("mentions"),
            F.min("start_date").alias("first_seen"),
            F.max("start_date").alias("last_seen"),
        )
    )
    names = (
        with_columns_no_pushdown(raw_names, clean_name=clean_name("name"))
        .filter(col("station_id").isNotNull() & (col("clean_name") != ""))
        .groupBy("station_id", "clean_name")
        .agg(
            F.sum("mentions").alias("mentions"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    names = materialise(names)
    most_frequent = F.min(struct(-col("mentions"), "clean_name"))["clean_name"]
    main_names = names.groupBy("station_id").agg(most_frequent.alias("main_name"))
    is_main = col("clean_name") == col("main_name")
    return names.join(main_names, "station_id").select(
        *names.columns, is_main.alias("is_main")
    )


def _filter_with_reason(records: DataFrame, reason: Column) -> DataFrame:
    return with_columns_no_pushdown(records, reason=reason).filter(
        col("reason").isNotNull()
    )
