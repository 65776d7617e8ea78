"""Fleet jobs: bike mileage, van relocations, peak concurrent rentals and likely faults.

These jobs deduplicate rentals, keeping the current version of each.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.operators.balances import daily_balances
from spokewise.operators.distances import rentals_with_distance, with_distance
from spokewise.operators.ranking import top_per_key
from spokewise.operators.rides import current_rentals, moving_rides, ride_ends
from spokewise.operators.stations import station_locations
from spokewise.operators.timelines import (
    find_hot_keys,
    sums_before_hours,
    with_running_count,
    with_next,
    with_previous,
    with_running_sum,
)
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise


def bike_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each bike's monthly and cumulative distance for maintenance planning."""
    return compute_bike_mileage(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_bike_mileage(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate rentals and straight-line km per bike and UTC month, with a running km total."""
    monthly_totals = (
        rentals_with_distance(rides, stations, "bike_id", "start_date")
        .dropna(subset=["bike_id", "start_date"])
        .groupBy("bike_id", utc.month("start_date").alias("ride_month"))
        .agg(
            count("*").alias("rental_count"),
            count("distance_km").alias("measured_count"),
            zeroifnull(F.sum("distance_km")).alias("month_km"),
        )
    )
    cumulative_km = F.sum("month_km").over(
        Window.partitionBy("bike_id").orderBy("ride_month")
    )
    return monthly_totals.withColumn("odometer_km", cumulative_km).withColumn(
        "ride_month", utc.month_label("ride_month")
    )


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer van moves from rentals that start away from the bike's previous end station."""
    return infer_van_moves(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def infer_van_moves(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate inferred moves, distinct bikes and total km per origin-destination pair."""
    rentals = current_rentals(rides, *PAIR, "start_date", "bike_id")
    valid_rentals = rentals.dropna(subset=["bike_id", "start_date"])
    lagged = with_previous(
        valid_rentals, "bike_id", "start_date", "rental_id", END, "left_at"
    )
    transitions = lagged.select(
        "bike_id", col("left_at").alias(START), col(START).alias(END)
    )
    moves = (
        moving_rides(transitions)
        .groupBy(*PAIR)
        .agg(
            count("*").alias("move_count"),
            count_distinct("bike_id").alias("bike_count"),
        )
    )
    return with_distance(moves, station_locations(stations), "left").select(
        col(START).alias("from_station_id"),
        col(END).alias("to_station_id"),
        "move_count",
        "bike_count",
        (col("move_count") * col("distance_km")).alias("total_distance"),
    )


def peak_rides_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent rentals for fleet sizing."""
    return find_daily_peak_concurrency(tables.read_rides(spark, data_dir))


def find_daily_peak_concurrency(rides: DataFrame) -> DataFrame:
    """Return peak concurrency over each UTC day's rental start times, and when it first occurs.

    A rental is active over the half-open interval [start, end), which may span midnight.
    """
    rentals = current_rentals(rides, *PAIR, "start_date", "end_date")
    valid_rentals = rentals.filter(col("end_date") > col("start_date"))
    events = ride_ends(valid_rentals, at=("start_date", "end_date"))
    balances = daily_balances(
        events.withColumn("change", when(col("is_start"), 1).otherwise(-1))
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    active_at_midnight = F.sum("net_change").over(Window.orderBy("day")) - col(
        "net_change"
    )
    return balances.select(
        col("day").alias("ride_day"),
        col("gains").alias("rentals_started"),
        (active_at_midnight + col("highest")).alias("peak_rentals"),
        col("highest_at").alias("peak_at"),
    ).filter(col("rentals_started") > 0)


def passed_over_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely faulty bikes by counting riders who chose another bike while they were docked."""
    return find_skipped_bikes(tables.read_rides(spark, data_dir))


def find_skipped_bikes(rides: DataFrame) -> DataFrame:
    """Return each bike's idle period with the most other departures from its station, if any.

    An idle period runs from the end of a rental to the start of the bike's next one, or is
    open-ended. Periods that end at a different station are excluded because a van moved the bike
    at an unknown time. To avoid a range join with rentals, the count is the difference between the
    station's reverse running departure counts at the two ends of the period. The period ends with
    a departure, so that count comes from the bike's next rental.
    """
    rentals = current_rentals(rides, *PAIR, "start_date", "end_date", "bike_id")
    valid_rentals = materialise(rentals.dropna(subset=["bike_id", "start_date"]))
    time_reversed = valid_rentals.withColumns(
        {"start_date": _negate_timestamp("start_date"), "one": lit(1)}
    )
    starts_idle_period = col(END).isNotNull() & (col("end_date") >= col("start_date"))
    # Arrivals add zero but create a row for their hour, so both ends of an idle period can share
    # one table of hourly offsets.
    events = ride_ends(
        time_reversed.withColumn(
            "end_date", when(starts_idle_period, _negate_next_timestamp("end_date"))
        ),
        at=("start_date", "end_date"),
    ).withColumn("departs", col("is_start").cast("int"))
    hourly_offsets = materialise(
        sums_before_hours(events, ["station_id"], "at", "departs")
    )
    rentals_with_counts = (
        with_running_sum(
            time_reversed, [START], "start_date", "one", "to_come", hourly_offsets
        )
        .withColumn("start_date", _negate_timestamp("start_date"))
        .withColumn("hire", struct(START, "start_date", "to_come"))
    )
    hot_keys = find_hot_keys(valid_rentals, "bike_id")
    idle_periods = (
        with_next(
            rentals_with_counts,
            "bike_id",
            "start_date",
            "rental_id",
            "hire",
            "next",
            hot_keys,
        )
        .filter(starts_idle_period)
        .filter(col("next").isNull() | (col("next")[START] == col(END)))
        .select(
            "start_date",
            "bike_id",
            "rental_id",
            col(END).alias("station_id"),
            col("end_date").alias("waiting_from"),
            col("next.start_date").alias("waiting_until"),
            zeroifnull("next.to_come").alias("after_wait"),
        )
    )
    departures = time_reversed.select(START, "start_date").toDF("station_id", "at")
    probes = idle_periods.withColumn("at", _negate_next_timestamp("waiting_from"))
    skip_counts = (
        with_running_count(
            probes, departures, ["station_id"], "at", "to_come", hourly_offsets
        )
        .withColumn("pass_count", col("to_come") - col("after_wait"))
        .filter(col("pass_count") > 0)
        .drop("at", "to_come", "after_wait")
    )
    sort_order = [desc("pass_count"), "start_date", "rental_id"]
    return top_per_key(skip_counts, ["bike_id"], sort_order, 1, "rank").drop(
        "rank", "start_date"
    )


def _negate_timestamp(timestamp_col: str) -> Column:
    """Negate a timestamp's offset from the Unix epoch to reverse its sort order."""
    return timestamp_micros(-unix_micros(timestamp_col))


def _negate_next_timestamp(timestamp_col: str) -> Column:
    """Negate the timestamp one microsecond after ``timestamp_col``."""
    return utc.shift_timestamp(_negate_timestamp(timestamp_col), -timedelta.resolution)
