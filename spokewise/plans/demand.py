"""Station demand: net flows, weekly profiles, stock requirements and daily anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log2,
    sequence,
    sqrt,
    when,
)

from spokewise.functions import utc
from spokewise.operators.balances import daily_balances
from spokewise.operators.rides import (
    count_by_pair,
    current_rentals,
    dated_rides,
    ride_ends,
    valid_rides,
)
from spokewise.schemas import ALL, END, PAIR, START
from spokewise.sources import tables
from spokewise.sources.stored_table import VersionedTable
from spokewise.workspace import materialise, new_scratch_path

# 2^13 buckets: at most about 4 kB per sketch, and a standard error of about 1%.
SKETCH_SIZE_LOG2 = 13


def station_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departures, arrivals and net inflow per station, including unused or unlisted ones."""
    return compute_net_flows(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_net_flows(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate flows for each station that appears in the station list or in a valid ride.

    A round trip counts as both a departure and an arrival.
    """
    is_departure = col("is_start")
    is_round_trip = col(START) == col(END)

    def sum_rides_if(condition: Column) -> Column:
        return F.sum(when(condition, col("ride_count")).otherwise(0))

    endpoints = ride_ends(count_by_pair(valid_rides(rides)))
    listed_ids = stations.select(
        col("id").alias("station_id"), lit(True).alias("listed")
    )
    return (
        endpoints.unionByName(listed_ids.dropna(), allowMissingColumns=True)
        .groupBy("station_id")
        .agg(
            sum_rides_if(is_departure).alias("departures"),
            sum_rides_if(~is_departure).alias("arrivals"),
            sum_rides_if(is_departure & is_round_trip).alias("round_trips"),
            (sum_rides_if(~is_departure) - sum_rides_if(is_departure)).alias(
                "net_inflow"
            ),
            count_if(is_departure & ~is_round_trip).alias("destinations"),
            (count("listed") > 0).alias("listed"),
        )
    )


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's departures and arrivals by weekday and hour."""
    return build_hourly_profile(tables.read_rides(spark, data_dir))


def build_hourly_profile(rides: DataFrame) -> DataFrame:
    """Count events per station and UTC hour of the week, with their share of the station total."""
    hourly_counts = (
        ride_ends(valid_rides(rides), at=("start_date", "end_date"))
        .filter(col("at").isNotNull())
        .groupBy(
            "station_id",
            utc.iso_weekday("at").alias("iso_weekday"),
            utc.hour_of_day("at").alias("hour_of_day"),
        )
        .agg(
            count_if("is_start").alias("departures"),
            count_if(~col("is_start")).alias("arrivals"),
        )
    )
    event_count = col("departures") + col("arrivals")
    station_total = F.sum(event_count).over(Window.partitionBy("station_id"))
    return hourly_counts.withColumn("activity_share", event_count / station_total)


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at midnight to meet the day's demand."""
    return compute_stock_requirements(tables.read_rides(spark, data_dir))


def compute_stock_requirements(rides: DataFrame) -> DataFrame:
    """Compute each station's maximum daily stock decrease and increase relative to UTC midnight."""
    rentals = current_rentals(rides, *PAIR, "start_date", "end_date")
    events = (
        ride_ends(rentals, at=("start_date", "end_date"))
        .dropna(subset=["station_id", "at"])
        .withColumn("change", when(col("is_start"), -1).otherwise(1))
    )
    return daily_balances(events, ["station_id"]).select(
        "station_id",
        col("day").alias("stock_day"),
        greatest(-col("lowest"), lit(0)).alias("bikes_needed"),
        greatest("topmost", lit(0)).alias("docks_needed"),
        "net_change",
    )


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a station had far more or fewer arrivals than its usual share."""
    return find_demand_anomalies(tables.read_rides(spark, data_dir))


def find_demand_anomalies(rides: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return the station-days whose absolute ``score`` exceeds ``threshold``.

    The score is (arrivals - expected) / sqrt(expected + 1), where a station is expected to receive
    a constant share of each day's rides. Days with no arrivals, such as closures, can also be
    flagged.
    """
    observed = materialise(
        dated_rides(rides)
        .groupBy(col(END).alias("station_id"), utc.day("start_date").alias("ride_day"))
        .agg(count("*").alias("arrivals"))
    )
    station_totals = observed.groupBy("station_id").agg(
        F.sum("arrivals").alias("station_total")
    )
    day_totals = observed.groupBy("ride_day").agg(F.sum("arrivals").alias("day_total"))
    total_rides = observed.agg(F.sum("arrivals")).first()[0] or 1
    candidates = _find_candidate_station_days(
        station_totals, day_totals, threshold**2 * total_rides
    )
    expected = col("station_total").cast("double") * col("day_total") / total_rides
    score = (col("arrivals") - expected) / sqrt(expected + 1)
    return (
        observed.unionByName(candidates.withColumn("arrivals", lit(0)))
        .groupBy("station_id", "ride_day")
        .agg(F.sum("arrivals").alias("arrivals"))
        .join(station_totals, "station_id")
        .join(day_totals, "ride_day")
        .select(*observed.columns, expected.alias("expected"), score.alias("score"))
        .filter(F.abs("score") > threshold)
    )


def _find_candidate_station_days(
    station_totals: DataFrame, day_totals: DataFrame, min_product: float
) -> DataFrame:
    """Return a superset of the station-days where ``station_total * day_total >= min_product``.

    Only these can be anomalous with zero arrivals. To avoid a cross join, days are bucketed by
    the floor of log2 of their total, and each station joins only the buckets that can reach
    ``min_product``.
    """
    max_magnitude = 63
    min_magnitude = floor(log2(greatest(min_product / col("station_total"), lit(1))))
    magnitudes = sequence(min_magnitude, lit(max_magnitude))
    return (
        station_totals.withColumn("magnitude", explode(magnitudes))
        .join(day_totals.withColumn("magnitude", floor(log2("day_total"))), "magnitude")
        .select("station_id", "ride_day")
    )


def approx_distinct_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct bikes and destinations per station from stored monthly sketches."""
    sketch_table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "usage-sketches")
    )
    sketch_table.replace(
        build_monthly_usage_sketches(tables.read_rides(spark, data_dir))
    )
    sketches = sketch_table.read()
    return estimate_usage(
        sketches.unionByName(sketches.withColumn("ride_month", lit(ALL)))
    )


def build_monthly_usage_sketches(rides: DataFrame) -> DataFrame:
    """Build ride counts and HyperLogLog bike and destination sketches by start station and month."""
    sketches = (
        valid_rides(rides)
        .groupBy(START, utc.month("start_date").alias("ride_month"))
        .agg(
            count("*").alias("ride_count"),
            hll_sketch_agg("bike_id", SKETCH_SIZE_LOG2).alias("bikes"),
            hll_sketch_agg(END, SKETCH_SIZE_LOG2).alias("destinations"),
        )
    )
    return sketches.withColumn("ride_month", utc.month_label("ride_month"))


def estimate_usage(sketches: DataFrame) -> DataFrame:
    """Merge sketches and estimate distinct counts per station and ``ride_month``.

    To cover a longer period, give its months the same ``ride_month`` label.
    """
    return sketches.groupBy(START, "ride_month").agg(
        F.sum("ride_count").alias("ride_count"),
        hll_sketch_estimate(hll_union_agg("bikes")).alias("bike_estimate"),
        hll_sketch_estimate(hll_union_agg("destinations")).alias(
            "destination_estimate"
        ),
    )
