"""Route analysis: rankings, asymmetry, monthly changes, travel times and unused routes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.operators.distances import with_distance, with_total_distance
from spokewise.operators.nearby import stations_within
from spokewise.operators.ranking import (
    grand_total,
    histogram_percentiles,
    top_per_key,
    top_rows,
)
from spokewise.operators.rides import (
    count_by_pair,
    dated_rides,
    moving_rides,
    valid_rides,
)
from spokewise.operators.stations import station_locations
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 busiest routes, with station names, share of all rides and total kilometres."""
    return rank_routes(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def rank_routes(rides: DataFrame, stations: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the busiest pairs of different stations, even if one is missing from ``stations``."""
    counts = count_by_pair(moving_rides(rides))
    top_pairs = top_rows(counts, [desc("ride_count"), *PAIR], top_n, "route_rank")
    names = stations.groupBy("id").agg(F.min("station_name"))
    return (
        with_total_distance(top_pairs, station_locations(stations), "left")
        .join(names.toDF(START, "start_name"), START, "left")
        .join(names.toDF(END, "end_name"), END, "left")
        .withColumn("share", col("ride_count") / grand_total(counts, "ride_count"))
        .select(
            "route_rank",
            *PAIR,
            "start_name",
            "end_name",
            "ride_count",
            "share",
            "total_distance",
        )
    )


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three most common destinations, and their share of its departures."""
    return rank_destinations(tables.read_rides(spark, data_dir))


def rank_destinations(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each station's top destinations, excluding round trips; the smaller id breaks ties."""
    departures = F.sum("ride_count").over(Window.partitionBy(START))
    pairs = count_by_pair(moving_rides(rides)).withColumn(
        "share", col("ride_count") / departures
    )
    ranked = top_per_key(
        pairs, [START], [desc("ride_count"), END], top_n, "destination_rank"
    )
    return ranked.select(START, "destination_rank", END, "ride_count", "share")


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least a thousandth of all rides."""
    return find_heavy_routes(tables.read_rides(spark, data_dir))


def find_heavy_routes(rides: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return the pairs with at least ``1 / share_denominator`` of all valid rides.

    ``ride_estimate`` is in fact exact. Partial aggregation already bounds the shuffle by the number
    of pairs, so a frequent-items sketch would add error without saving a scan of the rides.
    """
    counts = count_by_pair(valid_rides(rides))
    return counts.select(
        *PAIR,
        col("ride_count").alias("ride_estimate"),
        grand_total(counts, "ride_count").alias("total_rides"),
    ).filter(col("ride_estimate") * share_denominator >= col("total_rides"))


def route_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two directions of each station pair, to find one-way flows."""
    return compare_directions(tables.read_rides(spark, data_dir))


def compare_directions(rides: DataFrame) -> DataFrame:
    """Count each pair's rides by direction. ``imbalance`` is 1 if all start at the smaller id."""
    pairs = (
        moving_rides(rides)
        .groupBy(least(*PAIR).alias("station_a"), greatest(*PAIR).alias("station_b"))
        .agg(
            count_if(col(START) < col(END)).alias("rides_ab"),
            count_if(col(START) > col(END)).alias("rides_ba"),
        )
    )
    rides_ab = col("rides_ab")
    rides_ba = col("rides_ba")
    return pairs.withColumn("imbalance", (rides_ab - rides_ba) / (rides_ab + rides_ba))


def monthly_route_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's 50 routes with the largest month-over-month change in ride count."""
    return rank_monthly_changes(tables.read_rides(spark, data_dir))


def rank_monthly_changes(rides: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank routes by absolute month-over-month change, for consecutive months that have rides.

    Each count is exploded into its own month and the next, so new and discontinued routes are
    included without an outer join.
    """
    counts = materialise(
        count_by_pair(dated_rides(rides), utc.month("start_date").alias("month"))
    )
    exploded = counts.withColumn("age", explode(lit([0, 1]))).withColumn(
        "month", add_months("month", "age")
    )
    changes = (
        exploded.groupBy("month", *PAIR)
        .agg(
            F.sum(col("ride_count") * (1 - col("age"))).alias("ride_count"),
            F.sum(col("ride_count") * col("age")).alias("previous_count"),
        )
        .withColumn("ride_change", col("ride_count") - col("previous_count"))
        .filter(col("ride_change") != 0)
    )
    months = counts.select("month").distinct()
    comparable_months = months.intersect(months.select(add_months("month", 1)))
    order_by = [desc(F.abs("ride_change")), *PAIR]
    ranked = top_per_key(changes, ["month"], order_by, top_n, "change_rank")
    return ranked.join(comparable_months, "month").select(
        utc.month_label("month").alias("ride_month"),
        "change_rank",
        *PAIR,
        "ride_count",
        "previous_count",
        "ride_change",
    )


def pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's median and p90 travel time, and its typical straight-line speed."""
    return compute_travel_times(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_travel_times(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of each pair's positive durations."""
    histogram = count_by_pair(
        moving_rides(rides).filter(col("duration") > 0), "duration"
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    travel_times = histogram_percentiles(
        histogram, PAIR, "duration", "ride_count", percentiles
    )
    speed = utc.SECONDS_PER_HOUR * col("distance_km") / col("median_seconds")
    times_with_distance = with_distance(
        travel_times, station_locations(stations), "left"
    )
    return times_with_distance.select(*travel_times.columns, speed.alias("speed_kmh"))


def unridden_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearby station pairs with no rides, a sign of a barrier or a redundant station."""
    return find_unridden_neighbours(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def find_unridden_neighbours(
    rides: DataFrame, stations: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Return directed pairs within ``radius_km`` with no rides, and their reverse ride counts."""
    locations = station_locations(stations)
    neighbours = (
        stations_within(locations, locations, radius_km)
        .withColumnsRenamed({"station_id": START, "nearby_id": END})
        .filter(col(START) != col(END))
    )
    counts = count_by_pair(moving_rides(rides))
    return (
        neighbours.join(counts, list(PAIR), "left")
        .filter(col("ride_count").isNull())
        .join(counts.toDF(END, START, "reverse_rides"), [END, START], "left")
        .select(
            *PAIR, "distance_km", zeroifnull("reverse_rides").alias("reverse_rides")
        )
    )
