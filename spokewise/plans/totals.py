"""Ride counts and distances aggregated by time, bike model, trip length and grid zone.

Like the distance report, these only count rides between two distinct stations with known locations.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, unix_date, when

from spokewise.functions import utc
from spokewise.functions.coordinates import grid_index, wrap_longitude
from spokewise.functions.text import normalise_bike_model
from spokewise.operators.distances import pair_distances, ride_totals
from spokewise.operators.ranking import histogram_percentiles
from spokewise.operators.rides import dated_rides
from spokewise.schemas import ALL, START, UNKNOWN
from spokewise.sources import tables


def distance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides and kilometres by month, day type and bike model, with all subtotals."""
    return build_cube(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def build_cube(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute totals for each subset of the three dimensions. Rolled-up dimensions show ``ALL``.

    Pairs are pre-aggregated, so the cube expands only the aggregated rows for its subtotals.
    """
    pairs = pair_distances(
        rides,
        stations,
        utc.month("start_date").alias("month"),
        utc.is_weekend("start_date").alias("weekend"),
        "bike_model",
    )
    is_weekend = col("weekend")
    dimensions = {
        "ride_month": utc.month_label("month"),
        "day_type": when(is_weekend, "weekend")
        .when(~is_weekend, "weekday")
        .otherwise(UNKNOWN),
        "bike_model": normalise_bike_model("bike_model"),
    }
    base_totals = pairs.groupBy("month", "weekend", "bike_model").agg(*ride_totals())
    cube = base_totals.withColumns(dimensions).cube(*dimensions).agg(*ride_totals())
    return cube.fillna(ALL, subset=list(dimensions))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of rides and kilometres by trip length, in half-kilometre bands."""
    return aggregate_by_distance_band(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def aggregate_by_distance_band(
    rides: DataFrame, stations: DataFrame, band_km: float = 0.5, max_band: int = 40
) -> DataFrame:
    """Compute totals per zero-indexed distance band. ``max_band`` includes all longer rides."""
    band = least(floor(col("distance_km") / band_km), lit(max_band)).cast("int")
    bands = (
        pair_distances(rides, stations)
        .groupBy(band.alias("band"))
        .agg(count("*").alias("pair_count"), *ride_totals())
    )
    # Unpartitioned windows are safe here because there is only one row per band.
    running_window = Window.orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("ride_count").over(running_window) / F.sum("ride_count").over(
        full_window
    )
    return bands.withColumn("cumulative_share", share)


def daily_totals_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rides and kilometres, with a seven-day moving average and a running total."""
    return aggregate_by_day(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def aggregate_by_day(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute totals per UTC day with rides. Days without rides count as 0 km in the average."""
    pairs = pair_distances(
        dated_rides(rides), stations, utc.day("start_date").alias("ride_day")
    )
    daily_totals = pairs.groupBy("ride_day").agg(*ride_totals())
    # Unpartitioned windows are safe here because there is only one row per calendar day.
    running_window = Window.orderBy(unix_date("ride_day"))
    week_window = running_window.rangeBetween(1 - utc.DAYS_PER_WEEK, Window.currentRow)
    return daily_totals.withColumns(
        {
            "week_average_km": F.sum("total_distance").over(week_window)
            / utc.DAYS_PER_WEEK,
            "running_km": F.sum("total_distance").over(running_window),
        }
    )


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate station pairs into an origin-destination matrix of grid zones."""
    return aggregate_by_zone(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def aggregate_by_zone(
    rides: DataFrame, stations: DataFrame, zones_per_degree: int = 100
) -> DataFrame:
    """Compute totals per start and end zone, each identified by grid row ``y`` and column ``x``."""
    zone_cols = []
    for side in ("start", "end"):
        latitude = col(f"{side}_latitude")
        longitude = wrap_longitude(col(f"{side}_longitude"))
        zone_cols.append(grid_index(latitude, zones_per_degree).alias(f"{side}_y"))
        zone_cols.append(grid_index(longitude, zones_per_degree).alias(f"{side}_x"))
    pairs = pair_distances(rides, stations)
    return pairs.groupBy(*zone_cols).agg(count("*").alias("pair_count"), *ride_totals())


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of ride distance per start station."""
    return compute_distance_percentiles(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_distance_percentiles(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute ride distance percentiles per start station, with every ride weighted equally.

    The results are exact. A station has only one distance per destination, so the pair counts are
    already as compact as a quantile sketch would be.
    """
    percentiles = {"p50_km": 50, "p90_km": 90, "p99_km": 99}
    pairs = pair_distances(rides, stations)
    return histogram_percentiles(
        pairs, [START], "distance_km", "ride_count", percentiles
    )
