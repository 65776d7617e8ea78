"""Descriptive usage models: a gravity model of station flows, and hourly profile clustering."""

from itertools import count

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    expr,
    lit,
    log,
    sqrt,
    zip_with,
)

from spokewise.functions import utc
from spokewise.operators.distances import with_distance
from spokewise.operators.regression import least_squares
from spokewise.operators.rides import count_by_pair, dated_rides, moving_rides
from spokewise.operators.stations import station_locations
from spokewise.schemas import END, START
from spokewise.sources import tables
from spokewise.workspace import materialise

MIN_PAIR_KM = 0.001

_HOURS = range(24)
_TRAINING_PARTITIONS = 16


def gravity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the ride count between two stations as a function of their popularity and distance."""
    return fit_gravity_model(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def fit_gravity_model(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Regress ln(rides) on ln(departures), ln(arrivals) and ln(km) by least squares.

    The fit is returned as a single row. Each pair of stations with known locations at least
    ``MIN_PAIR_KM`` apart is one observation. A station's departures and arrivals include the rides
    to and from stations without a location.
    """
    counts = count_by_pair(moving_rides(rides)).withColumns(
        {
            "departures": F.sum("ride_count").over(Window.partitionBy(START)),
            "arrivals": F.sum("ride_count").over(Window.partitionBy(END)),
        }
    )
    predictors = ("departures", "arrivals", "distance_km")
    log_values = (
        with_distance(counts, station_locations(stations))
        .filter(col("distance_km") >= MIN_PAIR_KM)
        .select(*(log(name).alias(name) for name in ("ride_count", *predictors)))
    )
    return least_squares(log_values, "ride_count", predictors).withColumnsRenamed(
        {
            "count": "pair_count",
            "departures": "departure_exponent",
            "arrivals": "arrival_exponent",
            "distance_km": "distance_exponent",
        }
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations by hourly departure profile, such as residential, work and leisure."""
    return cluster_by_hourly_profile(tables.read_rides(spark, data_dir))


def cluster_by_hourly_profile(
    rides: DataFrame, num_clusters: int = 4, min_rides: int = 10
) -> DataFrame:
    """Run k-means on each station's share of departures per UTC hour.

    ``cluster_id`` is the smallest station id in the cluster, and ``centre_distance`` is a station's
    Euclidean distance from the centroid. Stations with fewer than ``min_rides`` departures are
    excluded, as their profiles are not meaningful.
    """
    hourly_counts = (
        dated_rides(rides)
        .groupBy(
            col(START).alias("station_id"), utc.hour_of_day("start_date").alias("hour")
        )
        .count()
    )
    shares = (expr(f"sum(if(hour = {hour}, count, 0)) / sum(count)") for hour in _HOURS)
    profiles = materialise(
        hourly_counts.groupBy("station_id")
        .agg(F.sum("count").alias("departures"), array(*shares).alias("profile"))
        .filter(col("departures") >= min_rides)
    )
    labelled = _with_cluster(profiles, num_clusters)
    centroids = labelled.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"),
        array(*(avg(col("profile")[hour]) for hour in _HOURS)).alias("centre"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return labelled.join(centroids, "cluster").select(
        "station_id", "departures", "cluster_id", distance.alias("centre_distance")
    )


def _with_cluster(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each profile to one of ``num_clusters`` non-empty clusters.

    If there are at most ``num_clusters`` distinct profiles, each is its own cluster label.
    K-means initialisation depends on row position, so the points are repartitioned and sorted to
    give the same result on any Spark cluster. In the rare case that k-means produces an empty
    cluster, the fit is retried with the next seed.
    """
    points = profiles.groupBy("profile").count()
    if points.count() <= num_clusters:
        return profiles.withColumn("cluster", col("profile"))
    features = array_to_vector(col("profile"))
    partitioned = points.repartition(_TRAINING_PARTITIONS, "profile")
    training = partitioned.sortWithinPartitions("profile").withColumn(
        "features", features
    )
    k_means = KMeans(
        k=num_clusters,
        initSteps=num_clusters,
        weightCol="count",
        predictionCol="cluster",
    )
    k_means.setTol(0.0).setMaxIter(1_000)
    for seed in count():
        model = k_means.setSeed(seed).fit(training)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(profiles.withColumn("features", features))
