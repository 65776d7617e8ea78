"""Station network analysis: PageRank, connected components, communities and matrix balancing.

Each job first aggregates the rides to pair counts, and iterates only on those counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from spokewise.operators.communities import find_communities
from spokewise.operators.components import connected_components
from spokewise.operators.pagerank import pagerank
from spokewise.operators.ranking import top_per_key
from spokewise.operators.rides import (
    count_by_pair,
    moving_rides,
    ride_ends,
    valid_rides,
)
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise, replace_checkpoint

_ITERATIONS_PER_CHECKPOINT = 4


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stations by their importance in the ride network."""
    return rank_stations(tables.read_rides(spark, data_dir))


def rank_stations(rides: DataFrame) -> DataFrame:
    """Compute each station's PageRank ``score``, weighting edges between stations by ride count."""
    edges = count_by_pair(moving_rides(rides)).toDF("source", "target", "weight")
    return pagerank(edges).withColumnRenamed("node", "station_id")


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stations that are connected by mutually strong flows."""
    return group_stations(tables.read_rides(spark, data_dir))


def group_stations(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Find connected components, linking stations that are among each other's ``top_n`` partners.

    Partners are ranked by total rides in both directions, with ties broken by the smaller id.
    ``group_id`` is the smallest station id in the component.
    """
    flows = (
        ride_ends(count_by_pair(moving_rides(rides)), partner=(END, START))
        .groupBy(col("station_id").alias("node"), "partner")
        .agg(F.sum("ride_count").alias("flow"))
    )
    order_by = [desc("flow"), "partner"]
    top_partners = materialise(top_per_key(flows, ["node"], order_by, top_n, "rank"))
    edges = top_partners.select(col("node").alias("a"), col("partner").alias("b"))
    mutual_edges = edges.filter(col("a") < col("b")).join(
        edges.toDF("b", "a"), ["a", "b"]
    )
    members = connected_components(top_partners.select("node"), mutual_edges).toDF(
        "station_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_id").select(
        "station_id", "group_id", "group_size"
    )


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the network into service areas so that most rides start and end in the same area."""
    return find_service_areas(tables.read_rides(spark, data_dir))


def find_service_areas(rides: DataFrame) -> DataFrame:
    """Detect communities of stations, each identified by its smallest station id.

    ``ride_ends`` is the number of rides that start or end at the station.
    """
    edges = count_by_pair(moving_rides(rides)).toDF("a", "b", "weight")
    return find_communities(edges).toDF("station_id", "ride_ends", "community_id")


def pair_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the pair counts up so that they also account for rides with one unknown station."""
    return balance_pair_counts(tables.read_rides(spark, data_dir))


def balance_pair_counts(rides: DataFrame, num_iterations: int = 20) -> DataFrame:
    """Scale the pair counts to each station's full totals using iterative proportional fitting.

    Each iteration scales the pairs to every end station's arrivals and then to every start
    station's departures, so the departures match exactly. The cumulative scaling reduces to one
    factor per start station and one per end station; only these are carried between iterations.
    """
    totals = {
        "departures": F.sum("ride_count").over(Window.partitionBy(START)),
        "arrivals": F.sum("ride_count").over(Window.partitionBy(END)),
    }
    pairs = materialise(valid_rides(count_by_pair(rides).withColumns(totals)))
    scaled = col("ride_count") * col("factor")

    def fit_factors(df: DataFrame, station_col: str, target_col: str) -> DataFrame:
        return df.groupBy(station_col).agg(
            (F.max(target_col) / F.sum(scaled)).alias("factor")
        )

    end_factors = fit_factors(pairs.withColumn("factor", lit(1.0)), END, "arrivals")
    checkpoint = None
    for iteration in range(1, num_iterations):
        start_factors = fit_factors(pairs.join(end_factors, END), START, "departures")
        end_factors = fit_factors(pairs.join(start_factors, START), END, "arrivals")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            end_factors = checkpoint = replace_checkpoint(checkpoint, end_factors)
    balanced = (
        scaled * col("departures") / F.sum(scaled).over(Window.partitionBy(START))
    )
    return pairs.join(end_factors, END).select(
        *PAIR, "ride_count", balanced.alias("balanced_count")
    )
