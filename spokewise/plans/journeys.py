"""Network routing jobs: likely rider routes, corridor loads and nightly van rebalancing."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    radians,
    struct,
    when,
    xxhash64,
)

from spokewise.functions import utc
from spokewise.functions.coordinates import wrap_longitude
from spokewise.operators.distances import (
    attach_locations,
    pair_distances,
    with_distance,
)
from spokewise.operators.nearby import stations_within
from spokewise.operators.ranking import grand_total
from spokewise.operators.rides import (
    count_by_pair,
    dated_rides,
    moving_rides,
    ride_ends,
)
from spokewise.operators.routing import link_loads, shortest_routes
from spokewise.operators.stations import station_locations
from spokewise.operators.transport import plan_rebalancing_moves
from spokewise.schemas import COORDINATES, END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise

_COMPASS_SECTORS = 6


def short_hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each pair's distance over short hops, to cross-check its straight-line distance."""
    return compute_network_distances(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_network_distances(
    rides: DataFrame, stations: DataFrame, max_hop_km: float = 1.0
) -> DataFrame:
    """Return ``direct_km`` and shortest-path ``network_km`` for each pair with known locations.

    Each hop is a directed edge: a station pair with at least one ride, at most ``max_hop_km`` long.
    """
    pairs = materialise(
        pair_distances(rides, stations).select(*PAIR, "ride_count", "distance_km")
    )
    direct_km = col("distance_km")
    hops = pairs.filter(direct_km <= max_hop_km).withColumn("km", direct_km)
    # Clamp to the straight-line distance so that rounding errors cannot make a route shorter.
    network_km = when(
        (direct_km <= max_hop_km) | (col("route_km") < direct_km), direct_km
    )
    return pairs.join(shortest_routes(pairs, hops), list(PAIR), "left").select(
        *PAIR,
        "ride_count",
        direct_km.alias("direct_km"),
        network_km.otherwise(col("route_km")).alias("network_km"),
    )


def corridor_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rides to likely routes to show which corridors most need cycle lanes."""
    return compute_corridor_loads(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_corridor_loads(
    rides: DataFrame,
    stations: DataFrame,
    radius_km: float = 2.0,
    num_groups: int = 3,
    max_perturbation: float = 0.2,
) -> DataFrame:
    """Compute the ride load on each corridor between neighbouring stations, busiest first.

    Uses Burrell's stochastic assignment: each pair's rides are split evenly across ``num_groups``
    rider groups, and each group takes its shortest perceived route. Perceived lengths are perturbed
    by a deterministic fraction of at most ``max_perturbation`` per group and corridor.

    Each row has the corridor's ``length_km``, its ``ride_load``, their product ``ride_km``, and the
    ``ride_share`` of all rides that a lane there would serve. Rides with no route through the
    neighbour graph, such as those between towns, are assigned to a direct corridor with
    ``between_neighbours`` false, so every ride in the distance report is accounted for.
    """
    locations = station_locations(stations)
    located = attach_locations(count_by_pair(moving_rides(rides)), locations)
    pairs = materialise(located.select(*PAIR, "ride_count"))
    group_id = explode(lit(list(range(num_groups))))
    noise = xxhash64(least(*PAIR), greatest(*PAIR), "group") / 2.0**63
    perturbed_edges = (
        materialise(build_neighbour_corridors(locations, radius_km))
        .withColumn("group", group_id)
        .withColumn("km", col("distance_km") * (1 + max_perturbation * noise))
    )
    routes = shortest_routes(
        pairs.withColumn("group", group_id), perturbed_edges, "group"
    )
    routed_loads = link_loads(
        routes.join(pairs, list(PAIR), "left"), "ride_count", "group"
    )
    unrouted_pairs = pairs.join(routes.filter("group = 0"), list(PAIR), "left_anti")
    loads = (
        routed_loads.select(*PAIR, lit(True), col("ride_count") / num_groups)
        .union(unrouted_pairs.select(*PAIR, lit(False), "ride_count"))
        .toDF(*PAIR, "between_neighbours", "ride_load")
    )
    corridor_metrics = with_distance(loads, locations).select(
        col(START).alias("from_station_id"),
        col(END).alias("to_station_id"),
        "between_neighbours",
        col("distance_km").alias("length_km"),
        "ride_load",
        (col("ride_load") * col("distance_km")).alias("ride_km"),
        (col("ride_load") / grand_total(pairs, "ride_count")).alias("ride_share"),
    )
    return corridor_metrics.orderBy(
        desc("ride_load"), "from_station_id", "to_station_id"
    )


def build_neighbour_corridors(locations: DataFrame, radius_km: float) -> DataFrame:
    """Link each station to its nearest neighbour within ``radius_km`` in each compass sector.

    Edges are bidirectional. Unlike a k-nearest-neighbour graph, this one has edges in every
    direction, so station clusters do not become disconnected and routes make only small detours.
    """
    nearby = (
        stations_within(locations, locations, radius_km)
        .select(
            col("station_id").alias(START), col("nearby_id").alias(END), "distance_km"
        )
        .transform(moving_rides)
    )
    lat1, lon1, lat2, lon2 = map(col, COORDINATES)
    bearing = atan2(wrap_longitude(lon2 - lon1) * cos(radians(lat1)), lat2 - lat1)
    # Co-located stations have no bearing. A null sector stops them displacing other neighbours.
    sector = when(col("distance_km") > 0, floor(bearing * _COMPASS_SECTORS / math.tau))
    nearest = (
        attach_locations(nearby, locations)
        .groupBy(START, sector)
        .agg(F.min(struct("distance_km", END)).alias("nearest"))
        .select(START, "nearest.*")
    )
    bidirectional_edges = ride_ends(nearest, other=(END, START)).select(
        "station_id", "other", "distance_km"
    )
    return bidirectional_edges.toDF(*PAIR, "distance_km").distinct()


def rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan nightly van moves that offset each day's net bike flow at near-minimum distance."""
    return plan_van_moves(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def plan_van_moves(
    rides: DataFrame, stations: DataFrame, max_ratio: float = 1.25
) -> DataFrame:
    """Plan bike transfers from surplus stations to deficit stations for each UTC day.

    Only rides with both station locations known are included, and both endpoints are attributed
    to the start day. Each day's bike-kilometres are guaranteed to be at most ``max_ratio`` times
    the optimum.
    """
    locations = station_locations(stations)
    pair_counts = count_by_pair(
        dated_rides(rides), utc.day("start_date").alias("plan_day")
    )
    net_inflow = when(col("is_start"), -col("ride_count")).otherwise(col("ride_count"))
    surpluses = (
        ride_ends(attach_locations(pair_counts, locations))
        .groupBy("plan_day", "station_id")
        .agg(F.sum(net_inflow).alias("surplus"))
    )
    return plan_rebalancing_moves(
        surpluses.join(locations, "station_id"), "plan_day", max_ratio
    )
