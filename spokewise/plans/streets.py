"""Route rides over the street network to measure distances and find cycle lane gaps.

Each station is snapped to the nearest node of a valid link, and rides follow the shortest path
between two nodes. A valid link has two distinct endpoints and a length of 0 to 1,000 km.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, expr

from spokewise.operators.distances import with_distance
from spokewise.operators.nearby import stations_within
from spokewise.operators.ranking import top_per_key
from spokewise.operators.rides import count_by_pair, moving_rides
from spokewise.operators.routing import link_loads, shortest_routes
from spokewise.operators.stations import station_locations
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.workspace import materialise

REACH_KM = 0.5

_NODE_PAIR = ["start_node_id", "end_node_id"]


def street_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare street distance with straight-line distance for each station pair with rides."""
    return compute_street_distances(*_read_inputs(spark, data_dir))


def compute_street_distances(
    rides: DataFrame,
    stations: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    snap_radius_km: float = REACH_KM,
) -> DataFrame:
    """Compute ``direct_km`` and ``street_km`` for each station pair with known locations.

    ``street_km`` includes the distance from each station to its snapped node. It is null if a
    station has no node within ``snap_radius_km``, or no route connects the two nodes.
    """
    locations = station_locations(stations)
    edges = _build_rideable_edges(links)
    pairs = _snap_pairs_to_nodes(rides, locations, nodes, edges, snap_radius_km)
    routes = shortest_routes(pairs.select(*_NODE_PAIR).toDF(*PAIR), edges)
    route_lengths = routes.select(*PAIR, "route_km").toDF(*_NODE_PAIR, "route_km")
    return with_distance(
        pairs.join(route_lengths, _NODE_PAIR, "left"), locations
    ).select(
        *PAIR,
        "ride_count",
        col("distance_km").alias("direct_km"),
        expr("start_km + route_km + end_km").alias("street_km"),
    )


def cycle_lane_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street links that carry rides but have no cycle lane, busiest first."""
    loads = compute_street_loads(*_read_inputs(spark, data_dir))
    return (
        loads.filter("NOT has_lane")
        .drop("has_lane")
        .orderBy(desc("ride_count"), "link_id")
    )


def compute_street_loads(
    rides: DataFrame,
    stations: DataFrame,
    nodes: DataFrame,
    links: DataFrame,
    snap_radius_km: float = REACH_KM,
) -> DataFrame:
    """Compute ``ride_count`` and ``ride_km`` for each link on a route, summing both directions."""
    edges = _build_rideable_edges(links)
    pairs = _snap_pairs_to_nodes(
        rides, station_locations(stations), nodes, edges, snap_radius_km
    )
    demand = pairs.groupBy(*_NODE_PAIR).sum("ride_count").toDF(*PAIR, "ride_count")
    routes = shortest_routes(demand, edges).join(demand, list(PAIR), "left")
    return (
        link_loads(routes, "ride_count")
        .join(edges, list(PAIR))
        .groupBy("link_id", "street_name", "has_lane", col("km").alias("length_km"))
        .agg(F.sum("ride_count").alias("ride_count"))
        .withColumn("ride_km", col("ride_count") * col("length_km"))
    )


def _build_rideable_edges(links: DataFrame) -> DataFrame:
    """Build one edge per directed node pair from the shortest link, preferring a lane on ties."""
    directions = (
        "stack(2, from_node_id, to_node_id, false, to_node_id, from_node_id, true)"
    )
    edges = links.filter(
        "from_node_id != to_node_id AND length_m BETWEEN 0 AND 1e6"
    ).selectExpr(
        "link_id",
        "street_name",
        "length_m / 1e3 AS km",
        "cycle_lane <=> 'yes' AS has_lane",
        "one_way <=> 'yes' AS one_way",
        f"{directions} AS ({START}, {END}, backwards)",
    )
    allowed_edges = edges.filter("NOT (one_way AND backwards)")
    lane_first = desc("has_lane")
    return materialise(
        top_per_key(allowed_edges, PAIR, ["km", lane_first, "link_id"], 1, "rank")
    )


def _snap_pairs_to_nodes(
    rides: DataFrame,
    locations: DataFrame,
    nodes: DataFrame,
    edges: DataFrame,
    radius_km: float,
) -> DataFrame:
    node_ids = edges.select(explode(array(*PAIR)).alias("id"))
    node_locations = station_locations(
        nodes.withColumnRenamed("node_id", "id").join(node_ids, "id", "semi")
    )
    candidates = stations_within(locations, node_locations, radius_km)
    nearest = top_per_key(
        candidates, ["station_id"], ["distance_km", "nearby_id"], 1, "rank"
    )
    station_nodes = materialise(
        nearest.select("station_id", "nearby_id", "distance_km")
    )
    return materialise(
        count_by_pair(moving_rides(rides))
        .join(station_nodes.toDF(START, "start_node_id", "start_km"), START, "left")
        .join(station_nodes.toDF(END, "end_node_id", "end_km"), END, "left")
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    readers = (
        tables.read_rides,
        tables.read_stations,
        tables.read_street_nodes,
        tables.read_street_links,
    )
    return [read(spark, data_dir) for read in readers]
