"""Street routing tests against hand-computed results and brute-force all-pairs shortest paths."""

import numpy as np
import pytest

from spokewise import schemas
from spokewise.functions.geodesic import geodesic_lengths
from spokewise.plans import streets
from tests.brute_force import to_adjacency_matrix, shortest_paths
from tests.support import PAIRS_SCHEMA, POINTS_SCHEMA, make_df, query_rows, rows


def test_routes_respect_one_way_streets_and_prefer_cycle_lanes_on_ties(spark):
    nodes = [(10, 0.0, 0.0), (20, 0.0, 0.01), (30, None, None), (5, 0.0, 0.0)]
    links = [
        (1, 10, 20, 1_200, "yes", "no", "Straight"),
        (2, 20, 30, 900, "no", None, "Bend"),
        (3, 10, 30, 800, None, "no", "Road"),
        (4, 10, 30, 800, "no", "yes", "Path"),
        (5, 20, 10, -1, "no", "no", "Mismeasured"),
    ]
    inputs = (
        make_df(spark, PAIRS_SCHEMA, [(1, 2), (2, 1), (2, 1), (1, 3), (1, 1), (1, 9)]),
        make_df(spark, POINTS_SCHEMA, [(1, 0.0, 0.0), (2, 0.0, 0.01), (3, 1.0, 0.0)]),
        make_df(spark, schemas.STREET_NODES, nodes),
        make_df(spark, schemas.STREET_LINKS, links),
    )
    distances = streets.compute_street_distances(*inputs).drop("direct_km")
    assert rows(distances) == [(1, 2, 1, 1.2), (1, 3, 1, None), (2, 1, 2, 1.7)]
    assert rows(streets.compute_street_loads(*inputs)) == [
        (1, "Straight", False, 1.2, 1, 1.2),
        (2, "Bend", False, 0.9, 2, 1.8),
        (4, "Path", True, 0.8, 2, 1.6),
    ]


def test_street_distances_and_total_load_match_brute_force_on_edge_cases(
    spark, awkward_dir
):
    sql = "FROM street_links WHERE from_node_id <> to_node_id AND length_m BETWEEN 0 AND 1e6"
    edges = [
        (*endpoints, metres / 1e3)
        for _, src, dst, metres, one_way, *_ in query_rows(awkward_dir, sql)
        for endpoints in [(src, dst), (dst, src)][: 1 if one_way == "yes" else 2]
    ]
    node_index, adjacency = to_adjacency_matrix(
        sorted(edges, key=lambda edge: -edge[2]), np.inf
    )
    np.fill_diagonal(adjacency, 0)
    distances = shortest_paths(adjacency)
    nodes = [
        node
        for node in query_rows(awkward_dir, "FROM street_nodes")
        if node[0] in node_index
    ]
    snapped_stations = {}
    for station, *coords in query_rows(awkward_dir, "FROM $station_locations"):
        km = geodesic_lengths(
            *np.array([(*coords, *node[1:]) for node in nodes], float).T
        )
        nearest = np.nanargmin(km)
        snapped_stations[station] = node_index[nodes[nearest][0]], (
            km[nearest] if km[nearest] <= 0.5 else np.inf
        )

    actual = rows(streets.street_distances(spark, awkward_dir))
    routed_km = 0
    pair_totals = query_rows(awkward_dir, "FROM $pair_totals")
    assert [row[:3] for row in actual] == [row[:3] for row in pair_totals]
    for start, end, ride_count, _, street_km in actual:
        (start_idx, access_km), (end_idx, egress_km) = (
            snapped_stations[start],
            snapped_stations[end],
        )
        expected = access_km + distances[start_idx, end_idx] + egress_km
        assert street_km == (pytest.approx(expected) if expected < np.inf else None)
        routed_km += (
            ride_count * distances[start_idx, end_idx] if expected < np.inf else 0
        )
    loads = rows(
        streets.compute_street_loads(*streets._read_inputs(spark, awkward_dir))
    )
    assert sum(row[-1] for row in loads) == pytest.approx(routed_km) and routed_km > 0


def test_cycle_lane_gaps_is_empty_for_empty_input(spark, empty_dir):
    assert streets.cycle_lane_gaps(spark, empty_dir).isEmpty()
