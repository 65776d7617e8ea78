"""Tests for distance functions against known values and independent numerical integration."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spokewise.functions.coordinates import great_circle_km, wrap_longitude
from spokewise.functions.geodesic import (
    EQUATORIAL_RADIUS_KM,
    FLATTENING,
    geodesic_km,
    geodesic_lengths,
)
from spokewise.operators.nearby import stations_within
from tests.support import P_TO_Q_KM, P, Q, make_df, rows

SEGMENTS_SCHEMA = "n INT, lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"
COLUMNS = ("lat1", "lon1", "lat2", "lon2")

KNOWN_KM = [
    (*P, *Q, P_TO_Q_KM),
    (51.5074, -0.1278, 51.5155, -0.0922, 2.630641073014),
    (-30.12345, 0, -30.12344, 0.00005, 0.004944208284),
    (0, 0, 0, 1, EQUATORIAL_RADIUS_KM * math.pi / 180),
    (0, 0, 0, 179, EQUATORIAL_RADIUS_KM * math.pi * 179 / 180),
    (0, 0, 90, 0, 10001.965729312722),
    (10, 179.5, 10, -179.5, 109.639322105462),
    (10, 179.5, 10, 180.5, 109.639322105462),
    (-30, 0, 29.9, 179.8, 19989.832827609531),
    (0, 0, 0, 180, 20003.931458625444),
    (37, 10, -37, -170, 20003.931458625444),
    (90, 5, -90, 77, 20003.931458625444),
]

points = st.tuples(st.floats(-90, 90), st.floats(-720, 720))


def compute_distances(spark, segments, distance_fn=geodesic_km):
    segments_df = make_df(
        spark, SEGMENTS_SCHEMA, [(n, *segment) for n, segment in enumerate(segments)]
    )
    return [
        km for _, km in rows(segments_df.select("n", distance_fn(*map(col, COLUMNS))))
    ]


def between(start, end):
    return geodesic_lengths(*np.array([[*start, *end]], float).T)[0]


def test_known_distances(spark):
    actual = compute_distances(spark, [case[:4] for case in KNOWN_KM])
    assert actual == pytest.approx([case[4] for case in KNOWN_KM], rel=0, abs=1e-9)


def test_distance_between_coincident_points_is_exactly_zero(spark):
    segments = [
        (*P, *P),
        (90, 10, 90, -135),
        (12.5, -0.5, 12.5, 359.5),
        (0, 180, 0, -180),
    ]
    assert compute_distances(spark, segments) == [0.0] * 4
    assert compute_distances(spark, segments, great_circle_km) == [0.0] * 4


def test_invalid_coordinates_return_null(spark):
    invalid_points = [(None, 0), (0, None), (math.nan, 0), (0, math.nan), (0, math.inf)]
    invalid_points += [(90.0001, 0), (-95, 0)]
    segments = [(*point, *P) for point in invalid_points] + [
        (*P, *point) for point in invalid_points
    ]
    assert compute_distances(spark, segments) == [None] * len(segments)


def test_geodesic_lengths_match_numerical_integration():
    """Integrate geodesics on the ellipsoid with RK4 and compare endpoint distance to arc length."""
    rng = np.random.default_rng(1)
    num_paths, num_steps = 2_000, 3_000
    axes = EQUATORIAL_RADIUS_KM * np.array([[1], [1], [1 - FLATTENING]])
    direction = rng.normal(size=(3, num_paths))
    start = axes * direction / np.linalg.norm(direction, axis=0)
    heading = np.cross(start / axes**2, rng.normal(size=(3, num_paths)), axis=0)
    log_uniform_lengths = 10 ** rng.uniform(-3, 4.2, 1_500)
    lengths = np.concatenate([log_uniform_lengths, rng.uniform(19_000, 19_950, 500)])

    def derivative(state):
        position, velocity = state
        normal = position / axes**2
        lagrange_multiplier = (velocity**2 / axes**2).sum(axis=0) / (
            normal**2
        ).sum(axis=0)
        return np.array([velocity, -lagrange_multiplier * normal])

    def to_lat_lon(position):
        x, y, z = position / axes**2
        return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))

    state, step = (
        np.array([start, heading / np.linalg.norm(heading, axis=0)]),
        lengths / num_steps,
    )
    for _ in range(num_steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    actual = geodesic_lengths(*to_lat_lon(start), *to_lat_lon(state[0]))
    np.testing.assert_allclose(actual, lengths, rtol=0, atol=1e-9)


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(points, points, points)
def test_distance_is_a_metric(a, b, c):
    assert 0 <= between(a, b) == between(b, a) <= 20003.9314587
    assert between(a, c) <= between(a, b) + between(b, c) + 1e-9


def test_great_circle_matches_geodesic_within_tolerance(spark):
    random_segments = np.random.default_rng(2).uniform(-1, 1, (500, 4)) * [
        90,
        400,
        90,
        400,
    ]
    segments = [
        *random_segments.tolist(),
        *(case[:4] for case in KNOWN_KM),
        (0, 0, 0.001, 0),
    ]
    assert compute_distances(spark, segments, great_circle_km) == pytest.approx(
        compute_distances(spark, segments), rel=0.006
    )


def test_wrap_longitude_changes_only_out_of_range_values(spark):
    expected = [
        (-540, -180),
        (-180.5, 179.5),
        (-180, -180),
        (-0.07, -0.07),
        (180, -180),
        (725, 5),
    ]
    df = make_df(spark, "x DOUBLE", [(x,) for x, _ in expected])
    assert rows(df.select("x", wrap_longitude(col("x")))) == expected


@pytest.mark.parametrize("centre", [(46.3, 0.0), (0.0, 180.0), (89.995, 0.0)])
def test_stations_within_matches_brute_force(spark, centre):
    spread = 0.02, min(180, 0.02 / math.cos(math.radians(centre[0])))
    coordinates = centre + np.random.default_rng(3).uniform(-1, 1, (80, 2)) * spread
    stations = [
        (n, min(90.0, lat), lon) for n, (lat, lon) in enumerate(coordinates.tolist())
    ]
    stations_df = make_df(
        spark, "station_id BIGINT, latitude DOUBLE, longitude DOUBLE", stations
    )
    nearby_df = stations_within(stations_df, stations_df, 1.0).drop(
        "latitude", "longitude"
    )
    pairwise_distances = {
        (a[0], b[0]): between(a[1:], b[1:]) for a in stations for b in stations
    }
    expected = {pair: km for pair, km in pairwise_distances.items() if km <= 1}
    assert len(stations) < len(expected) < len(pairwise_distances)
    assert {(a, b): km for a, b, km in rows(nearby_df)} == pytest.approx(
        expected, rel=0, abs=2e-11
    )
