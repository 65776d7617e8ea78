"""Test the analyses on small datasets against manually calculated results."""

import math
from datetime import date, timedelta

import pytest

from spokewise import schemas
from spokewise.plans import (
    demand,
    dockless,
    feed,
    fleet,
    network,
    openings,
    quality,
    routes,
    totals,
    upkeep,
)
from tests.support import (
    P_TO_Q_KM,
    PAIRS_SCHEMA,
    POINTS_SCHEMA,
    P,
    Q,
    at,
    make_df,
    make_rides_df,
    rows,
)

DATED_PAIR_COLUMNS = "start_station_id end_station_id start_date"


def january_timestamp(day: int, time: str = "12:00"):
    return at(f"2024-01-{day:02} {time}")


def km(ride_count: float = 1):
    return pytest.approx(ride_count * P_TO_Q_KM)


@pytest.fixture
def two_stations(spark):
    return make_df(spark, POINTS_SCHEMA, [(1, *P), (2, *Q)])


def test_demand_anomalies_detect_closure_on_day_without_records(spark):
    arrivals = [
        (1, end, january_timestamp(day))
        for end in range(1, 7)
        for day in range(1, 7)
        for _ in range(24)
    ]
    filtered_arrivals = [
        ride for ride in arrivals if ride[1:] != (2, january_timestamp(3))
    ]
    result_df = demand.find_demand_anomalies(
        make_rides_df(spark, DATED_PAIR_COLUMNS, filtered_arrivals)
    )
    expected = 120 * 120 / 840
    [(*closure, baseline, score)] = rows(result_df)
    assert closure == [2, date(2024, 1, 3), 0]
    assert (baseline, score) == pytest.approx(
        (expected, -expected / math.sqrt(expected + 1))
    )


def test_peak_concurrency_includes_overnight_rentals_and_treats_end_as_exclusive(spark):
    rentals = [
        (january_timestamp(1, "23:00"), january_timestamp(4)),
        (january_timestamp(3, "08:00"), january_timestamp(3, "09:00")),
        (january_timestamp(3, "09:00"), january_timestamp(3, "10:00")),
        (january_timestamp(3, "09:30"), january_timestamp(3, "09:30")),
    ]
    assert rows(
        fleet.find_daily_peak_concurrency(
            make_rides_df(spark, "start_date end_date", rentals)
        )
    ) == [
        (date(2024, 1, 1), 1, 1, january_timestamp(1, "23:00")),
        (date(2024, 1, 3), 2, 2, january_timestamp(3, "08:00")),
    ]


def test_simultaneous_departure_and_arrival_require_no_stock(spark):
    departures = [
        (1, None, january_timestamp(1, time), None) for time in ("07:00", "08:00")
    ]
    arrivals = [
        (None, 1, None, january_timestamp(1, time))
        for time in ("08:00", "17:00", "17:30", "18:00")
    ]
    rides_df = make_rides_df(
        spark, f"{DATED_PAIR_COLUMNS} end_date", departures + arrivals
    )
    assert rows(demand.compute_stock_requirements(rides_df)) == [
        (1, date(2024, 1, 1), 1, 2, 2)
    ]


def test_stock_requirements_deduplicate_rentals_and_skip_incomplete_endpoints(spark):
    rentals = [
        (1, 1, 2, january_timestamp(1, "23:50"), january_timestamp(2, "00:00")),
        (1, 1, 2, january_timestamp(1, "23:50"), january_timestamp(2, "00:00")),
        (2, 2, None, january_timestamp(2, "00:30"), january_timestamp(2, "01:00")),
        (3, 2, 1, january_timestamp(2, "05:00"), None),
        (4, 3, 1, None, january_timestamp(2, "00:00")),
        (4, 3, 2, None, january_timestamp(2, "00:00")),
        (5, None, None, None, None),
    ]
    columns = f"rental_id {DATED_PAIR_COLUMNS} end_date"
    assert rows(
        demand.compute_stock_requirements(make_rides_df(spark, columns, rentals))
    ) == [
        (1, date(2024, 1, 1), 1, 0, -1),
        (2, date(2024, 1, 2), 0, 2, 0),
    ]
    assert (
        rows(demand.compute_stock_requirements(make_rides_df(spark, columns, []))) == []
    )


def test_van_move_is_not_inferred_after_null_end_station(spark):
    rentals = [
        (5, 1, january_timestamp(1), 7),
        (2, None, january_timestamp(2), 7),
        (3, 4, january_timestamp(3), 7),
        (4, 5, january_timestamp(4), 7),
    ]
    rides_df = make_rides_df(spark, f"{DATED_PAIR_COLUMNS} bike_id", rentals)
    assert rows(fleet.infer_van_moves(rides_df, make_df(spark, POINTS_SCHEMA, []))) == [
        (1, 2, 1, 1, None)
    ]


def test_van_moves_use_deduplicated_valid_rentals_within_and_across_hours(spark):
    rentals = [
        (9, 1, 2, january_timestamp(1, "07:59"), 7),
        (3, 5, 6, january_timestamp(1, "08:00"), 7),
        (2, 3, 4, january_timestamp(1, "08:00"), 7),
        (2, 3, 4, january_timestamp(1, "08:00"), 7),
        (4, 6, 1, january_timestamp(1, "08:30"), 7),
        (4, 6, 2, january_timestamp(1, "08:30"), 7),
        (1, 3, 1, january_timestamp(2), 7),
        (5, None, 1, january_timestamp(3), 7),
        (6, 8, 9, None, 7),
        (7, 8, 9, january_timestamp(1), None),
        (8, 8, 9, january_timestamp(2), None),
    ]
    columns = f"rental_id {DATED_PAIR_COLUMNS} bike_id"
    stations_df = make_df(spark, POINTS_SCHEMA, [])
    result_df = fleet.infer_van_moves(
        make_rides_df(spark, columns, rentals), stations_df
    )
    assert rows(result_df) == [(2, 3, 2, 1, None), (4, 5, 1, 1, None)]
    assert (
        rows(fleet.infer_van_moves(make_rides_df(spark, columns, []), stations_df))
        == []
    )


def test_monthly_changes_include_new_and_dropped_routes_but_skip_months_after_gap(
    spark,
):
    rentals = [
        (1, 2, january_timestamp(5)),
        (1, 2, january_timestamp(6)),
        (3, 4, at("2024-02-01")),
        (5, 6, at("2024-04-01")),
    ]
    assert rows(
        routes.rank_monthly_changes(make_rides_df(spark, DATED_PAIR_COLUMNS, rentals))
    ) == [
        ("2024-02", 1, 1, 2, 0, 2, -2),
        ("2024-02", 2, 3, 4, 1, 0, 1),
    ]


def test_location_history_starts_new_interval_when_station_moves_back(spark):
    latitudes = {1: "1.50", 2: "1.5", 3: "2", 4: "n/a", 5: "15e-1"}
    readings = [
        (
            day,
            "7",
            latitude,
            "0",
            "",
            1,
            1,
            january_timestamp(day),
            january_timestamp(9),
        )
        for day, latitude in latitudes.items()
    ]
    assert rows(
        feed.build_location_history(make_df(spark, schemas.STATION_FEED, readings))
    ) == [
        (7, january_timestamp(1), january_timestamp(3), 1.5, 0),
        (7, january_timestamp(3), january_timestamp(5), 2, 0),
        (7, january_timestamp(5), None, 1.5, 0),
    ]


def test_outage_spans_feed_gaps_and_invalid_readings(spark):
    counts_by_day = {1: (0, 9), 8: (-1, 9), 20: (0, 9), 21: (4, 5), 22: (0, 0)}
    readings = [
        (day, "7", "", "", "", *counts, january_timestamp(day), january_timestamp(30))
        for day, counts in counts_by_day.items()
    ]
    assert rows(feed.find_outages(make_df(spark, schemas.STATION_FEED, readings))) == [
        (7, january_timestamp(1), january_timestamp(21), "empty", 2),
        (7, january_timestamp(22), None, "offline", 1),
    ]


def test_trip_snapping_breaks_distance_ties_by_lowest_station_id(spark):
    stations_df = make_df(
        spark, POINTS_SCHEMA, [(9, 0, 0.001), (8, 0, -0.001), (6, *P), (5, *P)]
    )
    trips_df = make_df(
        spark, schemas.GPS_TRIPS, [(1, 0, 0, *P), (1, 0, 0, *P), (2, *P, *Q)]
    )
    assert rows(
        dockless.count_snapped_trips(trips_df, stations_df).drop("total_distance")
    ) == [(8, 5, 1)]


def test_rentals_at_plausibility_thresholds_are_not_flagged(spark, two_stations):
    seconds_at_40_kmh = P_TO_Q_KM / 40 * 3600
    cases = [
        (1, 60, 120, None),
        (1, 60, 121, "duration_mismatch"),
        (1, 59.999999, None, "false_start"),
        (2, 86_400, None, None),
        (2, 86_400.000001, None, "too_long"),
        (2, seconds_at_40_kmh + 1e-6, None, None),
        (2, seconds_at_40_kmh - 1e-6, None, "too_fast"),
        (9, 0, None, None),
        (9, -1e-6, None, "ends_before_start"),
    ]
    rentals = [
        (
            1,
            end,
            january_timestamp(1),
            january_timestamp(1) + timedelta(seconds=elapsed),
            duration,
        )
        for end, elapsed, duration, _ in cases
    ]
    rides_df = make_rides_df(spark, f"{DATED_PAIR_COLUMNS} end_date duration", rentals)
    expected = [
        (rental_id, case[-1]) for rental_id, case in enumerate(cases) if case[-1]
    ]
    assert rows(quality.flag_implausible_rentals(rides_df, two_stations)) == expected


def test_enrichment_breaks_load_time_ties_by_greatest_record(spark, two_stations):
    versions = [
        (7, 1, None, january_timestamp(1), 100),
        (7, 1, 2, at("2024-01-31 23:59:59"), 1_800),
        (8, 1, 1, None, 0),
        (9, 9, 9, january_timestamp(1), 60),
        (10, 1, 2, january_timestamp(1), 60),
        (10, 2, None, january_timestamp(1), 60),
    ]
    rides_df = make_rides_df(
        spark, f"rental_id {DATED_PAIR_COLUMNS} duration", versions
    )
    assert [
        (row[0], *row[-3:])
        for row in rows(upkeep.enrich_rentals(rides_df, two_stations))
    ] == [
        (7, "2024-01", km(), km(2)),
        (8, "unknown", 0, None),
        (9, "2024-01", None, None),
    ]


def test_cumulative_mileage_is_unchanged_in_month_without_known_distances(
    spark, two_stations
):
    rentals = [
        (1, 2, january_timestamp(1), 5),
        (1, 1, january_timestamp(2), 5),
        (1, 9, at("2024-02-01"), 5),
    ]
    rentals += [
        (2, 1, at("2024-04-01"), 5),
        (1, 2, None, 5),
        (1, 2, january_timestamp(1), None),
    ]
    rides_df = make_rides_df(spark, f"{DATED_PAIR_COLUMNS} bike_id", rentals)
    assert rows(fleet.compute_bike_mileage(rides_df, two_stations)) == [
        (5, "2024-01", 2, 2, km(), km()),
        (5, "2024-02", 1, 0, 0, km()),
        (5, "2024-04", 1, 1, km(), km(2)),
    ]


def make_feed_df(spark, columns, values):
    records = (
        dict(zip(columns.split(), row), reading_id=i) for i, row in enumerate(values)
    )
    return make_df(spark, schemas.STATION_FEED, records)


def test_as_of_join_uses_new_location_at_relocation_timestamp(spark):
    locations = [
        (1, P, january_timestamp(1)),
        (2, P, january_timestamp(2)),
        (2, (0, 0), january_timestamp(4)),
        (2, Q, january_timestamp(4)),
    ]
    readings = [
        (str(station_id), *map(str, point), reported_at)
        for station_id, point, reported_at in locations
    ]
    start_times = [
        january_timestamp(1),
        january_timestamp(2),
        january_timestamp(4, "11:59:59.999999"),
        january_timestamp(4),
        at("2030-01-01"),
        None,
    ]
    result_df = feed.compute_pair_distances_as_of(
        make_rides_df(
            spark, DATED_PAIR_COLUMNS, [(1, 2, start) for start in start_times]
        ),
        make_feed_df(spark, "id latitude longitude reported_at", readings),
    )
    assert rows(result_df) == [(1, 2, 4, km(2))]


def test_cube_distinguishes_model_named_all_from_subtotal(spark, two_stations):
    rentals = [
        (1, 2, january_timestamp(7, "23:59:59"), " ALL "),
        (2, 1, january_timestamp(6, "00:00"), " "),
        (1, 1, january_timestamp(6), "x"),
    ]
    cube_df = totals.build_cube(
        make_rides_df(spark, f"{DATED_PAIR_COLUMNS} bike_model", rentals), two_stations
    )
    assert rows(cube_df) == [
        (month, day_type, model, count, km(count))
        for month in ("2024-01", "ALL")
        for day_type in ("ALL", "weekend")
        for model, count in (("ALL", 2), ("all", 1), ("unknown", 1))
    ]


def test_zones_floor_negative_coordinates_and_wrap_at_antimeridian(spark):
    stations_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(1, -0.001, -0.001), (2, -0.002, -0.002), (3, 0.0, 180.0)],
    )
    flows_df = totals.aggregate_by_zone(
        make_df(spark, PAIRS_SCHEMA, [(1, 2), (2, 1), (2, 1), (1, 3)]), stations_df
    )
    assert [row[:-1] for row in rows(flows_df)] == [
        (-1, -1, -1, -1, 2, 3),
        (-1, -1, 0, -18_000, 1, 1),
    ]


def test_rolling_average_uses_seven_calendar_day_window(spark, two_stations):
    rides_df = make_rides_df(
        spark,
        DATED_PAIR_COLUMNS,
        [(1, 2, january_timestamp(day)) for day in (1, 1, 7, 8)],
    )
    assert rows(totals.aggregate_by_day(rides_df, two_stations)) == [
        (date(2024, 1, 1), 2, km(2), km(2 / 7), km(2)),
        (date(2024, 1, 7), 1, km(), km(3 / 7), km(3)),
        (date(2024, 1, 8), 1, km(), km(2 / 7), km(4)),
    ]


def test_travel_time_percentiles_use_nearest_rank_without_interpolation(
    spark, two_stations
):
    rentals = [(1, 2, 360 * n) for n in range(11)] + [(1, 9, n) for n in range(1, 12)]
    rides_df = make_rides_df(spark, "start_station_id end_station_id duration", rentals)
    expected = [(1, 2, 10, 1_800, 3_240, km(2)), (1, 9, 11, 6, 10, None)]
    assert rows(routes.compute_travel_times(rides_df, two_stations)) == expected


def test_hotspots_merge_diagonal_dense_cells_and_deduplicate_trips(spark):
    end_points = 3 * [(-0.0005, -0.0005), (0.0005, 0.0005), (0.0025, 0.0005)] + 2 * [
        (0.0015, 0.0005)
    ]
    trips = [
        {"trip_id": i, "end_latitude": lat, "end_longitude": lon}
        for i, (lat, lon) in enumerate(end_points)
    ]
    result_df = dockless.find_hotspots(
        make_df(spark, schemas.GPS_TRIPS, [*trips, trips[-1]])
    )
    assert rows(result_df) == [(-1, -1, 2, 6), (2, 0, 1, 3)]


def test_station_group_excludes_fourth_tied_neighbour(spark):
    rides_df = make_df(
        spark, PAIRS_SCHEMA, [(9, 1), (2, 9), (9, 3), (9, 4), (4, 4), (5, None)]
    )
    expected = [(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1), (9, 1, 4)]
    assert rows(network.group_stations(rides_df)) == expected


def test_balancing_allocates_departures_in_proportion_to_arrival_targets(spark):
    rides_df = make_df(
        spark, PAIRS_SCHEMA, [(1, 2), (1, 3), *6 * [(1, None)], *2 * [(None, 3)]]
    )
    expected = [(1, 2, 1, pytest.approx(2)), (1, 3, 1, pytest.approx(6))]
    assert rows(network.balance_pair_counts(rides_df)) == expected


def test_lost_ride_estimate_uses_in_stock_departure_rate_for_same_hour(spark):
    bike_counts = [
        ("08:30", 0),
        ("08:30", 4),
        ("09:15", 0),
        ("09:30", -1),
        ("11:00", 3),
    ]
    start_times = ["08:29", "08:30", "09:00", "09:14:59", "09:15", "11:00"]
    result_df = feed.estimate_lost_rides(
        make_rides_df(
            spark,
            DATED_PAIR_COLUMNS,
            [(7, None, january_timestamp(1, time)) for time in start_times],
        ),
        make_feed_df(
            spark,
            "id reported_at bikes_count",
            [("007", january_timestamp(1, time), count) for time, count in bike_counts],
        ),
    )
    assert rows(result_df) == [
        (7, 8, 0.5, 0, 1, 0),
        (7, 9, 0.25, 0.75, 2, 6),
        (7, 10, 0, 1, 0, None),
    ]


def test_opening_that_only_cannibalises_neighbour_demand_has_no_lift(spark):
    stations = [
        (1, 0.0, date(2024, 1, 15)),
        (2, 0.004, None),
        (3, 0.005, date(2020, 1, 1)),
    ]
    station_records = [
        {
            "id": station_id,
            "latitude": lat,
            "longitude": 0.0,
            "install_date": install_date,
        }
        for station_id, lat, install_date in stations
    ]
    ride_days = {1: [15, 28, 28, 29], 2: [1, 14, 20], 3: [14, 15], 99: [20]}
    rides_df = make_rides_df(
        spark,
        DATED_PAIR_COLUMNS,
        [
            (station_id, 1, january_timestamp(day))
            for station_id in ride_days
            for day in ride_days[station_id]
        ],
    )
    result_df = openings.compute_change_effects(
        rides_df, make_df(spark, schemas.STATIONS, station_records)
    )
    assert rows(result_df) == [(1, "opened", date(2024, 1, 15), 0, 3, 2, 1, 2.0, 1.0)]


def test_bike_skips_count_only_strictly_within_idle_interval_at_same_station(spark):
    closed_idle_rentals = [
        (9, 1, january_timestamp(1), january_timestamp(2), 5),
        (1, 2, january_timestamp(5), january_timestamp(6), 5),
        (3, None, january_timestamp(20), january_timestamp(21), 5),
    ]
    open_idle_rentals = [(9, 2, january_timestamp(1), january_timestamp(8), 6)]
    other_departures = [
        (1, None, january_timestamp(day), None, 7) for day in (2, 3, 4, 5)
    ]
    other_departures += [
        (2, None, january_timestamp(day), None, 7) for day in (7, 8, 30)
    ]
    rides_df = make_rides_df(
        spark,
        f"{DATED_PAIR_COLUMNS} end_date bike_id",
        closed_idle_rentals + open_idle_rentals + other_departures,
    )
    expected = [
        (5, 0, 1, january_timestamp(2), january_timestamp(5), 2),
        (6, 3, 2, january_timestamp(8), None, 1),
    ]
    assert rows(fleet.find_skipped_bikes(rides_df)) == expected


def test_malformed_rentals_count_as_skips_only_if_latest_version_has_valid_departure(
    spark,
):
    docked_at = january_timestamp(2, "07:59:59.999999")
    idle_bike_rentals = 2 * [(1, None, 1, january_timestamp(1), docked_at, 5)]
    counted_rentals = [
        (2, 1, None, january_timestamp(2, "08:00"), None, 6),
        (2, 1, None, january_timestamp(2, "08:00"), None, 6),
        (3, 1, 1, january_timestamp(3), at("1970-01-01"), 7),
        (4, 1, 1, january_timestamp(4), None, 8),
    ]
    excluded_rentals = [
        (5, 1, None, docked_at, None, 9),
        (6, 1, 1, january_timestamp(3), january_timestamp(3), None),
        (7, 1, 1, None, january_timestamp(3), 10),
        (8, None, None, january_timestamp(3), january_timestamp(3), 11),
        (9, 1, None, january_timestamp(3), None, 12),
        (9, 2, None, january_timestamp(3), None, 12),
    ]
    columns = f"rental_id {DATED_PAIR_COLUMNS} end_date bike_id"
    rides_df = make_rides_df(
        spark, columns, idle_bike_rentals + counted_rentals + excluded_rentals
    )
    assert rows(fleet.find_skipped_bikes(rides_df)) == [(5, 1, 1, docked_at, None, 3)]
    assert rows(fleet.find_skipped_bikes(make_rides_df(spark, columns, []))) == []
