"""Tests for model accuracy on held-out rides and for approximate aggregations."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from spokewise.plans import demand, dockless, forecast, patterns, predictions
from spokewise.sources import tables
from tests.support import (
    PAIRS_SCHEMA,
    POINTS_SCHEMA,
    P,
    Q,
    assert_same_table,
    at,
    make_df,
    query_duckdb,
    query_rows,
    make_rides_df,
    rows,
)

TIMED_PAIR_COLUMNS = "start_station_id end_station_id start_date duration"
BEFORE = at("2024-02-29 23:59:59")
AFTER = at("2024-03-01")


def test_duration_model_outperforms_median_baseline(spark, sample_dir):
    eligible_clause = (
        "FROM $measured_rides WHERE duration BETWEEN 60 AND 7200 AND ride_day"
    )
    [(median,)] = query_rows(
        sample_dir, f"SELECT median(duration) {eligible_clause} < '2024-03-01'"
    )
    columns = "rental_id, start_station_id, end_station_id, duration"
    holdout_sql = f"SELECT {columns} {eligible_clause} >= '2024-03-01'"
    result = rows(predictions.ride_duration_model(spark, sample_dir))
    assert [row[:4] for row in result] == query_rows(sample_dir, holdout_sql)
    actual, predicted = np.array([row[3:] for row in result]).T
    assert np.abs(predicted - actual).mean() <= 0.7 * np.abs(median - actual).mean()


def test_duration_model_is_robust_to_busy_station_with_noisy_distances(
    spark, sample_dir
):
    noisy_start_id = when(xxhash64("rental_id") % 3 == 0, 1).otherwise(
        col("start_station_id")
    )
    rides = tables.read_rides(spark, sample_dir).withColumn(
        "start_station_id", noisy_start_id
    )
    predictions_df = predictions.predict_durations(
        rides, tables.read_stations(spark, sample_dir)
    )
    actual, predicted = np.array(
        [row[3:] for row in rows(predictions_df) if row[1] != 1]
    ).T
    assert 0.5 < len(actual) / predictions_df.count() < 0.75
    assert (
        np.abs(predicted - actual).mean()
        <= 0.5 * np.abs(np.median(actual) - actual).mean()
    )


def test_duration_model_uses_only_training_data_and_handles_unseen_stations(spark):
    stations = make_df(spark, POINTS_SCHEMA, [(1, *P), (2, *Q), (3, 0, 0)])
    holdout = [
        (1, 2, AFTER, 60),
        (1, 2, AFTER, 7_200),
        (3, 1, AFTER, 900),
        (1, 2, AFTER, 59),
    ]
    rides = make_rides_df(
        spark, TIMED_PAIR_COLUMNS, [*holdout, (1, 2, BEFORE, 300), (1, 2, None, 5_000)]
    )
    result = rows(predictions.predict_durations(rides, stations))
    assert [(row[0], row[4]) for row in result] == [
        (n, pytest.approx(300)) for n in range(3)
    ]
    assert predictions.predict_durations(
        make_rides_df(spark, TIMED_PAIR_COLUMNS, holdout), stations
    ).isEmpty()


def test_destination_model_outperforms_most_frequent_baseline(spark, sample_dir):
    counts_sql = """
        SELECT start_station_id AS a, end_station_id AS b, count(*) AS n
        FROM $dated_rides WHERE ride_day < '2024-03-01' GROUP BY ALL
    """
    baseline_sql = f"SELECT a, first(b ORDER BY -n, b) FROM ({counts_sql}) GROUP BY a"
    baseline = dict(query_rows(sample_dir, baseline_sql))
    holdout_sql = """
        SELECT rental_id, start_station_id, end_station_id FROM rides
        WHERE start_station_id NOTNULL AND start_date NOTNULL
          AND (end_station_id ISNULL OR start_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00')
    """
    result = rows(predictions.destination_model(spark, sample_dir))
    assert [row[:3] for row in result] == query_rows(sample_dir, holdout_sql)
    assert {row[3] for row in result} <= {
        row[1] for row in query_rows(sample_dir, counts_sql)
    }
    labelled = [row[1:] for row in result if row[2] is not None]
    num_correct = sum(end == predicted for _, end, predicted in labelled)
    assert num_correct > 1.2 * sum(
        end == baseline.get(start) for start, end, _ in labelled
    )


@pytest.mark.parametrize(
    ("long_rides_lately", "expected"), [(3, [3, 2, 2, 6]), (2, [2, 2, 2, 6])]
)
def test_destination_model_uses_duration_only_if_it_improves_accuracy(
    spark, long_rides_lately, expected
):
    january = at("2024-01-01")
    training = 30 * [(1, 2, january, 200)] + 20 * [(1, 3, january, 2_000)]
    training += 2 * [(1, long_rides_lately, BEFORE, 2_000)] + 40 * [
        (5, 6, january, None)
    ]
    holdout = [
        (1, 9, AFTER, 2_100),
        (1, None, BEFORE, 190),
        (1, 9, AFTER, -5),
        (8, 9, AFTER, 2_000),
    ]
    rides = make_rides_df(
        spark,
        TIMED_PAIR_COLUMNS,
        holdout + training + [(None, 2, AFTER, 1), (1, 2, None, 1)],
    )
    assert [row[3] for row in rows(predictions.predict_destinations(rides))] == expected
    assert predictions.predict_destinations(
        make_rides_df(spark, TIMED_PAIR_COLUMNS, holdout)
    ).isEmpty()


def test_forecast_outperforms_weekday_mean_and_seasonal_naive_baselines(
    spark, sample_dir
):
    sql = "SELECT start_station_id, ride_day, count(*) FROM $dated_rides GROUP BY ALL"
    counts = {(station, day): n for station, day, n in query_rows(sample_dir, sql)}
    training_start = forecast.FIRST_TRAINING_DAY
    cutoff = forecast.FIRST_FORECAST_DAY
    training_days = [
        training_start + timedelta(n) for n in range((cutoff - training_start).days)
    ]
    training_stations = sorted(
        {station for station, day in counts if day and training_start <= day < cutoff}
    )
    result = rows(forecast.station_demand_forecast(spark, sample_dir))
    keys = [
        (station, cutoff + timedelta(n))
        for station in training_stations
        for n in range(14)
    ]
    assert [row[:3] for row in result] == [(*key, counts.get(key, 0)) for key in keys]

    histories = [
        [
            counts.get((station, past_day), 0)
            for past_day in training_days
            if (day - past_day).days % 7 == 0
        ]
        for station, day in keys
    ]
    weekday_mean, seasonal_naive = np.array(
        [(np.mean(history), history[-1]) for history in histories]
    ).T
    actual, predicted = np.array([row[2:] for row in result]).T
    errors = [
        ((estimate - actual) ** 2).sum()
        for estimate in (predicted, weekday_mean, seasonal_naive)
    ]
    assert errors[0] == min(errors) and predicted.min() >= 0
    assert predicted.sum() == pytest.approx(weekday_mean.sum(), rel=0.3)


def test_forecast_ignores_rides_outside_training_window(spark, awkward_dir):
    rides = tables.read_rides(spark, awkward_dir)
    training = rides.filter(
        col("start_date").between(at("2023-12-01"), at("2024-03-17"))
    )
    forecast_from_all, forecast_from_training = (
        forecast.forecast_departures(df).drop("actual_rides")
        for df in (rides, training)
    )
    assert rows(forecast_from_all) == rows(forecast_from_training) != []


def test_forecast_is_exact_for_opposite_weekly_seasonality(spark):
    days = [at("2023-12-01") + timedelta(n) for n in range(122)]
    seasonal_rides = [
        (station, 9, day, 60)
        for station in (0, 1)
        for day in days
        for _ in range(10 if (day.weekday() < 5) == station else 2)
    ]
    result = rows(
        forecast.forecast_departures(
            make_rides_df(spark, TIMED_PAIR_COLUMNS, seasonal_rides)
        )
    )
    assert len(result) == 28 and all(
        actual == predicted for *_, actual, predicted in result
    )


def test_outlier_day_does_not_distort_weekly_seasonality(spark):
    regular_rides = [
        (1, 2, at("2023-12-01") + timedelta(n), 60)
        for n in range(108)
        for _ in range(10)
    ]
    outlier_rides = 1_000 * [(1, 2, at("2024-01-10"), 60)]
    result = rows(
        forecast.forecast_departures(
            make_rides_df(spark, TIMED_PAIR_COLUMNS, regular_rides + outlier_rides)
        )
    )
    assert max(row[3] for row in result) < 1.1 * min(row[3] for row in result)


def test_usage_clusters_converge_and_are_deterministic(spark, sample_dir):
    sql = (
        "SELECT start_station_id, hour(started) FROM $dated_rides WHERE started NOTNULL"
    )
    hourly_counts = {}
    for station, hour in query_rows(sample_dir, sql):
        hourly_counts.setdefault(station, np.zeros(24))[hour] += 1
    eligible_counts = {
        station: counts
        for station, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    result = rows(patterns.station_usage_clusters(spark, sample_dir))
    assert [row[:2] for row in result] == [
        (station, eligible_counts[station].sum()) for station in eligible_counts
    ]

    profiles = np.array([counts / counts.sum() for counts in eligible_counts.values()])
    cluster_ids, first_indices, labels = np.unique(
        [row[2] for row in result], True, True
    )
    assert len(cluster_ids) == 4 and [result[n][0] for n in first_indices] == list(
        cluster_ids
    )
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    np.testing.assert_allclose([row[3] for row in result], distances.min(axis=1))

    rerun_df = patterns.cluster_by_hourly_profile(
        tables.read_rides(spark, sample_dir).repartition(5)
    )
    assert rows(rerun_df.drop("centre_distance")) == [row[:3] for row in result]


@pytest.mark.parametrize("rhythms", [0, 1, 3, 5])
def test_one_cluster_per_distinct_profile_up_to_four(spark, rhythms):
    departures = [
        (station, 0, at(f"2024-01-01 {station % rhythms:02}:30"), 60)
        for station in range(3 * rhythms)
        for _ in range(10 + station)
    ]
    result = rows(
        patterns.cluster_by_hourly_profile(
            make_rides_df(spark, TIMED_PAIR_COLUMNS, departures)
        )
    )
    assert len(result) == 3 * rhythms
    assert len({row[2] for row in result}) == min(rhythms, 4)


@pytest.mark.parametrize(
    "rides",
    [
        [(0, 1)],
        [(0, end) for end in range(1, 8) for _ in range(end)],
        [(0, 1), (0, 2), (0, 2), (3, 2), (3, 2), (3, 2), (3, 2), (3, 2)],
    ],
    ids=["one pair", "constant departures", "fewer pairs than coefficients"],
)
def test_gravity_model_returns_nulls_when_rank_deficient(spark, rides):
    stations = make_df(
        spark, POINTS_SCHEMA, [(n, 46 + n * n / 100, 0) for n in range(8)]
    )
    fit = rows(
        patterns.fit_gravity_model(make_df(spark, PAIRS_SCHEMA, rides), stations)
    )
    assert fit == [(len(set(rides)), None, None, None, None, None)]


def test_gravity_model_r_squared_is_null_for_constant_counts(spark):
    stations = make_df(
        spark, POINTS_SCHEMA, [(n, 46 + n * n / 100, 0) for n in range(5)]
    )
    rides = 2 * [(a, b) for a in range(5) for b in range(a)]
    [fit] = rows(
        patterns.fit_gravity_model(make_df(spark, PAIRS_SCHEMA, rides), stations)
    )
    assert fit == pytest.approx((10, np.log(2), 0, 0, 0, None))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT start_station_id, coalesce(ride_month, 'ALL'), count(*),
               count(DISTINCT bike_id), count(DISTINCT end_station_id)
        FROM $dated_rides GROUP BY start_station_id, ROLLUP (ride_month)
    """
    exact = query_rows(data_dir, sql)
    estimated = rows(demand.approx_distinct_usage(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    rides = spark.range(500_000).selectExpr(
        "1L AS start_station_id",
        "2L AS end_station_id",
        "id DIV 2 AS bike_id",
        "timestamp_seconds(id % 3 * 3e6) AS start_date",
    )
    sketches = demand.build_monthly_usage_sketches(rides)
    assert max(len(row.bikes) for row in sketches.collect()) < 10_000
    overall_usage = demand.estimate_usage(sketches.withColumn("ride_month", lit("ALL")))
    assert rows(overall_usage) == [
        (1, "ALL", 500_000, pytest.approx(250_000, rel=0.05), 1)
    ]


def test_approx_daily_dockless_distances_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT make_timestamp(epoch_us(start_date))::DATE AS trip_day, count(*) AS trip_count,
               sum(distance_km) AS total_km, max(distance_km) AS longest_km
        FROM (SELECT DISTINCT trip_id, start_date FROM gps_trips)
        JOIN $trip_distances USING (trip_id)
        WHERE distance_km NOTNULL AND start_date NOTNULL GROUP BY ALL
    """
    estimated = dockless.approx_trip_distances(spark, data_dir).toArrow()
    assert_same_table(estimated, query_duckdb(data_dir, sql), tolerance=0.006)
