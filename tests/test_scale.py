"""Scalability tests: physical plan shape and fallback strategies for large or skewed data."""

import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, zeroifnull

from spokewise.functions.geodesic import EQUATORIAL_RADIUS_KM
from spokewise.jobs import all_jobs
from spokewise.operators import timelines
from spokewise.operators.as_of import History
from spokewise.operators.timelines import (
    find_runs,
    with_next,
    with_previous,
    with_running_sum,
)
from spokewise.plans import demand, dockless, feed, fleet, quality, steps, upkeep
from spokewise.sources import tables
from spokewise.sql_specs import load_sql_spec
from tests.support import (
    assert_same_table,
    final_plan,
    query_duckdb,
    rows,
    shuffled_columns,
)


@pytest.fixture(scope="module")
def hot_events(spark):
    """Skewed events over many hours, with varied run lengths and a third of the rows on one key."""
    return spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 700) AS key",
        "timestamp_seconds(id * 13) AS at",
        "nullif(CAST(pow(id, 0.75) / (1 + id DIV 9000 * 40) AS BIGINT) % 3, 0) AS value",
    )


def test_count_report_reads_two_columns_and_shuffles_once(spark, sample_dir):
    plan = final_plan(steps.count_report_lines(spark, sample_dir))
    assert "ReadSchema: struct<start_station_id:bigint,end_station_id:bigint>" in plan
    assert (
        "PushedFilters: [IsNotNull(start_station_id), IsNotNull(end_station_id)]"
        in plan
    )
    assert plan.count("Exchange hashpartitioning") == plan.count("partial_count") == 1
    assert "Python" not in plan


def test_distance_report_aggregates_before_udf_and_reuses_broadcast(spark, sample_dir):
    plan = final_plan(steps.distance_report_lines(spark, sample_dir))
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("ReusedExchange") == 1
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate")


@pytest.mark.parametrize(
    "name",
    [
        "approx_distinct_usage",
        "approx_heavy_routes",
        "bike_mileage",
        "bike_relocations",
        "demand_anomalies",
        "distance_refresh_after_moves",
        "enriched_ride_table",
        "gravity_model",
        "implausible_rides",
        "lost_demand",
        "monthly_route_change",
        "pair_distances_as_of",
        "passed_over_bikes",
        "report_preview",
        "station_change_effects",
        "station_demand_forecast",
        "station_flow_balance",
        "top_routes",
        "unridden_neighbour_pairs",
    ],
)
def test_job_scans_rides_once_without_cross_joins(
    spark, sample_dir, written_plans, name
):
    result = all_jobs()[name](spark, sample_dir)
    plans = [*written_plans, final_plan(result)]
    assert (
        sum(len(re.findall(r"FileScan .*rides\.parquet", plan)) for plan in plans) == 1
    )
    for plan in plans:
        assert plan.count("ArrowEvalPython") <= 1
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
        )


def test_backfill_scans_rides_once_per_load(spark, sample_dir, written_plans):
    upkeep.daily_pair_backfill(spark, sample_dir)
    assert (
        sum(
            len(re.findall(r"FileScan .*rides\.parquet", plan))
            for plan in written_plans
        )
        == 2
    )
    assert "rides.parquet" not in written_plans[-1]


def test_payload_is_parsed_once(spark, sample_dir):
    ids = (
        steps.checked_export_ids(spark, sample_dir)
        .dropna()
        .filter("start_station_id > 0")
    )
    assert final_plan(ids).count("from_json") == 1


def test_duplicate_rentals_are_dropped_before_shuffle(spark, sample_dir):
    plan = final_plan(quality.repeated_rental_impact(spark, sample_dir))
    assert (
        re.search(r"WindowGroupLimit .* 1, Partial", plan)
        and "station_name" not in plan
    )


def test_monthly_load_filter_is_pushed_down(spark, sample_dir):
    _, load, *_ = upkeep.split_into_monthly_loads(
        tables.read_rides(spark, sample_dir)
    ).values()
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at", final_plan(load)
    )


def test_tracks_are_partially_aggregated_before_single_shuffle(spark, sample_dir):
    plan = final_plan(dockless.track_detours(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_sum")


def test_long_track_is_not_truncated(spark):
    point_expr = "named_struct('latitude', 0D, 'longitude', n / 1e5)"
    track_expr = f"transform(sequence(id, 200000), n -> {point_expr}) AS track"
    actual = dockless.compute_detours(
        spark.range(1).selectExpr("id AS trip_id", track_expr)
    )
    two_degrees_km = EQUATORIAL_RADIUS_KM * math.radians(2)
    assert rows(actual) == [
        pytest.approx((0, 200_001, two_degrees_km, two_degrees_km, 1))
    ]


def test_station_join_falls_back_to_shuffle_without_broadcast(
    spark, awkward_dir, without_broadcasts
):
    result = fleet.bike_mileage(spark, awkward_dir)
    assert "Broadcast" not in final_plan(result)
    assert_same_table(
        result.toArrow(), query_duckdb(awkward_dir, load_sql_spec("bike_mileage"))
    )


def test_as_of_join_gives_same_distances_without_broadcast(
    spark, awkward_dir, without_broadcasts
):
    result = feed.pair_distances_as_of(spark, awkward_dir)
    assert "Broadcast" not in final_plan(result)
    assert_same_table(
        result.toArrow(),
        query_duckdb(awkward_dir, load_sql_spec("pair_distances_as_of")),
    )


def test_history_buckets_stay_small_for_hot_key_with_outlier_date(spark):
    periods = spark.range(5_000).selectExpr(
        "1 AS key",
        "id AS period",
        "timestamp_seconds(if(id = 0, -1e9, id * 60)) AS valid_from",
        "timestamp_seconds(if(id < 4999, id * 60 + 60, NULL)) AS valid_to",
    )
    history = History(periods, "key")
    events = spark.range(0, 400_000, 30).selectExpr(
        "id", "1 AS key", "timestamp_seconds(id) AS at"
    )
    actual = history.attach(events, "key", "at", period="period").select("id", "period")
    assert rows(actual) == [
        (second, min(second // 60, 4_999)) for second in range(0, 400_000, 30)
    ]
    assert (
        history._by_bucket.groupBy("_bucket").count().filter("count > 3").count() <= 2
    )


def test_hourly_bucketed_windows_match_single_window_per_key(hot_events):
    window = Window.partitionBy("key").orderBy("at")
    expected = hot_events.withColumns(
        {
            "previous": lag("value").over(window),
            "total": zeroifnull(F.sum("value").over(window)),
        }
    )
    lead_df = with_next(hot_events, "key", "at", "id", "value", "next")
    assert rows(lead_df) == rows(
        hot_events.withColumn("next", lead("value").over(window))
    )
    lag_df = with_previous(hot_events, "key", "at", "id", "value", "previous")
    assert rows(with_running_sum(lag_df, ["key"], "at", "value", "total")) == rows(
        expected
    )


def test_runs_are_merged_across_hour_boundaries(hot_events):
    expected = []
    for key, at, value in rows(hot_events.select("key", "at", "value")):
        if expected and expected[-1][0] == key:
            if expected[-1][2] == value:
                expected[-1][4] += 1
                continue
            expected[-1][3] = at
        expected.append([key, at, value, None, 1])
    actual = find_runs(hot_events, "key", "at", ["value"])
    assert rows(
        actual.select("key", "began_at", "value", "ended_at", "reading_count")
    ) == [tuple(run) for run in expected]


def test_passed_over_bikes_avoids_exploding_and_reshuffling_wait_endpoints(
    spark, awkward_dir, without_broadcasts
):
    plan = final_plan(fleet.passed_over_bikes(spark, awkward_dir))
    assert not re.search(r"Exchange hashpartitioning\([^)]*\b(at|waiting_from)#", plan)
    assert "Generate" not in plan and plan.count("Exchange hashpartitioning") <= 5


def test_wait_endpoints_share_one_hourly_departure_aggregation(
    spark, awkward_dir, written_plans
):
    result = fleet.passed_over_bikes(spark, awkward_dir)
    plans = "\n".join([*written_plans, final_plan(result)])
    assert plans.count("partial_sum") == 1
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*\b(?:bike_id|start_date)#", plans))
        <= 5
    )
    assert not re.search(r"FileScan parquet \[[^]]*waiting_from#", plans)


def test_running_sum_with_precomputed_offsets_preserves_rows_and_types(hot_events):
    events = hot_events.withColumn("value", (col("value") * 2 - 3).cast("int"))
    offsets = timelines.sums_before_hours(events, ["key"], "at", "value")
    total = zeroifnull(F.sum("value").over(Window.partitionBy("key").orderBy("at")))
    in_even_hour = "unix_seconds(at) DIV 3600 % 2 = 0"
    actual = with_running_sum(
        events.filter(in_even_hour), ["key"], "at", "value", "total", offsets
    )
    expected = events.withColumn("total", total).filter(in_even_hour)
    assert actual.dtypes == expected.dtypes and rows(actual) == rows(expected)


def test_passed_over_bikes_matches_sql_spec_with_hot_keys(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(timelines, "BUSY_KEY_EVENTS", 3)
    actual = fleet.passed_over_bikes(spark, awkward_dir).toArrow()
    assert_same_table(
        actual, query_duckdb(awkward_dir, load_sql_spec("passed_over_bikes"))
    )


def test_with_next_matches_lead_when_hot_keys_are_isolated(hot_events):
    hot_keys = timelines.find_hot_keys(hot_events, "key")
    assert rows(hot_keys) == [(0,)]
    expected = lead("value").over(Window.partitionBy("key").orderBy("at"))
    lead_df = with_next(hot_events, "key", "at", "id", "value", "next", hot_keys)
    assert rows(lead_df) == rows(hot_events.withColumn("next", expected))


def test_stock_need_shuffles_only_keys_and_aggregates(spark, awkward_dir):
    _, sum_cols, change_cols, hourly_cols = shuffled_columns(
        demand.station_stock_need(spark, awkward_dir)
    )
    assert sum_cols == ["station_id", "at", "sum"]
    assert change_cols == ["station_id", "at", "net_change"]
    assert hourly_cols == [*change_cols, "lowest", "topmost"]


def test_bike_relocations_drops_sort_columns_before_cross_hour_shuffle(
    spark, awkward_dir
):
    shuffles = shuffled_columns(fleet.bike_relocations(spark, awkward_dir))
    _, hourly_cols, cross_hour_cols, _ = (
        set(cols) for cols in shuffles if "bike_id" in cols
    )
    assert "_hour" not in hourly_cols
    assert not cross_hour_cols & {"rental_id", "start_date"}


def test_with_previous_handles_ties_nulls_and_pre_epoch_timestamps(spark):
    events = spark.range(600).selectExpr(
        "id",
        "nullif(id % 5, 0) AS key",
        "timestamp_seconds(nullif(id * id % 97, 1) * 1000 - 40000) AS at",
        "nullif(id % 7, 0) AS value",
    )
    expected = lag("value").over(Window.partitionBy("key").orderBy("at", "id"))
    lag_df = with_previous(events, "key", "at", "id", "value", "previous")
    assert rows(lag_df) == rows(events.withColumn("previous", expected))
