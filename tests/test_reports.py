"""Tests for the count and distance reports, from input rows to the published file."""

import json
import math
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.cli import main
from spokewise.functions.text import format_count_line, format_distance_line
from spokewise.jobs import all_jobs
from spokewise.operators.distances import pair_distances
from spokewise.operators.rides import count_by_pair, ride_rejection_reason
from spokewise.plans import reports
from spokewise.plans.quality import find_unmatched_pairs
from spokewise.sources.inputs import Source
from tests.support import (
    P_TO_Q_KM,
    PAIRS_SCHEMA,
    POINTS_SCHEMA,
    P,
    Q,
    make_df,
    collect_lines,
    rows,
)

STATIONS = [(1, *P), (2, *Q)]
RIDES = [(1, 2), (1, 2), (2, 1), (1, 1), (1, 3), (None, 2), (1, None)]
COUNT_LINES = ["1,1,1", "1,2,2", "1,3,1", "2,1,1"]
DISTANCE_LINES = ["1,2,2,1.111425", "2,1,1,0.555713"]


def read_report_lines(output_dir) -> list[str]:
    assert os.listdir(output_dir) == ["results.txt"]
    return sorted((output_dir / "results.txt").read_text().splitlines())


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Create the same data in every input format and return each (rides, stations) location pair."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for name, df in (
        ("r", make_df(spark, PAIRS_SCHEMA, RIDES)),
        ("s", make_df(spark, POINTS_SCHEMA, STATIONS)),
    ):
        reordered_df = df.selectExpr("'other, column' AS extra", *reversed(df.columns))
        reordered_df.createOrReplaceTempView(name)
        for fmt in ("parquet", "orc", "json", "csv"):
            reordered_df.coalesce(1).write.save(
                f"{input_dir}/{name}.{fmt}", fmt, header=True
            )
    paths = {
        fmt: (f"{input_dir}/r.{fmt}", f"{input_dir}/s.{fmt}")
        for fmt in ("parquet", "orc", "json", "csv")
    }
    return {**paths, "table": ("r", "s"), "sql": ("SELECT * FROM r", "SELECT * FROM s")}


def test_counts_include_duplicates_round_trips_and_unknown_stations(spark):
    assert (
        collect_lines(reports.build_count_lines(make_df(spark, PAIRS_SCHEMA, RIDES)))
        == COUNT_LINES
    )


def test_total_distance_is_count_times_unrounded_distance(spark):
    pair = pair_distances(
        make_df(spark, PAIRS_SCHEMA, 3 * [(1, 2)]),
        make_df(spark, POINTS_SCHEMA, STATIONS),
    ).first()
    assert pair.distance_km == pytest.approx(P_TO_Q_KM, abs=1e-11)
    assert pair.total_distance == 3 * pair.distance_km


def test_line_formats(spark):
    schema = f"{PAIRS_SCHEMA}, ride_count BIGINT, total_distance DOUBLE"
    pair_df = make_df(spark, schema, [(1, -2, 5000, 1234.5)])
    assert rows(pair_df.select(format_count_line())) == [("1,-2,5000",)]
    assert rows(pair_df.select(format_distance_line())) == [("1,-2,5000,1234.500000",)]


@pytest.mark.parametrize(
    ("ride", "stations", "line", "reason"),
    [
        ((1, 1), STATIONS, None, None),
        ((1, 9), STATIONS, None, "missing_end"),
        ((8, 9), STATIONS, None, "missing_start"),
        ((1, 2), [], None, "missing_start"),
        ((1, 2), [(1, *P), (2, None, 0)], None, "missing_end"),
        ((1, 2), [(1, *P), (2, 95, 0)], None, "bad_coordinates"),
        ((1, 2), [(1, *P), (2, math.nan, 0)], None, "bad_coordinates"),
        ((0, -1), [(0, *P), (-1, *Q)], "0,-1,1,0.555713", None),
        ((1, 2), [(1, 10, 179.5), (2, 10, 180.5)], "1,2,1,109.639322", None),
        ((1, 2), [(1, 0, 0), (2, 0, 0)], "1,2,1,0.000000", None),
        (
            (1, 2),
            [*STATIONS, (1, 52, -5), (1, -95, 0), (2, *Q)],
            "1,2,1,0.555713",
            None,
        ),
    ],
)
def test_pair_of_distinct_stations_has_distance_line_or_unmatched_reason(
    spark, ride, stations, line, reason
):
    input_dfs = make_df(spark, PAIRS_SCHEMA, [ride]), make_df(
        spark, POINTS_SCHEMA, stations
    )
    assert collect_lines(reports.build_distance_lines(*input_dfs)) == (
        [line] if line else []
    )
    assert rows(find_unmatched_pairs(*input_dfs)) == (
        [(*ride, 1, reason)] if reason else []
    )


ids = st.none() | st.integers(-1, 3)
degrees = st.none() | st.floats() | st.floats(-90, 90)


@settings(deadline=None, derandomize=True, database=None, max_examples=6)
@given(
    rides=st.lists(st.tuples(ids, ids), min_size=30),
    stations=st.lists(st.tuples(ids, degrees, degrees), min_size=15),
)
def test_each_ride_is_counted_once_as_rejected_unmatched_or_matched(
    spark, rides, stations
):
    input_dfs = make_df(spark, PAIRS_SCHEMA, rides), make_df(
        spark, POINTS_SCHEMA, stations
    )
    rejected_df = count_by_pair(
        input_dfs[0].filter(ride_rejection_reason(input_dfs[0]).isNotNull())
    )
    output_dfs = (
        rejected_df,
        find_unmatched_pairs(*input_dfs),
        pair_distances(*input_dfs),
    )
    pair_counts = [(row[:2], row[2]) for df in output_dfs for row in rows(df)]
    assert dict(pair_counts) == Counter(rides) and len(pair_counts) == len(set(rides))


@pytest.mark.parametrize("kind", ["parquet", "orc", "json", "csv", "table", "sql"])
def test_all_input_formats_produce_same_report(spark, inputs, tmp_path, kind):
    rides, stations = (Source(location, kind) for location in inputs[kind])
    reports.run_report(spark, "hard", rides, stations, str(tmp_path))
    assert read_report_lines(tmp_path) == DISTANCE_LINES


def test_json_rides_are_strictly_validated_and_json_stations_are_coerced(
    spark, tmp_path
):
    records = {
        "rides": [
            {"start_station_id": start_id, "end_station_id": 2}
            for start_id in (1, "1", 1.0, True)
        ],
        "stations": [
            {"id": " 1 ", "latitude": str(P[0]), "longitude": P[1]},
            {"id": 2.9, "latitude": Q[0], "longitude": Q[1]},
            {"id": "two", "latitude": 0, "longitude": 0},
        ],
    }
    for name, values in records.items():
        (tmp_path / name).write_text("\n".join([*map(json.dumps, values), "not JSON"]))
    rides, stations = (Source(str(tmp_path / name), "json") for name in records)
    reports.run_report(spark, "hard", rides, stations, str(tmp_path / "out"))
    assert read_report_lines(tmp_path / "out") == ["1,2,1,0.555713"]


def test_count_task_does_not_read_stations(spark, inputs, tmp_path):
    rides = Source(inputs["parquet"][0])
    missing_source = Source(str(tmp_path / "absent"))
    reports.run_report(spark, "easy", rides, missing_source, str(tmp_path))
    assert read_report_lines(tmp_path) == COUNT_LINES


@pytest.mark.parametrize("task", [None, "other", "hard"])
def test_task_error_writes_no_output(spark, inputs, tmp_path, task):
    with pytest.raises(reports.TaskError):
        reports.run_report(
            spark, task, Source(inputs["parquet"][0]), None, str(tmp_path / "out")
        )
    assert os.listdir(tmp_path) == []


def test_cli_overwrites_report_and_prints_preview(inputs, tmp_path, capsys):
    rides, stations = inputs["parquet"]
    common_args = ["--rides", rides, "--output", str(tmp_path)]
    main(["report", "--task", "easy", *common_args])
    assert (
        read_report_lines(tmp_path)
        == capsys.readouterr().out.splitlines()[1:]
        == COUNT_LINES
    )
    main(["report", "--task", "hard", "--stations", stations, *common_args])
    for invalid_args in (["--task", "other"], ["--task", "hard"], []):
        with pytest.raises(SystemExit, match="2"):
            main(["report", *invalid_args, *common_args])
    assert read_report_lines(tmp_path) == DISTANCE_LINES


def test_cli_lists_and_runs_jobs(spark, awkward_dir, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    main(
        [
            "run",
            "pair_counts",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "table"),
        ]
    )
    main(
        [
            "run",
            "ride_count_report",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "text"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "table")).count() == len(
        read_report_lines(tmp_path / "text")
    )


def test_custom_queries_overwrite_distance_table(spark, awkward_dir, inputs, tmp_path):
    initial_df = reports.pair_distance_table(
        spark, awkward_dir, str(tmp_path), table="chosen"
    )
    assert initial_df.count() > 2
    reports.pair_distance_table(
        spark, awkward_dir, str(tmp_path), *inputs["sql"], table="chosen"
    )
    assert (
        collect_lines(spark.table("chosen").select(format_distance_line()))
        == DISTANCE_LINES
    )


def test_rejects_csv_files_with_mismatched_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("start_station_id,end_station_id\n1,2\n1,2\n")
    (tmp_path / "b.csv").write_text("end_station_id,start_station_id\n2,1\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        Source(str(tmp_path), "csv").rides(spark).collect()
