"""Streaming tests for late data, micro-batch boundaries and batch replay after a crash."""

from datetime import timedelta

import pytest

from spokewise import schemas
from spokewise.sources import tables
from spokewise.streaming import exports, pairs, sessions, stations
from spokewise.streaming.home import StreamStorage
from tests.support import P_TO_Q_KM, POINTS_SCHEMA, P, Q, at, make_df, rows

NOON = at("2024-01-31 12:00")
HOUR = timedelta(hours=1)
WEEK = timedelta(weeks=1)
TICK = timedelta(microseconds=1)


class FileStreamInput:
    """A Parquet streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._folder)

    def add(self, *records):
        make_df(self._spark, self._schema, records).coalesce(1).write.parquet(
            self._folder, "append"
        )


@pytest.fixture
def home(spark, tmp_path):
    return StreamStorage(spark, str(tmp_path / "home"))


@pytest.fixture
def rides(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "rides", schemas.RIDES)


@pytest.fixture
def records(spark, tmp_path):
    return FileStreamInput(spark, tmp_path / "records", schemas.RIDE_EXPORTS)


def run(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def run_and_replay_batch(writer, tmp_path):
    """Run a batch, delete its commit log entry to simulate a crash, and replay it."""
    run(writer)
    commits_dir = tmp_path / "home" / "progress" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for commit_file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        commit_file.unlink(missing_ok=True)
    run(writer)
    assert last_commit.exists()


def ride(start_date, loaded_at=NOON, end=2):
    ids = {"rental_id": 7, "start_station_id": 1, "end_station_id": end, "bike_id": 1}
    return {**ids, "start_date": start_date, "loaded_at": loaded_at}


def make_export_record(line_id, received_at=NOON, end=2):
    return (
        line_id,
        received_at,
        f'{{"rental_id":7,"start_station_id":1,"end_station_id":{end}}}',
    )


def test_counts_and_quarantine_are_idempotent_on_batch_replay(records, home, tmp_path):
    writer = pairs.maintain_pair_counts(records.stream, home)
    records.add(
        make_export_record(1), make_export_record(2, end=1), (3, NOON, "cut off {")
    )
    run(writer)
    records.add(make_export_record(4, NOON - WEEK), make_export_record(5, end="2.0"))
    run_and_replay_batch(writer, tmp_path)
    assert rows(home.table().read()) == [(1, 1, 1, NOON), (1, 2, 2, NOON)]
    quarantined = home.table("quarantine").read().select("line_id", "reason", "payload")
    assert rows(quarantined) == [
        (3, "malformed", "cut off {"),
        (5, "non_integer_id", make_export_record(5, end="2.0")[2]),
    ]


def test_replay_into_same_folder_does_not_double_count(spark, awkward_dir, tmp_path):
    first_run = rows(pairs.stream_pair_counts(spark, awkward_dir, str(tmp_path)))
    assert (
        rows(pairs.stream_pair_counts(spark, awkward_dir, str(tmp_path))) == first_run
    )
    assert StreamStorage(spark, str(tmp_path)).table().applied_loads() == {
        "batches": (2,)
    }


def test_replay_resumes_if_source_grows_and_raises_if_it_shrinks(
    spark, sample_dir, tmp_path
):
    source = tables.read_ride_exports(spark, sample_dir)
    output_dir = str(tmp_path / "home")
    source.filter(source.received_at < NOON).write.parquet(
        tables.path(str(tmp_path), "ride_exports")
    )
    pairs.stream_pair_counts(spark, str(tmp_path), output_dir)
    resumed = pairs.stream_pair_counts(spark, sample_dir, output_dir)
    assert rows(resumed) == rows(pairs.stream_pair_counts(spark, sample_dir))
    with pytest.raises(ValueError, match="have changed"):
        pairs.stream_pair_counts(spark, str(tmp_path), output_dir)


def test_distances_are_updated_after_each_batch(spark, rides, home, tmp_path):
    locations = make_df(spark, POINTS_SCHEMA, [(1, *P), (2, *Q)])
    writer = pairs.maintain_pair_distances(rides.stream, locations, home)
    for total in (1, 2):
        rides.add(ride(NOON), ride(NOON, end=1), ride(NOON, end=9))
        run_and_replay_batch(writer, tmp_path)
        assert rows(home.table().read()) == [
            (1, 2, total, pytest.approx(total * P_TO_Q_KM))
        ]


def test_rides_are_counted_while_station_locations_are_missing(spark, rides, home):
    for locations in ([], [(1, *P), (2, *Q)]):
        rides.add(ride(NOON))
        run(
            pairs.maintain_pair_distances(
                rides.stream, make_df(spark, POINTS_SCHEMA, locations), home
            )
        )
    assert rows(home.table().read()) == [(1, 2, 2, pytest.approx(2 * P_TO_Q_KM))]


def test_late_ride_updates_hourly_departures(rides, home, tmp_path):
    writer = stations.maintain_hourly_departures(rides.stream, home)
    rides.add(ride(NOON, NOON + 2 * HOUR), ride(NOON + 9 * WEEK, NOON + 9 * WEEK))
    run(writer)
    rides.add(ride(NOON + HOUR - TICK, NOON + 52 * WEEK))
    run_and_replay_batch(writer, tmp_path)
    assert rows(home.table().read().drop("month")) == [
        (1, NOON, 2, 1),
        (1, NOON + 9 * WEEK, 1, 0),
    ]


def test_late_ride_merges_sessions_across_month_boundary(rides, home, tmp_path):
    midnight = at("2024-02-01")
    first = midnight - HOUR
    second = midnight + HOUR
    third = midnight + 2 * HOUR + TICK
    writer = sessions.maintain_bike_sessions(rides.stream, home)
    rides.add(ride(first), ride(second), ride(third))
    run(writer)
    assert sessions.read_bike_sessions(home).count() == 3
    rides.add(ride(midnight))
    run_and_replay_batch(writer, tmp_path)
    assert rows(sessions.read_bike_sessions(home)) == [
        (1, first, second, 3),
        (1, third, third, 1),
    ]


def test_session_batches_are_append_only_until_compaction(rides, home):
    writer = sessions.maintain_bike_sessions(rides.stream, home)
    files = set()
    for batch_number, hours in enumerate([0, 2, 3, 1], start=1):
        rides.add(ride(NOON + hours * HOUR))
        run(writer)
        previous_files = files
        files = set(home.table().read().inputFiles())
        assert (previous_files < files) == (batch_number < 4)
    assert rows(home.table().read().drop("month")) == [(1, NOON, NOON + 3 * HOUR, 4)]


def test_older_reading_does_not_overwrite_newer_status(spark, home, tmp_path):
    readings = FileStreamInput(spark, tmp_path / "feed", schemas.STATION_FEED)
    writer = stations.maintain_station_status(readings.stream, home)
    for reading_id, reported_at, expected in [
        (5, NOON, 5),
        (9, NOON - HOUR, 5),
        (6, NOON, 6),
    ]:
        readings.add(
            (reading_id, "1", "0", "0", "Quay", reading_id, 0, reported_at, NOON)
        )
        run(writer)
        assert rows(home.table().read().select("bikes_count")) == [(expected,)]


def test_redelivered_records_are_deduplicated_regardless_of_delay(
    spark, records, home, tmp_path
):
    writer = exports.maintain_unique_rides(records.stream, home)
    records.add(make_export_record(1), make_export_record(2))
    run(writer)
    records.add(make_export_record(3, NOON + 520 * WEEK), make_export_record(4, end=3))
    run_and_replay_batch(writer, tmp_path)
    assert rows(spark.read.parquet(f"{home.path}/rides")) == [(7, 1, 2), (7, 1, 3)]


def test_stream_join_matches_across_batches_in_both_directions(
    records, rides, home, tmp_path
):
    writer = exports.maintain_export_conflicts(records.stream, rides.stream, home)
    rides.add(
        ride(NOON, NOON - WEEK - TICK), ride(NOON, NOON - WEEK), ride(NOON, NOON - WEEK)
    )
    run(writer)
    records.add(
        make_export_record(1),
        make_export_record(2, end=3),
        make_export_record(3, NOON + 9 * WEEK),
    )
    run(writer)
    assert rows(exports.read_export_conflicts(home)) == [(1, 7, 2, 0), (2, 7, 2, 2)]
    rides.add(ride(NOON, NOON + WEEK, end=None), ride(NOON, NOON + WEEK + TICK))
    run_and_replay_batch(writer, tmp_path)
    assert rows(exports.read_export_conflicts(home)) == [(1, 7, 3, 1), (2, 7, 3, 3)]


def test_unmatched_ride_or_empty_batch_leaves_counts_unchanged(records, rides, home):
    writer = exports.maintain_export_conflicts(records.stream, rides.stream, home)
    records.add(make_export_record(1), make_export_record(2))
    for batch in ([ride(NOON)], [ride(NOON) | {"rental_id": 8}], []):
        rides.add(*batch)
        run(writer)
        assert rows(home.table("counts").read()) == [(1, 7, 1, 0), (2, 7, 1, 0)]
