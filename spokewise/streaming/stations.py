"""Streaming jobs for each station's hourly departures and current status."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from spokewise.functions import utc
from spokewise.operators.merging import add_up, keep_greatest
from spokewise.operators.rides import dated_rides
from spokewise.operators.stations import LOCATION, READING_ORDER, latest_readings
from spokewise.schemas import PAIR, START
from spokewise.sources import tables
from spokewise.sources.stored_table import Load
from spokewise.streaming.home import StreamStorage
from spokewise.streaming.replay import Replay, run_replays
from spokewise.workspace import new_scratch_path

LATE_AFTER_SECONDS = 2 * utc.SECONDS_PER_HOUR
STATUS = (
    "station_id",
    "reported_at",
    *LOCATION,
    "station_name",
    "bikes_count",
    "empty_docks",
)


def stream_station_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count departures per station and event-time hour from a stream with late-arriving rides."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-station-hours")
    )
    rides_df = tables.read_rides(spark, data_dir).select(
        *PAIR, "start_date", "loaded_at"
    )
    replay = Replay(rides_df, "loaded_at", storage.inbox("rides"))
    run_replays(maintain_hourly_departures(replay.stream, storage), replay)
    return storage.table().read().drop("month")


def maintain_hourly_departures(
    rides_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Merge each micro-batch into hourly counts by ride start time, however late the rides are.

    Hourly windows are never finalised, so counts are stored in the table to avoid unbounded
    streaming state. Each batch rewrites only the affected month partitions.
    """
    table = storage.table(partition_by="month")
    is_late = utc.seconds_between("start_date", "loaded_at") > LATE_AFTER_SECONDS

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        hourly_df = (
            batch_df.groupBy(START, utc.hour_start("start_date").alias("hour_start"))
            .agg(count("*").alias("departures"), count_if(is_late).alias("late_rides"))
            .withColumn("month", utc.month("hour_start"))
        )
        table.merge(
            hourly_df, partial(add_up, keys=[START, "hour_start", "month"]), load
        )

    return storage.for_each_load(dated_rides(rides_df), process_batch)


def stream_station_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each station's current location and availability from the raw station feed."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-station-status")
    )
    replay = Replay(
        tables.read_station_feed(spark, data_dir), "received_at", storage.inbox("feed")
    )
    run_replays(maintain_station_status(replay.stream, storage), replay)
    return storage.table().read().select(*STATUS)


def maintain_station_status(
    feed_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Upsert each station's latest valid reading, ignoring older readings that arrive late."""
    table = storage.table()

    def process_batch(batch_df: DataFrame, _: Load) -> None:
        latest_df = latest_readings(batch_df).select(*STATUS, "reading_id")
        table.merge(
            latest_df, partial(keep_greatest, keys=["station_id"], by=READING_ORDER)
        )

    return storage.for_each_load(feed_df, process_batch)
