"""Streaming sessionisation of each bike's rentals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from spokewise.functions import utc
from spokewise.sources import tables
from spokewise.sources.stored_table import Load
from spokewise.streaming.home import StreamStorage
from spokewise.streaming.replay import Replay, run_replays
from spokewise.workspace import new_scratch_path

SESSION_GAP_SECONDS = utc.SECONDS_PER_HOUR


def stream_bike_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group a stream of rentals into sessions per bike.

    A session continues as long as each rental starts at most an hour after the previous start.
    """
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-bike-sessions")
    )
    rides_df = tables.read_rides(spark, data_dir).select(
        "bike_id", "start_date", "loaded_at"
    )
    replay = Replay(rides_df, "loaded_at", storage.inbox("rides"))
    run_replays(maintain_bike_sessions(replay.stream, storage), replay)
    return read_bike_sessions(storage)


def maintain_bike_sessions(
    rides_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Append each micro-batch's partial sessions, which late-arriving rentals may later bridge.

    Spark's session windows either drop late rows or emit all sessions in every batch. Instead, each
    batch appends its sessions without reading earlier ones, and sessions are merged on compaction
    or read. Starts in the same gap-sized time bucket always share a session, so they are aggregated
    before the shuffle, limiting even the busiest bike to one row per bucket.
    """
    table = storage.table()
    time_bucket = floor(unix_seconds("start_date") / SESSION_GAP_SECONDS)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        month = utc.month("start_date").alias("month")
        buckets_df = batch_df.groupBy("bike_id", month, time_bucket).agg(
            *_session_aggregates("start_date", "start_date", lit(1))
        )
        table.append(
            _merge_sessions_within_months(buckets_df),
            load,
            condense=_merge_sessions_within_months,
        )

    return storage.for_each_load(
        rides_df.dropna(subset=["bike_id", "start_date"]), process_batch
    )


def read_bike_sessions(storage: StreamStorage) -> DataFrame:
    """Return the current sessions, merged across batches and month boundaries."""
    sessions_df = _merge_sessions_within_months(storage.table().read()).drop("month")
    gap = timedelta(seconds=SESSION_GAP_SECONDS)
    padded_start = utc.shift_timestamp("first_start", -gap)
    padded_end = utc.shift_timestamp("last_start", gap)
    is_within_month = utc.month(padded_start) == utc.month(padded_end)
    boundary_sessions_df = _merge_adjacent_sessions(
        sessions_df.filter(~is_within_month), ["bike_id"]
    )
    return sessions_df.filter(is_within_month).unionByName(boundary_sessions_df)


def _merge_sessions_within_months(spells: DataFrame) -> DataFrame:
    return _merge_adjacent_sessions(spells, ["bike_id", "month"])


def _merge_adjacent_sessions(
    spells: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Merge sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    window = Window.partitionBy(*partition_cols).orderBy("first_start")
    previous_end = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_seconds = utc.seconds_between(previous_end, "first_start")
    return (
        spells.withColumn("opens", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("session", count_if("opens").over(window))
        .groupBy(*partition_cols, "session")
        .agg(*_session_aggregates("first_start", "last_start", col("ride_count")))
        .drop("session")
    )


def _session_aggregates(
    start_col: str, end_col: str, ride_count: Column
) -> list[Column]:
    return [
        F.min(start_col).alias("first_start"),
        F.max(end_col).alias("last_start"),
        F.sum(ride_count).alias("ride_count"),
    ]
