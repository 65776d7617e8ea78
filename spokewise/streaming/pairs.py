"""Streaming versions of the station-pair ride count and distance reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import DataStreamWriter

from spokewise.operators.distances import with_total_distance
from spokewise.operators.exports import export_rejection_reason, parse_exports
from spokewise.operators.merging import add_up, keep_greatest
from spokewise.operators.rides import count_by_pair, moving_rides, valid_rides
from spokewise.operators.stations import station_locations
from spokewise.schemas import PAIR
from spokewise.sources import tables
from spokewise.sources.stored_table import Load
from spokewise.streaming.home import StreamStorage
from spokewise.streaming.replay import Replay, run_replays
from spokewise.workspace import cached, new_scratch_path


def stream_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rides per station pair from a raw JSON stream, quarantining invalid records."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-pair-counts")
    )
    exports_df = tables.read_ride_exports(spark, data_dir)
    replay = Replay(exports_df, "received_at", storage.inbox("exports"))
    run_replays(maintain_pair_counts(replay.stream, storage), replay)
    return storage.table().read()


def maintain_pair_counts(
    exports_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Merge valid records into the pair counts and append invalid ones to ``quarantine``."""
    counts_table = storage.table()
    quarantine_table = storage.table("quarantine")
    is_invalid = col("reason") != "same_station"
    agg_exprs = count("*").alias("ride_count"), F.max("received_at").alias(
        "last_received_at"
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        validated_df = parse_exports(batch_df).withColumn(
            "reason", export_rejection_reason()
        )
        payload = when(is_invalid, col("payload")).alias("payload")
        with cached(
            validated_df.select("line_id", "received_at", "reason", payload, *PAIR)
        ) as parsed_df:
            quarantine_table.append(parsed_df.filter(is_invalid).drop(*PAIR), load)
            batch_counts_df = valid_rides(parsed_df).groupBy(*PAIR).agg(*agg_exprs)
            counts_table.merge(
                batch_counts_df,
                partial(add_up, keys=PAIR, maxima=["last_received_at"]),
                load,
            )

    return storage.for_each_load(exports_df, process_batch)


def stream_pair_distances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the distance report incrementally from streaming rides and static station data."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-pair-distances")
    )
    rides_df = tables.read_rides(spark, data_dir).select(*PAIR, "loaded_at")
    replay = Replay(rides_df, "loaded_at", storage.inbox("rides"))
    run_replays(
        maintain_pair_distances(
            replay.stream, tables.read_stations(spark, data_dir), storage
        ),
        replay,
    )
    return storage.table().read()


def maintain_pair_distances(
    rides_df: DataFrame, stations_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Keep one ride count per pair in streaming state, and upsert distances for updated pairs.

    Counts only increase, so keeping the row with the higher count makes batch retries idempotent.
    """
    table = storage.table()
    locations_df = station_locations(stations_df)

    def process_batch(batch_df: DataFrame, _: Load) -> None:
        # With no stations, Spark would optimise away an inner join and skip the state update.
        totals_df = with_total_distance(batch_df, locations_df, "left").dropna(
            subset=["distance_km"]
        )
        upsert = partial(keep_greatest, keys=PAIR, by=["ride_count"])
        table.merge(totals_df.select(*PAIR, "ride_count", "total_distance"), upsert)

    return storage.for_each_load(count_by_pair(moving_rides(rides_df)), process_batch)
