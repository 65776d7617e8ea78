"""Streaming deduplication of ride exports and reconciliation against the rides table."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    max_by,
    min_by,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from spokewise.operators.exports import RECORD_FIELDS, exported_rentals
from spokewise.operators.timelines import with_count_in_range
from spokewise.schemas import END, PAIR, START
from spokewise.sources import tables
from spokewise.sources.stored_table import Load
from spokewise.streaming.home import StreamStorage, state_on_disk
from spokewise.streaming.replay import Replay, run_replays
from spokewise.workspace import materialise, new_scratch_path, release_checkpoints

MATCH_REACH = timedelta(hours=168)


def stream_unique_rides(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse an at-least-once stream of raw ride records into a typed, deduplicated table."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-unique-rides")
    )
    exports_df = tables.read_ride_exports(spark, data_dir)
    replay = Replay(exports_df, "received_at", storage.inbox("exports"))
    with state_on_disk(spark):
        run_replays(maintain_unique_rides(replay.stream, storage), replay)
    schema = ", ".join(f"{name} BIGINT" for name in RECORD_FIELDS)
    return spark.read.schema(schema).parquet(f"{storage.path}/rides")


def maintain_unique_rides(
    exports_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Append each distinct combination of rental and stations to the ``rides`` Parquet sink.

    A correction has a different station, so it counts as a separate record. Duplicates can arrive
    at any time, so the state holds every record seen: start this stream within ``state_on_disk``.
    """

    # Streaming deduplication runs after the shuffle, so all copies of a record would hit one task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    records_df = exported_rentals(exports_df).select(*RECORD_FIELDS)
    deduplicated_df = records_df.mapInArrow(
        deduplicate_batches, records_df.schema
    ).distinct()
    return (
        storage.writer(deduplicated_df)
        .format("parquet")
        .option("path", f"{storage.path}/rides")
    )


def stream_export_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the export stream against the ride stream and count conflicts per export record."""
    storage = StreamStorage(
        spark, output_dir or new_scratch_path(spark, "live-export-conflicts")
    )
    exports_df = tables.read_ride_exports(spark, data_dir)
    exports = Replay(exports_df, "received_at", storage.inbox("exports"))
    rides_df = tables.read_rides(spark, data_dir).select(*RECORD_FIELDS, "loaded_at")
    rides = Replay(rides_df, "loaded_at", storage.inbox("rides"))
    run_replays(
        maintain_export_conflicts(exports.stream, rides.stream, storage), exports, rides
    )
    return read_export_conflicts(storage)


def maintain_export_conflicts(
    exports_df: DataFrame, rides_df: DataFrame, storage: StreamStorage
) -> DataStreamWriter:
    """Append each micro-batch's new match counts, and log its rows for matching in later batches.

    An export record matches every ride row with the same rental ID loaded within a week of it. A
    match is a conflict if the ride's stations differ or are null. A stream-stream join would build
    the cross product of a rental's duplicates in one task, which counting avoids. Each batch reads
    only the log rows for its own rentals, within a week of its own time range.
    """
    arrival_log = storage.table("arrivals")
    counts_table = storage.table("counts")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        new_df = materialise(batch_df)
        arrivals_df = new_df.withColumn("is_new", lit(True))
        if arrival_log.exists():
            arrivals_df = arrivals_df.union(
                _filter_candidate_arrivals(arrival_log.read(), new_df).withColumn(
                    "is_new", lit(False)
                )
            )
        common_rentals_df = materialise(_find_rentals_in_both_streams(arrivals_df))
        candidates_df = materialise(
            arrivals_df.join(common_rentals_df, "rental_id", "left_semi")
        )
        # Write the log last so that a retried batch never matches against its own logged rows.
        counts_table.append(
            _count_new_matches(candidates_df), load, condense=_sum_match_counts
        )
        arrival_log.append(new_df, load)
        release_checkpoints(new_df, common_rentals_df, candidates_df)

    # Times are logged as integers, since Spark keeps no file statistics for timestamps by default.
    export_arrivals_df = exported_rentals(exports_df).select(
        *RECORD_FIELDS, unix_micros("received_at").alias("micros"), "line_id"
    )
    ride_arrivals_df = rides_df.select(
        *RECORD_FIELDS, unix_micros("loaded_at").alias("micros")
    )
    return storage.for_each_load(
        export_arrivals_df.unionByName(ride_arrivals_df, allowMissingColumns=True),
        process_batch,
    )


def read_export_conflicts(storage: StreamStorage) -> DataFrame:
    """Return the current ``match_count`` and ``conflict_count`` of each matched export record."""
    return _sum_match_counts(storage.table("counts").read())


def _sum_match_counts(added: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("match_count", "conflict_count"))
    return added.groupBy("line_id", "rental_id").agg(*sum_exprs)


def _filter_candidate_arrivals(log_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return logged arrivals that could match ``new_df``. Range filters enable file skipping."""
    tolerance = MATCH_REACH // timedelta.resolution
    micros = col("micros")
    bounds = (
        F.min(micros) - tolerance,
        F.max(micros) + tolerance,
        F.min("rental_id"),
        F.max("rental_id"),
    )
    min_micros, max_micros, min_id, max_id = new_df.agg(*bounds).first()
    in_range_df = log_df.filter(
        micros.between(min_micros, max_micros)
        & col("rental_id").between(min_id, max_id)
    )
    return in_range_df.join(
        new_df.select("rental_id").distinct(), "rental_id", "left_semi"
    )


def _find_rentals_in_both_streams(arrivals_df: DataFrame) -> DataFrame:
    in_both_streams = bool_or(_is_export_record()) & bool_or(~_is_export_record())
    return (
        arrivals_df.groupBy("rental_id")
        .agg(in_both_streams.alias("is_on_both"))
        .filter("is_on_both")
    )


def _count_new_matches(arrivals_df: DataFrame) -> DataFrame:
    """Count each export record's matches and conflicts where either side has ``is_new`` set.

    Ride rows are counted per rental to get total matches, and per rental and station pair to get
    non-conflicting matches. Both counts are computed twice: over all ride rows for new export
    records, and over new ride rows only for previously logged export records.
    """
    group_keys = ["rental_id", "for_new_records", "is_of_pair", *PAIR]
    ride_flags = when(col("is_new"), lit([True, False])).otherwise(lit([True]))
    new_export_flags = when(_is_export_record(), array("is_new")).otherwise(ride_flags)
    exploded_df = (
        arrivals_df.withColumn("for_whom", explode(new_export_flags))
        .selectExpr(
            "line_id",
            "timestamp_micros(micros)",
            "rental_id",
            "for_whom",
            f"stack(2, false, 0L, 0L, true, {START}, {END})",
        )
        .toDF("line_id", "at", *group_keys)
        .dropna(subset=PAIR)
    )
    exports_df = exploded_df.filter(_is_export_record())
    rides_df = exploded_df.filter(~_is_export_record())
    match_count = min_by("rows", "is_of_pair")
    same_pair_count = max_by("rows", "is_of_pair")
    return (
        with_count_in_range(exports_df, rides_df, group_keys, "at", MATCH_REACH, "rows")
        .groupBy("line_id", "rental_id")
        .agg(
            match_count.alias("match_count"),
            (match_count - same_pair_count).alias("conflict_count"),
        )
        .filter(col("match_count") > 0)
    )


def _is_export_record() -> Column:
    """Return a predicate that is true for export records and false for ride rows."""
    return col("line_id").isNotNull()
