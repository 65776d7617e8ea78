"""Incremental maintenance of the stored ride and pair count tables."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from spokewise.functions import utc
from spokewise.operators.arrival import split_by_arrival_time
from spokewise.operators.distances import rentals_with_distance
from spokewise.operators.exports import exported_rentals
from spokewise.operators.merging import add_up
from spokewise.operators.ranking import greatest_per_key
from spokewise.operators.rides import count_by_pair, dated_rides, valid_rides
from spokewise.schemas import PAIR
from spokewise.sources import tables
from spokewise.sources.published_table import publish_table
from spokewise.sources.stored_table import Load, VersionedTable
from spokewise.workspace import new_scratch_path

BACKFILL_FROM = datetime(2024, 3, 1, tzinfo=UTC)


def ride_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the exports into the ride table in batches, keeping the latest record per rental."""
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "current-rentals")
    )
    store_rentals(table, tables.read_rides(spark, data_dir))
    for batch in split_by_arrival_time(
        tables.read_ride_exports(spark, data_dir), "received_at", batches
    ):
        merge_exports(table, batch)
    return read_rentals(table)


def store_rentals(table: VersionedTable, rides: DataFrame) -> None:
    """Overwrite ``table`` with the latest version of each rental in ``rides``."""
    table.replace(_get_latest_versions(rides, "loaded_at", "table"))


def merge_exports(table: VersionedTable, exports: DataFrame) -> None:
    """Upsert exported rentals into ``table``, skipping invalid records.

    An older version never replaces a newer one, so merges are idempotent and batches may arrive in
    any order. Each batch is appended as a new layer, so its write cost depends only on its own
    size. Layers of similar size are compacted.
    """
    versions = _get_latest_versions(exported_rentals(exports), "received_at", "export")
    table.append(versions, condense=_resolve_version_conflicts)


def read_rentals(table: VersionedTable) -> DataFrame:
    """Return the latest version of each rental, deduplicating only ids found in later layers."""
    base = table.read(slice(1))
    deltas = table.read(slice(1, None))
    matched = base.join(deltas, "rental_id", "left_semi")
    latest = _resolve_version_conflicts(matched.unionByName(deltas))
    return base.join(deltas, "rental_id", "left_anti").unionByName(latest)


def incremental_pair_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update pair counts incrementally, applying each monthly load exactly once.

    The job applies the oldest load, then replays all loads to simulate a restart. Pending work,
    including the rest of a partially loaded month, is determined from the stored table alone.
    """
    output_dir = output_dir or new_scratch_path(spark, "pair-counts")
    loads = split_into_monthly_loads(tables.read_rides(spark, data_dir))
    apply_count_loads(VersionedTable(spark, output_dir), dict(islice(loads.items(), 1)))
    resumed_table = VersionedTable(spark, output_dir)
    apply_count_loads(resumed_table, loads)
    return resumed_table.read()


def split_into_monthly_loads(rides: DataFrame) -> dict[Load, DataFrame]:
    """Split rides by UTC month of ``loaded_at``, oldest first. Empty input gives one empty load.

    Each load is named after its month, and its position is its latest ``loaded_at`` and row count.
    Loads use a simple range filter on ``loaded_at``, so scans can skip the files of other months.
    """
    loaded_at_micros = unix_micros("loaded_at")
    month_stats = (
        rides.groupBy(utc.month("loaded_at").alias("month"))
        .agg(
            struct(F.min(loaded_at_micros), F.max(loaded_at_micros), count("*")).alias(
                "extent"
            )
        )
        .select("extent.*", utc.month_label("month"))
    )
    loads = {}
    for min_micros, max_micros, row_count, name in sorted(month_stats.collect()):
        bounds = (timestamp_micros(lit(micros)) for micros in (min_micros, max_micros))
        loads[Load(name, (max_micros, row_count))] = rides.filter(
            col("loaded_at").between(*bounds)
        )
    return loads or {Load("empty"): rides}


def apply_count_loads(table: VersionedTable, loads: Mapping[Load, DataFrame]) -> None:
    """Merge the unprocessed rows of each ``split_into_monthly_loads`` load into the pair counts.

    If a month has grown, only rows past its watermark are added, and it still counts as one load.
    Raises ``ValueError`` if the row count of the previously applied part has changed.
    """
    applied = table.applied_loads()
    for load, rides in loads.items():
        if applied.get(load.name) == load.position:
            continue
        is_new = lit(True)
        if load.name in applied:
            watermark, row_count = applied[load.name]
            is_new = col("loaded_at") > timestamp_micros(lit(watermark))
            if rides.filter(~is_new).count() != row_count:
                raise ValueError(
                    f"the rides that were counted for {load.name} have changed since"
                )
        counts = (
            valid_rides(rides)
            .groupBy(*PAIR)
            .agg(
                count_if(is_new).alias("ride_count"),
                bool_and(is_new).cast("long").alias("load_count"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )
        table.merge(counts, partial(add_up, keys=PAIR, maxima=["last_loaded_at"]), load)


def daily_pair_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    backfill_from: datetime = BACKFILL_FROM,
) -> DataFrame:
    """Store daily pair counts, then backfill later loads, rewriting only affected partitions."""
    rides = tables.read_rides(spark, data_dir)
    is_late = col("loaded_at") >= backfill_from
    table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "daily-pairs"), "ride_day"
    )
    store_daily_counts(table, rides.filter(~is_late))
    backfill_daily_counts(
        table, rides.filter(is_late), load=f"from-{backfill_from.isoformat()}"
    )
    return table.read()


def store_daily_counts(table: VersionedTable, rides: DataFrame) -> None:
    """Overwrite ``table``, partitioned by ``ride_day``, with the daily pair counts of ``rides``."""
    counts = _count_daily_pairs(rides).withColumn("added_rides", lit(0).cast("long"))
    table.replace(_repartition_by_day(counts))


def backfill_daily_counts(table: VersionedTable, rides: DataFrame, load: str) -> None:
    """Merge a load of rides into the daily counts by start date. Replaying a load is a no-op.

    ``added_rides`` tracks how many of a row's rides came from backfills.
    """

    def merge_counts(existing: DataFrame, changes: DataFrame) -> DataFrame:
        return _repartition_by_day(add_up(existing, changes, ["ride_day", *PAIR]))

    new_counts = _count_daily_pairs(rides).withColumn("added_rides", col("ride_count"))
    table.merge(new_counts, merge_counts, Load(load))


def enriched_ride_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per rental with distance and straight-line speed, partitioned by month."""
    rides = tables.read_rides(spark, data_dir)
    stations = tables.read_stations(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "enriched-rides")
    return publish_table(enrich_rentals(rides, stations), output_dir, "ride_month")


def enrich_rentals(rides: DataFrame, stations: DataFrame) -> DataFrame:
    """Return current rentals with both station ids, adding distance and speed (null if unknown)."""
    rentals = valid_rides(
        rentals_with_distance(rides, stations, "bike_id", "start_date", "duration")
    )
    speed = utc.SECONDS_PER_HOUR * col("distance_km") / col("duration")
    return rentals.select(
        "rental_id",
        *PAIR,
        "bike_id",
        "start_date",
        "duration",
        utc.month_label(utc.day("start_date")).alias("ride_month"),
        "distance_km",
        when(col("duration") > 0, speed).alias("speed_kmh"),
    )


def _get_latest_versions(
    records: DataFrame, timestamp_col: str, origin: str
) -> DataFrame:
    versions = records.select(
        "rental_id",
        *PAIR,
        col(timestamp_col).alias("updated_at"),
        lit(origin).alias("origin"),
    )
    return greatest_per_key(versions, ["rental_id"], ["updated_at", *PAIR])


def _resolve_version_conflicts(versions: DataFrame) -> DataFrame:
    precedence = ["updated_at", col("origin") == "export", *PAIR]
    return greatest_per_key(versions, ["rental_id"], precedence)


def _repartition_by_day(counts: DataFrame) -> DataFrame:
    """Rebalance by day, so a small day produces one file and a large one is split across tasks."""
    return counts.hint("rebalance", "ride_day")


def _count_daily_pairs(rides: DataFrame) -> DataFrame:
    counts = count_by_pair(dated_rides(rides), utc.day("start_date").alias("ride_day"))
    return counts.select("ride_day", *PAIR, "ride_count")
