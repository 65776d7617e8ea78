"""Tests that incremental loads into stored tables are idempotent and order-independent."""

import pytest
from pyspark.sql.functions import col

from spokewise import schemas
from spokewise.operators.stations import station_locations
from spokewise.plans import feed, upkeep
from spokewise.schemas import PAIR
from spokewise.sources import tables
from spokewise.sources.stored_table import VersionedTable
from tests.support import at, make_df, make_rides_df, rows


def make_exports_df(spark, *versions):
    template = '{{"rental_id":{},"start_station_id":{},"end_station_id":{}}}'
    records = [
        (0, received_at, template.format(*ids)) for *ids, received_at in versions
    ]
    return make_df(spark, schemas.RIDE_EXPORTS, records)


def test_merge_exports_handles_out_of_order_and_duplicate_batches(spark, tmp_path):
    early, middle, late = (at(f"2024-01-0{day}") for day in (1, 2, 3))
    rides = make_rides_df(
        spark, "start_station_id end_station_id loaded_at", 3 * [(5, None, middle)]
    )
    older_batch = make_exports_df(
        spark, (0, 1, 1, early), (1, 1, 2, middle), (9, 1, 3, early)
    )
    newer_batch = make_exports_df(spark, (9, 1, 2, late))
    table = VersionedTable(spark, str(tmp_path))
    upkeep.store_rentals(table, rides)
    for batch in (newer_batch, older_batch, newer_batch, older_batch):
        upkeep.merge_exports(table, batch)
    assert rows(upkeep.read_rentals(table)) == [
        (0, 5, None, middle, "table"),
        (1, 1, 2, middle, "export"),
        (2, 5, None, middle, "table"),
        (9, 1, 2, late, "export"),
    ]


def test_single_rental_upsert_does_not_rewrite_base_files(spark, sample_dir, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    updated_at = at("2030-01-01")
    upkeep.store_rentals(table, tables.read_rides(spark, sample_dir))
    base_files, (first, *others) = set(table.read().inputFiles()), rows(table.read())
    for end_station_id in range(5):
        upkeep.merge_exports(
            table, make_exports_df(spark, (first[0], 1, end_station_id, updated_at))
        )
    assert (
        base_files < set(table.read().inputFiles())
        and table.read(slice(1, None)).count() < 5
    )
    assert rows(upkeep.read_rentals(table)) == [
        (first[0], 1, 4, updated_at, "export"),
        *others,
    ]


def test_incremental_counts_complete_partially_loaded_month(
    spark, sample_dir, tmp_path
):
    rides = tables.read_rides(spark, sample_dir)
    table = VersionedTable(spark, str(tmp_path))
    initial_rides = rides.filter(col("loaded_at") < at("2024-02-15"))
    upkeep.apply_count_loads(table, upkeep.split_into_monthly_loads(initial_rides))
    resumed = upkeep.incremental_pair_counts(spark, sample_dir, str(tmp_path))
    assert rows(resumed) == rows(upkeep.incremental_pair_counts(spark, sample_dir))
    for changed_rides in (initial_rides, rides.union(initial_rides)):
        with pytest.raises(ValueError, match="have changed"):
            upkeep.apply_count_loads(
                table, upkeep.split_into_monthly_loads(changed_rides)
            )


def test_parquet_reader_sees_no_duplicates_after_republishing_rides(
    spark, awkward_dir, tmp_path
):
    for _ in range(3):
        published = upkeep.enriched_ride_table(spark, awkward_dir, str(tmp_path))
    assert rows(spark.read.parquet(str(tmp_path)).select(*published.columns)) == rows(
        published
    )


def test_rerun_skips_already_applied_monthly_loads(spark, awkward_dir, tmp_path):
    first_run = upkeep.incremental_pair_counts(spark, awkward_dir, str(tmp_path))
    second_run = upkeep.incremental_pair_counts(spark, awkward_dir, str(tmp_path))
    assert first_run.inputFiles() == second_run.inputFiles()
    loads = VersionedTable(spark, str(tmp_path)).applied_loads()
    assert list(loads) == sorted(loads) and "2024-01" in loads


def test_backfill_is_idempotent_and_preserves_unaffected_partitions(spark, tmp_path):
    def make_rides_on(*days):
        return make_rides_df(
            spark, f"{' '.join(PAIR)} start_date", [(1, 2, at(day)) for day in days]
        )

    table = VersionedTable(spark, str(tmp_path), "ride_day")
    upkeep.store_daily_counts(table, make_rides_on("2024-01-01", "2024-01-02"))
    unaffected_partition = table.folders()[0]
    for _ in range(2):
        upkeep.backfill_daily_counts(
            table, make_rides_on("2024-01-02 23:59", "2024-01-03"), "late"
        )
    daily_counts = [(row[0].day, *row[3:]) for row in rows(table.read())]
    assert daily_counts == [(1, 1, 0), (2, 2, 1), (3, 1, 1)]
    assert unaffected_partition in table.folders()


def test_distance_refresh_updates_only_reported_pairs(spark, awkward_dir, tmp_path):
    changes = feed.distance_refresh_after_moves(spark, awkward_dir, str(tmp_path))
    table = VersionedTable(spark, str(tmp_path))
    totals_before = {
        row[:2]: row[2] for row in rows(table.read().select(*PAIR, "total_distance"))
    }
    assert all(totals_before[row[:2]] == row[-1] for row in rows(changes))

    locations = station_locations(tables.read_stations(spark, awkward_dir))
    moved = locations.filter("station_id IN (3, 4)").withColumn(
        "latitude", col("latitude") + 1
    )
    updates = {row[:2]: row[-1] for row in rows(feed.refresh_distances(table, moved))}
    assert set(updates) == {(3, 4), (4, 3)}
    totals_after = {
        row[:2]: row[2] for row in rows(table.read().select(*PAIR, "total_distance"))
    }
    assert totals_after == totals_before | updates != totals_before
    assert feed.refresh_distances(table, moved).isEmpty()
