"""Impact of station openings and closures on nearby ridership."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from spokewise.functions import utc
from spokewise.operators.nearby import stations_within
from spokewise.operators.rides import dated_rides
from spokewise.operators.stations import station_locations
from spokewise.schemas import START
from spokewise.sources import tables
from spokewise.workspace import materialise

_CHANGE_KEY = ["station_id", "change_type", "change_day"]


def station_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether an opening or closure changed local ridership or only redistributed it."""
    return compute_change_effects(
        tables.read_rides(spark, data_dir), tables.read_stations(spark, data_dir)
    )


def compute_change_effects(
    rides: DataFrame, stations: DataFrame, window_days: int = 14, radius_km: float = 0.5
) -> DataFrame:
    """Compare departures in the ``window_days`` before and after each opening or closure.

    The day of the change counts as after. Departures are counted for the station itself and for
    the others within ``radius_km``. ``trend`` is the after/before ratio for all remaining stations,
    and ``lift`` is the area's ratio relative to that trend: about 1 if rides were only
    redistributed. Either is null on division by zero. A change is included only if the station has
    a location and the network had departures both before and after it.
    """
    locations = station_locations(stations)
    changes = (
        stations.groupBy(col("id").alias("station_id"))
        .agg(
            F.min("install_date").alias("opened"), F.max("removal_date").alias("closed")
        )
        .unpivot("station_id", ["opened", "closed"], "change_type", "change_day")
        .filter(col("change_day").isNotNull())
        .join(locations, "station_id")
    )
    daily_counts = materialise(
        dated_rides(rides)
        .groupBy(col(START).alias("nearby_id"), utc.day("start_date").alias("day"))
        .agg(count("*").alias("departures"))
    )
    network_totals = (
        _with_day_offsets(changes, window_days)
        .join(
            daily_counts.groupBy("day").agg(F.sum("departures").alias("departures")),
            "day",
        )
        .groupBy(_CHANGE_KEY)
        .agg(*_sum_before_and_after("all", lit(True)))
        .filter("all_before > 0 AND all_after > 0")
    )
    is_own = col("nearby_id") == col("station_id")
    area_totals = (
        _with_day_offsets(stations_within(changes, locations, radius_km), window_days)
        .join(daily_counts, ["nearby_id", "day"], "left")
        .groupBy(_CHANGE_KEY)
        .agg(
            *_sum_before_and_after("own", is_own),
            *_sum_before_and_after("nearby", ~is_own),
        )
    )
    before = expr("own_before + nearby_before")
    after = expr("own_after + nearby_after")
    trend = try_divide(col("all_after") - after, col("all_before") - before)
    return area_totals.join(network_totals, _CHANGE_KEY).select(
        *area_totals.columns,
        trend.alias("trend"),
        try_divide(after, trend * before).alias("lift"),
    )


def _with_day_offsets(changes: DataFrame, window_days: int) -> DataFrame:
    offsets = changes.withColumn(
        "offset", explode(sequence(lit(-window_days), lit(window_days - 1)))
    )
    return offsets.withColumn("day", date_add("change_day", "offset"))


def _sum_before_and_after(prefix: str, condition: Column) -> list[Column]:
    periods = {"before": col("offset") < 0, "after": col("offset") >= 0}
    return [
        zeroifnull(F.sum(when(condition & in_period, col("departures")))).alias(
            f"{prefix}_{period}"
        )
        for period, in_period in periods.items()
    ]
