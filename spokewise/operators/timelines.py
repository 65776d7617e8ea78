"""Skew-resistant window operations over each key's time-ordered events.

A window partitioned by key alone would sort all of a hot key's rows in one task. These operators
first partition by key and clock hour, then combine the hourly buckets using at most two boundary
rows from each. A task holds at most one hour of a hot key's events, or two rows per hour.

The key and the timestamp must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from spokewise.functions.utc import epoch_hour, shift_timestamp
from spokewise.workspace import materialise

BUSY_KEY_EVENTS = 10_000


def find_hot_keys(events: DataFrame, key: str) -> DataFrame:
    """Return a materialised DataFrame of the keys with at least ``BUSY_KEY_EVENTS`` events."""
    counts = events.groupBy(key).count()
    return materialise(counts.filter(col("count") >= BUSY_KEY_EVENTS).select(key))


def with_previous(
    events: DataFrame, key: str, at: str, tiebreak: str, value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the key's previous event, or null if there is none.

    Boundary rows are ordered by hour number, so ``at`` and ``tiebreak`` are pruned from the second
    shuffle unless they are used downstream.
    """
    by_hour = [asc("_hour"), desc("_opens")]
    return _with_adjacent_value(
        events, key, at, [asc(at), asc(tiebreak)], value, name, by_hour
    )


def with_next(
    events: DataFrame,
    key: str,
    at: str,
    tiebreak: str,
    value: str,
    name: str,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the ``value`` of the key's next event, or null if there is none.

    Hourly bucketing takes two shuffles. If ``hot_keys`` is given, only those keys are bucketed and
    the rest take one shuffle. The result is the same, but ``events`` is then read twice.
    """
    order_by = [desc(at), desc(tiebreak)]
    if hot_keys is None:
        return _with_adjacent_value(events, key, at, order_by, value, name)
    hot, cold = (
        events.join(hot_keys, key, how).select(events.columns)
        for how in ("semi", "anti")
    )
    cold_result = cold.withColumn(
        name, lag(value).over(Window.partitionBy(key).orderBy(*order_by))
    )
    return cold_result.unionByName(
        _with_adjacent_value(hot, key, at, order_by, value, name)
    )


def find_runs(
    readings: DataFrame, key: str, at: str, values: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive readings with equal ``values`` into runs (gaps and islands).

    Each run is one row with ``began_at``, ``reading_count`` and ``ended_at``: the time of the next
    reading, or null for the key's last run. A key must have at most one reading per timestamp.
    """
    partial_runs = readings.select(
        key,
        *values,
        epoch_hour(at).alias("_hour"),
        col(at).alias("began_at"),
        lit(None).cast("timestamp").alias("ended_at"),
        lit(1).alias("reading_count"),
    )
    hourly = _merge_partial_runs(partial_runs, key, values)
    is_interior = (col("_run") > 1) & col("ended_at").isNotNull()
    runs = _merge_partial_runs(
        hourly.withColumn("_hour", when(is_interior, col("_hour"))), key, values
    )
    return runs.drop("_hour", "_run")


def sums_before_hours(
    events: DataFrame, keys: Sequence[str], at: str, value: str
) -> DataFrame:
    """For each key and clock hour with events, sum ``value`` over earlier hours. Omit zero sums."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly = events.groupBy(*keys, epoch_hour(at).alias("_hour")).agg(
        F.sum(value).alias(value)
    )
    prefix_sums = hourly.select(
        *keys, "_hour", F.sum(value).over(preceding).alias(value)
    )
    return prefix_sums.filter(col(value) != 0)


def with_running_sum(
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    value: str,
    name: str,
    prefix_sums: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``value`` over the key's events at or before each event.

    Events with a null key are kept, but their sums are undefined. ``events`` is read twice unless
    the output of ``sums_before_hours`` is passed as ``prefix_sums``, which may include extra hours
    and whose columns are matched by position.
    """
    if prefix_sums is None:
        prefix_sums = sums_before_hours(events, keys, at, value)
    bucketed = events.withColumn("_hour", epoch_hour(at))
    bucket_keys = [*keys, "_hour"]
    # Prefix sum rows have an hour but a null timestamp, so they sort before that hour's events.
    timeline = bucketed.unionByName(
        prefix_sums.toDF(*bucket_keys, value), allowMissingColumns=True
    )
    is_prefix_sum = col("_hour").isNotNull() & col(at).isNull()
    running_sum = zeroifnull(
        F.sum(value).over(Window.partitionBy(*bucket_keys).orderBy(at))
    )
    result = timeline.withColumn(name, running_sum).filter(~is_prefix_sum).drop("_hour")
    return result.withColumn(value, col(value).cast(events.schema[value].dataType))


def with_running_count(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    name: str,
    prefix_sums: DataFrame | None = None,
) -> DataFrame:
    """Add column ``name`` with the count of the key's events at or before each probe row.

    Probes and events are unioned and sorted together, so each is shuffled once. Both are read twice
    unless ``prefix_sums`` gives the counts before each probe's hour, as in ``with_running_sum``.
    """
    deltas = events.select(*keys, at, lit(1).cast("bigint").alias("_change"))
    return _with_running_total_at_probes(probes, deltas, keys, at, name, prefix_sums)


def with_count_in_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    radius: timedelta,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the count of the key's events within ``radius`` of each probe row.

    A sweep line avoids a range join: each event increments a running count when it enters the range
    and decrements it when it leaves. The count is then read at each distinct probe timestamp.
    """
    enters_at = shift_timestamp(at, -radius)
    exits_at = shift_timestamp(at, radius + timedelta.resolution)
    boundaries = array(
        struct(enters_at.alias(at), col("count").alias("_change")),
        struct(exits_at.alias(at), (-col("count")).alias("_change")),
    )
    deltas = events.groupBy(*keys, at).count().select(*keys, inline(boundaries))
    counts = _with_running_total_at_probes(
        probes.select(*keys, at).distinct(), deltas, keys, at, name
    )
    return probes.join(counts, [*keys, at]).select(*probes.columns, name)


def _with_running_total_at_probes(
    probes: DataFrame,
    deltas: DataFrame,
    keys: Sequence[str],
    at: str,
    name: str,
    prefix_sums: DataFrame | None = None,
) -> DataFrame:
    timeline = probes.unionByName(deltas, allowMissingColumns=True)
    totals = with_running_sum(timeline, keys, at, "_change", name, prefix_sums)
    return totals.filter("_change IS NULL").drop("_change")


def _merge_partial_runs(
    partial_runs: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Per key and ``_hour``, merge each open run with the next one if their ``values`` match."""
    window = Window.partitionBy(key, "_hour").orderBy("began_at")
    state = struct(*values)
    previous_is_open = lag("ended_at").over(window).isNull()
    continues_run = previous_is_open & lag(state).over(window).eqNullSafe(state)
    ended_at = coalesce("ended_at", lead("began_at").over(window))
    return (
        partial_runs.withColumns({"_continues": continues_run, "ended_at": ended_at})
        .withColumn("_run", count_if(~col("_continues")).over(window))
        .groupBy(key, "_hour", "_run", *values)
        .agg(
            F.min("began_at").alias("began_at"),
            max_by("ended_at", "began_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
        )
    )


def _with_adjacent_value(
    events: DataFrame,
    key: str,
    at: str,
    order_by: Sequence[Column],
    value: str,
    name: str,
    boundary_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add column ``name`` with the lag of ``value`` per key, computed in hourly buckets.

    ``boundary_order``, if given, must sort the hours' first and last rows as ``order_by`` would.
    """
    # Add the hour column after repartitioning to keep it out of the shuffled data.
    bucketed = events.repartition(key, epoch_hour(at)).withColumn(
        "_hour", epoch_hour(at)
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(*order_by)
    is_first = lag(lit(1)).over(hour_window).isNull()
    is_last = lead(lit(1)).over(hour_window).isNull()
    lagged = bucketed.withColumns(
        {name: lag(value).over(hour_window), "_opens": is_first, "_closes": is_last}
    )
    interior_hour = when(~col("_opens") & ~col("_closes"), col("_hour"))
    boundary_window = Window.partitionBy(key, interior_hour).orderBy(
        *(boundary_order or order_by)
    )
    adjacent = when(col("_opens"), lag(value).over(boundary_window)).otherwise(
        col(name)
    )
    return lagged.withColumn(name, adjacent).select(*events.columns, name)
