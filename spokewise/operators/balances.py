"""Compute the minimum and maximum of a running balance over signed events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when, zeroifnull

from spokewise.functions import utc


def daily_balances(events: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Summarise the running balance per key and UTC ``day`` with events, starting each day at 0.

    ``events`` contains the keys, a non-null timestamp ``at`` and a signed ``change``. Events with
    the same timestamp are applied together. The result also contains:

    - ``gains``: the number of events with a positive change.
    - ``net_change``: the closing balance.
    - ``lowest`` and ``topmost``: the minimum and maximum balance after any timestamp.
    - ``highest`` and ``highest_at``: the maximum balance after a timestamp with a gain, and the
      earliest such timestamp that reaches it. Both are null on a day without gains.

    Aggregation runs in two stages, by hour and then by day, so even a heavily skewed key puts at
    most one hour of distinct timestamps in a window partition.
    """
    deltas = events.groupBy(*keys, "at").agg(
        count_if(col("change") > 0).alias("gains"), F.sum("change").alias("net_change")
    )
    spans = _with_opening_balance(deltas, keys, utc.epoch_hour("at")).withColumns(
        {
            "lowest": col("net_change"),
            "topmost": col("net_change"),
            "highest": when(col("gains") > 0, col("net_change")),
            "highest_at": col("at"),
        }
    )
    hourly_spans = _with_opening_balance(_merge_spans(spans, keys), keys, utc.day("at"))
    return (
        _merge_spans(hourly_spans, keys).withColumnRenamed("_period", "day").drop("at")
    )


def _with_opening_balance(
    spans: DataFrame, keys: Sequence[str], period: Column
) -> DataFrame:
    """Repartition spans by key and period, and add the ``opening`` balance of each span.

    Repartitioning first keeps derived columns out of the shuffle.
    """
    partitioned = spans.repartition(*keys, period).withColumn("_period", period)
    return partitioned.withColumn(
        "opening", zeroifnull(F.sum("net_change").over(_preceding_rows_window(keys)))
    )


def _merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive spans into one per key and period, using their ``opening`` balances."""
    extremes = {
        name: col("opening") + col(name) for name in ("lowest", "topmost", "highest")
    }
    previous_max = F.max("highest").over(_preceding_rows_window(keys))
    is_new_max = coalesce(col("highest") > previous_max, col("highest").isNotNull())
    return (
        spans.withColumns(extremes)
        .withColumn("highest_at", when(is_new_max, col("highest_at")))
        .groupBy(*keys, "_period")
        .agg(
            F.min("at").alias("at"),
            F.sum("gains").alias("gains"),
            F.sum("net_change").alias("net_change"),
            F.min("lowest").alias("lowest"),
            F.max("topmost").alias("topmost"),
            F.max("highest").alias("highest"),
            F.max("highest_at").alias("highest_at"),
        )
    )


def _preceding_rows_window(keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys, "_period").orderBy("at")
    return window.rowsBetween(Window.unboundedPreceding, -1)
