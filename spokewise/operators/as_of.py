"""Point-in-time (as-of) joins between events and validity periods."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_seconds,
    width_bucket,
)

from spokewise.workspace import materialise


class History:
    """Non-overlapping validity periods per key, indexed for point-in-time lookups.

    ``periods`` contains the key, ``valid_from`` and ``valid_to`` (null if open-ended).

    Each key's time range is divided into as many buckets as it has periods. Events join on key
    and bucket, so each is compared with about two periods regardless of history length. No join
    hints are used: Spark broadcasts a small history and splits the skewed keys of a large one.
    """

    def __init__(self, periods: DataFrame, key: str):
        self.periods = materialise(periods)
        periods = self.periods.withColumnRenamed(key, "_key")
        # Use the 1st and 99th percentiles so that outlier dates don't widen the buckets.
        pcts = percentile_approx(unix_seconds("valid_from"), [0.01, 0.99])
        self._scales = materialise(
            periods.groupBy("_key").agg(
                pcts[0].alias("_low"),
                (pcts[1] + 1).alias("_high"),
                count("*").alias("_buckets"),
            )
        )
        last_bucket = coalesce(_bucket("valid_to"), col("_buckets") + 1)
        by_bucket = periods.join(self._scales, "_key").select(
            "_key",
            explode(sequence(_bucket("valid_from"), last_bucket)).alias("_bucket"),
            struct(*periods.drop("_key").columns).alias("_period"),
        )
        self._by_bucket = materialise(by_bucket)

    def attach(self, events: DataFrame, key: str, at: str, **columns: str) -> DataFrame:
        """Inner join each event on ``key`` to the period containing its timestamp ``at``.

        ``columns`` maps each new column name to the period column it is copied from.
        """
        period = col("_period")
        has_ended = coalesce(period["valid_to"] <= col(at), lit(False))
        return (
            events.withColumn("_key", col(key))
            .join(self._scales, "_key")
            .withColumn("_bucket", _bucket(at))
            .join(self._by_bucket, ["_key", "_bucket"])
            .filter((period["valid_from"] <= col(at)) & ~has_ended)
            .select(
                *events.columns,
                *(period[old].alias(new) for new, old in columns.items())
            )
        )


def _bucket(timestamp_col: str) -> Column:
    return width_bucket(unix_seconds(timestamp_col), "_low", "_high", col("_buckets"))
