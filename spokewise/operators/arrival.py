"""Split a table into batches to simulate incremental arrival."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    percentile,
    timestamp_seconds,
)

from spokewise.functions import utc


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split ``df`` on hour boundaries into ``n_batches`` roughly equal batches, oldest first.

    Every row belongs to exactly one batch, and rows with a null arrival time go in the first.
    Returns a single batch if no row has an arrival time.
    """
    hours = df.groupBy(utc.epoch_hour(arrival_col).alias("hour")).count()
    quantiles = (
        percentile("hour", i / n_batches, col("count")) for i in range(1, n_batches)
    )
    splits = (
        hours.select(array_compact(array(*quantiles))).first()[0]
        if n_batches > 1
        else []
    )
    cutoffs = [
        timestamp_seconds(lit(int(hour) * utc.SECONDS_PER_HOUR)) for hour in splits
    ]
    if not cutoffs:
        return [df]
    arrival = col(arrival_col)
    return [
        df.filter(arrival.isNull() | (arrival < cutoffs[0])),
        *(
            df.filter((start <= arrival) & (arrival < end))
            for start, end in pairwise(cutoffs)
        ),
        df.filter(cutoffs[-1] <= arrival),
    ]
