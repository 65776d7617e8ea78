"""Ride validation, aggregation and deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType

from spokewise.functions.fields import is_missing, strict_id
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.ranking import greatest_per_key
from spokewise.schemas import END, PAIR, RIDES, START


def with_integer_ids(rides: DataFrame) -> DataFrame:
    """Cast the station ids to ``BIGINT``. Values that are not already integers become null."""
    dtypes = dict(rides.dtypes)
    id_casts = {
        name: strict_id(rides, name) for name in PAIR if dtypes.get(name) != "bigint"
    }
    return with_columns_no_pushdown(rides, **id_casts) if id_casts else rides


def valid_rides(rides: DataFrame) -> DataFrame:
    """Return rides with two integer station ids, including round trips and duplicates."""
    return with_integer_ids(rides).filter(col(START).isNotNull() & col(END).isNotNull())


def moving_rides(rides: DataFrame) -> DataFrame:
    """Return valid rides whose start and end stations differ."""
    return valid_rides(rides).filter(col(START) != col(END))


def dated_rides(rides: DataFrame) -> DataFrame:
    """Return valid rides with a non-null start time."""
    return valid_rides(rides).filter(col("start_date").isNotNull())


def count_by_pair(rides: DataFrame, *extra_keys: Column | str) -> DataFrame:
    """Compute ``ride_count`` grouped by directed station pair and any ``extra_keys``.

    Partial aggregation means that even the busiest pair shuffles only one row per task.
    """
    return rides.groupBy(*PAIR, *extra_keys).agg(count("*").alias("ride_count"))


def ride_ends(rides: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Explode each ride into a start row and an end row, adding ``station_id`` and ``is_start``.

    Each keyword argument adds another column from a (start, end) pair of source columns, for
    example ``at=("start_date", "end_date")``.
    """
    source_cols = {"station_id": PAIR, **columns}
    endpoints = (
        struct(
            lit(index == 0).alias("is_start"),
            *(col(pair[index]).alias(name) for name, pair in source_cols.items()),
        )
        for index in (0, 1)
    )
    return rides.select("*", inline(array(*endpoints)))


def ride_rejection_reason(rides: DataFrame) -> Column:
    """Return the reason ``moving_rides`` rejects a row, or null if the row is accepted.

    ``valid_rides`` rejects the same rows, except for those marked ``same_station``.
    """
    start_id = strict_id(rides, START)
    end_id = strict_id(rides, END)
    return (
        when(is_missing(rides, START) | is_missing(rides, END), "null_id")
        .when(start_id.isNull() | end_id.isNull(), "non_integer_id")
        .when(start_id == end_id, "same_station")
    )


def current_rentals(rides: DataFrame, *columns: str) -> DataFrame:
    """Return ``rental_id`` and the given columns from the latest version of each rental.

    Ties on ``loaded_at`` are broken by the other columns in schema order, descending. Columns
    after the last requested one cannot affect the result and are pruned.
    """
    tiebreak = [
        n
        for n in StructType.fromDDL(RIDES).names
        if n not in ("rental_id", "loaded_at")
    ]
    order_by = ["loaded_at", *tiebreak[: max(map(tiebreak.index, columns)) + 1]]
    latest = greatest_per_key(
        rides.select("rental_id", *order_by), ["rental_id"], order_by
    )
    return latest.select("rental_id", *columns)
