"""Ranks, quantiles and totals within groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, with a 1-based rank in ``rank_col``.

    Each task applies the limit locally, so only the final ``n`` rows are ranked in one partition.
    """
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``by`` values (nulls lowest)."""
    return top_per_key(df, keys, [desc(column) for column in by], 1, "_rank").drop(
        "_rank"
    )


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Compute each key's total ``weight`` and one percentile column per entry in ``percents``.

    ``histogram`` holds the frequency of each value, so the cost per key scales with its distinct
    values rather than its row count. Percentiles use the nearest-rank method: they are exact and
    never interpolated.
    """
    window = Window.partitionBy(*keys).orderBy(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = histogram.withColumns(
        {
            "_rank": F.sum(weight).over(running_window),
            "_total": F.sum(weight).over(full_window),
        }
    )
    percentiles = (
        F.min(when(col("_rank") * 100 >= col("_total") * percent, col(value))).alias(
            name
        )
        for name, percent in percents.items()
    )
    return ranked.groupBy(*keys).agg(F.sum(weight).alias(weight), *percentiles)


def grand_total(df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` over ``df`` as a scalar subquery, usable in any DataFrame."""
    return df.agg(F.sum(column)).scalar()
