"""Strategies for merging changes into stored rows. Inputs and output have one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.ranking import greatest_per_key


def add_up(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Sum values from both inputs per key, taking the maximum instead for ``maxima`` columns."""
    aggregates = (
        (F.max(name) if name in maxima else F.sum(name)).alias(name)
        for name in stored.columns
        if name not in keys
    )
    return (
        stored.unionByName(changes)
        .groupBy(*keys)
        .agg(*aggregates)
        .select(*stored.columns)
    )


def overwrite(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``changes`` into ``stored``, matching on ``keys``."""
    return stored.join(changes, list(keys), "left_anti").unionByName(changes)


def keep_greatest(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    by: Sequence[Column | str],
) -> DataFrame:
    """Keep the row with the greatest ``by`` per key. This is idempotent and order-independent."""
    return greatest_per_key(stored.unionByName(changes), keys, by)
