"""Control re-evaluation and parallelism of expensive Spark computations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the projected expression, so parsing or
    a distance calculation would run once per reference. Generator output is never inlined, and a
    single-row generator still supports whole-stage code generation.
    """
    passthrough_cols = [df[f"`{name}`"] for name in df.columns if name not in columns]
    new_cols = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*passthrough_cols, inline(array(new_cols)))


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` to the default parallelism for expensive per-row work.

    Adaptive query execution sizes partitions by bytes, so it would otherwise coalesce a small
    input into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
