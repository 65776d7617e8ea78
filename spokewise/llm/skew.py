"""Joins on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from spokewise.workspace import materialise

SALT_BUCKETS = 1024


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one row per ``join_key``, salting to reduce skew.

    The salt is a hash of the ``spread_by`` column. Lookup rows are replicated only for the salts
    that occur with their key, so rare keys stay cheap. Both sides of the final join are plain
    shuffles, which lets Spark split any partition that is still skewed. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    salted_lookup = materialise(
        salted.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted.join(salted_lookup, [join_key, "_salt"]).drop("_salt")
