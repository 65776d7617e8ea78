"""Format report lines and normalise station names and bike models."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_number,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
)

from spokewise.schemas import PAIR, UNKNOWN


def format_six_decimals(number: Column | str) -> Column:
    """Format a double with exactly six decimal places and no thousands separators.

    ``format_number`` rounds the exact binary value with ties to even. ``format_string`` and
    decimal casts round the shortest decimal form instead, and often differ in the last digit.
    """
    return translate(format_number(number, 6), ",", "")


def format_count_line() -> Column:
    """Format a station pair's ride count as ``start,end,count``."""
    return concat_ws(",", *PAIR, "ride_count").alias("value")


def format_distance_line() -> Column:
    """Format a station pair's ride count and total distance as ``start,end,count,total``."""
    return concat_ws(
        ",", *PAIR, "ride_count", format_six_decimals("total_distance")
    ).alias("value")


def clean_name(name: Column | str) -> Column:
    """Lowercase and trim a station name, collapse whitespace and remove spaces before commas."""
    single_spaced = regexp_replace(lower(name), r"\s+", " ")
    return replace(trim(single_spaced), lit(" ,"), lit(","))


def normalise_bike_model(model: Column | str) -> Column:
    """Lowercase and trim a bike model, defaulting to ``unknown`` if null or blank."""
    return coalesce(nullif(lower(trim(model)), lit("")), lit(UNKNOWN))
