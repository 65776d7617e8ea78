"""Coerce, validate and deduplicate typed or raw station records to one location per station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from spokewise.functions.coordinates import is_valid_point
from spokewise.functions.fields import coerce_coordinate, coerce_id, is_missing
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.ranking import greatest_per_key

FIELDS = ("id", "latitude", "longitude")
LOCATION = ("latitude", "longitude")

# Sort key for picking a station's latest reading. The larger reading id breaks timestamp ties.
READING_ORDER = ("reported_at", "reading_id")

_EXPECTED_DTYPES = {("id", "bigint"), ("latitude", "double"), ("longitude", "double")}


def coerce_stations(stations: DataFrame) -> DataFrame:
    """Coerce ``id`` to an integer ``station_id`` and the coordinates to doubles.

    A field that cannot be coerced becomes null. Other columns pass through.
    """
    if not _EXPECTED_DTYPES <= set(stations.dtypes):
        stations = with_columns_no_pushdown(
            stations, **dict(zip(FIELDS, _coerce_fields(stations)))
        )
    return stations.withColumnRenamed("id", "station_id")


def complete_stations(stations: DataFrame) -> DataFrame:
    """Return coerced records with a non-null id and coordinates. Zero and NaN values are kept."""
    return coerce_stations(stations).filter(
        col("station_id").isNotNull()
        & col("latitude").isNotNull()
        & col("longitude").isNotNull()
    )


def usable_stations(stations: DataFrame) -> DataFrame:
    """Return complete records with a valid latitude and longitude."""
    return complete_stations(stations).filter(_has_valid_location())


def station_locations(stations: DataFrame) -> DataFrame:
    """Return one ``latitude`` and ``longitude`` per ``station_id`` to prevent join fan-out.

    If a station's usable records conflict, the smallest (latitude, longitude) pair is kept.
    """
    min_location = F.min(struct(*LOCATION)).alias("location")
    per_station = usable_stations(stations).groupBy("station_id").agg(min_location)
    return per_station.select("station_id", "location.*")


def latest_readings(feed: DataFrame) -> DataFrame:
    """Return the latest usable reading per station, ignoring readings with a null timestamp."""
    readings = usable_stations(feed).filter(col("reported_at").isNotNull())
    return greatest_per_key(readings, ["station_id"], READING_ORDER)


def known_stations(stations: DataFrame) -> DataFrame:
    """Return each ``station_id`` with complete records, flagged ``located`` if any is usable."""
    located = bool_or(_has_valid_location()).alias("located")
    return complete_stations(stations).groupBy("station_id").agg(located)


def station_rejection_reason(stations: DataFrame) -> Column:
    """Return the reason ``usable_stations`` rejects a row, or null if the row is accepted."""
    id_missing, latitude_missing, longitude_missing = (
        is_missing(stations, n) for n in FIELDS
    )
    station_id, latitude, longitude = _coerce_fields(stations)
    return (
        when(id_missing | latitude_missing | longitude_missing, "null_field")
        .when(
            station_id.isNull() | latitude.isNull() | longitude.isNull(),
            "unparsable_field",
        )
        .when(~is_valid_point(latitude, longitude), "bad_coordinates")
    )


def _coerce_fields(stations: DataFrame) -> list[Column]:
    return [
        coerce_id(stations, "id"),
        *(coerce_coordinate(stations, n) for n in LOCATION),
    ]


def _has_valid_location() -> Column:
    return is_valid_point(col("latitude"), col("longitude"))
