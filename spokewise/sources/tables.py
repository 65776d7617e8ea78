"""Readers for the bike-share input tables, stored as ``NAME.parquet`` in one directory.

Explicit schemas avoid running a Spark job for schema inference. Column pruning still applies, so
Spark reads only the columns a query uses.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise import schemas


def path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of the given table."""
    return f"{data_dir}/{table_name}.parquet"


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read docked rentals. A reloaded or corrected rental has multiple rows."""
    return spark.read.schema(schemas.RIDES).parquet(path(data_dir, "rides"))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stations table, which may contain duplicate IDs and invalid coordinates."""
    return spark.read.schema(schemas.STATIONS).parquet(path(data_dir, "stations"))


def read_ride_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw ride exports, with one unparsed JSON payload per row."""
    return spark.read.schema(schemas.RIDE_EXPORTS).parquet(
        path(data_dir, "ride_exports")
    )


def read_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history of station readings, with IDs and coordinates as unparsed strings."""
    return spark.read.schema(schemas.STATION_FEED).parquet(
        path(data_dir, "station_feed")
    )


def read_gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read dockless trips. Rows that share a ``trip_id`` are exact duplicates."""
    return spark.read.schema(schemas.GPS_TRIPS).parquet(path(data_dir, "gps_trips"))


def read_street_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nodes (junctions) of the street network."""
    return spark.read.schema(schemas.STREET_NODES).parquet(
        path(data_dir, "street_nodes")
    )


def read_street_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges of the street network. Multiple edges may connect the same two nodes."""
    return spark.read.schema(schemas.STREET_LINKS).parquet(
        path(data_dir, "street_links")
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the ``rides`` and ``stations`` tables as temporary views in this session."""
    read_rides(spark, data_dir).createOrReplaceTempView("rides")
    read_stations(spark, data_dir).createOrReplaceTempView("stations")
