"""Raw export files: rides as JSON Lines and stations as CSV."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from spokewise.operators.stations import FIELDS
from spokewise.sources.inputs import CSV_DIALECT


def write_ride_lines(exports: DataFrame, path: str) -> None:
    """Write JSON Lines files to a new directory, one ``payload`` per line."""
    exports.select(_replace_line_breaks("payload")).write.text(path)


def write_station_csv(stations: DataFrame, path: str) -> None:
    """Write the station id and coordinate strings as CSV files to a new directory."""
    stations.select(*map(_replace_line_breaks, FIELDS)).write.options(
        **CSV_DIALECT
    ).csv(path)


def read_station_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read files in the ``write_station_csv`` format, with every column as a string."""
    schema = ", ".join(f"{name} STRING" for name in FIELDS)
    return spark.read.schema(schema).options(**CSV_DIALECT).csv(path)


def _replace_line_breaks(name: str) -> Column:
    """Replace line breaks with tabs to keep the files splittable.

    A tab is legal exactly where a line break is: between JSON tokens, but neither inside a JSON
    string nor in a station field. Record validity is therefore unchanged.
    """
    return regexp_replace(name, "[\r\n]", "\t").alias(name)
