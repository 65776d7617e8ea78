"""Read rides and stations from files, catalog tables or a SQL query."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokewise.functions.fields import integer_from_text
from spokewise.operators.evaluation import with_columns_no_pushdown
from spokewise.operators.exports import parse_exports
from spokewise.operators.stations import FIELDS
from spokewise.schemas import PAIR

FORMATS = ("parquet", "orc", "json", "csv", "table", "sql")

# A header line, quotes doubled inside quoted fields, and no trimming of values.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Source:
    """An input source. ``location`` is a path, table name or SQL query, depending on ``format``.

    Types are never inferred from the data: CSV columns are read as strings and named from the
    header, and JSON values keep their original types. CSV files whose headers put the required
    columns in different positions are rejected, since one shared schema would swap their fields.
    """

    location: str
    format: str = "parquet"

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; choose from {', '.join(FORMATS)}"
            )

    def rides(self, spark: SparkSession) -> DataFrame:
        """Read the two station id columns, unfiltered. CSV digit strings are parsed as integers."""
        if self.format == "json":
            return parse_exports(spark.read.text(self.location).toDF("payload")).select(
                *PAIR
            )
        rides = self._load(spark).select(*PAIR)
        if self.format == "csv":
            return with_columns_no_pushdown(
                rides, **{c: integer_from_text(col(c)) for c in PAIR}
            )
        return rides

    def stations(self, spark: SparkSession) -> DataFrame:
        """Read the ``id``, ``latitude`` and ``longitude`` columns without filtering or casting."""
        if self.format == "json":
            schema = ", ".join(f"{name} VARIANT" for name in FIELDS)
            return spark.read.schema(schema).json(self.location)
        return self._load(spark).select(*FIELDS)

    def _load(self, spark: SparkSession) -> DataFrame:
        if self.format == "sql":
            return spark.sql(self.location)
        if self.format == "table":
            return spark.table(self.location)
        options = CSV_DIALECT | {"enforceSchema": False} if self.format == "csv" else {}
        return spark.read.load(self.location, self.format, **options)
