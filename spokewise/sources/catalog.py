"""Save results as named tables in the session catalog."""

from pyspark.sql import DataFrame

from spokewise.sources.stored_table import VersionedTable


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``df`` under ``path``, register it as the catalog table ``name``, and return the table.

    The table location is updated only after the write completes, so queries against an existing
    table of that name keep working throughout.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.table(name).dtypes != df.dtypes:
        raise ValueError(f"the table {name} exists and has other columns")
    table = VersionedTable(spark, path)
    table.replace(df)
    (location,) = table.folders()
    if not exists:
        return spark.catalog.createTable(name, location, "parquet", df.schema)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location",
        {"name": name, "location": location},
    )
    return spark.table(name)
