"""Read and write reports as a single plain text file with a fixed name."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import split

from spokewise.schemas import END, START
from spokewise.sources.folder import HadoopFolder

REPORT_NAME = "results.txt"


def write_report(lines: DataFrame, output_dir: str, name: str = REPORT_NAME) -> str:
    """Publish one column of lines as an uncompressed, headerless file, and return its path.

    Lines are computed in parallel; only the final write, one line per station pair, runs in a
    single task. The file is written to a staging directory and renamed once complete, so an
    interrupted run leaves the previous report intact.
    """
    report_dir = HadoopFolder(lines.sparkSession, output_dir)
    if report_dir.is_folder(name):
        raise IsADirectoryError(report_dir / name)
    staging_dir = f"_staging-{uuid4().hex}"
    try:
        lines.repartition(1).write.text(report_dir / staging_dir, compression="none")
        (part_file,) = report_dir.names_in(staging_dir)
        report_dir.rename(f"{staging_dir}/{part_file}", name)
    finally:
        report_dir.discard(staging_dir)
    return report_dir / name


def read_distance_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a distance report into four numeric columns, keeping the raw line in ``value``."""
    fields = split("value", ",")
    return spark.read.text(path).select(
        fields[0].cast("long").alias(START),
        fields[1].cast("long").alias(END),
        fields[2].cast("long").alias("ride_count"),
        fields[3].cast("double").alias("total_distance"),
        "value",
    )
