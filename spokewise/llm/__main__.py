"""Run a corpus job from the command line. Configure cluster settings through ``spark-submit``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokewise.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Write a job's result as Parquet. Invalid arguments cause an exit before Spark starts."""
    parser = argparse.ArgumentParser(
        "spokewise.llm", description="Prepare a training corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="the folder with documents.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spokewise {options.job}").getOrCreate()
    JOBS[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
