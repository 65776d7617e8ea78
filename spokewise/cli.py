"""Command-line interface. Cluster settings are configured through ``spark-submit``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokewise.jobs import all_jobs
from spokewise.plans.reports import (
    TASKS,
    TaskError,
    validate_task,
    get_preview_lines,
    run_report,
)
from spokewise.sources.inputs import FORMATS, Source


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Invalid arguments cause an exit before Spark starts."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except TaskError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spokewise", description="Bike-share ride analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    report = subparsers.add_parser(
        "report", help="publish a station pair report as results.txt"
    )
    report.set_defaults(command=_publish_report)
    report.add_argument(
        "--task",
        required=True,
        choices=TASKS,
        help="easy: rides per station pair; hard: rides and kilometres per station pair",
    )
    report.add_argument(
        "--rides", required=True, help="a path, a table name or a SQL query"
    )
    report.add_argument("--rides-format", choices=FORMATS, default="parquet")
    report.add_argument("--stations", help="like --rides; read for the hard task only")
    report.add_argument("--stations-format", choices=FORMATS, default="parquet")
    report.add_argument("--output", required=True, help="the folder for results.txt")

    run = subparsers.add_parser("run", help="run any job on a folder of tables")
    run.set_defaults(command=_run_job)
    run.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name that 'jobs' lists"
    )
    run.add_argument(
        "--data", required=True, help="the folder with rides.parquet and the others"
    )
    run.add_argument(
        "--output", help="where to keep the result; without it, some rows are shown"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _publish_report(options: argparse.Namespace) -> None:
    rides = Source(options.rides, options.rides_format)
    stations = (
        Source(options.stations, options.stations_format) if options.stations else None
    )
    validate_task(options.task, stations)
    spark = _get_spark_session(f"{options.task} report")
    path = run_report(spark, options.task, rides, stations, options.output)
    print(f"Wrote {path}. Its lines with the smallest station ids:")
    for _, line in get_preview_lines(spark.read.text(path)).collect():
        print(line)


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    spark = _get_spark_session(options.job)
    if options.output is None:
        job(spark, options.data).show(truncate=False)
    elif "output_dir" in inspect.signature(job).parameters:
        job(spark, options.data, options.output).show(truncate=False)
    else:
        job(spark, options.data).write.parquet(options.output)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _get_spark_session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"spokewise {name}").getOrCreate()
