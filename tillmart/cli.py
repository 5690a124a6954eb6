"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tillmart.jobs import JOBS, Job
from tillmart.rules import Rules, load_rules
from tillmart.session import build_session
from tillmart.sources import PublishedTable, SchemaError, catalog_source

_HELP = {
    "target": "folder of the table that the job publishes",
    "mart": "folder of the published mart; without it one is built for this run",
    "sketches": "folder in which to keep the daily buyer summaries",
    "inbox": "folder in which deliveries arrive; without it the source table is replayed",
    "rules": "TOML file with the business rules that differ from the defaults",
    "run_time": "time at which ages and load stamps are figured (default: now)",
    "since": "arrival time at which the delivery starts, such as 2025-08-01T00:00",
    "first_run_time": "run time of the table that the drill starts from",
    "catalog_name": "catalog view that is to show the mart, such as marts.sales",
    "convert_ids": "accept ids stored as text or narrower integers, and stop on one that is not a whole number",
    "cutoff": "first day that the model may not learn from, such as 2025-03-01",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    try:
        run(build_session(), options)
    except SchemaError as error:
        sys.exit(f"tillmart: {error}")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job and publish its result, or show the first rows if no target is given."""
    job = JOBS[options.job]
    parameters = {name: getattr(options, name) for name in _get_job_parameters(job)}
    result_df = job(
        spark, options.source or catalog_source(options.database), **parameters
    )
    if not options.target:
        result_df.show()
    elif "target" not in parameters:
        PublishedTable(spark, options.target).replace(result_df)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillmart", description="Sales and loyalty analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--source", help="folder that holds TABLE.parquet for each source table"
        )
        source_group.add_argument(
            "--database", help="catalog database that holds the source tables"
        )
        subparser.add_argument("--target", help=_HELP["target"])
        for parameter in _get_job_parameters(job).values():
            if parameter.name != "target":
                _add_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the leading session and source."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the CLI option for a job parameter.

    Dates are required and the run time defaults to now, so a scheduled run never falls back on a fixed date.
    """
    converters = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        Rules: _parse_rules_arg,
    }
    option = f"--{parameter.name.replace('_', '-')}"
    is_run_time = parameter.name == "run_time"
    if parameter.annotation is bool:
        parser.add_argument(option, action="store_true", help=_HELP[parameter.name])
        return
    parser.add_argument(
        option,
        type=converters.get(parameter.annotation, str),
        required=parameter.annotation in (date, datetime) and not is_run_time,
        default=(
            datetime.now().replace(microsecond=0) if is_run_time else parameter.default
        ),
        help=_HELP.get(parameter.name, "default: %(default)s"),
    )


def _parse_rules_arg(path: str) -> Rules:
    try:
        return load_rules(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
