"""Command-line interface: list jobs, or run a batch job, SQL query or streaming job."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hearthbook.jobs import JOBS
from hearthbook.plans.computed import register_sql_objects
from hearthbook.schema import CLAIM, CUSTOMER, ENTRY_FEED, PAYMENT
from hearthbook.session import build_session
from hearthbook.streaming import claims, customers, gates
from hearthbook.streaming.runner import read_stream

# Maps each streaming job's name to its function and streaming input tables.
STREAMS = {
    job.__name__: (job, tables)
    for job, *tables in (
        (gates.payment_gate, ENTRY_FEED),
        (gates.enrolment_gate, ENTRY_FEED),
        (claims.claim_limit_alerts, CLAIM),
        (claims.claim_bursts, CLAIM),
        (claims.claim_first_payment, CLAIM, PAYMENT),
        (claims.daily_payouts, PAYMENT),
        (customers.credit_upsert, ENTRY_FEED),
        (customers.source_report, CUSTOMER),
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        streaming_jobs = {f"{name} (stream)": job for name, (job, _) in STREAMS.items()}
        for name, job in {**JOBS, **streaming_jobs}.items():
            print(f"{name:30} {job.__doc__.splitlines()[0].replace('``', '')}")
        return
    try:
        runner = {"run": _batch_run, "sql": _sql_run, "stream": _stream_run}[
            arguments.command
        ](arguments)
    except (ArithmeticError, TypeError, ValueError) as error:
        parser.error(str(error))
    result = runner(build_session(arguments.master))
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(arguments.show, truncate=40)


def parse_job_options(job: Callable, settings: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` settings into keyword arguments, inferring types from the job's defaults."""
    parameters = inspect.signature(job).parameters.values()
    defaults = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes {sorted(defaults)}"
            )
        options[name] = _parse_option_value(defaults[name], raw_value)
    return options


def _parse_option_value(default: object, raw_value: str) -> object:
    if isinstance(default, date):
        return (
            datetime.fromisoformat(raw_value)
            if ":" in raw_value
            else date.fromisoformat(raw_value)
        )
    if isinstance(default, tuple):
        return tuple(
            _parse_option_value(default[0], item) for item in raw_value.split(",")
        )
    if dataclasses.is_dataclass(default):
        return dataclasses.replace(default, **json.loads(raw_value))
    if isinstance(default, Mapping):
        return json.loads(raw_value)
    return (
        type(default)(raw_value)
        if isinstance(default, int | float | Decimal)
        else raw_value
    )


def _batch_run(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job = JOBS[arguments.job]
    options = parse_job_options(job, arguments.set)
    if arguments.output:
        if "output" not in inspect.signature(job).parameters:
            raise ValueError(
                f"{arguments.job} writes no tables; use --save to keep its result"
            )
        options["output"] = arguments.output
    return lambda spark: job(spark, arguments.source, **options)


def _sql_run(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    def run(spark: SparkSession) -> DataFrame:
        register_sql_objects(
            spark, arguments.source, arguments.directory, arguments.as_of
        )
        return spark.sql(arguments.query)

    return run


def _stream_run(arguments: argparse.Namespace) -> Callable[[SparkSession], DataFrame]:
    job, tables = STREAMS[arguments.job]
    options = {**parse_job_options(job, arguments.set), "output": arguments.output}
    if "source" in inspect.signature(job).parameters:
        if not arguments.source:
            raise ValueError(
                f"{arguments.job} also reads stored tables; name their folder with --source"
            )
        options["source"] = arguments.source

    def run(spark: SparkSession) -> DataFrame:
        streams = (
            read_stream(
                spark,
                f"{arguments.landing}/{table.name}",
                table,
                arguments.files_per_increment,
            )
            for table in tables
        )
        return job(*streams, **options).finish()

    return run


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit gives one"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    common_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead",
    )
    options_parser = argparse.ArgumentParser(add_help=False)
    options_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    source_help = "folders with <table>.parquet for each table; the first that has a table supplies it"

    parser = argparse.ArgumentParser(prog="hearthbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser, options_parser], help="run a batch job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("source", nargs="+", help=source_help)
    run_parser.add_argument(
        "--output",
        help="folder for the tables that the job writes; give it again to resume",
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query the tables, views and lookups"
    )
    sql_parser.add_argument("source", nargs="+", help=source_help)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--directory",
        help="path or catalog name of the e-mail directory, if the source has none",
    )
    sql_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="time that ages refer to; by default now",
    )

    stream_parser = subparsers.add_parser(
        "stream", parents=[common_parser, options_parser], help="run a streaming job"
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="job")
    stream_parser.add_argument(
        "landing",
        help="folder with a subfolder per table, in which Parquet files arrive",
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's tables and progress"
    )
    stream_parser.add_argument("--source", nargs="+", help=source_help)
    stream_parser.add_argument("--files-per-increment", type=int, metavar="COUNT")
    return parser
