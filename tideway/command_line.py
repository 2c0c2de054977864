"""Expose functions taking ``(spark, data_dir)`` as CLI subcommands, with their remaining parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tideway.errors import InvalidRequestError, ServiceError, StoreMismatchError
from tideway.plans.inputs import STORES_SETTING
from tideway.session import local_session
from tideway.sources.endpoints import Endpoints
from tideway.sources.live import HttpTransport


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each optional job parameter, inferring its type from the default value."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "transport":
            parser.add_argument(
                "--endpoints",
                type=Path,
                help="JSON file with the addresses of a live service",
            )
            parser.add_argument(
                "--max-in-flight",
                type=int,
                default=HttpTransport.max_in_flight,
                help="calls at once",
            )
        elif parameter.name == "output":
            parser.add_argument(
                option, help="folder for the tables that the job writes"
            )
        elif parameter.name == "schemas":
            parser.add_argument(
                option, type=json.loads, help="JSON object of field types by product"
            )
        elif default is None:
            parser.add_argument(
                option, type=int if parameter.annotation == int | None else str
            )
        elif isinstance(default, bool):
            parser.add_argument(option, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                option, type=type(default[0]), nargs="+", default=default
            )
        else:
            parser.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )


def _build_parser(
    program: str, description: str, jobs: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--cores", help="run on this machine; leave out under spark-submit"
        )
        subparser.add_argument(
            "--stores",
            help="read documents and first readings from the stores in this folder",
        )
        subparser.set_defaults(job=job)
        _add_job_options(subparser, job)
    return parser


def run_jobs(
    program: str,
    description: str,
    jobs: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the job selected by ``argv``, then show its result or write it to Parquet."""
    arguments = vars(_build_parser(program, description, jobs).parse_args(argv))
    job, result_path, cores, stores = (
        arguments.pop(name) for name in ("job", "result", "cores", "stores")
    )
    endpoints = arguments.pop("endpoints", None)
    max_in_flight = arguments.pop("max_in_flight", None)
    if endpoints:
        arguments["transport"] = HttpTransport(
            Endpoints(**json.loads(endpoints.read_text())), max_in_flight
        )

    spark = local_session(cores) if cores else SparkSession.builder.getOrCreate()
    if stores:
        spark.conf.set(STORES_SETTING, stores)
    try:
        result = job(spark, **arguments)
    except (
        InvalidRequestError,
        ServiceError,
        StoreMismatchError,
        FileExistsError,
    ) as error:
        raise SystemExit(f"{program}: {error}") from None
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=40)
