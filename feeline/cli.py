"""Command-line interface: ``python -m feeline JOB INPUT_DIR [options]``.

A job's keyword parameters are exposed as options, so ``as_of`` becomes ``--as-of``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from feeline.operators.backtests import Scenarios
from feeline.plans import (
    changes,
    corrections,
    finance,
    modelling,
    price_tables,
    quality,
    rating,
    runs,
    streams,
)
from feeline.session import build_session
from feeline.sources.schemas import SchemaError
from feeline.sources.tables import Table

type Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    rating,
    changes,
    quality,
    runs,
    price_tables,
    corrections,
    finance,
    streams,
    modelling,
)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the job named on the command line, then show or export its result."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    if options["job"] == "folders":
        print(*Table(build_session(), options["table"]).folders(), sep="\n")
        return
    job = jobs[options.pop("job")]
    export_dir = options.pop("export")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feeline").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except SchemaError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if export_dir:
        result.write.parquet(export_dir)
    else:
        result.show(truncate=False)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feeline", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    folders_parser = subparsers.add_parser(
        "folders", help="Print the live folders of a stored table."
    )
    folders_parser.add_argument("table", help="the table's path")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        job_parser.add_argument(
            "input_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--export",
            metavar="DIR",
            help="a new folder for the result, instead of showing it",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(job_parser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.name == "output_dir":
        parser.add_argument(
            flag, required=True, help="the folder for the stored tables"
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converters = {
            date: date.fromisoformat,
            datetime: datetime.fromisoformat,
            Decimal: _decimal,
            Scenarios: _decimal_pairs,
        }
        parser.add_argument(
            flag,
            type=converters.get(arg_type, arg_type),
            default=parameter.default,
            help="default: %(default)s",
        )


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None


def _decimal_pairs(text: str) -> list[tuple[Decimal, Decimal]]:
    split_pairs = (pair.partition(":") for pair in text.split(","))
    return [(_decimal(first), _decimal(second)) for first, _, second in split_pairs]
