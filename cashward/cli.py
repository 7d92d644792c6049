"""Command-line interface: ``python -m cashward <query> <data folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from cashward.controls import queries as controls
from cashward.jobs import queries as jobs
from cashward.jobs.recovery import abandon_run
from cashward.models import queries as models
from cashward.operators import queries as operators
from cashward.reports import queries as reports
from cashward.session import build_session
from cashward.streaming import queries as streaming

_ABANDON_COMMAND = "abandon_run"


def _book_and_year(text: str) -> tuple[int, int]:
    book_id, year_id = text.split(":")
    return int(book_id), int(year_id)


# Each subcommand exposes only the options that match its function's parameters.
_OPTIONS = {
    "output": {"help": "the folder that keeps what is stored; without it, a trial run"},
    "store": {
        "help": "an output folder of the jobs, whose lines and flags are read as well"
    },
    "run_id": {
        "help": "the name of this run; submit a stopped run again under the same name"
    },
    "newer": {"help": "a later export of the same books"},
    "destination": {"help": "the folder from which the accounting system imports"},
    "as_of": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": "the day of the export",
    },
    "years": {
        "type": _book_and_year,
        "nargs": "+",
        "metavar": "BOOK_ID:YEAR_ID",
        "help": "handle just these fiscal years",
    },
    "notes": {
        "action": "store_true",
        "help": "list the documents behind each posted line",
    },
}


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions by name. Each takes a SparkSession and the export directory."""
    return {
        name: function
        for module in (jobs, operators, reports, controls, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either write the result to Parquet or show its first rows."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if options["query"] == _ABANDON_COMMAND:
        abandon_run(build_session(), options["output"], options["run"])
        return
    query = get_commands()[options.pop("query")]
    save_path = options.pop("save", None)
    if (
        "output" in options
        and "run_id" in _get_parameters(query)
        and "run_id" not in options
    ):
        parser.error(
            "--output needs --run-id, which tells a new run from the retry of an old one"
        )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cashward").setLevel(logging.INFO)
    result = query(build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cashward", description="Cash-basis accounting on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="query", required=True)
    for name, function in get_commands().items():
        subparser = subparsers.add_parser(
            name,
            help=function.__doc__,
            description=function.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "data_dir", help="exported Parquet tables, or a loaded ledger"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
        for option, settings in _OPTIONS.items():
            if parameter := _get_parameters(function).get(option):
                defaults = {"required": parameter.default is parameter.empty}
                subparser.add_argument(
                    f"--{option.replace('_', '-')}", **defaults | settings
                )
    abandon_parser = subparsers.add_parser(
        _ABANDON_COMMAND, help="Give up a stopped run, so that none of it counts."
    )
    abandon_parser.add_argument(
        "output", help="the folder that keeps the job's changes"
    )
    abandon_parser.add_argument("run", help="the job and run id, such as close.2025-07")
    return parser


def _get_parameters(
    function: Callable[..., DataFrame],
) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(function).parameters
