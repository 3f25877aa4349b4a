"""Command-line interface for running the batch jobs from a scheduler.

Each command's options mirror its job's parameters, with the same names and defaults.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any, get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from idcohort.catalog import discover_queries
from idcohort.params import (
    DEFAULT_DRAW,
    DateRange,
    Draw,
    DrawMethod,
    WriteMode,
    parse_day,
)
from idcohort.plans import (
    compaction,
    daily,
    late_merge,
    relayout,
    requests,
    resume,
    weekly,
)
from idcohort.plans.erasure import erase_ids
from idcohort.plans.fraction_change import change_fractions
from idcohort.plans.reporting import PartialRun
from idcohort.plans.two_window import run_two_window
from idcohort.sources.files import exists


def run_query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a ready-made query on a folder of the standard tables."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    return queries[name](spark, tables)


COMMANDS = {
    "weekly": weekly.run_weekly,
    "weekly-folder": weekly.run_weekly_on_folder,
    "weekly-checked": weekly.run_weekly_checked,
    "weekly-all-sources": weekly.run_weekly_all_sources,
    "weekly-backfill": weekly.run_weekly_backfill,
    "weekly-requests": requests.run_weekly_requests,
    "daily": daily.run_daily,
    "daily-resumable": resume.run_daily_resumable,
    "daily-backfill": daily.run_daily_backfill,
    "daily-requests": requests.run_daily_requests,
    "late-merge": late_merge.run_late_merge,
    "two-window": run_two_window,
    "compact": compaction.compact_cohorts,
    "erase": erase_ids,
    "change-fraction": change_fractions,
    "relayout": relayout.run_relayout,
    "query": run_query,
}

# Maps each parameter name to its type converter and help text.
_OPTIONS: dict[str, tuple[Callable[[str], Any], str]] = {
    "event_path": (str, "the event store"),
    "source_folder": (str, "one source's src=<source> folder of an event store"),
    "cohort_path": (str, "the cohort store"),
    "record_path": (str, "the store of sampled records"),
    "quarantine_path": (str, "where rows with unusable IDs go"),
    "store_path": (str, "where the copy goes"),
    "src": (str, "the source"),
    "window": (DateRange.parse, "days to draw IDs from, as FROM..TO"),
    "id_window": (DateRange.parse, "days to draw IDs from, as FROM..TO"),
    "record_window": (DateRange.parse, "days to extract, as FROM..TO"),
    "days": (DateRange.parse, "a day to extract, or FROM..TO"),
    "deliveries": (DateRange.parse, "look only at this day of delivery, or FROM..TO"),
    "cohort_date": (
        parse_day,
        "the last day of the window that the cohort was drawn from",
    ),
    "fraction": (float, "the share of IDs to keep, from 0 to 1"),
    "stored_fraction": (float, "the share of IDs that the stores hold now"),
    "seed": (int, "the number that makes a draw repeatable"),
    "method": (str, " or ".join(get_args(DrawMethod))),
    "mode": (str, " or ".join(get_args(WriteMode))),
    "id_col": (str, "the name of the ID column"),
    "max_files": (int, "most data files per source and day"),
    "rows_per_file": (int, "rows that make a further file worthwhile"),
    "days_per_step": (int, "days that share one pass over the events"),
    "all_sources": (bool, "follow the members through every source"),
    "any_spelling": (bool, "ignore the case and padding of device IDs"),
    "settings": (str, "Parquet table of src, frac, salt and num_files"),
    "requests": (str, "Parquet table of job calls"),
    "excluded": (str, "Parquet table of IDs that must not be drawn"),
    "opted_out": (str, "Parquet table of IDs to erase"),
    "name": (str, "the query, such as reports.retention"),
    "tables": (str, "the folder that holds the tables"),
}
_TABLE_OPTIONS = ("settings", "requests", "excluded", "opted_out")
_NON_CLI_PARAMS = ("spark", "on_stored")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Invalid arguments exit with status 2 before anything is written."""
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    command = arguments.pop("command")
    output = arguments.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("idcohort").setLevel(logging.INFO)
    try:
        _write_result(_run_command(command, arguments, output), output)
    except ValueError as error:
        parser.exit(2, f"{parser.prog} {command}: error: {error}\n")


def _run_command(command: str, arguments: dict[str, Any], output: str | None) -> object:
    if "fraction" in arguments:
        arguments["draw"] = Draw(
            **{name: arguments.pop(name) for name in asdict(DEFAULT_DRAW)}
        )
    spark = SparkSession.builder.appName(f"idcohort {command}").getOrCreate()
    if output is not None and exists(spark, output):
        raise ValueError(f"the output folder {output} exists already")
    for name in _TABLE_OPTIONS:
        if arguments.get(name) is not None:
            arguments[name] = spark.read.parquet(arguments[name])
    return COMMANDS[command](spark, **arguments)


def _write_result(result: object, output: str | None) -> None:
    if isinstance(result, DataFrame):
        result.write.parquet(output)
    elif isinstance(result, PartialRun):
        print(result.rows_written, result.report_path, sep="\n")
    else:
        print(result)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "idcohort", description="Draw cohorts of IDs and follow them."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option, default in _get_param_defaults(job).items():
            _add_option(subparser, option, default)
        if get_type_hints(job)["return"] is DataFrame:
            subparser.add_argument(
                "--output", required=True, help="a new folder for the job's table"
            )
    return parser


def _get_param_defaults(job: Callable) -> dict[str, Any]:
    """Return a job's CLI parameters and defaults, expanding ``draw`` into its three fields."""
    defaults = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "draw":
            defaults |= asdict(parameter.default)
        elif name not in _NON_CLI_PARAMS:
            defaults[name] = parameter.default
    return defaults


def _add_option(parser: ArgumentParser, name: str, default: Any) -> None:
    convert, help_text = _OPTIONS[name]
    flag = "--" + name.replace("_", "-")

    def parse(text: str) -> Any:
        try:
            return convert(text)
        except ValueError as error:
            raise ArgumentTypeError(error) from error

    if convert is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif default is inspect.Parameter.empty:
        parser.add_argument(flag, type=parse, required=True, help=help_text)
    else:
        parser.add_argument(
            flag, type=parse, default=default, help=f"{help_text} [{default}]"
        )
