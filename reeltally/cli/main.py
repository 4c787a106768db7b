"""CLI argument parsing and command dispatch."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from reeltally.catalog import GROUPS, LIVE_JOBS, QUERIES
from reeltally.cli import commands
from reeltally.errors import DataCheckError, SchemaError
from reeltally.plans.predictive.jobs import PREDICTORS
from reeltally.session import build_session, scratch_scope
from reeltally.sources.tables import SourceTables

log = logging.getLogger(__name__)

Command = Callable[[SourceTables, Namespace], None]

ARGUMENTS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that `list` shows",
    },
    "table": {"choices": LIVE_JOBS},
    "model": {"choices": PREDICTORS},
    "statement": {"help": "Spark SQL"},
    "feeds": {"nargs": "+", "metavar": "FEED=FOLDER", "help": "in order of priority"},
    "pages": {"help": "the folder of fetched pages"},
    "relations": {"nargs": "+", "help": "names of published tables and views"},
    "--data": {"help": "the folder of source tables"},
    "--warehouse": {"help": "the folder of published tables"},
    "--database": {"help": "a JSON file with a JDBC `url` and its `properties`"},
    "--location": {"help": "the folder that this job keeps current"},
    "--snapshot": {"type": int, "help": "higher than all earlier ones"},
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "taken as UTC if it has no zone",
    },
    "--first": {"type": date.fromisoformat},
    "--last": {"type": date.fromisoformat},
    "--cutoff": {"type": date.fromisoformat, "help": "the first day to predict"},
    "--output": {
        "default": None,
        "help": "a new folder for the rows; else the first are shown",
    },
    "--format": {"default": "parquet", "choices": ("parquet", "csv", "json", "orc")},
    "--every": {
        "default": None,
        "help": "such as '5 minutes'; else drain the input and stop",
    },
    "--reuse-model": {
        "default": False,
        "action": "store_true",
        "help": "do not train again",
    },
    "--strict": {
        "default": False,
        "action": "store_true",
        "help": "fail if anything is found",
    },
}

# Options without a default are required unless suffixed with "?".
# Options joined by "|" are mutually exclusive, and exactly one is required.
COMMANDS: dict[str, tuple[Command, str]] = {
    "query": (commands.run_query, "query --output --format"),
    "sql": (commands.run_sql, "statement --warehouse --database? --output --format"),
    "land": (commands.land, "feeds --snapshot --run-at"),
    "land-targets": (commands.land_targets, "pages"),
    "refresh": (commands.refresh_all, "--warehouse --database?"),
    "ingest": (commands.ingest, "--warehouse|--database"),
    "build": (commands.build, "--warehouse --database?"),
    "load-targets": (commands.load_targets, "--warehouse|--database"),
    "load-sales": (commands.load_sales, "--warehouse|--database"),
    "upgrade-schema": (commands.upgrade_schema, "--warehouse|--database"),
    "export": (commands.export, "relations --warehouse --database"),
    "export-changes": (commands.export_changes, "--warehouse --location"),
    "check": (commands.check, "--warehouse --strict"),
    "update-report": (commands.update_report, "--location"),
    "backfill": (commands.backfill, "--location --first --last"),
    "merge-scrapes": (commands.merge_scrapes, "--location"),
    "merge-sales": (commands.merge_sales, "--location"),
    "extend-history": (commands.extend_history, "--location"),
    "predict": (commands.predict, "model --warehouse --cutoff --reuse-model"),
    "forecast-revenue": (commands.forecast_revenue, "--warehouse --cutoff"),
    "segment": (commands.segment, "--warehouse --reuse-model"),
    "stream": (commands.stream, "table --location --every"),
}


def _add_argument(parser: ArgumentParser, argument: str) -> None:
    if "|" in argument:
        group = parser.add_mutually_exclusive_group(required=True)
        for option in argument.split("|"):
            group.add_argument(option, **ARGUMENTS[option])
    elif argument.endswith("?"):
        parser.add_argument(argument[:-1], **ARGUMENTS[argument[:-1]])
    elif argument.startswith("--") and "default" not in ARGUMENTS[argument]:
        parser.add_argument(argument, required=True, **ARGUMENTS[argument])
    else:
        parser.add_argument(argument, **ARGUMENTS[argument])


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="reeltally", description="Sales and content analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the queries.")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in ("--data", *arguments.split()):
            _add_argument(subparser, argument)
    return parser


def _list_queries() -> None:
    for group, queries in GROUPS.items():
        print(f"{group}:")
        for name, query in queries.items():
            print(f"  {name:30} {query.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a data or schema check failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    spark = build_session()
    command, _ = COMMANDS[args.command]
    try:
        with scratch_scope(spark):
            command(SourceTables(spark, args.data), args)
    except (DataCheckError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0
