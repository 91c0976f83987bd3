"""Command-line interface. Usage: `python -m tillstream <command> --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any, get_type_hints

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tillstream
from tillstream import commands
from tillstream.functions.clock import to_day, to_utc
from tillstream.plans.catalog import all_queries
from tillstream.schema import METRICS
from tillstream.session import get_session
from tillstream.sources.topic import open_topic


def seconds(text: str) -> timedelta:
    """Parse a positive duration in seconds."""
    if float(text) <= 0:
        raise ValueError(text)
    return timedelta(seconds=float(text))


def moment(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no time zone."""
    return to_utc(datetime.fromisoformat(text))


def pair(text: str) -> tuple[str, str]:
    """Parse a `name=value` argument."""
    name, value = text.split("=", 1)
    return name, value


# argparse settings for each command parameter. `required` and `default` are derived from the command's signature.
POSITIONALS: dict[str, dict[str, Any]] = {
    "metric": {"choices": [metric.name for metric in METRICS]},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a Spark SQL query"},
}
OPTIONS: dict[str, dict[str, Any]] = {
    "topic": {
        "type": open_topic,
        "help": "kafka://host:port/name, or a folder of Parquet messages",
    },
    "archive": {"help": "folder of the raw archive"},
    "views": {"help": "folder of the batch views"},
    "counters": {"help": "folder of the live counters"},
    "root": {
        "help": "folder for the archive, the views, the counters and the dashboard"
    },
    "store": {"help": "folder of views, of counters or of another job's tables"},
    "target": {"help": "folder to write to"},
    "orders": {"help": "Parquet table of typed orders"},
    "data": {"help": "folder of input tables"},
    "checkpoint": {"help": "folder for the stream's progress"},
    "offsets": {
        "help": "Parquet table of the positions that another writer of the archive committed"
    },
    "group": {"help": "that writer's consumer group"},
    "folder_by": {
        "choices": ["arrival", "flush"],
        "help": "the clock behind the archive's folders",
    },
    "sink": {"help": "a Spark sink format"},
    "sink_options": {
        "type": pair,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "options of the sink",
    },
    "parameters": {
        "type": pair,
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "values of the :name markers",
    },
    "interval": {"type": seconds, "help": "seconds between micro-batches"},
    "lifetime": {"type": seconds, "help": "seconds for which a counter lives"},
    "days": {
        "type": to_day,
        "nargs": "+",
        "metavar": "DAY",
        "help": "days as yyyy-MM-dd",
    },
    "first_day": {"type": to_day, "help": "first event day, as yyyy-MM-dd"},
    "last_day": {"type": to_day, "help": "last event day, included"},
    "limit": {"type": int, "help": "how many items to serve; -n drops the last n"},
    "now": {"type": moment, "help": "ISO-8601 time to use in place of the present"},
    "once": {"action": "store_true", "help": "work off what is waiting, then end"},
    "strict": {
        "action": "store_true",
        "help": "fail on a rejected message instead of setting it aside",
    },
    "from_start": {
        "action": "store_true",
        "help": "on the first start, also count what the topic already holds",
    },
    "forget_expired": {
        "action": "store_true",
        "help": "let the counter log shed the counters that have expired",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON lines, or write it as Parquet if `--output` is set."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    output_path = args.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(tillstream.__name__).setLevel(logging.INFO)
    result_df = command(
        get_session(f"tillstream {_to_kebab_case(command.__name__)}"), **args
    )
    if result_df is None:
        return
    if output_path is None:
        _print_json_lines(result_df)
    else:
        result_df.write.parquet(output_path)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `commands.COMMANDS`."""
    parser = argparse.ArgumentParser(prog="tillstream", description=tillstream.__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in commands.COMMANDS:
        summary = inspect.getdoc(command)
        _add_arguments(
            subparsers.add_parser(
                _to_kebab_case(command.__name__), help=summary, description=summary
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _spark, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        if parameter.name in POSITIONALS:
            parser.add_argument(parameter.name, **POSITIONALS[parameter.name])
        else:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    if get_type_hints(command)["return"] is DataFrame:
        parser.add_argument(
            "--output",
            help="new folder to write the result to as Parquet, instead of printing it",
        )


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _print_json_lines(df: DataFrame) -> None:
    for (line,) in df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(line)
