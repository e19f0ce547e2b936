"""Command-line interface. Each command is a function whose parameters become its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import UTC, date, datetime
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame

from postledger.commands import COMMANDS
from postledger.jobs import folder_jobs
from postledger.session import build_session

_NO_DEFAULT = inspect.Parameter.empty


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``, assuming UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTION_TYPES = {
    str: {},
    bool: {"action": "store_true"},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime: {"type": instant, "metavar": "TIME"},
    Sequence[str]: {"nargs": "*"},
}


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(function).parameters.values() if p.name != "spark"
    ]


def _add_options(
    parser: argparse.ArgumentParser, function: Callable, defaults: Any = None
) -> None:
    """Add an option per parameter or dataclass field, preferring defaults from ``defaults``."""
    for parameter in _cli_parameters(function):
        annotation = parameter.annotation
        default = getattr(defaults, parameter.name, parameter.default)
        if is_dataclass(annotation):
            _add_options(parser, annotation, default)
            continue
        kwargs = (
            {"choices": get_args(annotation)}
            if get_origin(annotation) is Literal
            else _OPTION_TYPES[annotation]
        )
        if default is _NO_DEFAULT:
            kwargs = {**kwargs, "required": True}
        else:
            kwargs = {
                **kwargs,
                "default": default,
                "help": "default: %(default)s" if default else None,
            }
        parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def _build_kwargs(function: Callable, options: argparse.Namespace) -> dict[str, Any]:
    return {
        parameter.name: (
            parameter.annotation(**_build_kwargs(parameter.annotation, options))
            if is_dataclass(parameter.annotation)
            else getattr(options, parameter.name)
        )
        for parameter in _cli_parameters(function)
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with the table maintenance commands, followed by the data directory jobs."""
    parser = argparse.ArgumentParser(
        "postledger", description="E-mail event analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*COMMANDS, *folder_jobs().values()):
        summary = inspect.getdoc(function).splitlines()[0]
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
        if inspect.signature(function).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="new folder for the result; else show its head"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("postledger").setLevel(logging.INFO)
    spark = build_session(f"postledger {options.function.__name__}")
    result = options.function(spark, **_build_kwargs(options.function, options))
    if isinstance(result, DataFrame) and options.output:
        result.write.parquet(options.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
