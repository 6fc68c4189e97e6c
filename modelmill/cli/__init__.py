"""Command-line interface. Each command runs one job and prints its output locations as JSON."""

import argparse
import json
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from modelmill.cli import (
    datasets,
    images,
    linear,
    patches,
    runs,
    streams,
    tables,
    tabular,
    text,
)
from modelmill.cli.options import Commands
from modelmill.errors import DataError, SettingsError
from modelmill.session import build_session

COMMAND_GROUPS = (
    tables,
    datasets,
    patches,
    linear,
    tabular,
    images,
    text,
    runs,
    streams,
)


def build_parser(
    program: str, description: str, groups: Iterable[Commands]
) -> argparse.ArgumentParser:
    """Build an argument parser with the subcommands from the given groups."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for group in groups:
        group.add_to(subparsers)
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected command, and print its JSON result or a short error message."""
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"modelmill {options.command}"
    )
    try:
        print(json.dumps(options.run(spark, options)))
    except SettingsError as error:
        parser.error(str(error))
    except (DataError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {type(error).__name__}: {error}\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    run_command(
        build_parser(
            "modelmill", __doc__, [module.command for module in COMMAND_GROUPS]
        ),
        argv,
    )
