"""The ``roomtide`` CLI, which runs jobs with inputs and outputs specified by URL or path."""

import argparse
from collections.abc import Sequence

from roomtide.cli import batch, queries, streams
from roomtide.cli.context import Context


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="roomtide",
        description="Clean, alert on, curate and analyse indoor climate readings with Spark.",
        epilog="A topic is kafka://host:port/topic or a folder;"
        " a table is jdbc:...#table or a folder.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*streams.COMMANDS, *batch.COMMANDS, *queries.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    args.command.run(Context.open(args.command.name, args.config), args)
