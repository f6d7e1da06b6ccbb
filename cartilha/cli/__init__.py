"""Build, check and query a lake for the school literacy indicator."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartilha.cli.arguments import ARGUMENTS
from cartilha.cli.commands import COMMANDS
from cartilha.session import build_session


def build_parser() -> ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = ArgumentParser(prog="cartilha", description=__doc__)
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, using `spark` if given. Return exit code 1 if a data quality check fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cartilha").setLevel(logging.INFO)
    passed = args.command(spark or build_session(f"cartilha {args.name}"), args)
    return 1 if passed is False else 0
