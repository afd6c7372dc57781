"""Command-line interface, ``python -m zonepulse COMMAND``, with one subcommand per job."""

import argparse
import inspect
from collections.abc import Sequence

from zonepulse.cli import batch, streams
from zonepulse.cli.inputs import Inputs
from zonepulse.cli.options import OPTIONS


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="zonepulse", description="Zone analytics and request observability."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or else this machine",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        help_text = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        for option in command.options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.command.run(Inputs(args), args)
