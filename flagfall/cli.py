"""Command-line interface for scheduled jobs. Exits with status 1 on invalid or missing input."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from flagfall.commands import OPTIONS, Command, batch, streams
from flagfall.operators.keys import KeyViolation
from flagfall.session import session_builder
from flagfall.sources.daily_files import MissingColumns
from flagfall.workspace import tidy_run

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = session_builder(f"flagfall {args.run.__name__}").getOrCreate()
    try:
        with tidy_run(spark):
            result = args.run(spark, args)
    except (KeyViolation, MissingColumns, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        print(result)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    members = [*vars(batch).values(), *vars(streams).values()]
    for handler, options in (
        member for member in members if isinstance(member, Command)
    ):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser
