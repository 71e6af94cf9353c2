"""CLI commands and their shared options."""

import json
from argparse import Namespace
from collections.abc import Callable
from datetime import date
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from flagfall.catalog import discover_builtin_queries
from flagfall.fleets import FLEETS, Fleet
from flagfall.shifts.building import REST_HOURS

Action = Callable[[SparkSession, Namespace], object]


class Command(NamedTuple):
    """A CLI subcommand and its options.

    The handler's name and docstring become the command's name and help text. Its return value,
    if any, is printed.
    """

    run: Action
    options: tuple[str, ...]


def command(*options: str) -> Callable[[Action], Command]:
    """Decorate a function as a CLI command that accepts the given :data:`OPTIONS`."""
    return lambda handler: Command(handler, options)


def fleet(name: str) -> Fleet:
    """Look up a fleet by colour or code."""
    for candidate in FLEETS:
        if name in (candidate.colour, candidate.code):
            return candidate
    raise ValueError(name)


def month(text: str) -> date:
    """Parse a ``yyyy-MM`` string into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


OPTIONS = {
    "--root": dict(required=True, help="folder of the daily files and of all tables"),
    "--data": dict(
        required=True, help="dataset folder, with one Parquet table per feed"
    ),
    "--fleet": dict(required=True, type=fleet, help="yellow or green"),
    "--as-of": dict(
        type=date.fromisoformat, default=date.today(), help="default: today"
    ),
    "--since": dict(
        required=True, type=date.fromisoformat, help="date of the first run"
    ),
    "--month": dict(type=month, help="yyyy-MM; default: the month before --as-of"),
    "--months": dict(
        type=month, nargs="+", help="yyyy-MM; default: all that have files"
    ),
    "--rest-hours": dict(
        type=float, default=REST_HOURS, help="break that ends a shift"
    ),
    "--resume": dict(
        action="store_true", help="keep the months whose backup is complete"
    ),
    "--database": dict(
        required=True, type=Path, help="JSON file with url and JDBC properties"
    ),
    "--table": dict(help="name of the database table to write; default: the usual one"),
    "--sources": dict(
        nargs=3, default=[], metavar=("FHV", "HV", "BASES"), help="tables to read"
    ),
    "--from-catalog": dict(
        action="store_true", help="find --sources in Spark, not the database"
    ),
    "--files": dict(required=True, help="folder of the files to read"),
    "--load-id": dict(
        required=True, help="name under which the load takes effect once"
    ),
    "--csv": dict(required=True, help="file to publish"),
    "--every": dict(
        help="keep running and look for files this often, such as '10 minutes'"
    ),
    "--batch-bytes": dict(
        type=int, default=2**36, help="input per batch; default: 64 GiB"
    ),
    "--output": dict(
        help="new folder for the result as Parquet; default: show some rows"
    ),
    "--set": dict(
        nargs="+", default=[], metavar="NAME=VALUE", help="the query's own arguments"
    ),
    "name": dict(
        choices=sorted(discover_builtin_queries()),
        metavar="name",
        help="one of %(choices)s",
    ),
}
