"""CLI commands for batch jobs."""

from argparse import Namespace
from collections.abc import Iterable
from datetime import date, timedelta
from typing import get_type_hints

from pyspark.sql import SparkSession

from flagfall import schemas
from flagfall.catalog import Query, discover_builtin_queries
from flagfall.commands import command, fleet, open_database
from flagfall.fleets import Fleet
from flagfall.indicators.feeds import Feeds
from flagfall.indicators.validation import key_conflicts, require_no_conflicts
from flagfall.months import month_of
from flagfall.plans import (
    backfills,
    reloads,
    reports,
    shift_loads,
    trip_tables,
    warehouse,
)
from flagfall.plans.folders import FleetFolders
from flagfall.plans.shift_loads import LoadReport
from flagfall.plans.warehouse import FeedTables
from flagfall.shifts.building import ShiftRule
from flagfall.sources.backups import ShiftBackups, shift_table
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.dataset import Dataset
from flagfall.sources.report_files import publish_report
from flagfall.sources.tables import JournaledTable


@command("--root", "--fleet", "--data")
def export_daily(spark: SparkSession, args: Namespace) -> None:
    """Export a fleet's trips as daily input files for the shift jobs."""
    trips = Dataset(spark, args.data).taxi_trips(args.fleet)
    daily_files = DailyFiles(spark, _get_fleet_folders(args).trips, args.fleet)
    trip_tables.export_daily_files(trips, daily_files, f"{daily_files.folder}_undated")


@command("--root", "--fleet", "--as-of", "--month", "--rest-hours")
def load_month(spark: SparkSession, args: Namespace) -> LoadReport:
    """Build a month's shifts from the daily files, back them up and load the shift table."""
    return shift_loads.load_month(
        spark,
        args.fleet,
        _get_fleet_folders(args),
        month=_resolve_month(args),
        rest_hours=args.rest_hours,
    )


@command(
    "--root", "--fleet", "--as-of", "--month", "--rest-hours", "--database", "--table"
)
def load_warehouse(spark: SparkSession, args: Namespace) -> LoadReport:
    """Build a month's shifts from the daily files, back them up and load them into a database."""
    database = open_database(spark, args)
    month = _resolve_month(args)
    shifts = shift_loads.build_month(
        spark, args.fleet, _get_fleet_folders(args), month, args.rest_hours
    )
    return warehouse.load_warehouse(shifts, args.fleet, database, args.table)


@command("--root", "--fleet", "--months", "--rest-hours", "--resume")
def backfill(spark: SparkSession, args: Namespace) -> str:
    """Rebuild the monthly shift backups without modifying the shift table."""
    options = {"rest_hours": args.rest_hours, "resume": args.resume}
    months = backfills.backfill(
        spark, args.fleet, _get_fleet_folders(args), args.months, **options
    )
    return f"Months backed up: {len(months)}"


@command("--root", "--fleet")
def restore(spark: SparkSession, args: Namespace) -> LoadReport:
    """Restore the shift table's missing months from backups."""
    backups = ShiftBackups(spark, _get_fleet_folders(args).backups, args.fleet)
    return shift_loads.restore_table(
        backups, shift_table(spark, _get_fleet_folders(args).table, args.fleet)
    )


@command("--root", "--fleet", "--rest-hours")
def reconcile(spark: SparkSession, args: Namespace) -> str:
    """List the months whose loaded shifts no longer match their daily files."""
    months = reloads.reconcile(
        spark, args.fleet, _get_fleet_folders(args), ShiftRule(args.rest_hours)
    )
    return f"Stale months: {_format_months(row.metric_month for row in months.where('stale').collect())}"


@command("--root", "--fleet", "--as-of", "--rest-hours")
def reload(spark: SparkSession, args: Namespace) -> str:
    """Reload past months that have received late-arriving files since their last load."""
    rule = ShiftRule(args.rest_hours)
    cutoff_month = month_of(args.as_of)
    months = reloads.reload_changed_months(
        spark, args.fleet, _get_fleet_folders(args), rule, cutoff_month
    )
    return f"Months reloaded: {_format_months(months)}"


@command("--root", "--fleet")
def ingest_archive(spark: SparkSession, args: Namespace) -> None:
    """Ingest all daily files into one trip table, casting them to a common schema."""
    daily_files = DailyFiles(spark, _get_fleet_folders(args).trips, args.fleet)
    trip_tables.ingest_archive(daily_files, f"{daily_files.folder}_typed")


@command("--data", "--as-of", "--database", "--sources")
def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the base list and traditional trips in the lookback window from a database."""
    tables = FeedTables(*args.sources)
    warehouse.extract_lookback(
        open_database(spark, args), args.as_of, args.data, tables
    )


@command("--root", "--files", "--load-id")
def apply_delivery(spark: SparkSession, args: Namespace) -> None:
    """Upsert a delivery of traditional trips, keeping the latest version of each trip."""
    table = trip_tables.current_trips_table(spark, f"{args.root}/current_fhv_trips")
    delivery = spark.read.schema(schemas.FHV_TRIPS).parquet(args.files)
    trip_tables.apply_delivery(
        table, args.load_id, delivery, f"{table.path}_quarantine"
    )


@command("--root", "--files")
def seed_report(spark: SparkSession, args: Namespace) -> str:
    """Seed the for-hire report table from historical CSV files."""
    table = _get_for_hire_table(spark, args)
    rejected = reports.seed_from_files(table, args.files, f"{table.path}_rejects")
    return f"Lines rejected: {rejected.count()}"


@command("--data", "--as-of")
def check_refresh(spark: SparkSession, args: Namespace) -> None:
    """Fail if both feeds produce the same (month, class) key, which would block a refresh."""
    feeds = Feeds.of(Dataset(spark, args.data)).in_lookback(args.as_of)
    require_no_conflicts(key_conflicts(feeds.counted_trips()))


@command("--root", "--data", "--as-of")
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Recompute and upsert the for-hire indicators for the lookback window."""
    reports.refresh(
        _get_for_hire_table(spark, args),
        Feeds.of(Dataset(spark, args.data)),
        args.as_of,
    )


@command("--root", "--database", "--as-of", "--sources")
def refresh_from_database(spark: SparkSession, args: Namespace) -> None:
    """Refresh the for-hire indicators from the feeds in a database."""
    tables = FeedTables(*args.sources)
    feeds = warehouse.remote_feeds(open_database(spark, args), args.as_of, tables)
    reports.refresh(_get_for_hire_table(spark, args), feeds, args.as_of)


@command("--database", "--as-of", "--sources", "--from-catalog", "--table")
def refresh_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Recompute the lookback window's for-hire indicators and merge them into a database table."""
    database = open_database(spark, args)
    tables = FeedTables(*args.sources)
    if args.from_catalog:
        feeds = warehouse.catalog_feeds(spark, tables)
    else:
        feeds = warehouse.remote_feeds(database, args.as_of, tables)
    warehouse.merge_indicators(
        feeds, database, args.as_of, args.table or warehouse.REPORT_TABLE
    )


@command("--root", "--data", "--since", "--as-of")
def replay(spark: SparkSession, args: Namespace) -> str:
    """Replay weekly refreshes, using only the trips received as of each run date."""
    weeks = range((args.as_of - args.since).days // 7 + 1)
    run_dates = [args.since + timedelta(weeks=week) for week in weeks]
    feeds = Feeds.of(Dataset(spark, args.data))
    completed_runs = reports.replay_refreshes(
        _get_for_hire_table(spark, args), feeds, run_dates
    )
    return f"Refreshes run: {len(completed_runs)}"


@command("--root", "--data", "--csv")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the taxi indicators, roll up all sectors, and write the public CSV file."""
    taxi_tables = reports.rebuild_taxi_tables(
        Dataset(spark, args.data).both_fleets(), args.root
    )
    industry_table = reports.sector_table(spark, args.root, "industry")
    reports.roll_up(industry_table, [_get_for_hire_table(spark, args), *taxi_tables])
    publish_report(industry_table.read(), args.csv)


@command("name", "--data", "--set", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query against a dataset directory."""
    query_fn = discover_builtin_queries()[args.name]
    result = query_fn(spark, args.data, **_parse_query_arguments(query_fn, args.set))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _parse_query_arguments(
    query_fn: Query, assignments: list[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` assignments according to the query's type hints."""
    types = get_type_hints(query_fn)
    parsers = {Fleet: fleet, date: date.fromisoformat, int: int, float: float}
    arguments = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if types.get(name) not in parsers:
            raise SystemExit(
                f"{query_fn.__name__} has no argument {name} that can be set here"
            )
        arguments[name] = parsers[types[name]](raw_value)
    return arguments


def _format_months(months: Iterable[date]) -> str:
    return ", ".join(f"{month:%Y-%m}" for month in sorted(months)) or "none"


def _get_fleet_folders(args: Namespace) -> FleetFolders:
    return FleetFolders.under(args.root, args.fleet)


def _resolve_month(args: Namespace) -> date:
    return args.month or month_of(args.as_of, -1)


def _get_for_hire_table(spark: SparkSession, args: Namespace) -> JournaledTable:
    return reports.sector_table(spark, args.root, "for_hire")
