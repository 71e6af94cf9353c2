"""CLI commands for streaming jobs that ingest new files, either once or continuously."""

from argparse import Namespace

from pyspark.sql import SparkSession

from flagfall import schemas
from flagfall.commands import command
from flagfall.indicators.feeds import Feeds
from flagfall.plans.folders import FleetFolders
from flagfall.shifts.building import ShiftRule
from flagfall.sources.backups import shift_table
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import Table
from flagfall.streaming import for_hire, taxi
from flagfall.streaming.running import Schedule, read_parquet_stream


@command("--root", "--fleet", "--every", "--batch-bytes")
def follow_trips(spark: SparkSession, args: Namespace) -> None:
    """Route rows from incoming daily files to monthly partitions or to quarantine."""
    table = taxi.routed_trips_table(spark, _get_fleet_path(args, "trips"), args.fleet)
    trips = _get_daily_files(spark, args).stream(args.batch_bytes)
    taxi.ingest_trips(trips, table, _build_schedule(table, args)).awaitTermination()


@command("--root", "--fleet", "--rest-hours", "--every")
def follow_shifts(spark: SparkSession, args: Namespace) -> None:
    """Update the live shift table as daily files arrive."""
    table = shift_table(spark, _get_fleet_path(args, "shifts"), args.fleet)
    daily_files = _get_daily_files(spark, args)
    rule = ShiftRule(args.rest_hours)
    taxi.follow_shifts(
        daily_files, table, _build_schedule(table, args), rule
    ).awaitTermination()


@command("--root", "--fleet", "--rest-hours", "--every", "--batch-bytes")
def follow_idle_shifts(spark: SparkSession, args: Namespace) -> None:
    """Sessionize trips into shifts by idle time, across month boundaries, as daily files arrive."""
    table = taxi.idle_shifts_table(
        spark, _get_fleet_path(args, "idle_shifts"), args.fleet
    )
    trips = _get_daily_files(spark, args).stream(args.batch_bytes)
    schedule = _build_schedule(table, args)
    taxi.follow_idle_shifts(
        trips, args.fleet, table, schedule, args.rest_hours
    ).awaitTermination()


@command("--root", "--fleet", "--every", "--batch-bytes")
def follow_vehicles(spark: SparkSession, args: Namespace) -> None:
    """Track each vehicle's latest trip and active days as daily files arrive."""
    table = taxi.vehicle_status_table(
        spark, _get_fleet_path(args, "vehicles"), args.fleet
    )
    trips = _get_daily_files(spark, args).stream(args.batch_bytes)
    taxi.follow_vehicles(
        trips, args.fleet, table, _build_schedule(table, args)
    ).awaitTermination()


@command("--root", "--data", "--files", "--every", "--batch-bytes")
def follow_indicators(spark: SparkSession, args: Namespace) -> None:
    """Update live indicators as files arrive in the fhv and hv subdirectories of --files."""
    feeds = Feeds(
        read_parquet_stream(
            spark, f"{args.files}/fhv", schemas.FHV_TRIPS, args.batch_bytes
        ),
        read_parquet_stream(
            spark, f"{args.files}/hv", schemas.HV_TRIPS, args.batch_bytes
        ),
        Dataset(spark, args.data).bases(),
    )
    table = for_hire.live_indicators_table(spark, f"{args.root}/live/indicators")
    schedule = _build_schedule(table, args)
    for_hire.follow_indicators(
        feeds, table, f"{table.path}_activity", schedule
    ).awaitTermination()


@command("--root", "--data", "--files", "--every", "--batch-bytes")
def follow_hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Update hourly trip counts per class as files arrive in the fhv subdirectory of --files."""
    trips = read_parquet_stream(
        spark, f"{args.files}/fhv", schemas.FHV_TRIPS, args.batch_bytes
    )
    table = for_hire.hourly_counts_table(spark, f"{args.root}/live/hourly_counts")
    bases = Dataset(spark, args.data).bases()
    for_hire.follow_hourly_counts(
        trips, bases, table, _build_schedule(table, args)
    ).awaitTermination()


@command("--root", "--files", "--every", "--batch-bytes")
def follow_app_trips(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate and store app trips as files arrive in the hv subdirectory of --files."""
    trips = read_parquet_stream(
        spark, f"{args.files}/hv", schemas.HV_TRIPS, args.batch_bytes
    )
    table = for_hire.distinct_trips_table(spark, f"{args.root}/live/hv_trips")
    for_hire.drop_resent_trips(
        trips, table, _build_schedule(table, args)
    ).awaitTermination()


def _get_daily_files(spark: SparkSession, args: Namespace) -> DailyFiles:
    return DailyFiles(
        spark, FleetFolders.under(args.root, args.fleet).trips, args.fleet
    )


def _get_fleet_path(args: Namespace, name: str) -> str:
    return f"{args.root}/live/{args.fleet.code}_{name}"


def _build_schedule(table: Table, args: Namespace) -> Schedule:
    return Schedule(f"{table.path}_progress", args.every)
