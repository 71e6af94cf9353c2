"""Preconfigured runs of the batch jobs against a dataset folder.

Each run writes its tables to a new folder under ``spark.checkpoint.dir`` and reads the result
back, previewing the job's output without modifying production tables.
"""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.activity.sectors import sector_trips
from flagfall.fleets import FLEETS, YELLOW, Fleet
from flagfall.functions.file_names import file_day
from flagfall.indicators.feeds import Feeds
from flagfall.operators.joins import union_by_name
from flagfall.plans import backfills, trip_tables
from flagfall.plans.folders import FleetFolders
from flagfall.schemas import DATE, INDICATOR_KEY, INT, LONG, TEXT
from flagfall.shifts.building import build_shift_metrics
from flagfall.sources import report_files
from flagfall.sources.backups import ShiftBackups, shift_table
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.dataset import Dataset, union_fleets
from flagfall.sources.tables import JournaledTable
from flagfall.workspace import new_temp_path

log = logging.getLogger(__name__)

_LOAD_AUDIT_SCHEMA = schemas.make_schema(
    load_no=INT,
    metric_month=DATE,
    status=TEXT,
    records_staged=LONG,
    records_before_update=LONG,
    records_after_update=LONG,
)


def stored_shift_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise a shift table or backup."""
    return [
        F.count("*").alias("shifts"),
        F.sum(F.coalesce("trips_per_shift", F.lit(0))).alias("trips"),
        F.sum(F.coalesce("fare_per_shift", F.lit(0.0))).alias("fare"),
    ]


def shift_backup_replace(
    spark: SparkSession,
    sf_dir: str,
    fleet: Fleet = YELLOW,
    month: date = date(2024, 2, 1),
) -> DataFrame:
    """Back up all months from the original files, then reprocess one including its resent files."""
    trips = Dataset(spark, sf_dir).taxi_trips(fleet)
    backups = ShiftBackups(spark, new_temp_path(spark, "backups"), fleet)
    original_trips = trips.where(~F.col("file_name").contains("resend"))
    backfills.back_up_months(
        original_trips, backups, backfills.list_source_months(original_trips)
    )
    backfills.back_up_months(trips, backups, [month])
    return backups.read().groupBy("metric_month").agg(*stored_shift_aggregates())


def daily_trip_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export both fleets' trips as daily files and summarise the output by fleet and day."""
    dataset = Dataset(spark, sf_dir)
    root = new_temp_path(spark, "daily")
    exported_by_fleet = {}
    for fleet in FLEETS:
        daily_files = DailyFiles(spark, FleetFolders.under(root, fleet).trips, fleet)
        undated_path = f"{root}/undated/{fleet.code}"
        trip_tables.export_daily_files(
            dataset.taxi_trips(fleet), daily_files, undated_path
        )
        exported_by_fleet[fleet] = daily_files.read_days(date.min, date.max)
    return (
        union_fleets(exported_by_fleet)
        .groupBy("fleet", file_day().alias("trip_day"))
        .agg(
            F.count("*").alias("trips"),
            F.min("pudt").alias("first_pickup"),
            F.max("pudt").alias("last_pickup"),
        )
    )


def taxi_trip_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine taxi trips that are excluded from shifts and return each with its reason."""
    trips = Dataset(spark, sf_dir).both_fleets()
    quarantined = trip_tables.quarantine_trips(trips, new_temp_path(spark, "routed"))
    return quarantined.select("fleet", "trip_id", "file_name", "reason")


def duplicate_taxi_trips(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Write deduplicated taxi trips and return the duplicates, which would inflate earnings."""
    trips = Dataset(spark, sf_dir).taxi_trips(fleet)
    duplicates = trip_tables.drop_duplicate_trips(
        trips, fleet, new_temp_path(spark, "deduplicated")
    )
    return duplicates.select("trip_id", "file_name", "kept_trip_id", "copies")


def all_sector_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the four trip feeds into one table, partitioned by sector and month."""
    trips = sector_trips(Dataset(spark, sf_dir))
    table = trip_tables.store_sector_trips(trips, new_temp_path(spark, "sectors"))
    return table.read().drop("pickup_month")


def resubmission_upsert(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the latest version of each traditional FHV trip.

    Trips received before ``cutoff`` are loaded first, then the rest are upserted.
    """
    trips = Dataset(spark, sf_dir).fhv_trips()
    root = new_temp_path(spark, "resubmissions")
    table = trip_tables.current_trips_table(spark, f"{root}/current")
    is_before_cutoff = F.col("received_date") < cutoff
    for load_id, load_filter in (
        (f"before-{cutoff}", is_before_cutoff),
        (f"from-{cutoff}", ~is_before_cutoff),
    ):
        trip_tables.apply_delivery(
            table, load_id, trips.where(load_filter), f"{root}/quarantine"
        )
    return table.read().select(
        *trip_tables.RESUBMISSION_KEY,
        "dropoff_datetime",
        "license_plate",
        "datetimeid",
        "received_date",
        "versions",
    )


def indicator_report_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the report table as a single sorted CSV file and read it back."""
    path = f"{new_temp_path(spark, 'publication')}/monthly_indicators.csv"
    report_files.publish_report(Dataset(spark, sf_dir).indicator_history(), path)
    return report_files.read_published_report(spark, path)
