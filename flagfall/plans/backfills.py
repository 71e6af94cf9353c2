"""Backfill the monthly shift backups without modifying the shift table."""

import logging
from collections.abc import Callable, Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import month_start
from flagfall.functions.file_names import file_day
from flagfall.months import month_of
from flagfall.plans.folders import FleetFolders
from flagfall.shifts.building import (
    REST_HOURS,
    DEFAULT_SHIFT_RULE,
    ShiftRule,
    build_shift_metrics,
)
from flagfall.sources.backups import ShiftBackups
from flagfall.sources.daily_files import DailyFiles

log = logging.getLogger(__name__)

MONTHS_PER_BATCH = 12


def backfill(
    spark: SparkSession,
    fleet: Fleet,
    folders: FleetFolders,
    months: Collection[date] | None = None,
    *,
    rest_hours: float = REST_HOURS,
    resume: bool = False,
) -> list[date]:
    """Back up the given months, or all months with daily files, and return the months written.

    With ``resume``, months that already have a complete backup are skipped.
    """
    daily_files = DailyFiles(spark, folders.trips, fleet)
    return backfill_in_batches(
        daily_files.read_months,
        ShiftBackups(spark, folders.backups, fleet),
        daily_files.months() if months is None else months,
        ShiftRule(rest_hours),
        resume=resume,
    )


def backfill_in_batches(
    read_months: Callable[[list[date]], DataFrame],
    backups: ShiftBackups,
    months: Collection[date],
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    *,
    resume: bool = False,
    run_id: str | None = None,
    months_per_step: int = MONTHS_PER_BATCH,
) -> list[date]:
    """Back up months from any trip source in batches, so a failure loses at most one batch."""
    backups.table.create()
    completed = backups.complete_months() if resume else {}
    pending = sorted({month_of(month) for month in months} - completed.keys())
    for offset in range(0, len(pending), months_per_step):
        batch = pending[offset : offset + months_per_step]
        back_up_months(read_months(batch), backups, batch, rule, run_id)
    return pending


def back_up_months(
    trips: DataFrame,
    backups: ShiftBackups,
    months: Collection[date],
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    run_id: str | None = None,
) -> None:
    """Build the shifts for ``months`` in one query plan and replace those months' backups."""
    shifts = build_shift_metrics(trips, backups.fleet, rule, months)
    backups.replace(shifts, months, run_id or datetime.now(UTC).isoformat())
    log.info(
        "Backed up %s in %s",
        ", ".join(f"{m:%Y-%m}" for m in months),
        backups.table.path,
    )


def list_source_months(trips: DataFrame) -> list[date]:
    """Return the sorted months covered by the daily source files in ``trips``."""
    months = (
        trips.select("file_name").distinct().agg(F.collect_set(month_start(file_day())))
    )
    return sorted(months.first()[0])
