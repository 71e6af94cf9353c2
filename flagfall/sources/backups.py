"""A fleet's shift table and its monthly Parquet backups."""

import json
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall import schemas
from flagfall.fleets import Fleet
from flagfall.sources import files
from flagfall.sources.tables import Table

_PARTITION_PREFIX = "metric_month="


def shift_table(spark: SparkSession, path: str, fleet: Fleet) -> Table:
    """Return a fleet's shift table, partitioned by month."""
    return Table(
        spark, path, schemas.shift_metrics(fleet), schemas.SHIFT_KEY, ["metric_month"]
    )


def get_loaded_version(table: Table, month: date) -> str | None:
    """Return the version of the daily files that ``month`` was loaded from, or None if unknown."""
    marker_path = _version_marker_path(table, month)
    return (
        files.read_text(table.spark, marker_path)
        if files.exists(table.spark, marker_path)
        else None
    )


def record_versions(table: Table, versions: Mapping[date, str]) -> None:
    """Record the version of the daily files that each month was loaded from."""
    for month, version in versions.items():
        files.write_text(table.spark, _version_marker_path(table, month), version)


def _version_marker_path(table: Table, month: date) -> str:
    return f"{table.path}/_versions/{month}"


class ShiftBackups:
    """Monthly shift backups, each committed by a manifest listing its run ID and data files.

    The manifest is written last and is only valid while it matches the files, so a partially
    written, partially replaced or later corrupted month is never treated as complete.
    """

    def __init__(self, spark: SparkSession, path: str, fleet: Fleet) -> None:
        self.fleet = fleet
        self.table = shift_table(spark, path, fleet)
        self._spark = spark

    def replace(self, shifts: DataFrame, months: Collection[date], run_id: str) -> None:
        """Overwrite the backups of ``months`` with ``shifts``, leaving other months untouched."""
        self.table.replace_partitions(shifts, months)
        for month in months:
            manifest = {"run_id": run_id, "files": self.table.partition_files(month)}
            files.write_text(self._spark, self._receipt(month), json.dumps(manifest))

    def complete_months(self) -> dict[date, str]:
        """Map each month with a complete backup to the ID of the run that wrote it."""
        run_ids = {}
        for name in files.list_names(self._spark, self.table.path):
            if not name.startswith(_PARTITION_PREFIX):
                continue
            month = date.fromisoformat(name.removeprefix(_PARTITION_PREFIX))
            if files.exists(self._spark, self._receipt(month)):
                manifest = json.loads(
                    files.read_text(self._spark, self._receipt(month))
                )
                if manifest["files"] == self.table.partition_files(month):
                    run_ids[month] = manifest["run_id"]
        return run_ids

    def read(self) -> DataFrame:
        """Read the shifts from all complete backups."""
        return self.table.read(self.complete_months())

    def _receipt(self, month: date) -> str:
        return f"{self.table.partition_path(month)}/_complete.json"
