"""Detect and reload months whose daily files have changed, for example after a resubmission."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.numbers import to_cents, is_finite, integer_divide
from flagfall.operators.joins import lookup_join
from flagfall.operators.keys import require_valid_keys
from flagfall.plans.folders import FleetFolders
from flagfall.schemas import SHIFT_KEY
from flagfall.shifts.building import DEFAULT_SHIFT_RULE, ShiftRule, build_shift_metrics
from flagfall.sources import files
from flagfall.sources.backups import (
    ShiftBackups,
    get_loaded_version,
    record_versions,
    shift_table,
)
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.tables import Table
from flagfall.workspace import materialize, slice_rows

log = logging.getLogger(__name__)

# Keep a skewed group's buckets much smaller than a slice, since several can hash to the same task.
_BUCKETS_PER_SLICE = 20


def reconcile(
    spark: SparkSession,
    fleet: Fleet,
    folders: FleetFolders,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
) -> DataFrame:
    """Compare the shift table with shifts rebuilt from the current daily files.

    Does not modify the table or the backups. See :func:`compare_shifts` for the output.
    """
    trips = DailyFiles(spark, folders.trips, fleet).read_days(date.min, date.max)
    loaded = shift_table(spark, folders.table, fleet).read()
    file_rows = DailyFiles(spark, folders.trips, fleet).row_counts()
    current = build_shift_metrics(
        trips, fleet, rule, file_rows=file_rows, numbered=False
    )
    return compare_shifts(loaded, current, fleet)


def compare_shifts(loaded: DataFrame, current: DataFrame, fleet: Fleet) -> DataFrame:
    """Count each side's total and unmatched shifts per month, and flag ``stale`` months.

    Shifts are matched one-to-one on hack, vehicle, start, end, trip count and fare in cents. Shift
    IDs are ignored, since one new shift renumbers all later ones.
    """
    fare = F.col("fare_per_shift")
    is_new = F.col("is_new")
    grouped = _union_new_and_old(
        current.drop("shift_id"), loaded.drop("shift_id")
    ).groupBy(
        *_natural_key(fleet),
        "shift_end_time",
        "trips_per_shift",
        F.when(is_finite(fare), to_cents(fare)).otherwise(fare),
    )

    def count_unmatched(side: str, other: str) -> Column:
        return F.sum(F.greatest(F.col(side) - F.col(other), F.lit(0))).alias(
            f"{side}_unpaired"
        )

    return (
        grouped.agg(
            F.count_if(~is_new).alias("loaded"), F.count_if(is_new).alias("current")
        )
        .groupBy("metric_month")
        .agg(
            F.sum("loaded").alias("loaded_shifts"),
            F.sum("current").alias("current_shifts"),
            count_unmatched("loaded", "current"),
            count_unmatched("current", "loaded"),
            F.bool_or(F.col("loaded") != F.col("current")).alias("stale"),
        )
    )


def reload_changed_months(
    spark: SparkSession,
    fleet: Fleet,
    folders: FleetFolders,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    before: date = date.max,
) -> list[date]:
    """Rebuild each month earlier than ``before`` that was not loaded from its current daily files.

    The whole month is overwritten in both the backups and the table, and its previous rows are
    saved to :func:`replaced_shifts_table`. The loaded version is recorded last, so rerunning after
    an interruption rebuilds the month from the files again. Returns the reloaded months.
    """
    daily_files = DailyFiles(spark, folders.trips, fleet)
    backups = ShiftBackups(spark, folders.backups, fleet)
    replaced_table = replaced_shifts_table(spark, fleet, folders)
    table = shift_table(spark, folders.table, fleet)
    table.create()

    def find_pending(target: Table, versions: dict[date, str]) -> dict[date, str]:
        return {m: v for m, v in versions.items() if get_loaded_version(target, m) != v}

    changed = find_pending(
        table, {m: v for m, v in daily_files.versions().items() if m < before}
    )
    if not changed:
        return []
    trips = daily_files.read_months(changed)
    file_rows = daily_files.row_counts(changed)
    with files.StagingFolder(
        spark, f"{table.path.rstrip('/')}_staging"
    ) as staging_folder:
        staging = shift_table(spark, f"{staging_folder.path}/shifts", fleet)
        shifts = build_shift_metrics(trips, fleet, rule, changed, file_rows=file_rows)
        shifts = materialize(staging.typed(shifts), staging.path, staging.partition_by)
        require_valid_keys(shifts, table.key)

        if unsaved := find_pending(replaced_table, changed):
            replaced_table.replace_partitions(table.read(unsaved), unsaved)
            record_versions(replaced_table, unsaved)
        backups.replace(shifts, changed, datetime.now(UTC).isoformat())

        # Move new partitions in from staging to avoid reading and writing them again.
        new_months = (
            m for m in changed if not files.exists(spark, table.partition_path(m))
        )
        months_to_move = {
            month for month in new_months if staging.partition_files(month)
        }
        if months_to_rewrite := changed.keys() - months_to_move:
            table.replace_partitions(staging.read(months_to_rewrite), months_to_rewrite)
        for month in sorted(months_to_move):
            staging_folder.move_out(
                f"shifts/metric_month={month}", table.partition_path(month)
            )
    record_versions(table, changed)
    log.info(
        "Reloaded %s in %s",
        ", ".join(f"{month:%Y-%m}" for month in changed),
        table.path,
    )
    return sorted(changed)


def replaced_shifts_table(
    spark: SparkSession, fleet: Fleet, folders: FleetFolders
) -> Table:
    """Return the table of each month's latest pre-reload rows, for :func:`match_previous_shifts`."""
    return shift_table(spark, f"{folders.table}_replaced", fleet)


def match_previous_shifts(
    shifts: DataFrame, old_shifts: DataFrame, fleet: Fleet
) -> DataFrame:
    """Return each shift with the ID and trip count of its match in ``old_shifts``, if any.

    Shifts match on hack, vehicle and start time; duplicate keys match one-to-one in ID order. Both
    sides share a single shuffle. Groups too large for one task are first split into buckets.
    """
    # Spark sorts on a prefix of the first key, so lead with the high-cardinality start time.
    combined, keys = _split_skewed_groups(
        _union_new_and_old(shifts, old_shifts), _natural_key(fleet)[::-1]
    )
    side_window = Window.partitionBy(*keys, "is_new").orderBy("shift_id")
    pair_window = Window.partitionBy(*keys, "_place").orderBy("is_new")
    previous = {
        f"previous_{n}": F.lag(n).over(pair_window)
        for n in ("shift_id", "trips_per_shift")
    }
    # Each task sorts both sides twice, so double the partition count to halve its input.
    num_partitions = 2 * int(
        shifts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        combined.repartition(num_partitions, *keys)
        .withColumn("_place", F.row_number().over(side_window))
        .withColumns(previous)
        .where("is_new")
        .select(
            *SHIFT_KEY,
            "hack",
            fleet.vehicle,
            "shift_start_time",
            "trips_per_shift",
            *previous,
        )
    )


def _split_skewed_groups(
    shifts: DataFrame, keys: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return the shifts and partition keys that co-locate matches in groups of bounded size.

    A group's IDs are consecutive on each side, so it has fewer than ``4 * size`` shifts unless more
    than two of its IDs are multiples of ``size``. The ``>=`` predicate lets Parquet skip row groups.
    """
    shift_id = F.col("shift_id")
    size = max(1, slice_rows(shifts.sparkSession) // _BUCKETS_PER_SLICE)
    sampled = shifts.where((shift_id >= size) & (shift_id % size == 0))
    skewed_groups = materialize(
        sampled.groupBy(*keys).count().where(F.col("count") > 2)
    )
    if skewed_groups.isEmpty():
        return shifts, keys
    side_keys = [*keys, "is_new"]
    first_ids = (
        lookup_join(shifts, skewed_groups, keys, match_nulls=True)
        .groupBy(*side_keys)
        .agg(F.min(shift_id).alias("_first_id"))
    )
    shifts = lookup_join(shifts, first_ids, side_keys, "left", match_nulls=True)
    bucket = integer_divide(shift_id - F.col("_first_id"), size)
    return shifts.withColumn("_piece", bucket), [*keys, "_piece"]


def _natural_key(fleet: Fleet) -> list[str]:
    return ["metric_month", "hack", fleet.vehicle, "shift_start_time"]


def _union_new_and_old(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.withColumn("is_new", F.lit(True)).unionByName(
        old.withColumn("is_new", F.lit(False))
    )
