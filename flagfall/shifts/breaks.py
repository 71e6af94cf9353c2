"""Shift boundary analysis: the distribution of gaps between trips and threshold sensitivity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import interval
from flagfall.functions.numbers import integer_divide
from flagfall.operators.sequences import with_neighbours
from flagfall.shifts.building import GAP_COLUMNS, ShiftRule, identified_timeline
from flagfall.shifts.cleaning import filter_monthly_trips

_BUCKET_SECONDS = 15 * 60
_LAST_BUCKET = 24 * 3600 // _BUCKET_SECONDS


def compute_idle_gaps(trips: DataFrame) -> DataFrame:
    """Return ``fleet`` and the ``gap`` from each drop-off to the next pickup by hack and vehicle."""
    return (
        with_neighbours(trips, identified_timeline("vehicle", "fleet"), "dodt")
        .where(F.col("previous.dodt").isNotNull())
        .select("fleet", (F.col("pudt") - F.col("previous.dodt")).alias("gap"))
    )


def build_gap_histogram(gaps: DataFrame) -> DataFrame:
    """Count gaps per fleet in 15-minute buckets, using -1 for overlaps and 96 for a day or more."""
    raw_bucket = integer_divide(F.col("gap").cast("long"), _BUCKET_SECONDS)
    bucket = F.when(F.col("gap") < interval(), -1).otherwise(
        F.least(raw_bucket, F.lit(_LAST_BUCKET))
    )
    window = Window.partitionBy("fleet")
    cumulative = F.sum("breaks").over(window.orderBy("bucket")) / F.sum("breaks").over(
        window
    )
    return (
        gaps.groupBy("fleet", bucket.cast("int").alias("bucket"))
        .agg(F.count("*").alias("breaks"))
        .withColumn("cumulative_fraction", cumulative)
    )


def sweep_thresholds(
    trips: DataFrame, fleet: Fleet, rest_hours: Sequence[int]
) -> DataFrame:
    """Count shifts for every combination of threshold and gap rule in a single pass.

    Shifts are counted by their first trips instead of being built. A shift has a single trip if
    the next trip also starts a shift.
    """
    timeline = identified_timeline(fleet.vehicle, "metric_month")
    gap_columns = {}
    for gap_rule, (start_col, end_col) in GAP_COLUMNS.items():
        gap_columns[f"{gap_rule}_before"] = (
            F.col(end_col) - F.col("previous")[start_col]
        )
        gap_columns[f"{gap_rule}_after"] = F.col("next")[end_col] - F.col(start_col)

    def build_stats(gap_rule: str, hours: int) -> Column:
        is_boundary = ShiftRule(hours, gap_rule).breaks(fleet).opens
        is_first = is_boundary(F.col(f"{gap_rule}_before"))
        is_last = is_boundary(F.col(f"{gap_rule}_after"))
        return F.struct(
            F.lit(gap_rule).alias("gap_rule"),
            F.lit(hours).alias("rest_hours"),
            F.count_if(is_first).alias("shifts"),
            F.count_if(is_first & is_last).alias("single_trip_shifts"),
            F.try_divide(F.count("*"), F.count_if(is_first)).alias("trips_per_shift"),
        )

    stats = F.array(
        *(
            build_stats(gap_rule, hours)
            for gap_rule in GAP_COLUMNS
            for hours in rest_hours
        )
    )
    return (
        with_neighbours(filter_monthly_trips(trips), timeline, "pudt", "dodt")
        .withColumns(gap_columns)
        .agg(stats.alias("outcomes"))
        .select(F.inline("outcomes"))
    )
