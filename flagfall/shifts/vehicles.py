"""Vehicle utilization: driver handovers, double shifts and hourly supply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import (
    day_of,
    am_pm,
    interval_to_seconds,
    seconds_to_hours,
)
from flagfall.operators.intervals import split_by_hour
from flagfall.operators.sequences import with_neighbours
from flagfall.operators.slicing import Timeline
from flagfall.workspace import checkpoint


def find_handovers(shifts: DataFrame, fleet: Fleet) -> DataFrame:
    """Find shifts where a vehicle changes driver, with idle minutes since its previous shift."""
    timeline = Timeline([fleet.vehicle], ["shift_start_time", "first_trip_id"])
    shifts = checkpoint(
        shifts.select(fleet.vehicle, *timeline.order, "hack", "shift_end_time")
    )
    idle_seconds = interval_to_seconds(
        F.col("shift_start_time") - F.col("previous.shift_end_time")
    )
    return (
        with_neighbours(shifts, timeline, "hack", "shift_end_time")
        .where(F.col("previous.hack") != F.col("hack"))
        .select(
            "first_trip_id",
            fleet.vehicle,
            F.col("previous.hack").alias("from_hack"),
            F.col("hack").alias("to_hack"),
            F.col("previous.shift_end_time").alias("left_at"),
            F.col("shift_start_time").alias("taken_at"),
            (idle_seconds.cast("double") / 60).alias("idle_minutes"),
        )
    )


def count_double_shift_days(shifts: DataFrame, fleet: Fleet) -> DataFrame:
    """Count the days with AM and PM shifts by different drivers, per month and vehicle.

    A day with both shift types and more than one driver always has such a pair, so no self-join
    is needed. Two grouping sets count days and drivers in a single pass.
    """
    group_keys = ["metric_month", fleet.vehicle]
    is_day_group = F.col("day").isNotNull()
    is_double_shift = (F.min("half") != F.max("half")) & (
        F.min("hack") != F.max("hack")
    )
    return (
        shifts.withColumns(
            {"day": day_of("shift_start_time"), "half": am_pm("shift_start_time")}
        )
        .groupingSets(
            [[*group_keys, "day"], [*group_keys, "hack"]], *group_keys, "day", "hack"
        )
        .agg(F.count("*").alias("shifts"), is_double_shift.alias("is_double"))
        .groupBy(*group_keys)
        .agg(
            F.sum(F.when(is_day_group, F.col("shifts"))).alias("shifts"),
            F.count("hack").alias("drivers"),
            F.count("day").cast("int").alias("days_worked"),
            F.count_if("is_double").cast("int").alias("double_days"),
        )
        .withColumn("double_fraction", F.col("double_days") / F.col("days_worked"))
    )


def compute_hourly_supply(shifts: DataFrame, fleet: Fleet) -> DataFrame:
    """Compute active shifts, distinct vehicles and total shift hours for each clock hour."""
    return (
        split_by_hour(shifts, "shift_start_time", "shift_end_time")
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("shifts"),
            F.count_distinct(fleet.vehicle).alias("vehicles"),
            seconds_to_hours(F.sum("seconds")).alias("shift_hours"),
        )
    )
