"""Earnings and working time per taxi driver."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import day_of, interval_to_seconds, seconds_to_hours
from flagfall.operators.numbering import rank_descending
from flagfall.shifts.building import shift_length


def compute_monthly_earnings(shifts: DataFrame, fleet: Fleet) -> DataFrame:
    """Aggregate shifts, vehicles, hours and earnings per month and hack, and rank by earnings."""
    drivers = shifts.groupBy("metric_month", "hack").agg(
        F.count("*").alias("shifts"),
        F.count_distinct(fleet.vehicle).alias("vehicles"),
        seconds_to_hours(F.sum(_worked_seconds())).alias("shift_hours"),
        F.sum("earnings_cents").alias("earnings_cents"),
    )
    drivers = drivers.withColumn(
        "cents_per_hour", F.try_divide("earnings_cents", "shift_hours")
    )
    return rank_descending(
        drivers, ["metric_month"], "earnings_cents", ["hack"], "earnings_rank"
    )


def compute_rolling_hours(shifts: DataFrame) -> DataFrame:
    """Compute daily hours, rolling seven-day hours and consecutive days worked per hack and day.

    A shift's hours are attributed to its start date. The window functions run on daily aggregates.
    """
    day = F.col("day_number")
    window = Window.partitionBy("hack").orderBy(day)
    follows_day_off = ~(F.lag(day).over(window) + 1).eqNullSafe(day)
    return (
        shifts.groupBy("hack", day_of("shift_start_time").alias("work_day"))
        .agg(F.sum(_worked_seconds()).alias("seconds"))
        .withColumn("day_number", F.unix_date("work_day"))
        .withColumn("streak_start", F.when(follows_day_off, day))
        .select(
            "hack",
            "work_day",
            seconds_to_hours("seconds").alias("day_hours"),
            seconds_to_hours(F.sum("seconds").over(window.rangeBetween(-6, 0))).alias(
                "week_hours"
            ),
            (day - F.max("streak_start").over(window) + 1).alias("streak_days"),
        )
    )


def _worked_seconds() -> Column:
    """Return the shift duration in seconds, or zero if it is null or negative."""
    return F.greatest(interval_to_seconds(shift_length()), F.lit(0))
