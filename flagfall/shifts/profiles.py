"""Shift profiles: duration and fare statistics, cross-month shifts and survey-based padding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import (
    am_pm,
    interval_to_hours,
    interval_to_seconds,
    month_start,
    plus_seconds,
    seconds_to_hours,
    weekday_name,
)
from flagfall.functions.numbers import coalesce_zero, integer_divide
from flagfall.operators.joins import lookup_join
from flagfall.operators.numbering import with_row_number
from flagfall.operators.sessions import earliest
from flagfall.shifts.building import (
    DEFAULT_SHIFT_RULE,
    ShiftRule,
    identified_timeline,
    shift_length,
    sessionize_trips,
)

USUAL_SHIFT_HOURS = (7, 12)

# Maps each padding column (before and after a shift) to its source survey column.
_PADDING_SURVEY_COLUMNS = {
    "lead_seconds": "minutes_to_first_trip",
    "tail_seconds": "minutes_to_home",
}


def build_monthly_summary(shifts: DataFrame) -> DataFrame:
    """Summarize drivers, vehicles, shift length, cruising and ``fare`` per ``fleet`` and month.

    Counts include every shift, but means only include shifts with a positive duration.
    """
    return shifts.groupBy("fleet", "metric_month").agg(
        F.count_distinct("hack").alias("drivers"),
        F.count_distinct("vehicle").alias("vehicles"),
        *_profile_aggregates(),
    )


def build_weekday_profile(shifts: DataFrame) -> DataFrame:
    """Aggregate length, cruising and ``fare`` for shifts with a positive duration.

    Returns one row per weekday and AM/PM shift type, with ``ALL`` marking subtotals and the
    grand total.
    """
    dimensions = {
        "metric_weekday": weekday_name("shift_start_time"),
        "shift_type": am_pm("shift_start_time"),
    }
    profile = (
        shifts.where(_has_positive_duration())
        .withColumns(dimensions)
        .cube(*dimensions)
        .agg(*_profile_aggregates())
    )
    return profile.fillna("ALL", list(dimensions))


def compute_length_percentiles(
    shifts: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of shift hours per month and AM/PM shift type.

    Also returns the fraction of shifts within ``USUAL_SHIFT_HOURS``.

    ``percentile_disc`` would collect each group's values in a single task, so this assigns
    distributed row numbers and selects the values at the target ranks instead.
    """
    group_keys = ["metric_month", "shift_type"]
    lengths = shifts.where(F.col("shift_end_time").isNotNull()).select(
        "metric_month",
        am_pm("shift_start_time").alias("shift_type"),
        interval_to_hours(shift_length()).alias("hours"),
        "first_trip_id",
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("place") * 100 >= F.col("group_size") * percent
        return F.min(F.when(reaches_rank, F.col("hours"))).alias(f"p{percent}")

    return (
        with_row_number(
            lengths, group_keys, ["hours", "first_trip_id"], "place", size="group_size"
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("shifts"),
            *map(percentile, percentiles),
            F.avg(F.col("hours").between(*USUAL_SHIFT_HOURS).cast("int")).alias(
                "usual_fraction"
            ),
        )
    )


def find_cross_month_shifts(
    trips: DataFrame, fleet: Fleet, rule: ShiftRule = DEFAULT_SHIFT_RULE
) -> DataFrame:
    """Find shifts with pickups in multiple months, which monthly jobs split at the boundary."""
    timeline = identified_timeline(fleet.vehicle)
    sessions = sessionize_trips(
        trips, timeline, rule.breaks(fleet), {"fare": coalesce_zero("fare")}
    )
    month = month_start("shift_start_time")
    return sessions.spanning(month, trips_in_first_month=earliest("trips")).select(
        "first_trip_id",
        "hack",
        fleet.vehicle,
        "shift_start_time",
        "shift_end_time",
        F.col("periods").cast("int").alias("months"),
        "trips",
        "trips_in_first_month",
        "fare",
    )


def pad_shifts(shifts: DataFrame, surveys: DataFrame) -> DataFrame:
    """Extend each shift by its driver's mean reported time to find a first trip and to get home.

    Drivers without a valid response fall back to the overall mean. Negative values mean "declined".
    """

    def mean_seconds(minutes_col: str) -> Column:
        valid_minutes = F.when(F.col(minutes_col) >= 0, F.col(minutes_col))
        return integer_divide(
            F.sum(valid_minutes) * 60, F.nullifzero(F.count(valid_minutes))
        )

    mean_exprs = [
        mean_seconds(minutes_col).alias(name)
        for name, minutes_col in _PADDING_SURVEY_COLUMNS.items()
    ]
    overall_means = surveys.agg(*mean_exprs).first()
    driver_means = (
        surveys.where(F.col("hack").isNotNull()).groupBy("hack").agg(*mean_exprs)
    )
    return (
        lookup_join(shifts, driver_means, ["hack"], "left")
        .fillna({name: overall_means[name] or 0 for name in _PADDING_SURVEY_COLUMNS})
        .select(
            "first_trip_id",
            "hack",
            *_PADDING_SURVEY_COLUMNS,
            plus_seconds("shift_start_time", -F.col("lead_seconds")).alias(
                "padded_start"
            ),
            plus_seconds("shift_end_time", "tail_seconds").alias("padded_end"),
        )
    )


def _has_positive_duration() -> Column:
    return F.col("shift_end_time") > F.col("shift_start_time")


def _profile_aggregates() -> list[Column]:
    def sum_valid(value: Column) -> Column:
        return F.sum(F.when(_has_positive_duration(), value)).cast("double")

    total_seconds = sum_valid(interval_to_seconds(shift_length()))
    valid_count = sum_valid(F.lit(1))
    return [
        F.count("*").alias("shifts"),
        (sum_valid(F.col("trips")) / valid_count).alias("mean_trips"),
        (seconds_to_hours(total_seconds) / valid_count).alias("mean_hours"),
        (1 - sum_valid(F.col("trip_seconds")) / total_seconds).alias("cruise_fraction"),
        (sum_valid(F.col("fare")) / seconds_to_hours(total_seconds)).alias(
            "fare_per_hour"
        ),
    ]
