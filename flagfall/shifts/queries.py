"""Predefined shift queries over a dataset directory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from flagfall.fleets import YELLOW, Fleet
from flagfall.functions.clock import interval_to_hours
from flagfall.functions.numbers import to_cents, coalesce_zero
from flagfall.shifts import breaks, building, drivers, profiles, vehicles
from flagfall.sources.dataset import Dataset


def shift_metrics(spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW) -> DataFrame:
    """Compute the shift table's rows for all months without writing them."""
    return building.build_shift_metrics(Dataset(spark, sf_dir).taxi_trips(fleet), fleet)


def trip_shift_assignment(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Return each trip with its gap from the previous trip, shift-start flag and shift ID."""
    return building.assign_shifts(Dataset(spark, sf_dir).taxi_trips(fleet), fleet)


def trips_with_shift_totals(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Return each trip with its shift's start, end, hours and fare, for trip-level validation."""
    return building.attach_shift_totals(Dataset(spark, sf_dir).taxi_trips(fleet), fleet)


def shift_trip_preview(
    spark: SparkSession,
    sf_dir: str,
    fleet: Fleet = YELLOW,
    month: date = date(2024, 1, 1),
    limit: int = 50_000,
) -> DataFrame:
    """Return a month's first trips in shift order, for manually inspecting shift boundaries."""
    return building.preview_assignment(
        Dataset(spark, sf_dir).taxi_trips(fleet), fleet, month, limit
    )


def idle_gap_shifts(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Build shifts split on idle gaps of at least four hours from drop-off to next pickup."""
    trips = Dataset(spark, sf_dir).taxi_trips(fleet)
    rule = building.ShiftRule(gap="idle")
    return building.build_driver_shifts(
        trips, fleet, rule, fare=coalesce_zero("fare")
    ).select(
        "first_trip_id",
        "hack",
        fleet.vehicle,
        "shift_start_time",
        "shift_end_time",
        "trips",
        interval_to_hours(building.shift_length()).alias("total_hours"),
        "fare",
    )


def cross_month_shifts(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Reconstruct the overnight shifts that monthly runs split at a month boundary."""
    return profiles.find_cross_month_shifts(
        Dataset(spark, sf_dir).taxi_trips(fleet), fleet
    )


def rest_threshold_sweep(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Count shifts for rest thresholds of one to eight hours, under both gap rules."""
    return breaks.sweep_thresholds(
        Dataset(spark, sf_dir).taxi_trips(fleet), fleet, range(1, 9)
    )


def break_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a histogram of the idle time between trips for each fleet."""
    return breaks.build_gap_histogram(
        breaks.compute_idle_gaps(Dataset(spark, sf_dir).both_fleets())
    )


def survey_padded_shifts(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Extend shifts by the time that drivers report for finding a first trip and getting home."""
    surveys = Dataset(spark, sf_dir).driver_surveys()
    return profiles.pad_shifts(_shifts(spark, sf_dir, fleet), surveys)


def monthly_shift_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize both fleets' shifts by month, for tracking trends."""
    trips = Dataset(spark, sf_dir).trips_by_fleet()
    return profiles.build_monthly_summary(
        building.build_fleet_shifts(trips, fare=coalesce_zero("fare"))
    )


def shift_weekday_profile(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Aggregate shift length, cruising and fares by weekday and AM/PM shift type, with totals."""
    return profiles.build_weekday_profile(
        _shifts(spark, sf_dir, fleet, fare=coalesce_zero("fare"))
    )


def shift_length_percentiles(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Compute exact shift length percentiles by month, and the fraction lasting 7 to 12 hours."""
    return profiles.compute_length_percentiles(
        _shifts(spark, sf_dir, fleet), (10, 50, 90, 99)
    )


def driver_monthly_earnings(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Compute each driver's monthly shifts, hours, fares plus tips per hour, and earnings rank."""
    shifts = _shifts(
        spark, sf_dir, fleet, earnings_cents=to_cents("fare") + to_cents("tip")
    )
    return drivers.compute_monthly_earnings(shifts, fleet)


def driver_rolling_hours(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Compute each driver's rolling seven-day hours and consecutive days worked."""
    return drivers.compute_rolling_hours(_shifts(spark, sf_dir, fleet))


def vehicle_handovers(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Find vehicle handovers between drivers, with the idle time between their shifts."""
    return vehicles.find_handovers(_shifts(spark, sf_dir, fleet), fleet)


def vehicle_double_shifting(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Count the days per month on which each vehicle has different AM and PM drivers."""
    return vehicles.count_double_shift_days(_shifts(spark, sf_dir, fleet), fleet)


def hourly_shift_supply(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Count the vehicles on shift in each clock hour, including those cruising."""
    return vehicles.compute_hourly_supply(_shifts(spark, sf_dir, fleet), fleet)


def _shifts(
    spark: SparkSession, sf_dir: str, fleet: Fleet, **sums: Column
) -> DataFrame:
    return building.build_driver_shifts(
        Dataset(spark, sf_dir).taxi_trips(fleet), fleet, **sums
    )
