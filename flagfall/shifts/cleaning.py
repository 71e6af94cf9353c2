"""Validate and filter taxi trips before building shifts."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions.clock import midnight, month_start, seconds_to_hours
from flagfall.functions.file_names import file_day
from flagfall.functions.numbers import nan_to_null
from flagfall.months import month_of
from flagfall.schemas import CHARGES

MAX_TRIP_SECONDS = 6 * 3600


def has_valid_duration() -> Column:
    """Check that the metered duration is at most six hours. Zero and negatives pass; null does not."""
    return F.col("trip_time_secs") <= MAX_TRIP_SECONDS


def is_usable() -> Column:
    """Check that a trip has a valid duration and that its pickup month matches its file's month."""
    return has_valid_duration() & (month_start("pudt") == month_start(file_day()))


def is_identified(vehicle_col: str) -> Column:
    """Check that both the hack and the vehicle are non-null."""
    return F.col("hack").isNotNull() & F.col(vehicle_col).isNotNull()


def route_trips(trips: DataFrame) -> DataFrame:
    """Add ``file_month`` and ``outcome`` to each trip: accepted if usable, otherwise quarantined.

    ``reason`` is the first validation check that a quarantined trip failed.
    """
    reason = (
        F.when(F.col("file_month").isNull(), "stray_file")
        .when(F.col("trip_time_secs").isNull(), "no_duration")
        .when(~has_valid_duration(), "too_long")
        .when(F.col("pudt").isNull(), "no_pickup")
        .when(month_start("pudt") != F.col("file_month"), "wrong_month")
    )
    return (
        trips.withColumn("file_month", month_start(file_day()))
        .withColumn("reason", reason)
        .withColumn(
            "outcome", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
        )
    )


def filter_monthly_trips(
    trips: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Add the pickup month as ``metric_month``, filtering to ``months`` if given."""
    if months is not None:
        trips = trips.where(_picked_up_in(months))
    return trips.withColumn("metric_month", month_start("pudt"))


def filter_usable_trips(
    trips: DataFrame, months: Collection[date] | None = None
) -> DataFrame:
    """Apply :func:`filter_monthly_trips` and keep only the trips eligible for a shift."""
    return filter_monthly_trips(trips, months).where(is_usable())


def filter_period_trips(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Filter like :func:`filter_usable_trips`, treating any range of file dates as a single month.

    Unlike the monthly jobs, whose months must not overlap, this also keeps pickups at exactly
    midnight at the end of the period.
    """
    in_period = F.col("pudt").between(
        midnight(first_day), midnight(last_day + timedelta(days=1))
    )
    valid = trips.where(
        has_valid_duration() & in_period & file_day().between(first_day, last_day)
    )
    return valid.withColumn("metric_month", F.lit(month_of(first_day)))


def clean_period_trips(
    trips: DataFrame, fleet: Fleet, first_day: date, last_day: date
) -> DataFrame:
    """Build an analyst extract of :func:`filter_period_trips`: durations in hours, NaN as null."""
    return (
        filter_period_trips(trips, first_day, last_day)
        .withColumns(
            {name: nan_to_null(name) for name in (*CHARGES, "distance", "total_amount")}
        )
        .select(
            "trip_id",
            "hack",
            fleet.vehicle,
            "pudt",
            "dodt",
            "fare",
            "surcharge",
            "mtatax",
            "tip",
            "tolls",
            "improvesurch",
            "distance",
            "ehailfee",
            seconds_to_hours("trip_time_secs").alias("trip_time_hours"),
            "total_amount",
        )
    )


def _picked_up_in(months: Collection[date]) -> Column:
    """Match pickup months. The range prunes Parquet row groups; ``isin`` handles non-adjacent months."""
    if not months:
        return F.lit(False)
    pickup = F.col("pudt")
    in_range = (pickup >= midnight(min(months))) & (
        pickup < midnight(month_of(max(months), 1))
    )
    return in_range & month_start(pickup).isin(list(months))
