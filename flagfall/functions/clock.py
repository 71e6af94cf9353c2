"""Date and time arithmetic on timezone-naive timestamps.

``date_trunc`` and ``timestampdiff`` convert naive timestamps through the session time zone, which
shifts values in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def interval(*, hours: float = 0, seconds: float = 0) -> Column:
    """Build an interval literal from hours and seconds."""
    return F.expr(
        f"INTERVAL {round((hours * SECONDS_PER_HOUR + seconds) * 1e6)} MICROSECONDS"
    )


def plus_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return as_column(timestamp) + as_column(seconds).cast("interval second")


def interval_to_seconds(duration: ColumnOrName) -> Column:
    """Convert an interval to exact decimal seconds."""
    return as_column(duration).cast("decimal(18,6)")


def seconds_to_hours(seconds: ColumnOrName) -> Column:
    """Convert seconds to hours without rounding."""
    return as_column(seconds).cast("double") / SECONDS_PER_HOUR


def interval_to_hours(duration: ColumnOrName) -> Column:
    """Convert an interval to hours without rounding."""
    return seconds_to_hours(interval_to_seconds(duration))


def count_minute_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries between two timestamps: 10:00:59 to 10:01:00 is 1."""

    def to_minute_index(timestamp: ColumnOrName) -> Column:
        return (
            (as_column(timestamp) - midnight(date.min))
            .cast("interval minute")
            .cast("long")
        )

    return to_minute_index(end) - to_minute_index(start)


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Build a timestamp from a date and an hour of the day."""
    return as_column(day).cast("timestamp_ntz") + as_column(hour).cast("interval hour")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return at_hour(day_of(timestamp), F.hour(timestamp))


def am_pm(timestamp: ColumnOrName) -> Column:
    """Return ``AM`` before noon, otherwise ``PM``."""
    return F.when(F.hour(timestamp) < 12, "AM").otherwise("PM")


def weekday_name(timestamp: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return F.date_format(day_of(timestamp), "EEEE")
