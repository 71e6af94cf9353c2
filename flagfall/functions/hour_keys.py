"""Helpers for hour keys, the ``yyyyMMddHH`` integers that index the for-hire feeds."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName, as_column
from flagfall.functions.numbers import integer_divide

MIN_TEN_DIGIT_KEY = 1_000_000_000


def to_month_key(day: date) -> int:
    """Return the month of ``day`` as ``yyyyMM``."""
    return day.year * 100 + day.month


def first_hour_key(day: date) -> int:
    """Return the key for the first hour of ``day``."""
    return (to_month_key(day) * 100 + day.day) * 100


def to_hour_key(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its hour key."""
    month_key = F.year(timestamp).cast("long") * 100 + F.month(timestamp)
    return (month_key * 100 + F.dayofmonth(timestamp)) * 100 + F.hour(timestamp)


def key_day(key: ColumnOrName) -> Column:
    """Extract the date from an hour key as ``yyyyMMdd``."""
    return integer_divide(key, 100).cast("int")


def key_month(key: ColumnOrName) -> Column:
    """Extract the month from an hour key as ``yyyyMM``."""
    return integer_divide(key, 10_000).cast("int")


def format_month_key(month_key: ColumnOrName) -> Column:
    """Format a ``yyyyMM`` key as ``yyyy-MM`` for the report."""
    return F.format_string(
        "%04d-%02d", integer_divide(month_key, 100), as_column(month_key) % 100
    )


def is_valid_hour_key(key: ColumnOrName) -> Column:
    """Check whether a key has ten digits that form a valid date and an hour from 00 to 23."""
    key = as_column(key)
    fields = (
        integer_divide(key, 1_000_000),
        key_month(key) % 100,
        key_day(key) % 100,
        key % 100,
    )
    timestamp = F.try_make_timestamp_ntz(*fields, F.lit(0), F.lit(0))
    return (key >= MIN_TEN_DIGIT_KEY) & timestamp.isNotNull()


def in_key_months(key: ColumnOrName, months: list[date]) -> Column:
    """Check whether a key falls in ``months``, with a range filter for predicate pushdown."""
    month_keys = [to_month_key(month) for month in months]
    in_range = as_column(key).between(
        min(month_keys) * 10_000, max(month_keys) * 10_000 + 9_999
    )
    return in_range & key_month(key).isin(month_keys)
