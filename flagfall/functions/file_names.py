"""Helpers for decoding file names and parsing the date suffix of daily trip files."""

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName, as_column

_DATE_SUFFIX_PATTERN = r"^_([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet"
_DATE_SUFFIX_LENGTH = len("_yyyy-MM-dd.parquet")


def file_day(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the date from a ``_yyyy-MM-dd.parquet`` suffix, or null if missing or invalid.

    This runs for every trip, so it compares individual bytes; a regex would be several times
    slower. With the dashes and the first and last digits checked, the cast only accepts full dates.
    """
    file_name = as_column(file_name)

    def get_suffix_byte(offset: int) -> Column:
        return F.substring(file_name.cast("binary"), offset - _DATE_SUFFIX_LENGTH, 1)

    has_separators = (
        (get_suffix_byte(0) == b"_")
        & (get_suffix_byte(5) == b"-")
        & (get_suffix_byte(8) == b"-")
    )
    has_digits = get_suffix_byte(1).between(b"0", b"9") & get_suffix_byte(10).between(
        b"0", b"9"
    )
    date_str = F.substring(file_name.cast("binary"), 1 - _DATE_SUFFIX_LENGTH, 10).cast(
        "string"
    )
    return F.when(
        file_name.endswith(".parquet") & has_separators & has_digits,
        date_str.try_cast("date"),
    )


def parse_file_day(file_name: str) -> date | None:
    """Parse the date suffix like :func:`file_day`, but in Python, for directory listings."""
    match = re.match(_DATE_SUFFIX_PATTERN, file_name[-_DATE_SUFFIX_LENGTH:])
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def percent_decode(name: Column) -> Column:
    """Decode the percent-encoding that Spark applies to file paths and partition directories."""
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
