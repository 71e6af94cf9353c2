"""Date arithmetic for job parameters. A month is represented by its first day."""

from datetime import date, timedelta


def month_of(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def month_end(month: date) -> date:
    """Return the last day of the month."""
    return month_of(month, 1) - timedelta(days=1)
