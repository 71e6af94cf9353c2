"""Column expressions for rounding, division and handling missing amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions import ColumnOrName, as_column


def nan_to_null(amount: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(amount, F.lit(None).cast("double"))


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Replace null and NaN with zero so that they do not propagate through a sum."""
    return F.coalesce(nan_to_null(amount), F.lit(0.0))


def is_finite(amount: ColumnOrName) -> Column:
    """Check whether an amount is finite, returning false for null, NaN and infinite values."""
    return F.coalesce(F.abs(amount) < float("inf"), F.lit(False))


def finite_or_zero(amount: ColumnOrName) -> Column:
    """Replace null, NaN and infinite values with zero."""
    return F.when(is_finite(amount), as_column(amount)).otherwise(0.0)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents, rounding half away from zero.

    Null and non-finite amounts become 0. The amount is first rounded to eight decimal places, so
    10.075 counts as a tie even though the nearest double is slightly smaller.
    """
    scaled = F.rint(finite_or_zero(amount) * 1e8) / 1e6
    return (scaled + F.signum(scaled) / 2).cast("long")


def round_to_hundredths(value: ColumnOrName) -> Column:
    """Round half to even to two decimal places, scaling in double precision as NumPy does.

    ``round`` and ``bround`` use the decimal representation and can differ near ties. Adding zero
    normalizes negative zero.
    """
    return F.rint(as_column(value) * 100) / 100 + 0.0


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def ratio_in_tenths(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Round the exact ratio of two integers to one decimal place, with ties away from zero.

    Return null if the divisor is zero.
    """
    ratio = F.try_divide(
        as_column(dividend).cast("decimal(19,0)"),
        as_column(divisor).cast("decimal(19,0)"),
    )
    return F.round(ratio, 1)
