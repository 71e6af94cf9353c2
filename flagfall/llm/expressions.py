"""Helpers for operators implemented as column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside higher-order functions, so an array
    referenced in a lambda would otherwise be recomputed for each element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Each pass combines every element with an earlier one and doubles the stride, so the scan takes
    ``O(n log n)`` steps instead of the ``O(n^2)`` of repeatedly appending to an array.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, index: F.when(index < stride, x).otherwise(
                combine(x, F.get(acc, index - stride))
            ),
        )

    def scan(initial: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(initial), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(exponents, lambda p: F.pow(2, p).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)
