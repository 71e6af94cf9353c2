"""Read Parquet files with their stored types and cast them to the declared schema.

Stored types vary by file, depending on the vendor's tooling. For example, pandas writes nanosecond
timestamps, upcasts integer columns with nulls to doubles, and infers licence numbers as integers.
"""

import re
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from flagfall.functions.clock import interval
from flagfall.functions.numbers import nan_to_null, integer_divide
from flagfall.schemas import DOUBLE, TEXT

# A top-level field in a Parquet schema string: repetition, physical type, name, logical type.
_COLUMN_PATTERN = re.compile(
    r"^  \w+ (\w+)\S* (\w+)(?: \((.*)\))?(?: = \d+)?(?:;| \{)$", re.MULTILINE
)

_NANOSECONDS = "nanoseconds"
_ALL_NULL = "all null"
# The read type is resolved by logical type prefix, falling back to the physical type.
_LOGICAL_TYPES = {
    "TIMESTAMP(NANOS": _NANOSECONDS,
    "TIMESTAMP": "timestamp_ntz",
    "DATE": "date",
    "INTEGER(64,false": "decimal(20,0)",
    "UNKNOWN": _ALL_NULL,
}
_PHYSICAL_TYPES = {
    "binary": "string",
    "int32": "long",
    "int64": "long",
    "int96": "timestamp_ntz",
}


@dataclass(frozen=True)
class StoredTypes:
    """A file's ``columns`` as an unordered set of (name, type) pairs."""

    columns: frozenset[tuple[str, str]]

    @staticmethod
    @cache
    def parse(schema_string: str, column_names: frozenset[str]) -> "StoredTypes":
        """Parse a Parquet schema, keeping columns whose lowercase name is in ``column_names``."""
        return StoredTypes(
            frozenset(
                (name, _resolve_read_type(physical_type, logical_type))
                for physical_type, name, logical_type in _COLUMN_PATTERN.findall(
                    schema_string
                )
                if name.lower() in column_names
            )
        )

    @property
    def names(self) -> set[str]:
        """The lowercase column names."""
        return {name.lower() for name, _ in self.columns}

    @property
    def read_schema(self) -> str:
        """The DDL schema for Spark's reader, which can only read nanosecond timestamps as longs."""
        readable = sorted(column for column in self.columns if column[1] != _ALL_NULL)
        return ", ".join(
            f"{name} {dtype.replace(_NANOSECONDS, 'long')}" for name, dtype in readable
        )

    def converted(self, field: StructField) -> Column:
        """Cast the stored column matching ``field`` to its declared type; null if it is missing."""
        matches = (column for column in self.columns if column[0].lower() == field.name)
        name, dtype = next(matches, (field.name, _ALL_NULL))
        value = F.col(name)
        if dtype == _ALL_NULL:
            value = F.lit(None)
        elif dtype == _NANOSECONDS:
            microseconds = integer_divide(value - F.pmod(value, F.lit(1000)), 1000)
            value = (
                F.expr("TIMESTAMP_NTZ '1970-01-01'")
                + interval(seconds=1e-6) * microseconds
            )
        elif dtype in ("float", "double") and field.dataType != DOUBLE:
            value = nan_to_null(value)
            if field.dataType == TEXT:
                as_long = value.try_cast("long")
                value = F.when(as_long == value, as_long.cast(TEXT)).otherwise(
                    value.cast(TEXT)
                )
        return value.cast(field.dataType).alias(field.name)


def _resolve_read_type(physical_type: str, logical_type: str) -> str:
    if logical_type.startswith("DECIMAL"):
        return logical_type.lower()
    matches = (
        dtype
        for prefix, dtype in _LOGICAL_TYPES.items()
        if logical_type.startswith(prefix)
    )
    return next(matches, _PHYSICAL_TYPES.get(physical_type, physical_type))
