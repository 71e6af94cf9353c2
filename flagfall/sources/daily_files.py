"""A fleet's folder of daily trip files, named like ``med_trips_2024-01-05.parquet``."""

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from flagfall import schemas
from flagfall.fleets import Fleet
from flagfall.functions.file_names import parse_file_day, file_day, percent_decode
from flagfall.months import month_of
from flagfall.operators.joins import union_by_name
from flagfall.sources import files
from flagfall.sources.stored_types import StoredTypes
from flagfall.sources.tables import empty_dataframe
from flagfall.workspace import new_temp_path

log = logging.getLogger(__name__)

# Spark writes each day as part files under ``daily_file=<name>``, so a day can be of any size.
_PARTITION_COLUMN = "daily_file"
_PARTITION_PREFIX = f"{_PARTITION_COLUMN}="
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.parquet"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_OPTIONAL_COLUMNS = {"trip_id", "payment_type", "meter_note"}
_ROW_BITS, _PART_BITS = 32, 14

# Sentinels that a stream reads for columns missing from a file. No real trip has these values.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'(absent from the file)'",
    schemas.TIME: "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
    schemas.LONG: "-9223372036854775807L",
}


class MissingColumns(ValueError):
    """Raised when a daily file is missing a column required to build shifts."""


@dataclass(frozen=True)
class DailyFiles:
    """Reads and writes daily files, each a single Parquet file or a directory of part files.

    Column types, order and case may differ between files or part files.
    """

    spark: SparkSession
    folder: str
    fleet: Fleet

    def days(self) -> dict[str, date]:
        """Map each daily file's name to its date.

        Files whose names have no valid date are skipped. A source file superseded by a partition
        of the same name is also skipped, to avoid double-counting its trips.
        """
        if not files.exists(self.spark, self.folder):
            raise FileNotFoundError(
                f"There is no folder of daily files at {self.folder}"
            )
        names = files.list_names(self.spark, self.folder, hidden=True)
        superseded = {
            n.removeprefix(_PARTITION_PREFIX)
            for n in names
            if n.startswith(_PARTITION_PREFIX)
        }
        return {
            n: day for n in names if n not in superseded and (day := parse_file_day(n))
        }

    def months(self) -> list[date]:
        """Return the months that have files, in ascending order."""
        return sorted({month_of(day) for day in self.days().values()})

    def versions(self, months: Collection[date] | None = None) -> dict[date, str]:
        """Return a version hash per month that changes when a file is added or replaced.

        Covers all months with files, optionally filtered to ``months``.
        """
        digests = defaultdict(hashlib.sha256)
        for name, day in self.days().items():
            if months is None or month_of(day) in months:
                version = files.get_file_version(self.spark, f"{self.folder}/{name}")
                digests[month_of(day)].update(f"{name}/{version}/".encode())
        return {month: digest.hexdigest() for month, digest in digests.items()}

    def row_counts(self, months: Collection[date] | None = None) -> dict[str, int]:
        """Return the row count per ``file_name``, optionally filtered to ``months``."""
        names = [
            n
            for n, day in self.days().items()
            if months is None or month_of(day) in months
        ]
        return {
            (
                unquote(n.removeprefix(_PARTITION_PREFIX))
                if n.startswith(_PARTITION_PREFIX)
                else n
            ): count
            for n, count in files.row_counts(self.spark, self.folder, names).items()
        }

    def read_days(self, first_day: date, last_day: date) -> DataFrame:
        """Read trips from the files in an inclusive date range. No other file is opened."""
        return self._read(
            [n for n, day in self.days().items() if first_day <= day <= last_day]
        )

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read trips from the files for the given months. No other file is opened."""
        return self._read(
            [name for name, day in self.days().items() if month_of(day) in months]
        )

    def arrivals(self) -> DataFrame:
        """Stream the ``file_name`` of each file that lands in the directory, without opening it."""
        reader = self.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(self.folder, **_RECURSIVE_READ_OPTIONS).select(
            _file_name_from_path().alias("file_name")
        )

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream trips from every Parquet file that lands in the directory, including undated ones.

        The stream only detects new files, so a rewritten day is ingested again. If ``batch_bytes``
        is set, a backlog is processed in micro-batches of about that size. The stream fails if a
        daily file is missing a required column or stores one with a type other than the declared
        type.
        """
        required_fields = [
            field for field in self._stored_schema if field.name in self._essential
        ]
        sentinels = {
            field.name: _MISSING_COLUMN_SENTINELS[field.dataType]
            for field in required_fields
        }
        schema = StructType(
            [
                (
                    StructField(
                        f.name,
                        f.dataType,
                        metadata={"EXISTS_DEFAULT": sentinels[f.name]},
                    )
                    if f.name in sentinels
                    else f
                )
                for f in self._stored_schema
            ]
        )
        missing_cols = [
            F.when(F.col(name) == F.expr(sentinel), name)
            for name, sentinel in sorted(sentinels.items())
        ]
        error_expr = F.raise_error(
            F.concat("file_name", F.lit(" lacks "), F.concat_ws(", ", *missing_cols))
        )
        is_invalid = F.coalesce(*missing_cols).isNotNull() & file_day().isNotNull()
        validated_cols = {
            name: F.when(is_invalid, error_expr).otherwise(
                F.nullif(name, F.expr(sentinel))
            )
            for name, sentinel in sentinels.items()
        }
        reader = self.spark.readStream.schema(schema).options(**_RECURSIVE_READ_OPTIONS)
        return (
            with_batch_limit(reader, batch_bytes)
            .parquet(self.folder)
            .withColumns({"file_name": _file_name_from_path(), "row_id": _row_id()})
            .withColumns(validated_cols | {"trip_id": F.coalesce("trip_id", "row_id")})
            .select(*schemas.taxi_trips(self.fleet).names)
        )

    def write(self, trips: DataFrame, file_name: Column) -> None:
        """Write trips partitioned by ``file_name``, overwriting only the matching daily files."""
        (
            trips.withColumn(_PARTITION_COLUMN, file_name)
            .hint("rebalance", _PARTITION_COLUMN)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder, "overwrite", partitionBy=_PARTITION_COLUMN)
        )

    @property
    def _stored_schema(self) -> StructType:
        return StructType(
            [f for f in schemas.taxi_trips(self.fleet) if f.name != "file_name"]
        )

    @property
    def _essential(self) -> set[str]:
        return {"hack", self.fleet.vehicle, "pudt", "dodt", "trip_time_secs"}

    def _read(self, names: list[str]) -> DataFrame:
        """Scan files grouped by stored schema, cast to the declared types and union the results."""
        schema = schemas.taxi_trips(self.fleet)
        expected_cols = frozenset(self._stored_schema.names)
        parts = files.list_parquet_parts(self.spark, self.folder, names)
        types_by_part = {
            p.name: StoredTypes.parse(p.schema, expected_cols)
            for n in names
            for p in parts[n]
        }
        if not types_by_part:
            return empty_dataframe(self.spark, schema)
        self._require_columns(types_by_part)

        staging_dir = new_temp_path(self.spark, "copies")
        scans = defaultdict(list)
        for name in names:
            types = {types_by_part[part.name] for part in parts[name]}
            if files.is_hidden(name):
                # Spark skips hidden files, so read a copy staged as a partition directory.
                for index, part in enumerate(parts[name]):
                    staged_path = f"{partition_folder_name(name)}/part-{index}.parquet"
                    files.copy(
                        self.spark,
                        f"{self.folder}/{part.name}",
                        f"{staging_dir}/{staged_path}",
                    )
                    scans[types_by_part[part.name], staging_dir, True].append(
                        staged_path
                    )
            elif len(types) == 1:
                scans[
                    types.pop(), self.folder, name.startswith(_PARTITION_PREFIX)
                ].append(name)
            else:
                for part, _ in parts[name]:
                    scans[
                        types_by_part[part],
                        self.folder,
                        name.startswith(_PARTITION_PREFIX),
                    ].append(part)

        trips = union_by_name(
            self._scan(*scan_key, paths) for scan_key, paths in scans.items()
        )
        if not all("trip_id" in types.names for types in types_by_part.values()):
            trips = trips.withColumn(
                "trip_id", F.coalesce("trip_id", _fallback_row_id(names))
            )
        return trips.select(*schema.names)

    def _scan(
        self, types: StoredTypes, folder: str, is_partitioned: bool, names: list[str]
    ) -> DataFrame:
        """Scan files that share a stored schema.

        Partitioned input takes ``file_name`` from the partition column, which is cheaper than
        parsing each row's path.
        """
        options = (
            {"basePath": folder} if is_partitioned else {"recursiveFileLookup": True}
        )
        reader = self.spark.read.schema(types.read_schema).options(**options)
        return reader.parquet(
            *(files.escape_glob_path(folder, name) for name in names)
        ).select(
            *map(types.converted, self._stored_schema),
            (
                F.col(_PARTITION_COLUMN) if is_partitioned else _file_name_from_path()
            ).alias("file_name"),
            _row_id().alias("row_id"),
        )

    def _require_columns(self, types_by_part: Mapping[str, StoredTypes]) -> None:
        """Validate that every part file has the driver, vehicle and time columns.

        Each amount column only has to be present in at least one part file.
        """
        expected_cols = set(self._stored_schema.names) - _OPTIONAL_COLUMNS
        required_cols = self._essential | expected_cols.difference(
            *(t.names for t in set(types_by_part.values()))
        )
        for name, types in types_by_part.items():
            if missing_cols := required_cols - types.names:
                raise MissingColumns(
                    f"{self.folder}/{name} lacks {', '.join(sorted(missing_cols))}"
                )
            if missing_cols := expected_cols - types.names:
                log.warning(
                    "%s has no %s, read as null", name, ", ".join(sorted(missing_cols))
                )


def partition_folder_name(name: str) -> str:
    """Return the escaped partition directory name for the daily file ``name``."""
    return _PARTITION_PREFIX + re.sub(
        r"[%:/\\]", lambda match: f"%{ord(match[0]):02X}", name
    )


def with_batch_limit(
    reader: DataStreamReader, batch_bytes: int | None
) -> DataStreamReader:
    """Optionally cap micro-batch size, so stopping mid-backlog loses only one batch of progress."""
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def _file_name_from_path() -> Column:
    basename = F.col("_metadata.file_name")
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    partition_value = F.substr(parent_dir, F.lit(len(_PARTITION_PREFIX) + 1))
    is_part_file = parent_dir.endswith(".parquet") & file_day(basename).isNull()
    return (
        F.when(
            parent_dir.startswith(_PARTITION_PREFIX),
            percent_decode(percent_decode(partition_value)),
        )
        .when(is_part_file, percent_decode(parent_dir))
        .otherwise(percent_decode(basename))
    )


def _row_id() -> Column:
    """Build a row ID from the part file's name hash (high bits) and the row index (low bits)."""
    part_hash = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(2**_PART_BITS))
    return F.shiftleft(part_hash, _ROW_BITS) + F.col("_metadata.row_index")


def _fallback_row_id(names: list[str]) -> Column:
    """Build a surrogate key from the file index and ``row_id``, for files without ``trip_id``."""
    file_names = F.split(
        F.lit("/".join(name.removeprefix(_PARTITION_PREFIX) for name in names)), "/"
    )
    file_index = F.array_position(file_names, F.col("file_name"))
    return F.shiftleft(file_index, _PART_BITS + _ROW_BITS) + F.col("row_id")
