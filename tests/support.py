"""Helpers for building synthetic trips and tables in tests."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.fleets import GREEN, YELLOW

YELLOW_TRIPS = schemas.taxi_trips(YELLOW)
TABLES = {
    "med_trips": YELLOW_TRIPS,
    "shl_trips": schemas.taxi_trips(GREEN),
    "fhv_trips": schemas.FHV_TRIPS,
    "hv_trips": schemas.HV_TRIPS,
    "bases": schemas.BASES,
    "indicator_history": schemas.INDICATORS,
    "history_lines": schemas.HISTORY_LINES,
    "driver_surveys": schemas.DRIVER_SURVEYS,
}
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2024, month, 1) for month in range(1, 6))

_trip_ids = count(1)


def at(timestamp: str | None) -> datetime | None:
    return datetime.fromisoformat(timestamp) if timestamp else None


def taxi_trip(pickup: str, minutes: float = 10, **fields: object) -> dict:
    """Build a yellow taxi trip with an auto-incrementing ID and a file name based on its pickup date."""
    return {
        "trip_id": next(_trip_ids),
        "file_name": f"med_trips_{pickup[:10]}.parquet",
        "hack": "A",
        "med": "V1",
        "pudt": at(pickup),
        "dodt": at(pickup) + timedelta(minutes=minutes),
        "trip_time_secs": round(minutes * 60),
        "fare": 10.0,
    } | fields


def _make_for_hire_trip(pickup: str) -> dict:
    return {
        "datetimeid": int(f"{at(pickup):%Y%m%d%H}"),
        "license_plate": "p1",
        "pickup_datetime": at(pickup),
        "received_date": at(pickup).date(),
    }


def fhv_trip(pickup: str, minutes=10, base="B1", driver="d1", **fields: object) -> dict:
    fhv_fields = {
        "dispatching_base_num": base,
        "tlc_drivers_license_number": driver,
        "dropoff_datetime": at(pickup) + timedelta(minutes=minutes),
    }
    return _make_for_hire_trip(pickup) | fhv_fields | fields


def hv_trip(pickup: str, seconds=600, driver="h1", **fields: object) -> dict:
    hv_fields = {"tlc_driver_license_num": driver, "trip_time": seconds}
    return _make_for_hire_trip(pickup) | hv_fields | fields


def make_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema=YELLOW_TRIPS
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_dataset(output_dir: Path, **tables: Sequence[dict]) -> str:
    """Write a Parquet dataset and return its directory. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_daily_files(output_dir: Path | str, trips: Sequence[dict]) -> str:
    """Write a single Parquet file per `file_name`, matching the meter vendors' delivery format."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in {trip["file_name"] for trip in trips}:
        table = make_arrow_table(
            [trip for trip in trips if trip["file_name"] == name], YELLOW_TRIPS
        )
        pq.write_table(table.drop_columns("file_name"), Path(output_dir) / name)
    return str(output_dir)


def list_data_files(directory: Path | str) -> set[Path]:
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}
