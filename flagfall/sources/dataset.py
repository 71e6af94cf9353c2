"""A dataset directory that stores each input feed as one Parquet table, ``<name>.parquet``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.fleets import FLEETS, Fleet
from flagfall.operators.joins import union_by_name


def union_fleets(trips_by_fleet: Mapping[Fleet, DataFrame]) -> DataFrame:
    """Union the fleets' trips, with the fleet code in ``fleet`` and vehicle ID in ``vehicle``."""
    return union_by_name(
        df.withColumnRenamed(fleet.vehicle, "vehicle").withColumn(
            "fleet", F.lit(fleet.code)
        )
        for fleet, df in trips_by_fleet.items()
    )


@dataclass(frozen=True)
class Dataset:
    """Reads the input feeds with their declared schemas."""

    spark: SparkSession
    folder: str

    def taxi_trips(self, fleet: Fleet) -> DataFrame:
        """Read all of a fleet's trips, each with the ``file_name`` of its source daily file."""
        return self._read(f"{fleet.code}_trips", schemas.taxi_trips(fleet))

    def trips_by_fleet(self) -> dict[Fleet, DataFrame]:
        """Map each fleet to its :meth:`taxi_trips`."""
        return {fleet: self.taxi_trips(fleet) for fleet in FLEETS}

    def both_fleets(self) -> DataFrame:
        """Read both fleets' trips, combined with :func:`union_fleets`."""
        return union_fleets(self.trips_by_fleet())

    def fhv_trips(self) -> DataFrame:
        """Read traditional for-hire trips, dispatched by a base."""
        return self._read("fhv_trips", schemas.FHV_TRIPS)

    def hv_trips(self) -> DataFrame:
        """Read high-volume trips, dispatched by an app."""
        return self._read("hv_trips", schemas.HV_TRIPS)

    def bases(self) -> DataFrame:
        """Read the dispatching bases and their licence classes."""
        return self._read("bases", schemas.BASES)

    def indicator_history(self) -> DataFrame:
        """Read the pre-refresh snapshot of the for-hire report table."""
        return self._read("indicator_history", schemas.INDICATORS)

    def history_lines(self) -> DataFrame:
        """Read the numbered lines of historical CSV report files."""
        return self._read("history_lines", schemas.HISTORY_LINES)

    def driver_surveys(self) -> DataFrame:
        """Read taxi drivers' survey responses on time spent before and after their trips."""
        return self._read("driver_surveys", schemas.DRIVER_SURVEYS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
        return df.select(*schema.names)
