"""Filtering and licence classification of the for-hire trips that the indicators count."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import count_minute_boundaries
from flagfall.functions.hour_keys import first_hour_key, in_key_months, key_month
from flagfall.functions.numbers import integer_divide
from flagfall.months import month_of
from flagfall.operators.joins import lookup_join, union_by_name
from flagfall.sources.dataset import Dataset

FHV_DRIVER = "tlc_drivers_license_number"
HV_DRIVER = "tlc_driver_license_num"

LOOKBACK_MONTHS = 3
DURATION_LIMIT_MINUTES = 360
DURATION_LIMIT_SECONDS = DURATION_LIMIT_MINUTES * 60

# Report labels for licence classes, and the classes excluded from the report.
HIGH_VOLUME = "FHV - High Volume"
CLASS_LABELS = {
    "APP": HIGH_VOLUME,
    "BK": "FHV - Black Car",
    "LV": "FHV - Livery",
    "LX": "FHV - Lux Limo",
}
UNREPORTED_CLASSES = ["PR", "VN", "GR"]


def get_lookback_months(as_of: date) -> list[date]:
    """Return the months that a refresh recomputes: the current month and the previous three."""
    return [month_of(as_of, offset) for offset in range(-LOOKBACK_MONTHS, 1)]


def get_lookback_key_range(as_of: date) -> range:
    """Return the half-open range of hour keys that covers the lookback window."""
    return range(
        first_hour_key(get_lookback_months(as_of)[0]),
        first_hour_key(month_of(as_of, 1)),
    )


def months_late() -> Column:
    """Return the calendar months from a trip's key month to its receipt; negative if early."""
    month = key_month("datetimeid")
    years_late = F.year("received_date") - integer_divide(month, 100)
    return (years_late * 12 + F.month("received_date") - month % 100).cast("int")


def is_reported_class() -> Column:
    """Return whether a base listing's class is included in the report. False for a null class."""
    return F.col("lic_class").isNotNull() & ~F.col("lic_class").isin(UNREPORTED_CLASSES)


def classify_trips(fhv_trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Return the counted traditional trips with ``license_class`` and ``trip_minutes`` added.

    The join yields one row per reported listing of a trip's base: trips of an unlisted base are
    dropped, and trips of a base listed twice are duplicated.
    """
    class_lookup = (
        bases.where(is_reported_class())
        .select(
            F.col("lic_no").alias("dispatching_base_num"),
            F.col("lic_class").alias("license_class"),
        )
        .replace(CLASS_LABELS, subset="license_class")
    )
    valid_trips = fhv_trips.withColumn(
        "trip_minutes", count_minute_boundaries("pickup_datetime", "dropoff_datetime")
    ).where(
        F.col(FHV_DRIVER).isNotNull() & (F.col("trip_minutes") < DURATION_LIMIT_MINUTES)
    )
    return lookup_join(valid_trips, class_lookup, ["dispatching_base_num"])


def counted_fhv_trips(fhv_trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Return the counted traditional trips in the schema of :meth:`Feeds.counted_trips`."""
    return classify_trips(fhv_trips, bases).select(
        *_common_columns("fhv", FHV_DRIVER),
        "license_class",
        (F.col("trip_minutes") * 60).alias("seconds"),
        F.lit(None).cast("int").alias("shared_trips"),
    )


def counted_hv_trips(hv_trips: DataFrame) -> DataFrame:
    """Return the counted app trips in the schema of :meth:`Feeds.counted_trips`."""
    is_counted = F.col(HV_DRIVER).isNotNull() & (
        F.col("trip_time") < DURATION_LIMIT_SECONDS
    )
    return hv_trips.where(is_counted).select(
        *_common_columns("hv", HV_DRIVER),
        F.lit(HIGH_VOLUME).alias("license_class"),
        F.col("trip_time").alias("seconds"),
        F.col("route_id").isNotNull().cast("int").alias("shared_trips"),
    )


@dataclass(frozen=True)
class Feeds:
    """The inputs of the for-hire indicators: both trip feeds and the base list."""

    fhv_trips: DataFrame
    hv_trips: DataFrame
    bases: DataFrame

    @classmethod
    def of(cls, dataset: Dataset) -> "Feeds":
        """Load the feeds from a dataset directory."""
        return cls(dataset.fhv_trips(), dataset.hv_trips(), dataset.bases())

    def where(self, condition: Column) -> "Feeds":
        """Filter both trip feeds by a condition on their common columns."""
        return replace(
            self,
            fhv_trips=self.fhv_trips.where(condition),
            hv_trips=self.hv_trips.where(condition),
        )

    def in_lookback(self, as_of: date) -> "Feeds":
        """Filter trips by hour key to the lookback window of a refresh on ``as_of``."""
        return self.where(in_key_months("datetimeid", get_lookback_months(as_of)))

    def counted_trips(self) -> DataFrame:
        """Union the counted trips of both feeds in a common schema.

        ``trips`` is 1, and ``shared_trips`` is 1 or 0 in the feed that reports sharing, so rows
        can be pre-aggregated by driver, vehicle and hour without changing any indicator.
        """
        traditional_trips = counted_fhv_trips(self.fhv_trips, self.bases)
        return union_by_name([traditional_trips, counted_hv_trips(self.hv_trips)])


def _common_columns(source: str, driver_col: str) -> list[Column]:
    return [
        F.lit(source).alias("source"),
        key_month("datetimeid").alias("key_month"),
        F.col("datetimeid"),
        F.col("received_date"),
        F.col(driver_col).alias("driver"),
        F.col("license_plate").alias("vehicle"),
        F.col("pickup_datetime").alias("first_pickup"),
        F.lit(1).alias("trips"),
    ]
