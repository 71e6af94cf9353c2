"""Schemas for the input feeds and the two published tables.

All timestamps are wall-clock values without a time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from flagfall.fleets import Fleet

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
TENTHS = DecimalType(10, 1)
BINARY = BinaryType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *make_schema(**columns)])


# The charges that add up to a taxi trip's total amount.
CHARGES = ("fare", "surcharge", "mtatax", "tip", "tolls", "improvesurch", "ehailfee")


def taxi_trips(fleet: Fleet) -> StructType:
    """Return the schema of a fleet's daily trip files. ``hack`` is the driver's licence number."""
    return make_schema(
        trip_id=LONG,
        file_name=TEXT,
        hack=TEXT,
        **{fleet.vehicle: TEXT},
        pudt=TIME,
        dodt=TIME,
        trip_time_secs=LONG,
        distance=DOUBLE,
        **dict.fromkeys(CHARGES, DOUBLE),
        total_amount=DOUBLE,
        payment_type=TEXT,
        meter_note=TEXT,
    )


def shift_metrics(fleet: Fleet) -> StructType:
    """Return the schema of a fleet's shift table."""
    return make_schema(
        hack=TEXT,
        **{fleet.vehicle: TEXT},
        shift_id=INT,
        shift_start_time=TIME,
        shift_end_time=TIME,
        trips_per_shift=INT,
        total_hours_per_shift=DOUBLE,
        trip_hours_per_shift=DOUBLE,
        cruise_hours_per_shift=DOUBLE,
        distance_per_shift=DOUBLE,
        fare_per_shift=DOUBLE,
        tip_per_shift=DOUBLE,
        surcharge_per_shift=DOUBLE,
        total_amount_per_shift=DOUBLE,
        shift_type=TEXT,
        metric_weekday=TEXT,
        metric_month=DATE,
    )


SHIFT_KEY = ("metric_month", "shift_id")

FHV_TRIPS = make_schema(
    datetimeid=INT,
    dispatching_base_num=TEXT,
    tlc_drivers_license_number=TEXT,
    license_plate=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    received_date=DATE,
)

HV_TRIPS = make_schema(
    datetimeid=INT,
    tlc_driver_license_num=TEXT,
    license_plate=TEXT,
    pickup_datetime=TIME,
    trip_time=LONG,
    route_id=TEXT,
    received_date=DATE,
)

BASES = make_schema(lic_no=TEXT, lic_class=TEXT, base_name=TEXT)

DRIVER_SURVEYS = make_schema(
    response_id=LONG,
    hack=TEXT,
    answered_at=TIME,
    minutes_to_first_trip=INT,
    minutes_to_home=INT,
)

HISTORY_LINES = make_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

INDICATORS = make_schema(
    month_year=TEXT,
    license_class=TEXT,
    trips_per_day=INT,
    farebox_per_day=INT,
    unique_drivers=INT,
    unique_vehicles=INT,
    vehicles_per_day=INT,
    avg_days_vehicles_on_road=TENTHS,
    avg_hours_per_day_per_vehicle=TENTHS,
    avg_days_drivers_on_road=TENTHS,
    avg_hours_per_day_per_driver=TENTHS,
    avg_minutes_per_trip=TENTHS,
    percent_of_trips_paid_with_credit_card=TENTHS,
    trips_per_day_shared=INT,
)

INDICATOR_KEY = ("month_year", "license_class")
