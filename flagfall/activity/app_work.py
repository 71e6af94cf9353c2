"""Working time metrics for app drivers.

App trips have no primary key and may contain any number of exact duplicates. These operators
either collapse duplicates or add a unique tiebreaker before sorting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import DEFAULT_HACK
from flagfall.functions.bitsets import BitSet
from flagfall.functions.clock import (
    SECONDS_PER_HOUR,
    day_of,
    month_start,
    plus_seconds,
    seconds_to_hours,
)
from flagfall.functions.hour_keys import key_day, key_month
from flagfall.indicators.feeds import HV_DRIVER, DURATION_LIMIT_SECONDS
from flagfall.operators.intervals import (
    count_events_within,
    compute_peak_concurrency,
    uncovered_seconds,
    with_previous_max_end,
)
from flagfall.operators.joins import repeat_rows
from flagfall.operators.sequences import Measure, with_running_aggregates
from flagfall.operators.sessions import BreakRule, Sessions, earliest, latest_known
from flagfall.operators.slicing import (
    SLICE,
    Timeline,
    preceding_frame,
    is_first_slice_of_day,
    with_slices,
)
from flagfall.shifts.building import REST_HOURS
from flagfall.workspace import (
    SLICE_ROWS_CONF,
    checkpoint,
    materialize,
    settings,
    slice_rows,
)

# Covers the last two digits of any hour key, including negative keys.
_HOURS = BitSet("hours", range(-99, 100))

# Shrink slices by this factor to spread duplicates of a single trip across many tasks.
_SLICE_MULTIPLIER = 20


def build_app_shifts(hv_trips: DataFrame, rest_hours: float = REST_HOURS) -> DataFrame:
    """Sessionize app trips into shifts by the taxi rule, numbered per month, driver and plate."""
    keys = ["metric_month", HV_DRIVER, "license_plate"]
    # Rows that tie on all other sort columns are interchangeable, so any id can break the tie.
    tiebreakers = ["trip_time", "is_shared", "copy_id"]
    trips = _filter_valid_trips(hv_trips, HV_DRIVER, "license_plate").withColumns(
        {
            "metric_month": month_start("pickup_datetime"),
            "dropoff": _dropoff_time(),
            "is_shared": F.col("route_id").isNotNull().cast("int"),
            "copy_id": F.monotonically_increasing_id(),
        }
    )
    measures = {
        "shift_start_time": Measure(F.min, "pickup_datetime"),
        "shift_end_time": Measure(latest_known, "dropoff"),
        "trips": Measure(F.sum, F.lit(1)),
        "shared_trips": Measure(F.sum, "is_shared"),
        "trip_seconds": Measure(F.sum, "trip_time"),
    }
    shifts = Sessions(
        trips,
        Timeline(keys, ["pickup_datetime", *tiebreakers]),
        BreakRule(F.col("pickup_datetime"), F.col("dropoff"), rest_hours),
        measures | {name: Measure(earliest, name) for name in tiebreakers},
    ).totals()
    return with_running_aggregates(
        checkpoint(shifts),
        Timeline(keys, ["shift_start_time", *tiebreakers]),
        {"shift_no": Measure(F.sum, F.lit(1))},
    ).select(*keys, F.col("shift_no").cast("int"), *measures)


def occupied_hours(hv_trips: DataFrame) -> DataFrame:
    """Compute active clock hours, total trip hours and occupied hours per key month and driver.

    Pooled trips overlap, so occupied time is the union of the trip intervals. Trips are shuffled
    once and pre-aggregated, and only the aggregated intervals are compared across days.
    """
    keys = ["key_month", HV_DRIVER]
    spark = hv_trips.sparkSession
    trips = _filter_valid_trips(hv_trips, HV_DRIVER, "datetimeid").withColumns(
        {
            "key_month": key_month("datetimeid"),
            "copy_id": F.monotonically_increasing_id(),
        }
    )
    # Pre-aggregation leaves few rows per day, so slice by month.
    timeline = Timeline(keys, ["pickup_month", "pickup_datetime", "is_unsettled"])
    with settings(
        spark, {SLICE_ROWS_CONF: str(max(1, slice_rows(spark) // _SLICE_MULTIPLIER))}
    ):
        intervals = with_previous_max_end(
            materialize(_preaggregate_trips(trips, keys)), timeline, "dropoff", "reach"
        )
    occupied_seconds = F.coalesce(
        "settled_seconds", uncovered_seconds("reach", "pickup_datetime", "dropoff")
    )
    return (
        intervals.groupBy(*keys, "key_day")
        .agg(
            _HOURS.union_size().alias("clock_hours"),
            F.sum("trip_time").alias("trip_time"),
            F.sum(occupied_seconds).alias("occupied_seconds"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("clock_hours").alias("clock_hours"),
            seconds_to_hours(F.sum("trip_time")).alias("trip_hours"),
            seconds_to_hours(F.sum("occupied_seconds")).alias("occupied_hours"),
        )
        .withColumn("occupancy", F.col("occupied_hours") / F.col("clock_hours"))
    )


def compute_route_occupancy(hv_trips: DataFrame) -> DataFrame:
    """Compute the trip count, time span and peak concurrent trips for each shared route."""
    trips = (
        _filter_valid_trips(hv_trips)
        .where((F.col("route_id") != "") & (F.col("trip_time") > 0))
        .groupBy("route_id", F.col("pickup_datetime").alias("route_start"))
        .agg(F.max(_dropoff_time()).alias("route_end"))
    )
    routes = compute_peak_concurrency(trips, ["route_id"], "route_start", "route_end")
    return routes.withColumnsRenamed({"intervals": "trips", "peak": "peak_trips"})


def forward_fill_plates(hv_trips: DataFrame) -> DataFrame:
    """Return trips with a null plate, filled with the driver's last known plate as of pickup."""
    pickup_cols = [HV_DRIVER, "pickup_datetime"]
    trips = _filter_required_columns(hv_trips, *pickup_cols).withColumn(
        "lacks_plate", F.isnull("license_plate")
    )
    known_plate = F.when(
        ~F.col("lacks_plate"), F.struct("pickup_datetime", "license_plate")
    )
    timeline = Timeline(
        [HV_DRIVER], ["pickup_datetime", "lacks_plate", "license_plate"]
    )
    measures = {"last_seen": Measure(F.max, known_plate)}
    filled = with_running_aggregates(
        trips, timeline, measures, fold_ties=[F.count("*").alias("trips")]
    )
    return repeat_rows(filled.where("lacks_plate"), "trips").select(
        *pickup_cols,
        F.col("last_seen.license_plate").alias("filled_plate"),
        F.col("last_seen.pickup_datetime").alias("plate_seen_at"),
    )


def count_app_trips_in_shifts(taxi_shifts: DataFrame, hv_trips: DataFrame) -> DataFrame:
    """Return taxi shifts with app trips by the same driver, adding their count and first pickup."""
    shift_cols = ["first_trip_id", "hack", "shift_start_time", "shift_end_time"]
    is_valid_hack = ~F.col("hack").isin(DEFAULT_HACK, "")
    shifts = taxi_shifts.where(
        is_valid_hack & F.col("shift_end_time").isNotNull()
    ).select(*shift_cols)
    pickups = (
        _filter_required_columns(hv_trips, "pickup_datetime")
        .withColumnRenamed(HV_DRIVER, "hack")
        .where(is_valid_hack)
    )
    return count_events_within(
        shifts,
        pickups,
        ["hack"],
        "shift_start_time",
        "shift_end_time",
        "pickup_datetime",
    ).withColumnsRenamed({"events": "app_trips", "first_event": "first_app_pickup"})


def _preaggregate_trips(trips: DataFrame, keys: list[str]) -> DataFrame:
    """Within each key day, aggregate settled trips by pickup day and the rest by pickup time.

    A trip is settled if it starts too late in the day to overlap any trip from an earlier slice.
    Its contribution to occupied time, ``settled_seconds``, can then be computed within its slice.
    """
    pickup = F.col("pickup_datetime")
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(pickup)
    is_settled = is_first_slice_of_day() & (
        F.hour(pickup) * SECONDS_PER_HOUR >= DURATION_LIMIT_SECONDS
    )
    incremental_seconds = uncovered_seconds("reach", "pickup_datetime", "dropoff")
    pickup_bucket = F.when(is_settled, day_of(pickup).cast("timestamp_ntz")).otherwise(
        pickup
    )
    # Duplicates are sorted too and cause skew, so use twice the usual number of partitions.
    num_partitions = 2 * int(
        trips.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        with_slices(trips, Timeline(keys, ["pickup_datetime", "copy_id"]))
        .repartition(num_partitions, SLICE, *keys)
        .withColumns({"dropoff": _dropoff_time(), "key_day": key_day("datetimeid")})
        .withColumn("reach", F.max("dropoff").over(preceding_frame(slice_window)))
        .groupBy(
            *keys,
            "key_day",
            (~is_settled).alias("is_unsettled"),
            pickup_bucket.alias("stint"),
        )
        .agg(
            F.min(pickup).alias("pickup_datetime"),
            month_start(F.min(pickup)).alias("pickup_month"),
            F.max("dropoff").alias("dropoff"),
            F.sum("trip_time").alias("trip_time"),
            F.sum(F.when(is_settled, incremental_seconds)).alias("settled_seconds"),
            *_HOURS.collect(F.col("datetimeid") % 100),
        )
        .drop("stint")
    )


def _filter_required_columns(hv_trips: DataFrame, *columns: str) -> DataFrame:
    for column in columns:
        hv_trips = hv_trips.where(F.col(column).isNotNull())
    return hv_trips


def _filter_valid_trips(hv_trips: DataFrame, *columns: str) -> DataFrame:
    """Keep trips with a pickup time, a plausible duration and no nulls in ``columns``."""
    is_valid_duration = (F.col("trip_time") >= 0) & (
        F.col("trip_time") < DURATION_LIMIT_SECONDS
    )
    return _filter_required_columns(
        hv_trips.where(is_valid_duration), "pickup_datetime", *columns
    )


def _dropoff_time() -> Column:
    return plus_seconds("pickup_datetime", "trip_time")
