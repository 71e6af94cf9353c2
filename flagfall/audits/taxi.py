"""Data quality checks for taxi trips and their daily source files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.fleets import Fleet
from flagfall.functions import ColumnOrName
from flagfall.functions.clock import day_of, interval_to_seconds
from flagfall.functions.file_names import file_day
from flagfall.functions.numbers import finite_or_zero, is_finite
from flagfall.operators.intervals import with_previous_max_end
from flagfall.operators.joins import with_duplicate_aggregates
from flagfall.operators.sequences import Measure, measure_aggregates
from flagfall.operators.sessions import Sessions
from flagfall.operators.slicing import Timeline
from flagfall.schemas import CHARGES
from flagfall.shifts.building import REST_HOURS, TRIP_ORDER, ShiftRule
from flagfall.shifts.cleaning import has_valid_duration, filter_usable_trips
from flagfall.workspace import materialize

DURATION_TOLERANCE_SECONDS = 60
AMOUNT_TOLERANCE = 0.005


def mark_duplicates(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Add ``kept_trip_id`` and ``copies`` to every row of a duplicated trip.

    Rows are duplicates if their driver, vehicle, timestamps and duration match. Rows with a null
    pickup time cannot be matched reliably, so their trip ID is added to the deduplication key.
    """
    keyed_trips = trips.withColumn(
        "_undated", F.when(F.col("pudt").isNull(), F.col("trip_id"))
    )
    aggregates = {"kept_trip_id": F.min("trip_id"), "copies": F.count("*")}
    return with_duplicate_aggregates(
        keyed_trips, [*_dedup_key_columns(fleet), "_undated"], aggregates
    ).drop("_undated")


def compute_duplicate_impact(
    trips: DataFrame, fleet: Fleet, rest_hours: float = REST_HOURS
) -> DataFrame:
    """Compare monthly trips, farebox, shifts and shift earnings before and after deduplication.

    Only usable trips with a non-null driver are counted. Shifts are built once, from deduplicated
    trips. A duplicate sorts after a trip with the same pickup time, so it does not affect any
    other trip's gap. It starts an extra shift if and only if its duration is unknown or at least
    ``rest_hours``.
    """
    fare = finite_or_zero("fare")
    has_vehicle = F.col(fleet.vehicle).isNotNull().cast("int")
    amounts = {
        "farebox": fare,
        "shift_earnings": (fare + finite_or_zero("tip")) * has_vehicle,
    }
    deduplicated_trips = materialize(
        filter_usable_trips(trips.where(F.col("hack").isNotNull()))
        .groupBy("metric_month", *_dedup_key_columns(fleet))
        .agg(
            F.min("trip_id").alias("trip_id"),
            F.count("*").alias("trips"),
            *(F.sum(value).alias(name) for name, value in amounts.items()),
            *(
                F.min_by(value, "trip_id").alias(f"dedup_{name}")
                for name, value in amounts.items()
            ),
        )
    )

    breaks = ShiftRule(rest_hours).breaks(fleet)
    duplicate_starts_shift = breaks.opens(F.col("dodt") - F.col("pudt")).cast("int")
    sums = {
        name: F.col(name)
        for name in ("trips", *amounts, *(f"dedup_{n}" for n in amounts))
    }
    sums |= {
        "dedup_trips": F.lit(1),
        "opened_by_copies": (F.col("trips") - 1) * duplicate_starts_shift,
    }
    measures = {name: Measure(F.sum, value) for name, value in sums.items()}
    timeline = Timeline(["hack", fleet.vehicle, "metric_month"], TRIP_ORDER)

    def build_comparison_columns(name: str) -> list[ColumnOrName]:
        return [
            name,
            f"dedup_{name}",
            F.try_divide(name, f"dedup_{name}").alias(f"{name}_ratio"),
        ]

    return (
        Sessions(deduplicated_trips, timeline, breaks, measures)
        .totals()
        .groupBy("metric_month")
        .agg(
            *measure_aggregates(measures),
            F.sum(has_vehicle * (1 + F.col("opened_by_copies"))).alias("shifts"),
            F.sum(has_vehicle).alias("dedup_shifts"),
        )
        .select(
            "metric_month",
            "trips",
            "dedup_trips",
            *build_comparison_columns("farebox"),
            "shifts",
            "dedup_shifts",
            *build_comparison_columns("shift_earnings"),
        )
    )


def find_overlapping_trips(trips: DataFrame, fleet: Fleet) -> DataFrame:
    """Return trips that start before an earlier trip by the same vehicle has ended."""
    columns = ["trip_id", fleet.vehicle, "pudt", "dodt"]
    valid_trips = trips.where(has_valid_duration()).dropna(subset=columns)
    return (
        with_previous_max_end(
            valid_trips, Timeline([fleet.vehicle], TRIP_ORDER), "dodt", "busy_until"
        )
        .where(F.col("pudt") < F.col("busy_until"))
        .select(
            *columns,
            "busy_until",
            (F.col("dodt") <= F.col("busy_until")).alias("nested"),
        )
    )


def count_meter_inconsistencies(trips: DataFrame) -> DataFrame:
    """Count trips per vehicle whose duration or total disagrees with their times or charges."""
    duration_diff = interval_to_seconds(F.col("dodt") - F.col("pudt")).cast(
        "double"
    ) - F.col("trip_time_secs")
    amount_diff = F.col("total_amount") - sum(
        finite_or_zero(charge) for charge in CHARGES
    )
    has_total = is_finite("total_amount")
    return (
        trips.where(F.col("vehicle").isNotNull())
        .groupBy("fleet", "vehicle")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(duration_diff.isNull()).alias("duration_unknown"),
            F.count_if(F.abs(duration_diff) > DURATION_TOLERANCE_SECONDS).alias(
                "duration_off"
            ),
            F.count_if(~has_total).alias("total_unknown"),
            F.count_if(has_total & (F.abs(amount_diff) > AMOUNT_TOLERANCE)).alias(
                "total_off"
            ),
        )
    )


def count_trips_per_file(trips: DataFrame) -> DataFrame:
    """Return the row count and file date for each fleet and file."""
    return (
        trips.groupBy("fleet", "file_name")
        .agg(F.count("*").alias("trips"))
        .select("fleet", "file_name", file_day().alias("file_day"), "trips")
    )


def audit_file_completeness(trips: DataFrame) -> DataFrame:
    """Count files, their trips and misfiled trips per fleet and day.

    The result covers every day from a fleet's first file to its last. Trips are pre-aggregated by
    file and pickup date. Each count is then exploded into two rows: one for the file date, and one
    for the pickup date, which contributes only if the dates differ.
    """
    is_file_row = F.col("side") == 0
    dates_match = F.col("pickup_day").eqNullSafe(F.col("file_day"))

    def count_trips_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = {
        "files": F.count_distinct(F.when(is_file_row, F.col("file_name"))),
        "filed_trips": count_trips_if(is_file_row),
        "own_trips": count_trips_if(is_file_row & dates_match),
        "filed_elsewhere": count_trips_if(~is_file_row & ~dates_match),
    }
    daily_counts = (
        trips.groupBy("fleet", "file_name", day_of("pudt").alias("pickup_day"))
        .count()
        .withColumn("file_day", file_day())
        .select(
            "*", F.posexplode(F.array("file_day", "pickup_day")).alias("side", "day")
        )
        .groupBy("fleet", "day")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )

    fleet_window = Window.partitionBy("fleet")
    day = F.col("day")
    day_with_files = F.when(F.col("files") > 0, day)
    in_date_range = day.between(
        F.min(day_with_files).over(fleet_window),
        F.max(day_with_files).over(fleet_window),
    )
    return (
        daily_counts.withColumn("in_span", in_date_range)
        .where("in_span")
        .withColumn(
            "until", F.coalesce(F.lead(day).over(fleet_window.orderBy(day)) - 1, day)
        )
        .withColumn("trip_day", F.explode(F.sequence(day, "until")))
        .select(
            "fleet",
            "trip_day",
            *(
                F.when(F.col("trip_day") == day, F.col(n)).otherwise(0).alias(n)
                for n in counts
            ),
        )
    )


def _dedup_key_columns(fleet: Fleet) -> list[str]:
    return ["pudt", "hack", fleet.vehicle, "dodt", "trip_time_secs"]
