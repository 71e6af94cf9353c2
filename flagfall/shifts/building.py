"""Sessionize taxi trips into shifts.

Shift boundaries are not recorded, so they are inferred: a shift is a sequence of trips with the
same hack and vehicle, within one month, with no gap of four hours or more.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.fleets import Fleet
from flagfall.functions.clock import (
    am_pm,
    interval_to_hours,
    month_start,
    seconds_to_hours,
    weekday_name,
)
from flagfall.functions.numbers import coalesce_zero, round_to_hundredths
from flagfall.operators.numbering import top_n_rows, with_row_number
from flagfall.operators.sequences import Measure
from flagfall.operators.sessions import BreakRule, Sessions, earliest, latest_known
from flagfall.operators.slicing import Timeline, cumulative_frame
from flagfall.shifts.cleaning import (
    is_identified,
    is_usable,
    filter_monthly_trips,
    filter_usable_trips,
)
from flagfall.sources.dataset import union_fleets

REST_HOURS = 4.0
TRIP_ORDER = ("pudt", "trip_id")

# Gap rule -> (start column on the previous trip, end column on the current trip).
GAP_COLUMNS = {"span": ("pudt", "dodt"), "idle": ("dodt", "pudt")}

# Shift table column -> trip column to sum.
_SUMMED_AMOUNTS = {
    "distance_per_shift": "distance",
    "fare_per_shift": "fare",
    "tip_per_shift": "tip",
    "surcharge_per_shift": "improvesurch",
    "total_amount_per_shift": "total_amount",
}


@dataclass(frozen=True)
class ShiftRule:
    """Sessionization rule: a trip starts a shift if its gap is null or at least ``rest_hours``.

    The published figures use the ``span`` gap, from the previous pickup to the current drop-off,
    which includes both trips. The ``idle`` gap is from the previous drop-off to the current pickup.
    """

    rest_hours: float = REST_HOURS
    gap: str = "span"

    def __post_init__(self) -> None:
        if self.gap not in GAP_COLUMNS:
            raise ValueError(
                f"gap must be one of {sorted(GAP_COLUMNS)}, not {self.gap!r}"
            )
        if not self.rest_hours > 0:
            raise ValueError(f"rest_hours must be positive, not {self.rest_hours!r}")

    def breaks(self, fleet: Fleet) -> BreakRule:
        """Build the break rule for a fleet. The gap is null if the hack or vehicle is null."""
        start_col, end_col = GAP_COLUMNS[self.gap]
        gap_end = F.when(is_identified(fleet.vehicle), F.col(end_col))
        return BreakRule(F.col(start_col), gap_end, self.rest_hours)


DEFAULT_SHIFT_RULE = ShiftRule()


def shift_length() -> Column:
    """Return the shift duration: null without an end time, and negative after a clock error."""
    return F.col("shift_end_time") - F.col("shift_start_time")


def identified_timeline(vehicle_col: str, *extra_keys: str) -> Timeline:
    """Return a timeline of usable trips keyed by non-null hack and vehicle, plus ``extra_keys``."""
    return Timeline(
        ["hack", vehicle_col, *extra_keys],
        TRIP_ORDER,
        is_identified(vehicle_col) & is_usable(),
    )


def sessionize_trips(
    trips: DataFrame,
    timeline: Timeline,
    break_rule: BreakRule,
    sums: Mapping[str, Column],
) -> Sessions:
    """Group trips into shifts, aggregating their times, trip counts and any additional ``sums``.

    A shift ends at the last non-null drop-off in pickup order, which may not be the latest one.
    """
    measures = {
        "first_trip_id": Measure(earliest, "trip_id"),
        "shift_start_time": Measure(F.min, "pudt"),
        "shift_end_time": Measure(latest_known, "dodt"),
        "trips": Measure(F.sum, F.lit(1)),
        "trip_seconds": Measure(F.sum, "trip_time_secs"),
        **{name: Measure(F.sum, value) for name, value in sums.items()},
    }
    return Sessions(trips, timeline, break_rule, measures)


def build_driver_shifts(
    trips: DataFrame, fleet: Fleet, rule: ShiftRule = DEFAULT_SHIFT_RULE, **sums: Column
) -> DataFrame:
    """Build one unnumbered, unrounded row per shift with a known hack and vehicle, for analysis."""
    timeline = identified_timeline(fleet.vehicle, "metric_month")
    return sessionize_trips(
        filter_monthly_trips(trips), timeline, rule.breaks(fleet), sums
    ).totals()


def build_fleet_shifts(trips: Mapping[Fleet, DataFrame], **sums: Column) -> DataFrame:
    """Union :func:`build_driver_shifts` across fleets, with ``fleet`` and ``vehicle`` columns."""
    return union_fleets(
        {fleet: build_driver_shifts(trips[fleet], fleet, **sums) for fleet in trips}
    )


def filter_plausible_shifts(shifts: DataFrame) -> DataFrame:
    """Keep shifts lasting 0 to 24 hours, adding ``start_hour`` and ``total_hours``."""
    return shifts.withColumns(
        {
            "start_hour": F.hour("shift_start_time"),
            "total_hours": interval_to_hours(shift_length()),
        }
    ).where(F.col("total_hours").between(0, 24))


def build_shift_metrics(
    trips: DataFrame,
    fleet: Fleet,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    months: Collection[date] | None = None,
    *,
    file_rows: Mapping[str, int] | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Build shift table rows for ``months`` (default: all), processing each month independently.

    See :func:`compute_shift_metrics` for the keyword arguments.
    """
    trips = filter_monthly_trips(trips, months)
    return compute_shift_metrics(
        trips, fleet, rule, is_usable(), file_rows=file_rows, numbered=numbered
    )


def compute_shift_metrics(
    trips: DataFrame,
    fleet: Fleet,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
    where: Column | None = None,
    *,
    file_rows: Mapping[str, int] | None = None,
    numbered: bool = True,
) -> DataFrame:
    """Compute shift table rows from caller-selected trips, which must have a ``metric_month``.

    ``shift_id`` numbers each month's shifts by hack, vehicle and start time. A trip with a null
    hack or vehicle cannot be attributed, so it gets its own ID and a null end time, hours and sums.

    ``file_rows`` holds the trip count of each file and lets skew detection skip files.
    With ``numbered=False``, ``shift_id`` is omitted. This avoids a sort and a checkpoint, and lets
    Spark prune the columns that the caller does not use from both the scan and the shuffle.
    """
    sums = {name: coalesce_zero(amount) for name, amount in _SUMMED_AMOUNTS.items()}
    timeline = _monthly_timeline(fleet, where, file_rows)
    shifts = sessionize_trips(trips, timeline, rule.breaks(fleet), sums).totals()
    if numbered:
        order = [*_driver_vehicle_order(fleet), "shift_start_time", "first_trip_id"]
        shifts = with_row_number(shifts, ["metric_month"], order, "shift_id")
        shifts = shifts.withColumn("shift_id", F.col("shift_id").cast("int"))
    identified = is_identified(fleet.vehicle)
    metrics = {
        "shift_end_time": F.col("shift_end_time"),
        "trips_per_shift": F.col("trips").cast("int"),
        **_published_hour_columns(),
        **{name: F.col(name) for name in sums},
    }
    return shifts.withColumns(
        {
            "shift_type": am_pm("shift_start_time"),
            "metric_weekday": weekday_name("shift_start_time"),
            "metric_month": month_start("shift_start_time"),
            **{name: F.when(identified, value) for name, value in metrics.items()},
        }
    ).select(
        *(n for n in schemas.shift_metrics(fleet).names if numbered or n != "shift_id")
    )


def assign_shifts(
    trips: DataFrame, fleet: Fleet, rule: ShiftRule = DEFAULT_SHIFT_RULE
) -> DataFrame:
    """Return each usable trip with its gap, shift-start flag and ``shift_id`` in the shift table."""
    timeline = _monthly_timeline(fleet, is_usable())
    return (
        Sessions(filter_monthly_trips(trips), timeline, rule.breaks(fleet), measures={})
        .numbered_rows(
            ["trip_id", "pudt", "dodt"], ["metric_month"], _driver_vehicle_order(fleet)
        )
        .select(
            "trip_id", "metric_month", *_trip_columns(fleet), *_assignment_columns()
        )
    )


def preview_assignment(
    trips: DataFrame,
    fleet: Fleet,
    month: date,
    rows: int,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
) -> DataFrame:
    """Preview :func:`assign_shifts` for the first ``rows`` trips of a month, in shift order.

    A trip's assignment depends only on the trips sorted before it, so a top-k is applied first and
    the window functions process at most ``rows`` rows regardless of the month's size.
    """
    break_rule = rule.breaks(fleet)
    order = [*_driver_vehicle_order(fleet), *TRIP_ORDER]
    month_window = Window.partitionBy("metric_month").orderBy(*order)
    driver_vehicle_window = Window.partitionBy("hack", fleet.vehicle).orderBy(
        *TRIP_ORDER
    )
    usable = filter_usable_trips(trips, [month]).select(
        "trip_id", "metric_month", *_trip_columns(fleet)
    )
    return (
        top_n_rows(usable, order, rows)
        .withColumn(
            "gap",
            break_rule.until - F.lag(break_rule.since).over(driver_vehicle_window),
        )
        .withColumn("opens", break_rule.opens(F.col("gap")))
        .withColumns(
            {
                "row_no": F.row_number().over(month_window),
                "session_no": F.count_if("opens").over(cumulative_frame(month_window)),
            }
        )
        .select("row_no", *_trip_columns(fleet), *_assignment_columns())
    )


def attach_shift_totals(
    trips: DataFrame, fleet: Fleet, rule: ShiftRule = DEFAULT_SHIFT_RULE
) -> DataFrame:
    """Attach shift start, end, hours and fare to each trip with a known hack and vehicle."""
    timeline = identified_timeline(fleet.vehicle, "metric_month")
    sums = {"fare_per_shift": coalesce_zero("fare")}
    sessions = sessionize_trips(
        filter_monthly_trips(trips), timeline, rule.breaks(fleet), sums
    )
    return sessions.rows_with_totals().select(
        "trip_id",
        F.col("opens").alias("opens_shift"),
        "shift_start_time",
        "shift_end_time",
        F.col("trips").cast("int").alias("trips_per_shift"),
        "fare_per_shift",
        *(value.alias(name) for name, value in _published_hour_columns().items()),
    )


def _monthly_timeline(
    fleet: Fleet, where: Column | None, file_rows: Mapping[str, int] | None = None
) -> Timeline:
    return Timeline(
        ["hack", fleet.vehicle, "metric_month"], TRIP_ORDER, where, file_rows
    )


def _driver_vehicle_order(fleet: Fleet) -> list[Column]:
    return [F.asc_nulls_last("hack"), F.asc_nulls_last(fleet.vehicle)]


def _trip_columns(fleet: Fleet) -> list[str]:
    return ["hack", fleet.vehicle, "pudt", "dodt"]


def _assignment_columns() -> list[Column]:
    return [
        interval_to_hours("gap").alias("break_from_last"),
        F.when(F.col("opens"), "shift_start").alias("shift_status"),
        F.col("session_no").cast("int").alias("shift_id"),
    ]


def _published_hour_columns() -> dict[str, Column]:
    """Round total and trip hours, then derive cruise hours, which trip overlaps can make negative."""
    total_hours = round_to_hundredths(interval_to_hours(shift_length()))
    trip_hours = round_to_hundredths(seconds_to_hours("trip_seconds"))
    return {
        "total_hours_per_shift": total_hours,
        "trip_hours_per_shift": trip_hours,
        "cruise_hours_per_shift": round_to_hundredths(total_hours - trip_hours),
    }
