"""Test shift building against hand-calculated results."""

from datetime import date

import pytest

from flagfall.fleets import YELLOW
from flagfall.shifts import building, cleaning, profiles
from flagfall.shifts.building import ShiftRule
from tests.compare import assert_rows_equal
from tests.support import FEBRUARY, JANUARY, at, make_dataframe, taxi_trip

JANUARY_31_FILE = "med_trips_2024-01-31.parquet"
TRIPS = [
    taxi_trip("2024-01-01 08:00", 30),
    taxi_trip("2024-01-01 09:00", 15, fare=20.0),
    # Four hours from the previous pickup to this drop-off, but only 3.25 hours of idle time.
    taxi_trip("2024-01-01 12:30", 30, fare=30.0),
    taxi_trip("2024-01-01 13:10", 30, med="V2", fare=None),
    # The second trip is nested within the first, so the shift's end is not its latest drop-off.
    taxi_trip("2024-01-02 23:00", 120, hack="B", fare=40.0),
    taxi_trip("2024-01-02 23:30", 15, hack="B", fare=float("nan")),
    taxi_trip("2024-01-10 06:00", 360, hack="C"),
    taxi_trip("2024-01-11 06:00", 360, hack="C", trip_time_secs=21601),
    taxi_trip("2024-01-12 06:00", 7.5, hack="C"),
    taxi_trip("2023-12-31 23:59", hack="C", file_name="med_trips_2024-01-01.parquet"),
    taxi_trip("2024-01-31 22:00", hack="C", file_name="med_trips_2024-02-01.parquet"),
    taxi_trip("2024-02-01 00:00", hack="C", file_name=JANUARY_31_FILE),
    taxi_trip("2024-01-05 10:00", 30, hack="D"),
    taxi_trip("2024-01-05 11:00", 10, hack="D", dodt=None),
    taxi_trip("2024-01-05 10:00", hack=None),
    taxi_trip("2024-01-05 10:20", hack=None),
]


@pytest.fixture
def trips(spark):
    return make_dataframe(
        spark, [trip | {"surcharge": 0.5, "improvesurch": 0.3} for trip in TRIPS]
    )


def test_shift_metrics(trips):
    shifts_df = building.build_shift_metrics(trips, YELLOW).select(
        "shift_id",
        "hack",
        "shift_end_time",
        "trips_per_shift",
        "total_hours_per_shift",
        "trip_hours_per_shift",
        "cruise_hours_per_shift",
        "fare_per_shift",
        "surcharge_per_shift",
        "shift_type",
        "metric_weekday",
    )
    assert_rows_equal(
        shifts_df,
        [
            (
                1,
                "A",
                at("2024-01-01 09:15"),
                2,
                1.25,
                0.75,
                0.5,
                30.0,
                0.6,
                "AM",
                "Monday",
            ),
            (
                2,
                "A",
                at("2024-01-01 13:00"),
                1,
                0.5,
                0.5,
                0.0,
                30.0,
                0.3,
                "PM",
                "Monday",
            ),
            (
                3,
                "A",
                at("2024-01-01 13:40"),
                1,
                0.5,
                0.5,
                0.0,
                0.0,
                0.3,
                "PM",
                "Monday",
            ),
            (
                4,
                "B",
                at("2024-01-02 23:45"),
                2,
                0.75,
                2.25,
                -1.5,
                40.0,
                0.6,
                "PM",
                "Tuesday",
            ),
            (
                5,
                "C",
                at("2024-01-10 12:00"),
                1,
                6.0,
                6.0,
                0.0,
                10.0,
                0.3,
                "AM",
                "Wednesday",
            ),
            (
                6,
                "C",
                at("2024-01-12 06:07:30"),
                1,
                0.12,
                0.12,
                0.0,
                10.0,
                0.3,
                "AM",
                "Friday",
            ),
            (
                7,
                "D",
                at("2024-01-05 10:30"),
                1,
                0.5,
                0.5,
                0.0,
                10.0,
                0.3,
                "AM",
                "Friday",
            ),
            (8, "D", None, 1, None, 0.17, None, 10.0, 0.3, "AM", "Friday"),
            (9, None, None, None, None, None, None, None, None, "AM", "Friday"),
            (10, None, None, None, None, None, None, None, None, "AM", "Friday"),
        ],
    )


@pytest.mark.parametrize(
    ("rule", "sizes"),
    [
        (ShiftRule(gap="idle"), [3]),
        (ShiftRule(4.001), [3]),
        (ShiftRule(1.25), [1, 1, 1]),
    ],
)
def test_custom_shift_rules(trips, rule, sizes):
    shifts_df = building.build_driver_shifts(
        trips.where("hack = 'A' AND med = 'V1'"), YELLOW, rule
    )
    assert [shift.trips for shift in shifts_df.collect()] == sizes


@pytest.mark.parametrize("options", [{"gap": "cruise"}, {"rest_hours": 0}])
def test_invalid_shift_rule_is_rejected(options):
    with pytest.raises(ValueError):
        ShiftRule(**options)


def test_preview_returns_first_assigned_trips(trips):
    preview_df = building.preview_assignment(trips, YELLOW, JANUARY, rows=3)
    assert_rows_equal(
        preview_df.select("row_no", "break_from_last", "shift_status", "shift_id"),
        [(1, None, "shift_start", 1), (2, 1.25, None, 1), (3, 4.0, "shift_start", 2)],
    )


def test_only_period_filter_includes_midnight_upper_bound(trips):
    period_df = cleaning.filter_period_trips(trips, JANUARY, date(2024, 1, 31))
    next_month_df = building.compute_shift_metrics(period_df, YELLOW).where(
        "metric_month > '2024-01-01'"
    )
    assert_rows_equal(next_month_df.select("shift_id", "metric_month"), [(7, FEBRUARY)])
    assert cleaning.filter_usable_trips(
        trips.where(trips.file_name == JANUARY_31_FILE)
    ).isEmpty()


def test_overnight_shift_is_split_at_month_boundary_and_can_be_reconstructed(spark):
    pickups = ["2024-01-31 22:00", "2024-01-31 23:30", "2024-02-01 00:30"]
    overnight_trips_df = make_dataframe(
        spark, [taxi_trip(pickup) for pickup in pickups]
    )
    monthly_shifts_df = building.build_shift_metrics(overnight_trips_df, YELLOW)
    assert_rows_equal(
        monthly_shifts_df.select("metric_month", "shift_id", "trips_per_shift"),
        [(JANUARY, 1, 2), (FEBRUARY, 1, 1)],
    )
    cross_month_df = profiles.find_cross_month_shifts(overnight_trips_df, YELLOW)
    assert_rows_equal(
        cross_month_df.select("months", "trips", "trips_in_first_month"), [(2, 3, 2)]
    )
