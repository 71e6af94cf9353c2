"""Test the built-in queries on small synthetic datasets against hand-calculated results."""

import math
from datetime import date

import pytest

from flagfall.catalog import discover_builtin_queries
from tests.compare import assert_rows_equal
from tests.support import (
    FEBRUARY,
    JANUARY,
    at,
    fhv_trip,
    hv_trip,
    taxi_trip,
    write_dataset,
)

BLACK_CAR_BASES = [{"lic_no": "B1", "lic_class": "BK"}]


@pytest.fixture
def run(spark, tmp_path):
    queries = discover_builtin_queries()
    return lambda name, **tables: queries[name](
        spark, write_dataset(tmp_path, **tables)
    )


def assign_trip_ids(*trips):
    return [trip | {"trip_id": trip_id} for trip_id, trip in enumerate(trips, 1)]


WORKDAY_TRIPS = assign_trip_ids(
    taxi_trip("2024-01-05 08:00", 30),
    taxi_trip("2024-01-05 11:00", 45, fare=math.nan),
    taxi_trip("2024-01-05 11:15", 15, fare=2.5),
    taxi_trip("2024-01-05 15:00", 15),
    taxi_trip("2024-01-05 15:30", 6, dodt=None),
    taxi_trip("2024-01-05 07:00", hack=None),
    taxi_trip("2024-01-05 09:00", hack="B"),
    taxi_trip("2024-01-05 09:00", 361),
    taxi_trip("2024-02-01 00:10", 12),
)


def test_trip_shift_assignment(run):
    assigned_df = run("trip_shift_assignment", med_trips=WORKDAY_TRIPS)
    assert_rows_equal(
        assigned_df.drop("hack", "med", "pudt", "dodt"),
        [
            (1, JANUARY, None, "shift_start", 1),
            (2, JANUARY, 3.75, None, 1),
            (3, JANUARY, 0.5, None, 1),
            (4, JANUARY, 4.0, "shift_start", 2),
            (5, JANUARY, None, "shift_start", 3),
            (7, JANUARY, None, "shift_start", 4),
            (6, JANUARY, None, "shift_start", 5),
            (9, FEBRUARY, None, "shift_start", 1),
        ],
    )


def test_trips_with_shift_totals(run):
    morning_shift = (
        at("2024-01-05 08:00"),
        at("2024-01-05 11:30"),
        3,
        12.5,
        3.5,
        1.5,
        2.0,
    )
    assert_rows_equal(
        run("trips_with_shift_totals", med_trips=WORKDAY_TRIPS[:6]),
        [
            (1, True, *morning_shift),
            (2, False, *morning_shift),
            (3, False, *morning_shift),
            (
                4,
                True,
                at("2024-01-05 15:00"),
                at("2024-01-05 15:15"),
                1,
                10.0,
                0.25,
                0.25,
                0.0,
            ),
            (5, True, at("2024-01-05 15:30"), None, 1, 10.0, None, 0.1, None),
        ],
    )


def test_monthly_shift_summary_counts_shifts_with_null_end_time(run):
    trips = [WORKDAY_TRIPS[0], WORKDAY_TRIPS[4] | {"hack": "B"}]
    summary_df = run("monthly_shift_summary", med_trips=trips)
    assert_rows_equal(summary_df, [("med", JANUARY, 2, 1, 2, 1.0, 0.5, 0.0, 20.0)])


def test_cross_month_shifts(run):
    pickups = [
        "01-31 09:00",
        "01-31 15:00",
        "01-31 22:00",
        "01-31 23:00",
        "02-01 01:00",
    ]
    trips = assign_trip_ids(
        *(taxi_trip(f"2024-{pickup}") for pickup in [*pickups, "02-01 09:00"])
    )
    night_shift = (
        3,
        "A",
        "V1",
        at("2024-01-31 22:00"),
        at("2024-02-01 01:10"),
        2,
        3,
        2,
        30.0,
    )
    assert_rows_equal(run("cross_month_shifts", med_trips=trips), [night_shift])


def test_duplicate_trip_impact(run):
    short_trip = taxi_trip("2024-01-05 08:00", tip=2.0)
    long_trip = taxi_trip("2024-01-06 08:00", 300)
    null_vehicle_trip = taxi_trip("2024-01-07 08:00", med=None, fare=5.0)
    trips = assign_trip_ids(
        short_trip,
        short_trip | {"fare": 20.0},
        long_trip,
        long_trip,
        null_vehicle_trip,
        short_trip | {"hack": None},
    )
    assert_rows_equal(
        run("duplicate_trip_impact", med_trips=trips),
        [("med", JANUARY, 5, 3, 55.0, 25.0, 2.2, 3, 2, 54.0, 22.0, 54 / 22)],
    )


def test_hv_driver_shifts(run):
    trips = [
        hv_trip("2024-01-05 08:00", 7200, route_id=""),
        hv_trip("2024-01-05 08:30", 600),
        hv_trip("2024-01-05 12:00", 1800),
        hv_trip("2024-01-05 12:10", -1),
    ]
    assert_rows_equal(
        run("hv_driver_shifts", hv_trips=trips),
        [
            (
                JANUARY,
                "h1",
                "p1",
                1,
                at("2024-01-05 08:00"),
                at("2024-01-05 08:40"),
                2,
                1,
                7800,
            ),
            (
                JANUARY,
                "h1",
                "p1",
                2,
                at("2024-01-05 12:00"),
                at("2024-01-05 12:30"),
                1,
                0,
                1800,
            ),
        ],
    )


def test_indicator_subtotals_count_distinct_drivers_per_group(run):
    fhv_trips = [
        fhv_trip("2024-01-05 08:00"),
        fhv_trip("2024-02-05 08:00", license_plate=None),
    ]
    hv_trips = [hv_trip("2024-01-05 10:00", driver="d1", license_plate="p2")]
    totals_df = run(
        "indicator_subtotals",
        fhv_trips=fhv_trips,
        hv_trips=hv_trips,
        bases=BLACK_CAR_BASES,
    )
    assert_rows_equal(
        totals_df.where("grain != 'month_class'"),
        [
            ("month", "2024-01", "ALL", 2, 1, 2, 1),
            ("month", "2024-02", "ALL", 1, 1, 0, 1),
            ("class", "ALL", "FHV - Black Car", 2, 1, 1, 2),
            ("class", "ALL", "FHV - High Volume", 1, 1, 1, 1),
            ("total", "ALL", "ALL", 3, 1, 2, 2),
        ],
    )


def test_overlapping_trips(run):
    trip_times = [("08:00", 60), ("08:10", 10), ("08:50", 20), ("09:10", 5)]
    trips = assign_trip_ids(
        *(taxi_trip(f"2024-01-05 {pickup}", minutes) for pickup, minutes in trip_times)
    )
    overlaps_df = run("overlapping_trips", med_trips=trips).select(
        "trip_id", "busy_until", "nested"
    )
    assert_rows_equal(
        overlaps_df,
        [(2, at("2024-01-05 09:00"), True), (3, at("2024-01-05 09:00"), False)],
    )


def test_meter_consistency_audit(run):
    trip_overrides = [
        {"trip_time_secs": 660, "total_amount": 10.004},
        {"trip_time_secs": 661, "total_amount": 10.0, "tip": math.nan},
        {"dodt": None, "total_amount": 10.0, "tolls": 0.01},
        {"total_amount": math.inf},
        {"med": None},
    ]
    trips = [taxi_trip("2024-01-05 08:00", **overrides) for overrides in trip_overrides]
    assert_rows_equal(
        run("meter_consistency_audit", med_trips=trips), [("med", "V1", 4, 1, 1, 1, 1)]
    )


def test_daily_file_completeness(run):
    trips = [
        taxi_trip("2024-01-01 08:00"),
        taxi_trip("2024-01-02 08:00", file_name="resend_2024-01-03.parquet"),
        taxi_trip("2024-01-03 08:00"),
        taxi_trip("2024-01-03 08:00", file_name="stray.parquet"),
    ]
    counts_by_day = {1: (1, 1, 1, 0), 2: (0, 0, 0, 1), 3: (2, 2, 1, 1)}
    expected = [
        ("med", date(2024, 1, day), *counts) for day, counts in counts_by_day.items()
    ]
    assert_rows_equal(run("daily_file_completeness", med_trips=trips), expected)


def test_forhire_filter_audit(run):
    overrides_by_outcome = {
        "no_hour_key": {"datetimeid": None, "driver": None},
        "outside_window": {"datetimeid": 2023123123, "driver": None},
        "no_driver": {"driver": None, "base": None},
        "no_base": {"base": None},
        "unknown_base": {"base": "b1"},
        "excluded_class": {"base": "B2", "minutes": 999},
        "no_duration": {"dropoff_datetime": None},
        "too_long": {"minutes": 360},
        "kept": {"minutes": -5},
    }
    audit_df = run(
        "forhire_filter_audit",
        fhv_trips=[
            fhv_trip("2024-01-05 08:00", **overrides)
            for overrides in overrides_by_outcome.values()
        ],
        hv_trips=[hv_trip("2024-01-05 08:00", 21600)],
        bases=[
            *BLACK_CAR_BASES * 2,
            {"lic_no": "B2", "lic_class": "PR"},
            {"lic_no": "B2"},
        ],
    )
    assert_rows_equal(
        audit_df,
        [
            *(("fhv", outcome, 1) for outcome in overrides_by_outcome),
            ("hv", "too_long", 1),
        ],
    )


def test_hour_key_audit(run):
    keys_by_status = {
        "no_key": None,
        "invalid_key": 2024010524,
        "other_month": 2023010508,
        "other_day": 2024010608,
        "other_hour": 2024010509,
        "match": 2024010508,
    }
    trips = [
        hv_trip("2024-01-05 08:00", datetimeid=key) for key in keys_by_status.values()
    ]
    audit_df = run(
        "hour_key_audit", hv_trips=[*trips, trips[-1] | {"pickup_datetime": None}]
    )
    assert_rows_equal(
        audit_df,
        [
            ("hv", date(2024, 1, 5), status, 1, 1 / 7)
            for status in [*keys_by_status, "no_pickup"]
        ],
    )


def test_lookback_coverage(run):
    received_dates = [
        date(2023, 11, 30),
        date(2024, 3, 1),
        date(2024, 3, 31),
        date(2024, 4, 1),
    ]
    trips = [fhv_trip("2023-12-05 08:00", received_date=day) for day in received_dates]
    coverage_df = run("lookback_coverage", fhv_trips=trips).drop("source", "key_month")
    assert_rows_equal(
        coverage_df, [(-1, 1, 0.25, False), (3, 2, 0.75, False), (4, 1, 1.0, True)]
    )


def test_base_list_audit(run):
    base_licenses = [
        ("ok", "BK"),
        ("twice", "BK"),
        ("twice", "LV"),
        ("van", "VN"),
        ("idle", "LX"),
    ]
    audit_df = run(
        "base_list_audit",
        fhv_trips=[
            fhv_trip("2024-01-05 08:00", base=b)
            for b in ("ok", "twice", "van", "?", None)
        ],
        bases=[
            {"lic_no": base, "lic_class": license_class}
            for base, license_class in base_licenses
        ],
    )
    assert_rows_equal(
        audit_df,
        [
            ("ok", 1, 1, 1, 1, "ok"),
            ("twice", 2, 2, 1, 2, "repeated"),
            ("van", 1, 0, 1, 0, "excluded"),
            ("idle", 1, 1, 0, 0, "unused"),
            ("?", 0, 0, 1, 0, "unknown"),
        ],
    )


def test_base_reporting_gaps(run):
    trips = [fhv_trip(f"2024-01-{day} 08:00") for day in ("01", "15", "15", "30")]
    gaps_df = run("base_reporting_gaps", fhv_trips=trips)
    assert_rows_equal(gaps_df, [("B1", date(2024, 1, 16), date(2024, 1, 29), 14)])


def test_identifier_audit(run):
    driver_ids = [None, "", "  ", "ab", "AB ", " ab", "É", "é", "x" * 21]
    audit_df = run(
        "identifier_audit",
        med_trips=[taxi_trip("2024-01-05", hack=driver_id) for driver_id in driver_ids],
    )
    drivers_df = audit_df.where("sector = 'yellow' AND kind = 'driver'")
    assert_rows_equal(drivers_df, [("yellow", "driver", 1, 2, 1, 8, 6)])


def test_frequent_driver_ids(run):
    driver_ids = [*["shared"] * 3, *map(str, range(297)), *[None] * 50]
    trips = [hv_trip("2024-01-05 08:00", driver=driver_id) for driver_id in driver_ids]
    assert_rows_equal(
        run("frequent_driver_ids", hv_trips=trips), [("high_volume", "shared", 3, 300)]
    )
