"""Tests for indicators against hand-computed values, and for the jobs that maintain the report table."""

from datetime import date

import pytest

from flagfall import schemas
from flagfall.indicators.feeds import Feeds, get_lookback_key_range
from flagfall.schemas import INDICATORS
from flagfall.sources.tables import Table
from tests.support import fhv_trip, make_dataframe, hv_trip

AS_OF = date(2024, 4, 15)
BLACK_CAR = "FHV - Black Car"
LIVERY = "FHV - Livery"
LIMO = "FHV - Lux Limo"
LICENSE_CLASS_BY_BASE = {
    "B1": "BK",
    "B2": "LV",
    "B3": "APP",
    "B4": "PR",
    "B5": None,
    "B6": "ZZ",
    "B7": "LX",
}
FHV_TRIPS = [
    *[fhv_trip("2024-02-01 10:00:59", 10 + 1 / 60)] * 30,
    *[fhv_trip("2024-02-01 11:00", 20)] * 29,
    fhv_trip("2024-02-02 10:00", 5, driver="d2", license_plate=None),
    # Lasts under six hours but crosses 360 minute boundaries.
    fhv_trip("2024-02-03 10:00:59", 359 + 1 / 60, driver="d3"),
    *(fhv_trip("2024-02-04 10:00", base=base) for base in ("B4", "B5", "unlisted")),
    fhv_trip("2024-02-04 10:00", base="B2", driver=None),
    fhv_trip("2023-12-31 23:00", base="B2"),
    fhv_trip("2024-03-01 08:10", -10, base="B6"),
    fhv_trip("2024-03-01 09:00", 30, base="B3"),
    fhv_trip("2024-04-01 09:00", 7, base="B7", license_plate=None),
]
HV_TRIPS = [
    *[hv_trip("2024-01-05 08:00", 600, route_id="")] * 31,
    *[hv_trip("2024-01-06 08:00", 870, license_plate="p2")] * 31,
    hv_trip("2024-01-07 08:00", 21600, driver="h2"),
    hv_trip("2024-05-01 00:00", driver="h2"),
]
CONFLICTING_TRIP = fhv_trip("2024-01-20 09:00", base="B3")


def make_feeds(spark, *extra_fhv_trips):
    bases = [
        {"lic_no": base, "lic_class": code}
        for base, code in LICENSE_CLASS_BY_BASE.items()
    ]
    return Feeds(
        make_dataframe(spark, [*FHV_TRIPS, *extra_fhv_trips], schemas.FHV_TRIPS),
        make_dataframe(spark, HV_TRIPS, schemas.HV_TRIPS),
        make_dataframe(spark, bases, schemas.BASES),
    )


def test_lookback_covers_four_calendar_months():
    assert get_lookback_key_range(date(2024, 2, 29)) == range(2023110100, 2024030100)
