"""Tests for app drivers' occupied hours, including overnight, malformed and duplicate trips."""

import pytest

from flagfall.activity.app_work import occupied_hours
from flagfall.activity.sql import DRIVEN_VS_CLOCK_HOURS
from flagfall.schemas import HV_TRIPS
from flagfall.sources.dataset import Dataset
from flagfall.workspace import SLICE_ROWS_CONF, settings
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.support import make_dataframe, hv_trip, write_dataset

# Synthetic bad records: nulls, duplicates, and hour keys that do not match the pickup time.
EDGE_CASE_TRIPS = [
    *[hv_trip("2024-01-05 09:00", 7200)] * 60,
    *(hv_trip(f"2024-01-05 {hour:02}:30", hour % 5 * 1500) for hour in range(24)),
    *(hv_trip("2024-01-06 09:00", 60 * minutes) for minutes in range(40)),
    *(
        hv_trip("2024-01-07 09:00", datetimeid=key)
        for key in (2024010809, 2024019999, -5, 5, 95)
    ),
    hv_trip("2024-01-31 23:50", 1200),
    hv_trip("2024-02-01 00:00", 1200, datetimeid=2024013123),
    hv_trip("1969-12-31 23:59:59.5", 21599),
    hv_trip("2024-01-08 09:00", driver=""),
    hv_trip("2024-01-08 09:00", driver=None),
    hv_trip("2024-01-08 09:00", datetimeid=None),
    hv_trip("2024-01-08 09:00", pickup_datetime=None),
    *(hv_trip("2024-01-09 09:00", seconds) for seconds in (None, -1, 0, 21600)),
]


def test_longest_overnight_trip_overlaps_next_day_until_just_before_6am(spark):
    trips = [
        hv_trip("2024-01-05 23:59:59", 21599),
        hv_trip("2024-01-06 05:00", 600),
        hv_trip("2024-01-06 05:59", 120),
        hv_trip("2024-01-06 06:00", 3599),
    ]
    hours_df = occupied_hours(make_dataframe(spark, trips, HV_TRIPS))
    assert_rows_equal(hours_df, [(202401, "h1", 3, 25918 / 3600, 7.0, 7 / 3)])


@pytest.mark.parametrize("slice_rows", ["4", "200", "500000"])
def test_edge_case_trips_match_sql_regardless_of_slice_size(
    spark, tmp_path, slice_rows
):
    data_dir = write_dataset(tmp_path, hv_trips=EDGE_CASE_TRIPS)
    with settings(spark, {SLICE_ROWS_CONF: slice_rows}):
        hours_df = occupied_hours(Dataset(spark, data_dir).hv_trips())
    assert assert_matches_sql(hours_df, DRIVEN_VS_CLOCK_HOURS, data_dir) == 4


def test_trips_are_aggregated_per_day_before_cross_day_shuffle(spark):
    times = [
        f"{hour:02}:{minute:02}" for hour in range(6, 24) for minute in (0, 20, 40)
    ]
    trips = [hv_trip(f"2024-01-{day} {time}") for day in (10, 11, 12) for time in times]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        hours_df = occupied_hours(make_dataframe(spark, trips, HV_TRIPS))
        assert_rows_equal(hours_df, [(202401, "h1", 54, 27.0, 27.0, 0.5)])
    assert (
        0
        < max(iter_shuffle_row_counts(hours_df._jdf.queryExecution().executedPlan()))
        <= 4
    )


def iter_shuffle_row_counts(node):
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from iter_shuffle_row_counts(node.children().apply(i))
