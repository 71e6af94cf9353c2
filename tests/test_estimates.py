"""Tests that compare sketch-based estimates and samples against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from flagfall.activity import queries, taxi_drivers
from flagfall.activity.sql import SECTOR_TRIPS
from flagfall.indicators.sql import COUNTED_TRIPS
from flagfall.shifts.sql import BOTH_FLEETS, seconds
from flagfall.sources.dataset import Dataset
from tests.compare import assert_rows_equal, query_duckdb


@pytest.fixture(params=["large_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(estimated_df, exact_rows):
    """Assert that each row's key and count match exactly and its estimates are within 5% or +/-2."""
    for actual, expected in zip(
        sorted(estimated_df.collect()), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_monthly_utilisation(spark, data):
    count_exprs = ", ".join(
        f"count(DISTINCT ({entity}, {period})) FILTER ({entity} IS NOT NULL)"
        for entity in ("driver", "vehicle")
        for period in ("0", "key_day", "datetimeid")
    )
    exact_sql = (
        f"SELECT datetimeid // 10000, count(*), {count_exprs} FROM {COUNTED_TRIPS}"
    )
    exact_sql += " WHERE source = 'hv' GROUP BY 1"
    assert_estimates_within_tolerance(
        queries.approx_monthly_utilisation(spark, data), query_duckdb(data, exact_sql)
    )


def test_rolling_drivers(spark, data):
    exact_sql = f"""
        WITH seen AS (
            SELECT pickup_time::DATE AS day, driver, vehicle, count(*) AS trips FROM {SECTOR_TRIPS}
            WHERE sector IN ('traditional', 'high_volume') AND driver IS NOT NULL GROUP BY ALL
        )
        SELECT last, sum(trips) FILTER (day = last), count(DISTINCT driver), count(DISTINCT vehicle)
        FROM (SELECT DISTINCT day AS last FROM seen) JOIN seen ON day BETWEEN last - 29 AND last
        GROUP BY last
    """
    assert_estimates_within_tolerance(
        queries.approx_rolling_drivers(spark, data), query_duckdb(data, exact_sql)
    )


def test_trip_time_quantiles(spark, data):
    durations_sql = f"""
        SELECT sector, date_trunc('month', pickup_time)::DATE, list(trip_seconds)
        FROM (
            SELECT sector, pickup_time, trip_seconds FROM {SECTOR_TRIPS}
            WHERE sector <> 'traditional'
            UNION ALL
            SELECT 'traditional', pickup_datetime, {seconds("pickup_datetime", "dropoff_datetime")}
            FROM fhv_trips
        )
        WHERE pickup_time IS NOT NULL AND trip_seconds BETWEEN 0 AND 21600 GROUP BY ALL
    """
    estimates = sorted(queries.approx_trip_time_quantiles(spark, data).collect())
    for row, (*key, durations) in zip(
        estimates, sorted(query_duckdb(data, durations_sql)), strict=True
    ):
        assert row[:3] == (*key, len(durations))
        durations = np.array(durations)
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            assert value in durations
            assert (durations < value).mean() <= quantile + 0.002
            assert (durations <= value).mean() >= quantile - 0.002


def test_sample_contains_ten_percent_of_each_stratum(spark, data):
    eligible_sql = f"""
        SELECT fleet, hack, if(days >= 20, 'regular', 'occasional'), days,
            count(*) OVER (PARTITION BY fleet, days >= 20)
        FROM (
            SELECT fleet, hack, count(DISTINCT pudt::DATE) AS days FROM {BOTH_FLEETS} GROUP BY ALL
        )
        WHERE hack NOT IN ('', '00000000') AND days > 0
    """
    eligible = query_duckdb(data, eligible_sql)
    sample = queries.survey_driver_sample(spark, data).collect()
    assert len(set(sample)) == len(sample) and set(map(tuple, sample)) <= set(eligible)
    expected_sizes = {
        (fleet, stratum): math.ceil(size / 10)
        for fleet, _, stratum, _, size in eligible
    }
    assert Counter((row.fleet, row.stratum) for row in sample) == expected_sizes


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, small_data):
    trips_df = Dataset(spark, small_data).both_fleets()
    sample = taxi_drivers.sample_drivers(trips_df, 10, seed=1).collect()
    shuffled_df = trips_df.union(trips_df.where("hack < '75'")).repartition(5, "dodt")
    assert_rows_equal(taxi_drivers.sample_drivers(shuffled_df, 10, seed=1), sample)
    assert set(taxi_drivers.sample_drivers(trips_df, 10, seed=2).collect()) != set(
        sample
    )
