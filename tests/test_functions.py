"""Tests for column expressions on edge cases where the usual Spark built-in gives the wrong result."""

import math
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flagfall.functions import clock, hour_keys, numbers
from flagfall.functions.file_names import parse_file_day, file_day
from flagfall.months import month_end, month_of
from flagfall.workspace import settings


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def time(text):
    return F.lit(text).cast("timestamp_ntz")


def test_month_helpers_handle_year_boundaries_and_leap_days():
    assert month_of(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert month_of(date(2023, 12, 15), 1) == date(2024, 1, 1)
    assert month_end(date(2024, 2, 1)) == date(2024, 2, 29)


def test_counts_minute_boundaries_not_elapsed_minutes(spark):
    expected_by_interval = {
        ("2024-01-01 10:00:59", "2024-01-01 10:01:00"): 1,
        ("2024-01-01 10:00:00", "2024-01-01 10:00:59.999999"): 0,
        ("2024-01-01 10:01:00", "2024-01-01 10:00:59"): -1,
        ("1969-12-31 23:59:30", "1970-01-01 00:00:10"): 1,
    }
    counts = [
        clock.count_minute_boundaries(time(start), time(end))
        for start, end in expected_by_interval
    ]
    assert evaluate(spark, *counts) == list(expected_by_interval.values())


def test_time_functions_ignore_session_time_zone_dst_gap(spark):
    before_gap = time("2024-03-10 01:30:00")
    in_gap = time("2024-03-10 02:30:00")
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        results = evaluate(
            spark,
            clock.count_minute_boundaries(before_gap, time("2024-03-10 03:30:00")),
            clock.interval_to_hours(in_gap - before_gap),
            clock.hour_start(in_gap),
            hour_keys.to_hour_key(in_gap),
        )
    assert results == [120, 1.0, datetime(2024, 3, 10, 2), 2024031002]


def test_round_to_hundredths_matches_numpy_for_every_second_of_day(spark):
    hours = numbers.round_to_hundredths(clock.seconds_to_hours("id"))
    actual = spark.range(-100, 86_401).select(hours).toArrow().column(0).to_numpy()
    assert (actual == np.round(np.arange(-100, 86_401) / 3600, 2)).all()
    assert not np.signbit(actual[actual == 0]).any()


def test_ratio_in_tenths_rounds_half_away_from_zero(spark):
    ratios = [
        numbers.ratio_in_tenths(F.lit(n), F.lit(d))
        for n, d in [(49, 4), (-49, 4), (1, 0)]
    ]
    assert evaluate(spark, *ratios) == [Decimal("12.3"), Decimal("-12.3"), None]


def test_to_cents_returns_zero_for_null_and_non_finite_amounts(spark):
    amounts = [0.29, -0.125, math.nan, math.inf, -math.inf, None]
    cents = [numbers.to_cents(F.lit(amount).cast("double")) for amount in amounts]
    assert evaluate(spark, *cents) == [29, -13, 0, 0, 0, 0]


def test_to_cents_rounds_half_away_from_zero(spark):
    thousandths_df = spark.range(-199_995, 200_000, 10)
    expected = (F.col("id") + 5 * F.signum("id")) / 10
    assert (
        thousandths_df.where(numbers.to_cents(F.col("id") / 1000) != expected).collect()
        == []
    )


def test_is_valid_hour_key(spark):
    cases = {
        2024022923: True,
        2023022900: False,
        2024010124: False,
        202401010: False,
        -5: False,
    }
    assert evaluate(
        spark, *(hour_keys.is_valid_hour_key(F.lit(k)) for k in cases)
    ) == list(cases.values())


@pytest.mark.parametrize(
    ("name", "day"),
    [
        ("med_trips_2024-01-05.parquet", date(2024, 1, 5)),
        ("_2024-02-29.parquet", date(2024, 2, 29)),
        ("med_trips_2024-02-30.parquet", None),
        ("med_trips_2024-01-09_old.parquet", None),
        ("med_trips_2024-1-5.parquet", None),
        ("med_trips_2024-01-05.parquet\n", None),
        ("2024-01-05.parquet", None),
        ("med_trips_２０２４-01-05.parquet", None),
    ],
)
def test_spark_and_python_file_day_parsers_agree(spark, name, day):
    assert parse_file_day(name) == day
    assert evaluate(spark, file_day(F.lit(name))) == [day]


def test_file_day_parsers_agree_on_two_character_mutations(spark):
    name, mutated_names = "x_2024-01-05.parquet", []
    for (i, j), (a, b) in product(
        combinations(range(1, 13), 2), product("1-+ T_é", repeat=2)
    ):
        mutated_names.append(name[:i] + a + name[i + 1 : j] + b + name[j + 1 :])
    rows = (
        spark.createDataFrame(pa.table({"file_name": mutated_names}))
        .select("*", file_day())
        .collect()
    )
    assert [day for _, day in rows] == [parse_file_day(name) for name, _ in rows]
