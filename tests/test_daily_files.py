"""Tests for selecting, unioning and writing daily files. The corrupt files are synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flagfall.fleets import YELLOW
from flagfall.plans.trip_tables import export_daily_files
from flagfall.shifts.building import build_shift_metrics
from flagfall.sources.daily_files import DailyFiles, MissingColumns
from tests.compare import assert_rows_equal
from tests.support import (
    JANUARY,
    MAY,
    YELLOW_TRIPS,
    make_arrow_table,
    make_dataframe,
    taxi_trip,
    write_daily_files,
)


@pytest.fixture
def daily(spark, tmp_path):
    return DailyFiles(spark, str(tmp_path), YELLOW)


def make_daily_file_table(*fares):
    trips = [taxi_trip("2024-01-05 10:00", fare=fare, mtatax=0.5) for fare in fares]
    return make_arrow_table(trips, YELLOW_TRIPS).drop_columns("file_name")


def test_files_outside_date_range_are_not_opened(daily, tmp_path):
    special_char_name = "re sent+50%[1]_2024-01-20.parquet"
    trips = [
        taxi_trip("2024-01-15 10:00"),
        taxi_trip("2020-01-01 00:00", file_name=special_char_name),
    ]
    write_daily_files(tmp_path, trips)
    for name in (
        "a_2024-01-14.parquet",
        "a_2024-01-21.parquet",
        "a_2024-01-16_old.parquet",
        "b",
    ):
        (tmp_path / name).write_text("not Parquet")

    trips_df = daily.read_days(date(2024, 1, 15), date(2024, 1, 20))
    assert_rows_equal(
        trips_df.select("file_name"),
        [("med_trips_2024-01-15.parquet",), (special_char_name,)],
    )


def test_month_without_files_is_empty_but_missing_directory_raises(spark, daily):
    assert daily.read_months([MAY]).collect() == []
    with pytest.raises(FileNotFoundError):
        DailyFiles(spark, f"{daily.folder}/misspelt", YELLOW).read_months([MAY])


def test_files_are_unioned_by_column_name(daily, tmp_path):
    pq.write_table(
        make_daily_file_table(1.0).drop_columns("mtatax"),
        tmp_path / "a_2024-01-05.parquet",
    )
    renamed = make_daily_file_table(2.0).rename_columns({"mtatax": "mtaTax"})
    pq.write_table(
        renamed.select(renamed.column_names[::-1]), tmp_path / "a_2024-01-06.parquet"
    )
    assert_rows_equal(
        daily.read_months([JANUARY]).select("fare", "mtatax"), [(1.0, None), (2.0, 0.5)]
    )


def test_error_lists_missing_columns(daily, tmp_path):
    pq.write_table(
        make_daily_file_table(1.0).drop_columns(["tip", "dodt"]),
        tmp_path / "a_2024-01-05.parquet",
    )
    with pytest.raises(MissingColumns, match="lacks dodt, tip"):
        daily.read_months([JANUARY])


def test_single_file_missing_duration_column_raises(daily, tmp_path):
    pq.write_table(make_daily_file_table(1.0), tmp_path / "a_2024-01-05.parquet")
    pq.write_table(
        make_daily_file_table(1.0).drop_columns("trip_time_secs"),
        tmp_path / "a_2024-01-06.parquet",
    )
    with pytest.raises(
        MissingColumns, match="a_2024-01-06.parquet lacks trip_time_secs"
    ):
        daily.read_months([JANUARY])


def test_generated_trip_ids_follow_file_and_row_order(daily, tmp_path):
    for day, fares in (("06", (3.0, 4.0)), ("05", (1.0, 2.0))):
        table_without_ids = make_daily_file_table(*fares).drop_columns("trip_id")
        pq.write_table(table_without_ids, tmp_path / f"a_2024-01-{day}.parquet")
    trips = daily.read_months([JANUARY]).orderBy("trip_id").collect()
    assert [trip.fare for trip in trips] == [1.0, 2.0, 3.0, 4.0]
    assert len({trip.trip_id for trip in trips}) == 4


def test_reads_mix_of_single_files_and_part_file_directories(spark, daily, tmp_path):
    write_daily_files(tmp_path, [taxi_trip("2024-01-01 10:00")])
    make_dataframe(spark, [taxi_trip("2024-01-02 10:00")]).write.parquet(
        f"{tmp_path}/b_2024-01-02.parquet"
    )
    third_day_df = make_dataframe(
        spark, [taxi_trip("2024-01-03 10:00", file_name="c=d_2024-01-03.parquet")]
    )
    daily.write(third_day_df, third_day_df.file_name)
    names = [
        "med_trips_2024-01-01.parquet",
        "b_2024-01-02.parquet",
        "c=d_2024-01-03.parquet",
    ]
    assert_rows_equal(
        daily.read_months([JANUARY]).select("file_name"), [(name,) for name in names]
    )


def test_reexport_overwrites_only_affected_days(spark, tmp_path):
    daily = DailyFiles(spark, str(tmp_path / "med"), YELLOW)
    undated_path = str(tmp_path / "undated")
    first = taxi_trip("2024-01-01 10:00")
    second = taxi_trip("2024-01-02 10:00", fare=2.0)
    undated_trip = taxi_trip("2024-01-02 11:00", pudt=None)
    write_daily_files(daily.folder, [first])
    for trips in ([first, second, second], [second | {"fare": 3.0}, undated_trip]):
        export_daily_files(make_dataframe(spark, trips), daily, undated_path)
    assert_rows_equal(daily.read_months([JANUARY]).select("fare"), [(10.0,), (3.0,)])
    undated_df = spark.read.parquet(undated_path).select(YELLOW_TRIPS.names)
    assert_rows_equal(undated_df, make_dataframe(spark, [undated_trip]))


def test_undated_trips_are_preserved_across_exports_without_duplicates(spark, tmp_path):
    daily = DailyFiles(spark, str(tmp_path / "med"), YELLOW)
    undated_path = str(tmp_path / "undated")
    first, second = (
        taxi_trip(f"2024-01-0{day} 10:00", pudt=None, fare=day) for day in (1, 2)
    )
    for trip in (first, second, second):
        export_daily_files(make_dataframe(spark, [trip]), daily, undated_path)
    assert_rows_equal(spark.read.parquet(undated_path).select("fare"), [(1.0,), (2.0,)])


def test_error_identifies_later_part_file_missing_required_column(daily, tmp_path):
    (day_dir := tmp_path / "a_2024-01-05.parquet").mkdir()
    for i in range(6):
        part = make_daily_file_table(1.0).drop_columns(
            ["trip_time_secs"] if i == 3 else []
        )
        pq.write_table(part, day_dir / f"part-{i}.parquet")
    with pytest.raises(
        MissingColumns, match="05.parquet/part-3.parquet lacks trip_time_secs"
    ):
        daily.read_months([JANUARY])


def test_reads_files_with_underscore_or_dot_prefix(daily, tmp_path):
    names = [
        "_2024-01-05.parquet",
        ".50%_2024-01-06.parquet",
        "_parts_2024-01-07.parquet",
    ]
    (tmp_path / names[2]).mkdir()
    for path in (*names[:2], f"{names[2]}/0.parquet"):
        pq.write_table(make_daily_file_table(1.0), tmp_path / path)
    assert_rows_equal(
        daily.read_months([JANUARY]).select("file_name"), [(name,) for name in names]
    )


def test_files_with_pandas_dtypes_produce_same_shifts(spark, daily, tmp_path):
    type_overrides = [
        {"pudt": pa.timestamp("ns"), "dodt": pa.timestamp("ns")},
        {"trip_time_secs": pa.float64()},
        {"fare": pa.int64()},
        {"hack": pa.int64()},
        {
            "hack": pa.float64(),
            "fare": pa.decimal128(6, 2),
            "trip_time_secs": pa.int16(),
        },
    ]
    trips = [taxi_trip(f"2024-01-05 1{n}:00:00.000001", hack="501") for n in range(10)]
    (tmp_path / "parts_2024-01-05.parquet").mkdir()
    for i, (trip, types) in enumerate(zip(trips, type_overrides * 2)):
        table = make_arrow_table([trip], YELLOW_TRIPS).drop_columns("file_name")
        columns = {
            c.name: table[c.name].cast(types.get(c.name, c.type)) for c in table.schema
        }
        name = f"{i}_2024-01-05" if i < 5 else f"parts_2024-01-05.parquet/{i}"
        pq.write_table(
            pa.table(columns | {"ehailfee": pa.nulls(1)}), tmp_path / f"{name}.parquet"
        )
    actual_df = daily.read_months([JANUARY])
    expected_df = make_dataframe(spark, trips)
    assert_rows_equal(actual_df.drop("file_name"), expected_df.drop("file_name"))
    assert_rows_equal(
        build_shift_metrics(actual_df, YELLOW), build_shift_metrics(expected_df, YELLOW)
    )
