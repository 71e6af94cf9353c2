"""Test monthly loads, backfills and restores, including reruns and interrupted runs."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from flagfall.fleets import GREEN, YELLOW
from flagfall.operators import slicing
from flagfall.operators.keys import KeyViolation
from flagfall.plans import backfills, reloads
from flagfall.plans.folders import FleetFolders
from flagfall.shifts.building import build_shift_metrics
from flagfall.sources.backups import ShiftBackups, shift_table
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.files import StagingFolder
from flagfall.workspace import SLICE_ROWS_CONF, settings
from tests.compare import assert_rows_equal
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    list_data_files,
    make_dataframe,
    taxi_trip,
    write_daily_files,
)

TRIPS = [
    taxi_trip("2024-01-05 08:00"),
    taxi_trip("2024-01-31 23:00"),
    taxi_trip("2024-02-01 00:30"),
    taxi_trip("2024-03-05 08:00", hack="B"),
]

# Synthetic bad records: missing values, exact duplicates and unusual file names.
EDGE_CASE_TRIPS = [
    *[taxi_trip("2024-01-06 08:00")] * 3,
    *[taxi_trip("2024-01-06 08:00", hack=None)] * 2,
    *(taxi_trip(f"2024-01-07 {hour:02}:00") for hour in range(24) if hour % 12 < 8),
    taxi_trip("2024-01-06 09:00", med=None, fare=None),
    taxi_trip("2024-01-06 09:00", dodt=None, fare=float("nan")),
    taxi_trip("2024-01-06 09:00", pudt=None),
    taxi_trip("2024-01-06 10:00", hack="", file_name="_late_2024-01-08.parquet"),
    taxi_trip("2024-01-06 11:00", file_name="100%25 resent_2024-01-06.parquet"),
    taxi_trip("2024-04-06 09:00", trip_time_secs=None),
]


@pytest.fixture
def folders(tmp_path):
    fleet_folders = FleetFolders.under(str(tmp_path), YELLOW)
    write_daily_files(fleet_folders.trips, TRIPS)
    return fleet_folders


@pytest.fixture
def backups(spark, folders):
    return ShiftBackups(spark, folders.backups, YELLOW)


@pytest.fixture
def table(spark, folders):
    return shift_table(spark, folders.table, YELLOW)


@pytest.fixture(scope="module")
def shifts(spark):
    return build_shift_metrics(make_dataframe(spark, TRIPS), YELLOW)


def test_recreate_rejects_table_of_another_fleet(spark, table):
    table.create()
    with pytest.raises(ValueError, match="holds a table of type"):
        shift_table(spark, table.path, GREEN).recreate()


def test_recreate_does_not_overwrite_non_table_path(spark, folders):
    with pytest.raises(ValueError, match="no part of this table"):
        shift_table(spark, folders.trips, YELLOW).recreate()
    assert len(list(Path(folders.trips).iterdir())) == len(TRIPS)


def test_backfill_backs_up_all_months_without_creating_table(
    spark, folders, backups, shifts
):
    assert backfills.backfill(spark, YELLOW, folders) == [JANUARY, FEBRUARY, MARCH]
    assert_rows_equal(backups.read(), shifts)
    assert not Path(folders.table).exists()


def test_resumed_backfill_skips_only_complete_months(spark, folders, backups, shifts):
    def fail_on_march(months):
        if MARCH in months:
            raise ConnectionError("stopped")
        return make_dataframe(spark, TRIPS)

    with pytest.raises(ConnectionError):
        months = [JANUARY, FEBRUARY, MARCH]
        backfills.backfill_in_batches(fail_on_march, backups, months, months_per_step=2)
    # Simulate a partial file left by an interrupted write and absent from February's manifest.
    Path(backups.table.partition_path(FEBRUARY), "part-half-written").write_text("PAR1")
    january_files = list_data_files(backups.table.partition_path(JANUARY))

    assert backfills.backfill(spark, YELLOW, folders, resume=True) == [FEBRUARY, MARCH]
    assert list_data_files(backups.table.partition_path(JANUARY)) == january_files
    assert_rows_equal(backups.read(), shifts)


def test_replacing_month_with_empty_data_clears_its_backup(backups, shifts):
    backups.replace(shifts, [JANUARY, FEBRUARY, MARCH], "first")
    backups.replace(shifts.limit(0), [JANUARY], "second")
    assert backups.complete_months() == {
        JANUARY: "second",
        FEBRUARY: "first",
        MARCH: "first",
    }
    assert_rows_equal(backups.read().select("metric_month"), [(FEBRUARY,), (MARCH,)])


@pytest.mark.parametrize("written_by_spark", [False, True])
def test_reload_scans_few_files_to_detect_skewed_days(
    spark, tmp_path, written_by_spark
):
    folders = FleetFolders.under(str(tmp_path), YELLOW)
    trips = [
        taxi_trip(f"2024-01-{day:02} 08:00") for day in range(1, 21) for _ in range(8)
    ]
    if written_by_spark:
        DailyFiles(spark, folders.trips, YELLOW).write(
            make_dataframe(spark, trips), F.col("file_name")
        )
    else:
        write_daily_files(folders.trips, trips)

    with settings(
        spark, {SLICE_ROWS_CONF: "128", "spark.sql.adaptive.enabled": "false"}
    ):
        with patch.object(
            slicing, "materialize", wraps=slicing.materialize
        ) as materialize_spy:
            reloads.reload_changed_months(spark, YELLOW, folders)
        (boundaries_df,) = materialize_spy.call_args.args
        boundaries_df.collect()
    scan = boundaries_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 2 * 8
    assert "fare" not in scan.schema().simpleString()
    loaded_df = shift_table(spark, folders.table, YELLOW).read()
    assert_rows_equal(
        loaded_df.select("shift_id", "trips_per_shift"), [(n, 8) for n in range(1, 21)]
    )


def test_reload_handles_edge_case_trips_and_empty_files(
    strained, folders, backups, table
):
    write_daily_files(folders.trips, EDGE_CASE_TRIPS)
    make_dataframe(strained, []).drop("file_name").write.parquet(
        f"{folders.trips}/none_2024-01-09.parquet"
    )
    reloads.reload_changed_months(strained, YELLOW, folders)
    assert_rows_equal(
        table.read(),
        build_shift_metrics(make_dataframe(strained, TRIPS + EDGE_CASE_TRIPS), YELLOW),
    )
    assert_rows_equal(backups.read(), table.read())


def test_reload_recovers_from_failure_between_new_months(
    spark, folders, backups, table, shifts
):
    original_move_out = StagingFolder.move_out

    def fail_on_february(folder, name, target):
        if target == table.partition_path(FEBRUARY):
            raise ConnectionError("stopped")
        original_move_out(folder, name, target)

    with patch.object(StagingFolder, "move_out", fail_on_february), pytest.raises(
        ConnectionError
    ):
        reloads.reload_changed_months(spark, YELLOW, folders)
    assert reloads.reload_changed_months(spark, YELLOW, folders) == [
        JANUARY,
        FEBRUARY,
        MARCH,
    ]
    assert_rows_equal(table.read(), shifts)
    assert_rows_equal(backups.read(), shifts)
    assert reloads.replaced_shifts_table(spark, YELLOW, folders).read().isEmpty()


def test_reload_with_duplicate_keys_writes_nothing(spark, tmp_path, folders, shifts):
    with patch.object(
        reloads, "build_shift_metrics", return_value=shifts.union(shifts)
    ):
        with pytest.raises(KeyViolation, match="repeated key"):
            reloads.reload_changed_months(spark, YELLOW, folders)
    assert not list_data_files(tmp_path)


def test_edge_case_trips_reconcile_until_duplicate_arrives(spark, folders):
    write_daily_files(folders.trips, EDGE_CASE_TRIPS)
    reloads.reload_changed_months(spark, YELLOW, folders)
    unchanged_months = [(FEBRUARY, 1, 1, 0, 0, False), (MARCH, 1, 1, 0, 0, False)]
    comparison_df = reloads.reconcile(spark, YELLOW, folders)
    assert_rows_equal(
        comparison_df, [(JANUARY, 10, 10, 0, 0, False), *unchanged_months]
    )

    duplicate_trip = taxi_trip(
        "2024-01-06 08:00", hack=None, file_name="resend_2024-01-06.parquet"
    )
    write_daily_files(folders.trips, [duplicate_trip])
    comparison_df = reloads.reconcile(spark, YELLOW, folders)
    assert_rows_equal(comparison_df, [(JANUARY, 10, 11, 0, 1, True), *unchanged_months])


def test_row_counts_are_keyed_by_file_name_column(spark, folders):
    daily_files = DailyFiles(
        spark, write_daily_files(folders.trips, EDGE_CASE_TRIPS), YELLOW
    )
    daily_files.write(
        make_dataframe(spark, TRIPS), F.lit("a:b 50%+_2024-01-09.parquet")
    )
    counts_df = daily_files.read_months([JANUARY]).groupBy("file_name").count()
    assert daily_files.row_counts([JANUARY]) == dict(counts_df.collect())


def test_shifts_with_duplicate_match_keys_pair_one_to_one(spark, table):
    def make_shifts_df(*hacks):
        rows = [
            {"metric_month": MARCH, "shift_id": n, "hack": h}
            for n, h in enumerate(hacks, 1)
        ]
        return make_dataframe(spark, rows, table.schema)

    old_df = make_shifts_df("B", "B", "B", None)
    new_df = make_shifts_df("A", "B", "B", "C", None, None)
    assert_rows_equal(
        reloads.compare_shifts(old_df, new_df, YELLOW), [(MARCH, 4, 6, 1, 3, True)]
    )
    assert_rows_equal(
        reloads.match_previous_shifts(new_df, old_df, YELLOW).select(
            "shift_id", "previous_shift_id"
        ),
        [(1, None), (2, 1), (3, 2), (4, None), (5, 4), (6, None)],
    )


@pytest.mark.parametrize("slice_rows", [16, 500_000])
def test_skewed_shift_groups_are_split_and_matched_in_order(spark, table, slice_rows):
    def make_shifts_df(*hacks):
        rows = [
            {
                "metric_month": MARCH,
                "shift_id": n,
                "hack": hack,
                "trips_per_shift": n % 3 or None,
            }
            for n, hack in enumerate(hacks, 1)
        ]
        return make_dataframe(spark, rows, table.schema)

    old_df = make_shifts_df(*"A" * 30, "B", "C", *[None] * 21)
    new_df = make_shifts_df("", *"A" * 19, "C", *"D" * 20, *[None] * 40)
    expected_prev_ids = [
        None,
        *range(1, 20),
        32,
        *[None] * 20,
        *range(33, 54),
        *[None] * 19,
    ]
    with settings(spark, {SLICE_ROWS_CONF: str(slice_rows)}):
        matched_df = reloads.match_previous_shifts(new_df, old_df, YELLOW)
        combined_df, group_cols = reloads._split_skewed_groups(
            reloads._union_new_and_old(new_df, old_df), ["hack"]
        )
    assert_rows_equal(
        matched_df.select("shift_id", "previous_shift_id", "previous_trips_per_shift"),
        [
            (n, prev_id, prev_id and prev_id % 3 or None)
            for n, prev_id in enumerate(expected_prev_ids, 1)
        ],
    )
    assert (
        combined_df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        <= slice_rows
    )


def test_match_previous_shifts_handles_empty_input(spark, table, shifts):
    empty_df = make_dataframe(spark, [], table.schema)
    assert reloads.match_previous_shifts(empty_df, shifts, YELLOW).isEmpty()
    matched_df = reloads.match_previous_shifts(shifts, empty_df, YELLOW)
    assert_rows_equal(
        matched_df.select("trips_per_shift", "previous_shift_id"), [(1, None)] * 4
    )
