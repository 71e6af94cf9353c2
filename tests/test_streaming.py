"""Test that streaming jobs handle late data and restart without losing or duplicating rows.

The worst-case failure occurs after a micro-batch is written but before Spark commits it to the
checkpoint, so the `run` fixture replays the last micro-batch after every run.
"""

from datetime import date
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flagfall import schemas
from flagfall.fleets import YELLOW
from flagfall.indicators.feeds import Feeds
from flagfall.shifts.building import build_shift_metrics
from flagfall.sources.backups import shift_table
from flagfall.sources.daily_files import DailyFiles
from flagfall.streaming import for_hire, taxi
from flagfall.streaming.running import Schedule, read_parquet_stream
from tests.compare import assert_rows_equal
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    YELLOW_TRIPS,
    make_arrow_table,
    at,
    list_data_files,
    fhv_trip,
    make_dataframe,
    hv_trip,
    taxi_trip,
    write_daily_files,
)

BASES = [{"lic_no": "B1", "lic_class": "BK"}]


class LandingDirectory:
    """A streaming source directory that receives one Parquet file per delivery."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.stream = read_parquet_stream(spark, str(directory), schema)
        self._paths = (directory / f"{n}.parquet" for n in count())
        self._schema = schema

    def deliver(self, *rows):
        pq.write_table(make_arrow_table(rows, self._schema), next(self._paths))


@pytest.fixture
def run(tmp_path):
    """Return a helper that runs a job to completion, deletes its last commit and restarts it."""
    checkpoint_dir = tmp_path / "progress"

    def run_with_replay(job, *args):
        job(*args, Schedule(str(checkpoint_dir))).awaitTermination()
        last_batch_id = max(
            int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (checkpoint_dir / "commits" / name).unlink(missing_ok=True)
        job(*args, Schedule(str(checkpoint_dir))).awaitTermination()

    return run_with_replay


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_late_file_renumbers_shifts_only_in_affected_month(spark, tmp_path, path, run):
    initial_trips = [
        taxi_trip("2024-01-05 08:00", hack="B"),
        taxi_trip("2024-02-05 08:00"),
    ]
    late_trips = [
        taxi_trip("2024-01-02 08:00"),
        taxi_trip("2024-02-05 09:00", file_name="stray.parquet"),
    ]
    daily_files = DailyFiles(
        spark, write_daily_files(tmp_path / "daily", initial_trips), YELLOW
    )
    table = shift_table(spark, path, YELLOW)
    run(taxi.follow_shifts, daily_files, table)
    february_files = list_data_files(table.partition_path(FEBRUARY))

    write_daily_files(daily_files.folder, late_trips)
    run(taxi.follow_shifts, daily_files, table)
    assert_rows_equal(
        table.read(),
        build_shift_metrics(make_dataframe(spark, initial_trips + late_trips), YELLOW),
    )
    assert list_data_files(table.partition_path(FEBRUARY)) == february_files


def test_ingest_routes_each_row_exactly_once(spark, tmp_path, path, run):
    trip = taxi_trip("2024-01-05 08:00")
    too_long_trip = taxi_trip("2024-01-05 09:00", 400)
    table = taxi.routed_trips_table(spark, path, YELLOW)
    for trips in ([trip, trip, too_long_trip], [trip | {"file_name": "stray.parquet"}]):
        daily_files = DailyFiles(
            spark, write_daily_files(tmp_path / "daily", trips), YELLOW
        )
        run(taxi.ingest_trips, daily_files.stream(), table)
    assert_rows_equal(
        taxi.summarise_ingestion(table),
        [(trip["file_name"], 2, 1, trip["pudt"]), ("stray.parquet", 0, 1, None)],
    )
    assert_rows_equal(table.read(["accepted"]).select("file_month"), [(JANUARY,)] * 2)


def test_older_trip_updates_only_vehicle_counts(spark, tmp_path, path, run):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", YELLOW_TRIPS)
    table = taxi.vehicle_status_table(spark, path, YELLOW)
    tied_trip = taxi_trip("2024-03-05 08:00")
    latest_trip = taxi_trip("2024-03-05 08:00", hack=None, dodt=None)
    other_trip = taxi_trip("2024-03-01 08:00", med="V2")
    for trips in (
        [latest_trip, other_trip],
        [tied_trip, taxi_trip("2020-01-01 00:00")],
    ):
        landing_dir.deliver(*trips)
        run(taxi.follow_vehicles, landing_dir.stream, YELLOW, table)
    assert_rows_equal(
        table.read(),
        [
            ("V1", 3, 2, None, latest_trip["pudt"], None),
            ("V2", 1, 1, "A", other_trip["pudt"], other_trip["dodt"]),
        ],
    )


def test_late_trip_merges_shifts_across_month_boundary(spark, tmp_path, path, run):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", YELLOW_TRIPS)
    table = taxi.idle_shifts_table(spark, path, YELLOW)
    pickups = ["2024-01-31 19:50", "2024-02-01 00:00", "2024-03-20 08:00"]
    landing_dir.deliver(*map(taxi_trip, pickups))
    run(taxi.follow_idle_shifts, landing_dir.stream, YELLOW, table)
    assert table.read().count() == 3
    march_files = list_data_files(table.partition_path(MARCH))

    landing_dir.deliver(taxi_trip("2024-01-31 22:00"))
    run(taxi.follow_idle_shifts, landing_dir.stream, YELLOW, table)
    assert_rows_equal(
        table.read().select("shift_start_time", "shift_end_time", "trips", "fare"),
        [
            (at("2024-01-31 19:50"), at("2024-02-01 00:10"), 3, 30.0),
            (at("2024-03-20 08:00"), at("2024-03-20 08:10"), 1, 10.0),
        ],
    )
    assert list_data_files(table.partition_path(MARCH)) == march_files


def test_drops_arbitrarily_late_duplicates_and_keeps_corrections(
    spark, tmp_path, path, run
):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", schemas.HV_TRIPS)
    table = for_hire.distinct_trips_table(spark, path)
    trip = hv_trip("2024-01-05 08:00")
    all_null_trip = {"received_date": JANUARY}
    resent_trip = trip | {"received_date": date(2031, 1, 1)}
    corrected_trip = trip | {"trip_time": 700}
    for trips in (
        [trip, trip, all_null_trip],
        [resent_trip, corrected_trip, all_null_trip],
    ):
        landing_dir.deliver(*trips)
        run(for_hire.drop_resent_trips, landing_dir.stream, table)
    assert_rows_equal(table.read().select("trip_time"), [(600,), (700,), (None,)])


def test_late_trip_updates_hourly_counts(spark, tmp_path, path, run):
    landing_dir = LandingDirectory(spark, tmp_path / "inbox", schemas.FHV_TRIPS)
    bases_df = make_dataframe(spark, BASES, schemas.BASES)
    table = for_hire.hourly_counts_table(spark, path)
    for pickups in (["2024-01-05 08:00", "2024-01-30 09:00"], ["2024-01-05 08:59"]):
        landing_dir.deliver(*map(fhv_trip, pickups))
        run(for_hire.follow_hourly_counts, landing_dir.stream, bases_df, table)
    assert_rows_equal(
        table.read().select("hour_start", "trips", "trip_minutes"),
        [(at("2024-01-05 08:00"), 2, 20), (at("2024-01-30 09:00"), 1, 10)],
    )


def test_streams_reject_file_with_missing_column_like_monthly_job(
    spark, tmp_path, path
):
    (tmp_path / "daily").mkdir()
    trips = make_arrow_table(
        [taxi_trip("2024-01-05 08:00")], YELLOW_TRIPS
    ).drop_columns("trip_time_secs")
    pq.write_table(trips, tmp_path / "daily" / "a_2024-01-05.parquet")
    daily_files = DailyFiles(spark, str(tmp_path / "daily"), YELLOW)
    status_table = taxi.vehicle_status_table(spark, f"{path}_status", YELLOW)
    for query in (
        taxi.follow_shifts(
            daily_files, shift_table(spark, path, YELLOW), Schedule(f"{path}_1")
        ),
        taxi.follow_vehicles(
            daily_files.stream(), YELLOW, status_table, Schedule(f"{path}_2")
        ),
    ):
        with pytest.raises(
            StreamingQueryException, match="05.parquet lacks trip_time_secs"
        ):
            query.awaitTermination()


def test_ingest_splits_backlog_into_micro_batches_and_assigns_trip_ids(
    spark, tmp_path, path
):
    (tmp_path / "daily").mkdir()
    for day in "567":
        trips = make_arrow_table(
            [taxi_trip(f"2024-01-0{day} 08:00", hack=None)] * 2, YELLOW_TRIPS
        )
        pq.write_table(
            trips.drop_columns("trip_id"), tmp_path / f"daily/a_2024-01-0{day}.parquet"
        )
    trip_stream = DailyFiles(spark, str(tmp_path / "daily"), YELLOW).stream(
        batch_bytes=1
    )
    table = taxi.routed_trips_table(spark, path, YELLOW)
    query = taxi.ingest_trips(trip_stream, table, Schedule(f"{path}_progress"))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [2, 2, 2]
    assert table.read().select("trip_id").dropna().distinct().count() == 6
