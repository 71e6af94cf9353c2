"""Test that the jobs that write trip tables account for every input row."""

from datetime import date
from unittest.mock import patch

import pytest

from flagfall import schemas
from flagfall.fleets import YELLOW
from flagfall.plans import trip_tables
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import JournaledTable, Table
from tests.compare import assert_rows_equal
from tests.support import at, list_data_files, fhv_trip, make_dataframe, taxi_trip


def test_every_trip_is_stored_unchanged_as_accepted_or_quarantined(
    spark, awkward_data, tmp_path
):
    trips_df = Dataset(spark, awkward_data).both_fleets()
    quarantined_df = trip_tables.quarantine_trips(trips_df, str(tmp_path))
    accepted_df = spark.read.parquet(f"{tmp_path}/outcome=accepted")
    assert_rows_equal(
        accepted_df.select(trips_df.columns).union(
            quarantined_df.select(trips_df.columns)
        ),
        trips_df,
    )


def test_deduplication_keeps_lowest_trip_id(spark, tmp_path):
    trip = taxi_trip("2024-01-05 08:00", hack=None)
    duplicates = [trip | {"trip_id": n, "fare": float(n)} for n in range(3000, 0, -1)]
    non_duplicates = [trip | {"trip_id": -1, "hack": ""}]
    non_duplicates += [trip | {"trip_id": n, "pudt": None} for n in (-2, -3)]
    dropped_df = trip_tables.drop_duplicate_trips(
        make_dataframe(spark, duplicates + non_duplicates), YELLOW, str(tmp_path)
    )
    deduplicated_df = spark.read.parquet(f"{tmp_path}/outcome=kept")
    assert_rows_equal(deduplicated_df.select("trip_id"), [(1,), (-1,), (-2,), (-3,)])
    assert_rows_equal(
        dropped_df.groupBy("kept_trip_id", "copies").count(), [(1, 3000, 2999)]
    )


def test_apply_delivery_is_idempotent_across_failures_and_retries(spark, tmp_path):
    table = trip_tables.current_trips_table(spark, str(tmp_path / "current"))
    quarantine_path = str(tmp_path / "quarantine")

    def upsert_trips(load_id, *trips):
        delivery_df = make_dataframe(spark, trips, schemas.FHV_TRIPS)
        trip_tables.apply_delivery(table, load_id, delivery_df, quarantine_path)

    def fail_before_commit(self, df, partitions):
        Table.replace_partitions(self, df, partitions)
        raise ConnectionError("stopped")

    original_trip = fhv_trip("2024-01-05 08:00", 30)
    corrected_trip = fhv_trip("2024-01-05 08:00", 20, received_date=date(2024, 3, 1))
    upsert_trips("2024/03", corrected_trip, fhv_trip("2024-01-25 08:00"))
    untouched_day = date(2024, 1, 25)
    untouched_files = list_data_files(table.partition_path(untouched_day))
    late_delivery = (
        "2024/04",
        original_trip,
        original_trip,
        fhv_trip("2024-01-06 08:00", base=None),
    )
    with patch.object(JournaledTable, "replace_partitions", fail_before_commit):
        with pytest.raises(ConnectionError):
            upsert_trips(*late_delivery)
    upsert_trips(*late_delivery)
    upsert_trips(*late_delivery)

    assert_rows_equal(
        table.read().select("dropoff_datetime", "versions"),
        [(at("2024-01-05 08:20"), 3), (at("2024-01-25 08:10"), 1)],
    )
    assert (
        list_data_files(table.partition_path(untouched_day)) == untouched_files != set()
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("load_id"), [("2024/04",)]
    )
