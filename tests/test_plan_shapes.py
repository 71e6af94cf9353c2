"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from flagfall import workspace
from flagfall.activity import app_work
from flagfall.audits.taxi import mark_duplicates
from flagfall.catalog import discover_builtin_queries
from flagfall.fleets import YELLOW
from flagfall.indicators.feeds import Feeds
from flagfall.plans.folders import FleetFolders
from flagfall.plans.reloads import match_previous_shifts, reconcile
from flagfall.shifts.building import build_driver_shifts
from flagfall.shifts.cleaning import filter_usable_trips
from flagfall.sources.backups import shift_table
from flagfall.sources.dataset import Dataset
from flagfall.workspace import settings
from tests.support import JANUARY, make_dataframe, taxi_trip, write_daily_files


def get_final_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.collect()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan")[0]
        )


@pytest.fixture
def data(spark, small_data):
    return Dataset(spark, small_data)


def test_shift_build_shuffles_trips_and_partial_shifts_once_each(data):
    plan = get_final_plan(build_driver_shifts(data.taxi_trips(YELLOW), YELLOW))
    partial_shifts_exchange, trips_exchange = re.findall(r"Exchange (.*)", plan)
    assert "_slice" in trips_exchange and "_inside" in partial_shifts_exchange
    assert not re.search("meter_note|SortAggregate|Python", plan)


def test_month_and_lookback_filters_are_pushed_down(data):
    month_df = filter_usable_trips(data.taxi_trips(YELLOW), [JANUARY])
    lookback_df = Feeds.of(data).in_lookback(date(2024, 4, 15)).hv_trips
    assert "LessThan(pudt,2024-02-01T00:00)" in get_final_plan(month_df)
    assert "GreaterThanOrEqual(datetimeid,2024010000)" in get_final_plan(lookback_df)


@pytest.mark.parametrize(
    "name",
    [
        "trips_with_shift_totals",
        "break_length_histogram",
        "rest_threshold_sweep",
        "vehicle_handovers",
    ],
)
def test_slice_boundary_handling_reuses_exchange(spark, small_data, name):
    assert "ReusedExchange" in get_final_plan(
        discover_builtin_queries()[name](spark, small_data)
    )


@pytest.mark.parametrize("name", ["indicator_subtotals"])
def test_breakdowns_scan_each_feed_once_without_expand(spark, small_data, name):
    plan = get_final_plan(discover_builtin_queries()[name](spark, small_data))
    assert (
        plan.count("/fhv_trips"),
        plan.count("/hv_trips"),
        plan.count("Expand"),
    ) == (1, 1, 0)


def test_file_date_is_parsed_without_regex(data):
    assert not re.search(
        "regexp|RLIKE", get_final_plan(filter_usable_trips(data.taxi_trips(YELLOW)))
    )


def test_shift_assignment_avoids_redundant_scan_and_sort(spark, small_data):
    plan = get_final_plan(
        discover_builtin_queries()["trip_shift_assignment"](spark, small_data)
    )
    assert not re.search(r"Sort .*(_slice|pudt)|SortMergeJoin|med_trips", plan)


def test_cross_month_shifts_merge_only_partial_shifts_at_boundaries(spark, small_data):
    plan = get_final_plan(
        discover_builtin_queries()["cross_month_shifts"](spark, small_data)
    )
    assert "Filter isnull(_inside" in plan and "collect_list" not in plan


def test_mark_duplicates_does_not_shuffle_unique_trips(data):
    plan = get_final_plan(mark_duplicates(data.taxi_trips(YELLOW), YELLOW))
    assert not re.search("hashpartitioning|collect_set", plan)


def test_preview_scans_with_full_parallelism(spark, small_data):
    plan = get_final_plan(
        discover_builtin_queries()["shift_trip_preview"](spark, small_data)
    )
    assert "Coalesce" not in plan


def test_forward_fill_plates_uses_single_scan(data, monkeypatch):
    monkeypatch.setattr(
        app_work, "repeat_rows", lambda df, count: df.where(f"{count} > 0")
    )
    plan = get_final_plan(app_work.forward_fill_plates(data.hv_trips()))
    assert plan.count("/hv_trips") == 1


def test_reconcile_skips_id_assignment_and_prunes_unused_columns(spark, tmp_path):
    folders = FleetFolders.under(str(tmp_path), YELLOW)
    write_daily_files(folders.trips, [taxi_trip("2024-01-05 08:00")])
    shift_table(spark, folders.table, YELLOW).create()
    plan = get_final_plan(reconcile(spark, YELLOW, folders))
    assert plan.count("/med_trips/") == 1
    assert not re.search("rangepartitioning|ExistingRDD|distance|total_amount", plan)


def test_previous_shifts_are_matched_with_one_shuffle_and_no_join(spark, tmp_path):
    new_table, old_table = (
        shift_table(spark, str(tmp_path / name), YELLOW) for name in ("new", "old")
    )
    for table in (new_table, old_table):
        table.append(
            make_dataframe(
                spark, [{"metric_month": JANUARY, "shift_id": 1}], table.schema
            )
        )
    plan = get_final_plan(
        match_previous_shifts(new_table.read(), old_table.read(), YELLOW)
    )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_partition_count_scales_with_input_size(spark):
    assert workspace.choose_num_partitions(spark, 10**12, 10**6) == 10**6


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000000", True), ("100", False)])
def test_base_lookup_is_broadcast_only_below_threshold(data, limit, is_broadcast):
    conf = {
        workspace.BROADCAST_BYTES_CONF: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(data.spark, conf):
        plan = get_final_plan(Feeds.of(data).counted_trips())
    assert ("BroadcastHashJoin" in plan, "_salt" in plan) == (
        is_broadcast,
        not is_broadcast,
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONF):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
