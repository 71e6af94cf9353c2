"""Test that each exact query matches its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from flagfall.catalog import discover_builtin_queries
from tests.compare import assert_matches_sql

QUERIES = discover_builtin_queries()
SQL_BY_QUERY = {
    name.lower(): sql
    for package in ("shifts", "indicators", "audits", "activity", "plans")
    for name, sql in vars(import_module(f"flagfall.{package}.sql")).items()
    if name.lower() in QUERIES and name.isupper()
}

# Together, these queries cover every operator with a separate code path for large tables.
SIZE_DEPENDENT_QUERIES = [
    "app_trips_in_taxi_shifts",
    "driven_vs_clock_hours",
    "driver_monthly_earnings",
    "forhire_filter_audit",
    "hv_driver_shifts",
    "plate_forward_fill",
    "rest_threshold_sweep",
    "shared_route_occupancy",
    "shift_metrics",
    "trip_shift_assignment",
    "trips_with_shift_totals",
]


@pytest.fixture(scope="module", params=["small_data", "awkward_data", "empty_data"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as each is too small to saturate the cores."""
    folder = request.getfixturevalue(request.param)
    selected_queries = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def compare_query(name):
        row_count = assert_matches_sql(
            QUERIES[name](spark, folder), SQL_BY_QUERY[name], folder
        )
        assert row_count > 0 or request.param == "empty_data"

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(compare_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_typical_edge_case_and_empty_data(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_on_large_table_code_paths(strained, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](strained, awkward_data), SQL_BY_QUERY[name], awkward_data
    )
