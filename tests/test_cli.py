"""End-to-end tests that run CLI commands in sequence, as a scheduler would."""

import csv
import json
import shutil
from pathlib import Path

import pytest

from flagfall.cli import main
from flagfall.indicators.feeds import Feeds
from flagfall.workspace import get_shared_folder
from tests.support import fhv_trip, hv_trip, taxi_trip, write_daily_files, write_dataset

SINGLE_TRIP_TABLES = {
    "med_trips": [taxi_trip("2024-01-05 08:00")],
    "fhv_trips": [fhv_trip("2024-01-05 08:00")],
    "hv_trips": [hv_trip("2024-01-05 08:00")],
    "bases": [{"lic_no": "B1", "lic_class": "BK"}],
}


def run(command):
    return main(command.split())


def test_seed_refresh_and_publish_report_end_to_end(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        med_trips=[taxi_trip("2024-01-05 08:00")],
        fhv_trips=[fhv_trip("2023-12-05 08:00")],
        hv_trips=[hv_trip("2023-12-05 08:00"), hv_trip("2024-02-05 08:00")],
        bases=[{"lic_no": "B1", "lic_class": "APP"}],
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "fhv.csv").write_text("header\n2010-01,FHV - Livery" + "," * 12)
    refresh_options = f"--root {tmp_path}/root --data {data_dir} --as-of 2024-04-15"

    assert run(f"seed-report --root {tmp_path}/root --files {tmp_path}/old") == 0
    assert run(f"check-refresh --data {data_dir} --as-of 2024-03-15") == 1
    assert run(f"refresh {refresh_options}") == 0
    assert (
        run(
            f"publish --root {tmp_path}/root --data {data_dir} --csv {tmp_path}/report.csv"
        )
        == 0
    )
    with open(tmp_path / "report.csv", newline="") as file:
        keys = [tuple(record[:2]) for record in csv.reader(file)][1:]
    assert keys == [
        ("2010-01", "FHV - Livery"),
        ("2024-01", "Yellow"),
        ("2024-02", "FHV - High Volume"),
    ]


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("follow-trips --fleet yellow", "med_trips", 1),
        ("follow-shifts --fleet yellow", "med_shifts", 1),
        ("follow-idle-shifts --fleet yellow", "med_idle_shifts", 1),
        ("follow-vehicles --fleet yellow", "med_vehicles", 1),
        ("follow-indicators --files {0} --data {0}", "indicators", 2),
        ("follow-hourly-counts --files {0} --data {0}", "hourly_counts", 1),
        ("follow-app-trips --files {0}", "hv_trips", 1),
    ],
)
def test_streaming_commands_populate_live_tables(spark, tmp_path, command, table, rows):
    root = write_dataset(tmp_path, **SINGLE_TRIP_TABLES)
    write_daily_files(tmp_path / "med_trips", SINGLE_TRIP_TABLES["med_trips"])
    for feed in ("fhv", "hv"):
        (tmp_path / feed).mkdir()
        shutil.copy(tmp_path / f"{feed}_trips.parquet", tmp_path / feed)
    assert run(f"{command.format(root)} --root {root}") == 0
    assert spark.read.parquet(f"{root}/live/{table}").count() == rows


def test_query_accepts_arguments_and_cleans_up_staging_dirs(
    spark, stages, awkward_data, tmp_path
):
    options = f"--data {awkward_data} --output {tmp_path}/out --set fleet=green"
    assert run(f"query duplicate_taxi_trips {options}") == 0
    assert (
        spark.read.parquet(f"{tmp_path}/out").where("file_name LIKE 'shl%'").count() > 0
    )
    assert stages and not any(map(Path.exists, stages))


def test_command_cleans_up_checkpoints(spark, awkward_data, tmp_path):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_checkpoints = set(shared_dir.rglob("rdd-*"))
    assert (
        run(f"query frequent_driver_ids --data {awkward_data} --output {tmp_path}/out")
        == 0
    )
    assert set(shared_dir.rglob("rdd-*")) <= existing_checkpoints
