"""Test reading historical report files and publishing a new one. Corrupt lines are synthetic."""

import csv
from decimal import Decimal

import pytest
from flagfall.schemas import INDICATORS
from flagfall.sources import report_files
from flagfall.workspace import settings
from tests.compare import assert_rows_equal
from tests.support import make_dataframe

CSV_ROW_SUFFIX = ",NA,3,4,5,6.1,7,-0.5,9.0,10.2,,12"


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    file_names = ["_fhv_old.csv", ".fhv[1].csv", "fhv.csv"]
    for name in file_names:
        (tmp_path / name).write_text(f"in {name}")
    lines_df = report_files.read_report_lines(spark, str(tmp_path), "fhv")
    assert_rows_equal(lines_df, [(name, 1, f"in {name}") for name in file_names])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "fhv.csv").write_text("".join(f"{n}\n" for n in range(1, 1001)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = report_files.read_report_lines(spark, str(tmp_path), "fhv")
    assert_rows_equal(lines_df, [("fhv.csv", n, str(n)) for n in range(1, 1001)])


def test_publish_overwrites_only_target_file(spark, tmp_path):
    target_path = tmp_path / "report.csv"
    sibling_path = tmp_path / "notes.txt"
    sibling_path.write_text("stays")
    rows = [
        {
            "month_year": "2024-02",
            "license_class": ' a, "b" ',
            "avg_minutes_per_trip": Decimal(3),
        },
        {"month_year": "2024-01", "license_class": "Yellow"},
    ]
    for report in ([{"month_year": "1999-01", "license_class": "Old"}], rows):
        report_files.publish_report(
            make_dataframe(spark, report, INDICATORS), str(target_path)
        )

    with target_path.open(newline="") as file:
        records = list(csv.DictReader(file))
    assert list(records[0]) == INDICATORS.names
    published = [
        (record["license_class"], record["avg_minutes_per_trip"]) for record in records
    ]
    assert published == [("Yellow", ""), (' a, "b" ', "3.0")]
    assert set(tmp_path.glob("[!.]*")) == {target_path, sibling_path}
