"""Jobs that write trips: daily exports, quarantine, deduplication and cross-sector tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall import schemas
from flagfall.activity.sectors import SECTOR_TRIPS_SCHEMA
from flagfall.audits.taxi import mark_duplicates
from flagfall.fleets import Fleet
from flagfall.functions.clock import day_of, month_start
from flagfall.functions.file_names import file_day
from flagfall.functions.numbers import nan_to_null
from flagfall.indicators.feeds import FHV_DRIVER
from flagfall.operators.keys import has_null_key
from flagfall.schemas import DATE, DOUBLE, LONG, TEXT
from flagfall.shifts.cleaning import route_trips
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.tables import JournaledTable, Table

RESUBMISSION_KEY = ("dispatching_base_num", FHV_DRIVER, "pickup_datetime")

# A trip's latest version is the maximum by these columns, in order, with nulls sorting lowest.
_VERSION_ORDER = ("received_date", "dropoff_datetime", "license_plate", "datetimeid")


def export_daily_files(
    trips: DataFrame, daily_files: DailyFiles, undated_path: str
) -> None:
    """Write raw trips to daily files by pickup date, overwriting those days.

    Trips with a null pickup time go to ``undated_path``, partitioned by source file, so
    re-exporting a file overwrites only that file's undated trips.
    """
    file_name = F.concat(
        F.lit(f"{daily_files.fleet.code}_trips_"), day_of("pudt"), F.lit(".parquet")
    )
    daily_files.write(trips.where(F.col("pudt").isNotNull()), file_name)
    undated = Table(
        daily_files.spark,
        undated_path,
        schemas.taxi_trips(daily_files.fleet),
        (),
        ["file_name"],
    )
    undated.replace_partitions(
        trips.where(F.col("pudt").isNull()).hint("rebalance", "file_name")
    )


def ingest_archive(daily_files: DailyFiles, path: str) -> Table:
    """Load all daily files into one typed table, partitioned by the month of ``file_day``.

    The files may have different schemas. No trips are dropped, and NaN is converted to null.
    """
    schema = schemas.extend_schema(
        schemas.taxi_trips(daily_files.fleet), file_day=DATE, file_month=DATE
    )
    table = Table(daily_files.spark, path, schema, partition_by=["file_month"])
    amounts = {
        field.name: nan_to_null(field.name)
        for field in schema
        if field.dataType == DOUBLE
    }
    file_dates = {"file_day": file_day(), "file_month": month_start(file_day())}
    table.overwrite(
        daily_files.read_days(date.min, date.max).withColumns(amounts | file_dates)
    )
    return table


def quarantine_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write all trips partitioned by outcome, fleet and month, and return the quarantined ones.

    Accepted and quarantined trips share a single write, so each trip lands in exactly one set.
    """
    routed = route_trips(trips)
    table = Table(
        routed.sparkSession,
        path,
        routed.schema,
        partition_by=["outcome", "fleet", "file_month"],
    )
    table.overwrite(routed)
    return table.read(["quarantined"])


def drop_duplicate_trips(trips: DataFrame, fleet: Fleet, path: str) -> DataFrame:
    """Write deduplicated trips and duplicates to separate partitions, and return the duplicates."""
    is_duplicate = F.col("kept_trip_id") < F.col("trip_id")
    marked = mark_duplicates(trips, fleet).withColumn(
        "outcome", F.when(is_duplicate, "duplicate").otherwise("kept")
    )
    table = Table(trips.sparkSession, path, marked.schema, partition_by=["outcome"])
    table.overwrite(marked)
    return table.read(["duplicate"])


def store_sector_trips(sector_trips: DataFrame, path: str) -> Table:
    """Write trips with a non-null pickup time, partitioned by sector and pickup month."""
    schema = schemas.extend_schema(SECTOR_TRIPS_SCHEMA, pickup_month=DATE)
    table = Table(
        sector_trips.sparkSession, path, schema, partition_by=["sector", "pickup_month"]
    )
    dated_trips = sector_trips.where(F.col("pickup_time").isNotNull())
    table.overwrite(dated_trips.withColumn("pickup_month", month_start("pickup_time")))
    return table


def current_trips_table(spark: SparkSession, path: str) -> JournaledTable:
    """Return the table of each traditional FHV trip's latest version, partitioned by pickup day."""
    schema = schemas.extend_schema(schemas.FHV_TRIPS, versions=LONG, pickup_day=DATE)
    return JournaledTable(spark, path, schema, RESUBMISSION_KEY, ["pickup_day"])


def apply_delivery(
    table: JournaledTable, load_id: str, batch: DataFrame, quarantine_path: str
) -> None:
    """Upsert a batch of traditional FHV trips once per ``load_id``, rewriting only affected days.

    The merge takes the maximum version and sums the counts, so the result does not depend on how
    batches are split or ordered. Rows with a null key column are quarantined by ``load_id``.
    """
    if table.has_load(load_id):
        return
    null_key_rows = batch.where(has_null_key(RESUBMISSION_KEY))
    schema = schemas.extend_schema(schemas.FHV_TRIPS, load_id=TEXT)
    quarantine = Table(table.spark, quarantine_path, schema, partition_by=["load_id"])
    quarantine.replace_partitions(null_key_rows.withColumn("load_id", F.lit(load_id)))

    updates = batch.dropna(subset=RESUBMISSION_KEY).withColumns(
        {"versions": F.lit(1), "pickup_day": day_of("pickup_datetime")}
    )
    merged = (
        table.read(table.partitions_of(updates))
        .unionByName(table.typed(updates))
        .groupBy(*reversed(RESUBMISSION_KEY), "pickup_day")
        .agg(
            F.max(F.struct(*_VERSION_ORDER)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select("*", "latest.*")
    )
    table.commit(load_id, merged.hint("rebalance", "pickup_day"))
