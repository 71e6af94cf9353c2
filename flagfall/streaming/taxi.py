"""Streaming jobs over taxi trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall import schemas
from flagfall.fleets import Fleet
from flagfall.functions.clock import (
    day_of,
    interval,
    midnight,
    month_start,
    plus_seconds,
)
from flagfall.functions.file_names import file_day
from flagfall.functions.numbers import coalesce_zero
from flagfall.operators.intervals import merge_intervals
from flagfall.operators.slicing import Timeline
from flagfall.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME
from flagfall.shifts.building import (
    REST_HOURS,
    DEFAULT_SHIFT_RULE,
    ShiftRule,
    build_shift_metrics,
)
from flagfall.shifts.cleaning import has_valid_duration, route_trips
from flagfall.sources.daily_files import DailyFiles
from flagfall.sources.tables import JournaledTable, Table
from flagfall.streaming.running import Schedule, build_upsert_writer
from flagfall.workspace import checkpoint


def follow_shifts(
    daily: DailyFiles,
    table: Table,
    schedule: Schedule,
    rule: ShiftRule = DEFAULT_SHIFT_RULE,
) -> StreamingQuery:
    """Update a shift table by rebuilding the months affected by new daily files.

    One late trip can renumber a whole month's shifts, so a month is the smallest unit to recompute.
    It is rebuilt from its source files alone, so replays are idempotent. The stream itself carries
    only file names, so it accepts and rejects the same files as the monthly batch job.
    """

    def rebuild_months(batch_df: DataFrame, _batch_id: int) -> None:
        if months := table.partitions_of(batch_df.dropna()):
            shifts = build_shift_metrics(
                daily.read_months(months), daily.fleet, rule, months
            )
            table.replace_partitions(shifts, months)

    table.create()
    months = daily.arrivals().select(month_start(file_day()).alias("metric_month"))
    return schedule.start(months.writeStream.foreachBatch(rebuild_months))


def routed_trips_table(spark: SparkSession, path: str, fleet: Fleet) -> Table:
    """Define the trips table, partitioned by outcome (accepted or quarantined) and file month."""
    schema = schemas.extend_schema(
        schemas.taxi_trips(fleet), reason=TEXT, outcome=TEXT, file_month=DATE
    )
    return Table(spark, path, schema, partition_by=["outcome", "file_month"])


def ingest_trips(trips: DataFrame, table: Table, schedule: Schedule) -> StreamingQuery:
    """Append valid trips to their month's partition and quarantine invalid records in full.

    Spark's file sink commits both outputs of a batch atomically. Read them from the table root,
    where the sink's metadata log excludes uncommitted files left by an interrupted run.
    """
    table.create()
    writer = table.typed(route_trips(trips)).writeStream.partitionBy(
        *table.partition_by
    )
    return schedule.start(writer.format("parquet").option("path", table.path))


def summarise_ingestion(table: Table) -> DataFrame:
    """Return accepted and quarantined row counts and the latest accepted pickup for each file."""
    is_accepted = F.col("outcome") == "accepted"
    return (
        table.read()
        .groupBy("file_name")
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(~is_accepted).alias("quarantined"),
            F.max(F.when(is_accepted, F.col("pudt"))).alias("last_pickup"),
        )
    )


def vehicle_status_table(
    spark: SparkSession, path: str, fleet: Fleet
) -> JournaledTable:
    """Define the vehicle status table: one row per cab, with its totals and latest trip."""
    schema = schemas.make_schema(
        **{fleet.vehicle: TEXT},
        trips=LONG,
        days_on_road=INT,
        last_hack=TEXT,
        last_pudt=TIME,
        last_dodt=TIME,
    )
    return JournaledTable(spark, path, schema, [fleet.vehicle])


def follow_vehicles(
    trips: DataFrame, fleet: Fleet, table: JournaledTable, schedule: Schedule
) -> StreamingQuery:
    """Upsert each cab's status. State per cab is its trip count, active dates and latest trip."""
    latest_trip = F.max(F.struct("pudt", "trip_id", "hack", "dodt"))
    has_required_fields = F.col(fleet.vehicle).isNotNull() & F.col("pudt").isNotNull()
    status = (
        trips.where(has_required_fields & has_valid_duration())
        .groupBy(fleet.vehicle)
        .agg(
            F.count("*").alias("trips"),
            F.size(F.collect_set(day_of("pudt"))).alias("days_on_road"),
            *(
                latest_trip[name].alias(f"last_{name}")
                for name in ("hack", "pudt", "dodt")
            ),
        )
    )
    return schedule.start(build_upsert_writer(status, table))


def idle_shifts_table(spark: SparkSession, path: str, fleet: Fleet) -> JournaledTable:
    """Define the table of detected shifts, including open ones, partitioned by start month."""
    schema = schemas.make_schema(
        hack=TEXT,
        **{fleet.vehicle: TEXT},
        shift_start_time=TIME,
        shift_end_time=TIME,
        trips=LONG,
        fare=DOUBLE,
        start_month=DATE,
    )
    key = ["hack", fleet.vehicle, "shift_start_time"]
    return JournaledTable(spark, path, schema, key, ["start_month"])


def follow_idle_shifts(
    trips: DataFrame,
    fleet: Fleet,
    table: JournaledTable,
    schedule: Schedule,
    rest_hours: float = REST_HOURS,
) -> StreamingQuery:
    """Sessionize incoming trips into shifts by inactivity gap. A late trip can merge two shifts.

    Without a watermark, ``session_window`` would retain and rewrite every shift indefinitely.
    Instead, new trips are merged with the stored shifts of only the affected months.
    """
    session_keys = ["hack", fleet.vehicle]

    def sessionize(intervals: DataFrame, *tie_breakers: str) -> DataFrame:
        timeline = Timeline(session_keys, ["shift_start_time", *tie_breakers])
        shifts = merge_intervals(
            intervals, timeline, "shift_end_time", rest_hours, ["trips", "fare"]
        )
        return shifts.withColumn("start_month", month_start("shift_start_time"))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_load(str(batch_id)):
            return
        new_shifts = checkpoint(sessionize(batch_df, "trip_id"))
        months = _get_affected_months(table, new_shifts, rest_hours)
        table.commit(
            str(batch_id),
            sessionize(table.read(months).unionByName(new_shifts)),
            months,
        )

    trip_intervals = (
        trips.where((F.col("trip_time_secs") >= 0) & has_valid_duration())
        .dropna(subset=[*session_keys, "pudt"])
        .select(
            *session_keys,
            "trip_id",
            F.col("pudt").alias("shift_start_time"),
            plus_seconds("pudt", "trip_time_secs").alias("shift_end_time"),
            F.lit(1).alias("trips"),
            coalesce_zero("fare").alias("fare"),
        )
    )
    table.create()
    return schedule.start(trip_intervals.writeStream.foreachBatch(merge_batch))


def _get_affected_months(
    table: Table, new_shifts: DataFrame, rest_hours: float
) -> set[date]:
    """Return the start months of ``new_shifts`` and of stored shifts they might merge with."""
    start = F.col("shift_start_time")
    end = F.col("shift_end_time")
    gap = interval(hours=rest_hours)
    date_ranges = (
        new_shifts.groupBy("start_month")
        .agg(
            day_of(F.min(start) - gap).alias("first"),
            day_of(F.max(end) + gap).alias("last"),
        )
        .collect()
    )
    overlaps = F.lit(False)
    for bounds in date_ranges:
        overlaps |= (end >= midnight(bounds.first)) & (
            start < midnight(bounds.last + timedelta(days=1))
        )
    return {
        *table.partitions_of(table.read().where(overlaps)),
        *(r.start_month for r in date_ranges),
    }
