"""Streaming jobs over the for-hire feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flagfall import schemas
from flagfall.functions.clock import hour_start, month_start
from flagfall.indicators.feeds import Feeds, classify_trips
from flagfall.indicators.utilisation import (
    FOR_HIRE_GROUPS,
    FOR_HIRE_MEASURES,
    for_hire_indicators,
)
from flagfall.operators.joins import join_matching_nulls
from flagfall.operators.sequences import measure_aggregates
from flagfall.schemas import DATE, INT, LONG, TEXT, TIME
from flagfall.sources.tables import JournaledTable, Table
from flagfall.streaming.running import Schedule, build_upsert_writer

_HOURLY_ACTIVITY_SCHEMA = schemas.make_schema(
    source=TEXT,
    license_class=TEXT,
    driver=TEXT,
    vehicle=TEXT,
    datetimeid=INT,
    trips=LONG,
    seconds=LONG,
    shared_trips=LONG,
    first_pickup=TIME,
    key_month=INT,
    batch_id=LONG,
)


def live_indicators_table(spark: SparkSession, path: str) -> Table:
    """Define the live indicators table, also keyed by source so that feeds do not collide."""
    schema = StructType([*schemas.make_schema(source=TEXT), *schemas.INDICATORS])
    return Table(
        spark, path, schema, ["source", *schemas.INDICATOR_KEY], ["month_year"]
    )


def follow_indicators(
    feeds: Feeds, table: Table, activity_path: str, schedule: Schedule
) -> StreamingQuery:
    """Update the indicators incrementally from both streaming feeds.

    Distinct counts are not additive, so each micro-batch is pre-aggregated by driver, vehicle and
    hour into an activity table, from which the affected months are recomputed. A batch replayed
    after a restart overwrites its own partitions, so it is never double-counted.
    """
    activity = Table(
        table.spark,
        activity_path,
        _HOURLY_ACTIVITY_SCHEMA,
        partition_by=["key_month", "batch_id"],
    )

    def recompute_indicators(batch_df: DataFrame, batch_id: int) -> None:
        grouped = batch_df.groupBy(*FOR_HIRE_GROUPS, "driver", "vehicle", "datetimeid")
        hourly_activity = grouped.agg(*measure_aggregates(FOR_HIRE_MEASURES))
        activity.replace_partitions(
            hourly_activity.withColumn("batch_id", F.lit(batch_id))
        )
        months = activity.partitions_of(
            activity.read().where(F.col("batch_id") == batch_id)
        )
        table.replace_partitions(for_hire_indicators(activity.read(months)))

    table.create()
    valid_feeds = feeds.where(F.col("datetimeid").isNotNull())
    return schedule.start(
        valid_feeds.counted_trips().writeStream.foreachBatch(recompute_indicators)
    )


def distinct_trips_table(spark: SparkSession, path: str) -> Table:
    """Define the table of deduplicated app trips, partitioned by pickup month."""
    schema = StructType(
        [field for field in schemas.HV_TRIPS if field.name != "received_date"]
    )
    return Table(
        spark,
        path,
        schemas.extend_schema(schema, pickup_month=DATE),
        (),
        ["pickup_month"],
    )


def drop_resent_trips(
    hv_trips: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate app trips against the table and append new ones, however late duplicates arrive.

    ``dropDuplicates`` would keep a second copy of every trip in the state store. Instead, each
    micro-batch is anti-joined against only its own months of the table. This also makes replays
    idempotent: they append exactly the rows that the first attempt did not.
    """

    def append_new_trips(batch_df: DataFrame, _batch_id: int) -> None:
        existing = table.read(table.partitions_of(batch_df))
        table.append(
            join_matching_nulls(
                batch_df.distinct(), existing, table.schema.names, "anti"
            )
        )

    table.create()
    trips = table.typed(
        hv_trips.withColumn("pickup_month", month_start("pickup_datetime"))
    )
    return schedule.start(trips.writeStream.foreachBatch(append_new_trips))


def hourly_counts_table(spark: SparkSession, path: str) -> JournaledTable:
    """Define the table of trips and minutes per hour and licence class, partitioned by month."""
    schema = schemas.make_schema(
        hour_start=TIME, license_class=TEXT, trips=LONG, trip_minutes=LONG, month=DATE
    )
    return JournaledTable(
        spark, path, schema, ["hour_start", "license_class"], ["month"]
    )


def follow_hourly_counts(
    fhv_trips: DataFrame, bases: DataFrame, table: JournaledTable, schedule: Schedule
) -> StreamingQuery:
    """Join incoming traditional for-hire trips to the base list and upsert their hourly totals."""
    counts = (
        classify_trips(fhv_trips, bases)
        .groupBy(hour_start("pickup_datetime").alias("hour_start"), "license_class")
        .agg(F.count("*").alias("trips"), F.sum("trip_minutes").alias("trip_minutes"))
        .withColumn("month", month_start("hour_start"))
    )
    return schedule.start(build_upsert_writer(counts, table))
