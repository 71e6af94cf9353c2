"""A unified schema for the four trip feeds, and metrics that compare sectors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.fleets import FLEETS
from flagfall.functions.clock import day_of, interval_to_seconds, month_start
from flagfall.functions.numbers import nan_to_null
from flagfall.indicators.feeds import FHV_DRIVER, HV_DRIVER
from flagfall.operators.joins import union_by_name
from flagfall.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from flagfall.sources.dataset import Dataset

SECTORS = ("green", "high_volume", "traditional", "yellow")

SECTOR_TRIPS_SCHEMA = make_schema(
    sector=TEXT,
    driver=TEXT,
    vehicle=TEXT,
    pickup_time=TIME,
    trip_seconds=LONG,
    base=TEXT,
    route_id=TEXT,
    total_amount=DOUBLE,
)


def create_sectors_df(spark: SparkSession) -> DataFrame:
    """Return one row per sector, so reports can include sectors with no trips."""
    return spark.tvf.explode(F.lit(list(SECTORS))).toDF("sector")


def sector_trips(dataset: Dataset) -> DataFrame:
    """Union the four feeds into :data:`SECTOR_TRIPS_SCHEMA`, filling missing columns with null.

    Traditional trips have no metered duration, so it is derived as drop-off minus pickup. It is
    truncated to whole seconds in ``trip_seconds``; the extra ``exact_seconds`` column keeps the
    full precision.
    """
    taxi_dfs = [
        dataset.taxi_trips(fleet).select(
            F.lit(fleet.colour).alias("sector"),
            F.col("hack").alias("driver"),
            F.col(fleet.vehicle).alias("vehicle"),
            F.col("pudt").alias("pickup_time"),
            F.col("trip_time_secs").alias("trip_seconds"),
            nan_to_null("total_amount").alias("total_amount"),
        )
        for fleet in FLEETS
    ]
    common_cols = [
        F.col("license_plate").alias("vehicle"),
        F.col("pickup_datetime").alias("pickup_time"),
    ]
    duration = F.col("dropoff_datetime") - F.col("pickup_datetime")
    traditional_df = dataset.fhv_trips().select(
        F.lit("traditional").alias("sector"),
        F.col(FHV_DRIVER).alias("driver"),
        *common_cols,
        duration.cast("long").alias("trip_seconds"),
        interval_to_seconds(duration).cast("double").alias("exact_seconds"),
        F.col("dispatching_base_num").alias("base"),
    )
    high_volume_df = dataset.hv_trips().select(
        F.lit("high_volume").alias("sector"),
        F.col(HV_DRIVER).alias("driver"),
        *common_cols,
        F.col("trip_time").alias("trip_seconds"),
        "route_id",
    )
    return union_by_name([*taxi_dfs, traditional_df, high_volume_df]).select(
        *SECTOR_TRIPS_SCHEMA.names,
        F.coalesce("exact_seconds", "trip_seconds").alias("exact_seconds"),
    )


def filter_trips_with_driver(trips: DataFrame) -> DataFrame:
    """Keep sector trips with a non-null driver and pickup time."""
    return trips.where(F.col("driver").isNotNull() & F.col("pickup_time").isNotNull())


def compute_daily_indicators(trips: DataFrame) -> DataFrame:
    """Count daily trips, drivers and vehicles per sector, with a 7-day moving average of trips."""
    week_window = (
        Window.partitionBy("sector")
        .orderBy(F.unix_date("trip_day"))
        .rangeBetween(-6, 0)
    )
    return (
        filter_trips_with_driver(trips)
        .groupBy("sector", day_of("pickup_time").alias("trip_day"), "driver", "vehicle")
        .count()
        .groupBy("sector", "trip_day")
        .agg(
            F.sum("count").alias("trips"),
            F.count_distinct("driver").alias("drivers"),
            F.count_distinct("vehicle").alias("vehicles"),
        )
        .withColumn("week_mean_trips", F.sum("trips").over(week_window) / 7)
    )


def compute_sector_overlap(trips: DataFrame) -> DataFrame:
    """Count monthly drivers and trips for each combination of sectors, such as ``green+yellow``."""
    active_sectors = [
        F.when(F.bool_or(F.col("sector") == sector), sector)
        for sector in sorted(SECTORS)
    ]
    return (
        filter_trips_with_driver(trips)
        .groupBy(month_start("pickup_time").alias("metric_month"), "driver")
        .agg(
            F.concat_ws("+", *active_sectors).alias("sectors"),
            F.count("*").alias("trips"),
        )
        .groupBy("metric_month", "sectors")
        .agg(F.count("*").alias("drivers"), F.sum("trips").alias("trips"))
    )


def compute_retention_cohorts(trips: DataFrame) -> DataFrame:
    """Compute monthly driver retention per sector, with cohorts defined by first active month."""
    first_month = F.min("active_month").over(Window.partitionBy("sector", "driver"))
    # Every driver in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("drivers").over(Window.partitionBy("sector", "cohort_month"))
    return (
        filter_trips_with_driver(trips)
        .select("sector", "driver", month_start("pickup_time").alias("active_month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("sector", "cohort_month", "active_month")
        .agg(F.count("*").alias("drivers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("drivers") / F.col("cohort_size"))
    )
