"""Data quality checks for the two for-hire feeds and the base list."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import day_of, count_minute_boundaries
from flagfall.functions.hour_keys import (
    to_hour_key,
    in_key_months,
    is_valid_hour_key,
    key_day,
    key_month,
)
from flagfall.indicators.feeds import (
    FHV_DRIVER,
    HV_DRIVER,
    LOOKBACK_MONTHS,
    DURATION_LIMIT_MINUTES,
    DURATION_LIMIT_SECONDS,
    Feeds,
    is_reported_class,
    get_lookback_months,
    months_late,
)
from flagfall.operators.joins import lookup_join, union_by_name


def count_filter_outcomes(feeds: Feeds, as_of: date) -> DataFrame:
    """Count each feed's rows by refresh filter outcome: kept, or the reason for rejection."""

    def common_rejection_reason(driver_col: str) -> Column:
        return (
            F.when(F.col("datetimeid").isNull(), "no_hour_key")
            .when(
                ~in_key_months("datetimeid", get_lookback_months(as_of)),
                "outside_window",
            )
            .when(F.col(driver_col).isNull(), "no_driver")
        )

    def classify_duration(duration: Column, limit: int) -> Column:
        outcome = F.when(duration < limit, "kept").when(duration >= limit, "too_long")
        return outcome.otherwise("no_duration")

    base_rejection_reason = (
        F.when(F.col("dispatching_base_num").isNull(), "no_base")
        .when(F.col("is_reported").isNull(), "unknown_base")
        .when(~F.col("is_reported"), "excluded_class")
    )
    base_lookup = feeds.bases.groupBy(
        F.col("lic_no").alias("dispatching_base_num")
    ).agg(F.bool_or(is_reported_class()).alias("is_reported"))
    minutes = count_minute_boundaries("pickup_datetime", "dropoff_datetime")
    fhv_outcome = F.coalesce(
        common_rejection_reason(FHV_DRIVER),
        base_rejection_reason,
        classify_duration(minutes, DURATION_LIMIT_MINUTES),
    )
    hv_outcome = F.coalesce(
        common_rejection_reason(HV_DRIVER),
        classify_duration(F.col("trip_time"), DURATION_LIMIT_SECONDS),
    )
    fhv_trips = lookup_join(
        feeds.fhv_trips, base_lookup, ["dispatching_base_num"], "left"
    )
    return (
        _union_with_source(
            fhv_trips.withColumn("outcome", fhv_outcome),
            feeds.hv_trips.withColumn("outcome", hv_outcome),
        )
        .groupBy("source", "outcome")
        .agg(F.count("*").alias("trips"))
    )


def validate_hour_keys(feeds: Feeds) -> DataFrame:
    """Validate hour keys against pickup times, counting results per feed and received date."""
    key = F.col("datetimeid")
    expected_key = F.col("expected_key")
    status = (
        F.when(key.isNull(), "no_key")
        .when(~is_valid_hour_key(key), "invalid_key")
        .when(expected_key.isNull(), "no_pickup")
        .when(key_month(key) != key_month(expected_key), "other_month")
        .when(key_day(key) != key_day(expected_key), "other_day")
        .when(key != expected_key, "other_hour")
        .otherwise("match")
    )
    total_received = F.sum("trips").over(Window.partitionBy("source", "received_date"))
    return (
        _union_with_source(feeds.fhv_trips, feeds.hv_trips)
        .withColumn("expected_key", to_hour_key("pickup_datetime"))
        .groupBy("source", "received_date", status.alias("verdict"))
        .agg(F.count("*").alias("trips"))
        .withColumn("fraction", F.col("trips") / total_received)
    )


def summarize_late_arrivals(feeds: Feeds) -> DataFrame:
    """Count trips by feed, key month and months late, flagging those past the lookback window."""
    month_window = Window.partitionBy("source", "key_month")
    cumulative_trips = F.sum("trips").over(month_window.orderBy("months_late"))
    return (
        _union_with_source(feeds.fhv_trips, feeds.hv_trips)
        .where(F.col("datetimeid").isNotNull())
        .withColumn("key_month", key_month("datetimeid"))
        .groupBy("source", "key_month", months_late().alias("months_late"))
        .agg(F.count("*").alias("trips"))
        .withColumns(
            {
                "cumulative_fraction": cumulative_trips
                / F.sum("trips").over(month_window),
                "missed": F.col("months_late") > LOOKBACK_MONTHS,
            }
        )
    )


def audit_base_listings(fhv_trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Count listings and trips per base to show where joining them drops or duplicates trips."""
    base_records = union_by_name(
        [
            bases.select(
                F.col("lic_no").alias("base"), is_reported_class().alias("is_reported")
            ),
            fhv_trips.select(F.col("dispatching_base_num").alias("base")),
        ]
    )
    status = (
        F.when(F.col("listings") == 0, "unknown")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("reported_listings") == 0, "excluded")
        .when(F.col("trips") == 0, "unused")
        .otherwise("ok")
    )
    return (
        base_records.where(F.col("base").isNotNull())
        .groupBy("base")
        .agg(
            F.count("is_reported").alias("listings"),
            F.count_if("is_reported").alias("reported_listings"),
            F.count_if(F.col("is_reported").isNull()).alias("trips"),
        )
        .withColumn("joined_trips", F.col("trips") * F.col("reported_listings"))
        .withColumn("status", status)
    )


def find_reporting_gaps(fhv_trips: DataFrame, min_days: int) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no pickups between a base's active days."""
    base_col = "dispatching_base_num"
    next_active_day = F.lead("day").over(Window.partitionBy(base_col).orderBy("day"))
    return (
        fhv_trips.where(
            F.col(base_col).isNotNull() & F.col("pickup_datetime").isNotNull()
        )
        .select(base_col, day_of("pickup_datetime").alias("day"))
        .distinct()
        .select(
            base_col,
            F.date_add("day", 1).alias("first_silent_day"),
            F.date_sub(next_active_day, 1).alias("last_silent_day"),
        )
        .withColumn(
            "silent_days", F.datediff("last_silent_day", "first_silent_day") + 1
        )
        .where(F.col("silent_days") >= min_days)
    )


def _union_with_source(fhv_trips: DataFrame, hv_trips: DataFrame) -> DataFrame:
    sources = {"fhv": fhv_trips, "hv": hv_trips}
    return union_by_name(
        trips.withColumn("source", F.lit(source)) for source, trips in sources.items()
    )
