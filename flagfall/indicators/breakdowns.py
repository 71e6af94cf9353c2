"""Aggregations of the for-hire trips and the report at grains other than month and class."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.bitsets import BitSet
from flagfall.functions.hour_keys import key_day, key_month, format_month_key
from flagfall.indicators.feeds import FHV_DRIVER, classify_trips
from flagfall.indicators.utilisation import per_entity, total_of
from flagfall.schemas import INDICATOR_KEY

# Cover the last two digits of any hour key or key day, including negative keys.
_HOURS = BitSet("hours", range(-99, 100))
_DAYS = BitSet("days", range(-99, 100))


def driver_days(counted_trips: DataFrame) -> DataFrame:
    """Aggregate by feed, class, driver and key day, enough to recompute the driver indicators."""
    group_cols = ["source", "license_class", "driver", "key_month", "key_day"]
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.min("first_pickup").alias("first_pickup"),
    ]
    return (
        _with_key_day(counted_trips)
        .groupBy(*group_cols, "vehicle")
        .agg(*agg_exprs, *_HOURS.collect(F.col("datetimeid") % 100))
        .groupBy(*group_cols)
        .agg(
            *agg_exprs,
            _HOURS.union_size().alias("active_hours"),
            F.count("vehicle").alias("plates"),
        )
    )


def compute_subtotals(counted_trips: DataFrame) -> DataFrame:
    """Compute trip and distinct counts by month and class, by month, by class, and overall.

    Distinct counts are not additive, so they cannot be summed from the report. Trips are
    pre-aggregated to one row per driver or vehicle, month and class, with active days in a bitset.
    Only that small result is rolled up: first across classes, taking the union of the days, and
    then across months, summing the day counts.
    """

    def explode_with_rollup_null(col_name: str) -> Column:
        return F.explode(F.array(col_name, F.lit(None)))

    all_months = F.isnull("key_month")
    all_classes = F.isnull("license_class")
    grain = (
        F.when(all_months & all_classes, "total")
        .when(all_months, "class")
        .when(all_classes, "month")
        .otherwise("month_class")
    )
    group_cols = ["key_month", "license_class", "kind", "entity"]
    trip_sum = F.sum("trips").alias("trips")
    entity_totals = (
        per_entity(_with_key_day(counted_trips))
        .groupBy(*group_cols)
        .agg(trip_sum, *_DAYS.collect(F.col("key_day") % 100))
        .repartition("kind", "entity")
        .withColumn("license_class", explode_with_rollup_null("license_class"))
        .groupBy(*group_cols)
        .agg(trip_sum, _DAYS.union_size().alias("days"))
        .withColumn("key_month", explode_with_rollup_null("key_month"))
        .groupBy(*group_cols)
        .agg(trip_sum, F.sum("days").alias("days"))
    )
    return entity_totals.groupBy(
        grain.alias("grain"),
        F.nvl2("key_month", format_month_key("key_month"), F.lit("ALL")).alias(
            "month_year"
        ),
        F.coalesce("license_class", F.lit("ALL")).alias("license_class"),
    ).agg(
        total_of("driver", F.col("trips")).alias("trips"),
        total_of("driver", F.lit(1)).alias("unique_drivers"),
        total_of("vehicle", F.lit(1)).alias("unique_vehicles"),
        total_of("driver", F.col("days")).alias("driver_days"),
    )


def compute_daily_shared_rates(counted_hv_trips: DataFrame) -> DataFrame:
    """Compute the fraction of app trips that were shared, and their driver count, per key day."""
    agg_exprs = [
        F.sum("trips").alias("trips"),
        F.sum("shared_trips").alias("shared_trips"),
    ]
    return (
        _with_key_day(counted_hv_trips)
        .groupBy("key_day", "driver")
        .agg(*agg_exprs)
        .groupBy("key_day")
        .agg(
            *agg_exprs,
            (F.sum("shared_trips") / F.sum("trips")).alias("shared_fraction"),
            F.count("*").alias("drivers"),
            F.count_if(F.col("shared_trips") > 0).alias("sharing_drivers"),
        )
    )


def rank_top_bases(fhv_trips: DataFrame, bases: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` bases by trip count per key month and class, with their market share.

    The ranking runs on one row per listed base, so it scales with the base list, not trip volume.
    """
    market_window = Window.partitionBy("key_month", "license_class")
    return (
        classify_trips(fhv_trips.where(F.col("datetimeid").isNotNull()), bases)
        .groupBy(
            key_month("datetimeid").alias("key_month"),
            "license_class",
            F.col("dispatching_base_num").alias("lic_no"),
        )
        .agg(F.count("*").alias("trips"), F.count_distinct(FHV_DRIVER).alias("drivers"))
        .select(
            "key_month",
            "license_class",
            F.row_number()
            .over(market_window.orderBy(F.desc("trips"), "lic_no"))
            .alias("place"),
            "lic_no",
            "trips",
            "drivers",
            (F.col("trips") / F.sum("trips").over(market_window)).alias("share"),
        )
        .where(F.col("place") <= top_n)
    )


def compute_trends(report: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth rates of trips and drivers per class."""
    year = F.substring("month_year", 1, 4)
    month = F.substring("month_year", 6, 2)
    month_window = Window.partitionBy("license_class").orderBy(
        year.cast("int") * 12 + month.cast("int")
    )

    def relative_change(col_name: str, lag_months: int) -> Column:
        current = F.col(col_name).cast("double")
        previous = F.max(current).over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide(current - previous, previous)

    return report.where(
        F.col("month_year").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")
    ).select(
        *INDICATOR_KEY,
        "trips_per_day",
        "unique_drivers",
        relative_change("trips_per_day", 1).alias("trips_mom"),
        relative_change("unique_drivers", 1).alias("drivers_mom"),
        relative_change("trips_per_day", 12).alias("trips_yoy"),
        relative_change("unique_drivers", 12).alias("drivers_yoy"),
    )


def _with_key_day(counted_trips: DataFrame) -> DataFrame:
    keyed_trips = counted_trips.where(F.col("datetimeid").isNotNull())
    return keyed_trips.withColumn("key_day", key_day("datetimeid"))
