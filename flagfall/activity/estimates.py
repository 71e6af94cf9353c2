"""Fast approximate metrics from mergeable sketches, whose size does not grow with trip count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import day_of, month_start
from flagfall.functions.hour_keys import key_day
from flagfall.schemas import BINARY, DATE, LONG, make_schema
from flagfall.shifts.cleaning import MAX_TRIP_SECONDS

# 2**14 HyperLogLog registers take 16 KB at most and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

DAILY_SKETCHES_SCHEMA = make_schema(
    trip_day=DATE, trips=LONG, drivers=BINARY, vehicles=BINARY
)


def estimate_utilisation(counted_trips: DataFrame) -> DataFrame:
    """Estimate the six distinct-count indicators per key month, alongside the exact trip count."""
    periods = {
        "s": [],
        "_days": [key_day("datetimeid")],
        "_hours": [F.col("datetimeid")],
    }
    estimates = [
        F.hll_sketch_estimate(_hll_sketch(entity, *period_cols)).alias(entity + suffix)
        for entity in ("driver", "vehicle")
        for suffix, period_cols in periods.items()
    ]
    trips_with_hour_key = counted_trips.where(F.col("datetimeid").isNotNull())
    return trips_with_hour_key.groupBy("key_month").agg(
        F.sum("trips").alias("trips"), *estimates
    )


def build_daily_sketches(trips_with_driver: DataFrame) -> DataFrame:
    """Build driver and vehicle HLL sketches per pickup day, alongside the exact trip count."""
    return trips_with_driver.groupBy(day_of("pickup_time").alias("trip_day")).agg(
        F.count("*").alias("trips"),
        _hll_sketch("driver").alias("drivers"),
        _hll_sketch("vehicle").alias("vehicles"),
    )


def estimate_rolling_counts(sketches: DataFrame, days: int) -> DataFrame:
    """Estimate distinct drivers and vehicles over the ``days`` days ending on each sketch date."""
    current_day_trips = F.sum(F.when(F.col("age") == 0, F.col("trips")))
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("trip_day", "age").alias("trip_day"))
        .agg(
            current_day_trips.alias("trips"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_{days}d")
                for name in ("drivers", "vehicles")
            ),
        )
        .where(F.col("trips").isNotNull())
    )


def estimate_duration_quantiles(sector_trips: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trip duration in seconds per sector and month."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "exact_seconds",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    is_valid_duration = F.col("exact_seconds").between(0, MAX_TRIP_SECONDS)
    return (
        sector_trips.where(F.col("pickup_time").isNotNull() & is_valid_duration)
        .groupBy("sector", month_start("pickup_time").alias("metric_month"))
        .agg(
            F.count("*").alias("trips"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _hll_sketch(entity: str, *period_cols: Column) -> Column:
    """Build an HLL sketch of ``entity``, optionally combined with ``period_cols``.

    Hashing first supports composite keys and counts empty strings, which the sketch would skip.
    """
    hashed_key = F.when(F.col(entity).isNotNull(), F.xxhash64(entity, *period_cols))
    return F.hll_sketch_agg(hashed_key, _HLL_LG_CONFIG_K)
