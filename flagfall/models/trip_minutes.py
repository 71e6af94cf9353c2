"""Estimate traditional FHV trip durations from the base, its license classes and the time of day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import count_minute_boundaries
from flagfall.functions.numbers import integer_divide
from flagfall.indicators.feeds import DURATION_LIMIT_MINUTES
from flagfall.operators.joins import lookup_join

MIN_TRIPS = 200

_BASE_COLUMN = "dispatching_base_num"
# Rollup hierarchy: each column subdivides the groups formed by the preceding columns.
_GROUP_COLUMNS = ("classes", "day_part", _BASE_COLUMN)
_HOURS_PER_DAY_PART = 6


def build_trip_features(fhv_trips: DataFrame, bases: DataFrame) -> DataFrame:
    """Return one feature row per trip with a pickup time and plausible or null ``minutes``."""
    license_classes = bases.groupBy(F.col("lic_no").alias(_BASE_COLUMN)).agg(
        F.concat_ws("+", F.sort_array(F.collect_set("lic_class"))).alias("classes")
    )
    minutes = F.col("minutes")
    trips = (
        fhv_trips.where(F.col("pickup_datetime").isNotNull())
        .withColumn(
            "minutes", count_minute_boundaries("pickup_datetime", "dropoff_datetime")
        )
        .where(F.coalesce(minutes.between(0, DURATION_LIMIT_MINUTES - 1), F.lit(True)))
        .select(
            _BASE_COLUMN,
            "pickup_datetime",
            minutes.cast("int"),
            integer_divide(F.hour("pickup_datetime"), _HOURS_PER_DAY_PART).alias(
                "day_part"
            ),
        )
    )
    return lookup_join(trips, license_classes, [_BASE_COLUMN], "left").fillna(
        {"classes": ""}
    )


def learn_medians(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Compute median minutes overall and per group with at least ``min_trips`` known durations.

    ``depth`` is the number of grouping columns at a row's rollup level. Medians minimize absolute
    error and are cheap to compute exactly, since ``minutes`` has only 360 possible values.
    """
    depth = sum(1 - F.grouping(name) for name in _GROUP_COLUMNS)
    return (
        trips.where(F.col("minutes").isNotNull())
        .groupBy(*_GROUP_COLUMNS, "minutes")
        .count()
        .rollup(*_GROUP_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.sum("count").alias("trips"),
            F.percentile("minutes", 0.5, F.col("count")).alias("median"),
        )
        .where((F.col("trips") >= min_trips) | (F.col("depth") == 0))
    )


def predict_minutes(trips: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``predicted_minutes``: the most specific group median available, defaulting to 0."""
    overall = medians.where(F.col("depth") == 0).first()
    trips = trips.withColumn(
        "predicted_minutes", F.lit(overall["median"] if overall else 0.0)
    )
    for depth in range(1, len(_GROUP_COLUMNS) + 1):
        join_keys = _GROUP_COLUMNS[:depth]
        group_medians = medians.where(F.col("depth") == depth).select(
            *join_keys, "median"
        )
        trips = (
            lookup_join(trips, group_medians, join_keys, "left")
            .withColumn("predicted_minutes", F.coalesce("median", "predicted_minutes"))
            .drop("median")
        )
    return trips
