"""Entry points that run each model on a dataset. Models are saved under ``spark.checkpoint.dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.activity.sectors import sector_trips
from flagfall.fleets import DEFAULT_HACK, YELLOW, Fleet
from flagfall.functions.clock import interval_to_hours, midnight
from flagfall.functions.numbers import finite_or_zero
from flagfall.indicators.feeds import HV_DRIVER
from flagfall.models import (
    attrition,
    forecast,
    outliers,
    rest_threshold,
    shift_earnings,
    shift_patterns,
    trip_minutes,
)
from flagfall.shifts.breaks import compute_idle_gaps
from flagfall.shifts.building import (
    build_driver_shifts,
    build_fleet_shifts,
    filter_plausible_shifts,
    shift_length,
)
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import Table
from flagfall.workspace import checkpoint, materialize, new_temp_path


def learn_rest_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each fleet's rest threshold by clustering gaps into short waits and long breaks."""
    return rest_threshold.learn_thresholds(
        compute_idle_gaps(Dataset(spark, sf_dir).both_fleets())
    )


def shift_pattern_clusters(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Cluster shifts by start hour and duration, giving finer groups than the AM/PM split."""
    shifts = filter_plausible_shifts(
        build_driver_shifts(Dataset(spark, sf_dir).taxi_trips(fleet), fleet)
    )
    shifts = checkpoint(shifts.select("first_trip_id", "start_hour", "total_hours"))
    patterns_table = Table(
        spark, new_temp_path(spark, "patterns"), shift_patterns.PATTERN_SCHEMA
    )
    patterns_table.overwrite(shift_patterns.learn_patterns(shifts))
    return shift_patterns.assign_patterns(shifts, patterns_table.read())


def shift_earnings_model(
    spark: SparkSession,
    sf_dir: str,
    fleet: Fleet = YELLOW,
    cutoff: date = date(2024, 5, 1),
) -> DataFrame:
    """Train on shifts before ``cutoff`` and return actual and predicted fares for the rest."""
    trips = (
        Dataset(spark, sf_dir).taxi_trips(fleet).where(F.col("hack") != DEFAULT_HACK)
    )
    shifts = filter_plausible_shifts(
        build_driver_shifts(trips, fleet, fare=finite_or_zero("fare"))
    )
    shifts = checkpoint(
        shifts.select(
            "first_trip_id", "shift_start_time", "start_hour", "total_hours", "fare"
        )
    )
    is_training = F.col("shift_start_time") < midnight(cutoff)
    model_path = new_temp_path(spark, "earnings")
    shift_earnings.train(shifts.where(is_training), model_path)
    predictions = shift_earnings.predict(shifts.where(~is_training), model_path)
    return predictions.select("first_trip_id", "fare", "predicted_fare")


def missing_dropoff_imputation(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict minutes for trips without a drop-off and, for validation, those from ``cutoff`` on."""
    dataset = Dataset(spark, sf_dir)
    trips = trip_minutes.build_trip_features(dataset.fhv_trips(), dataset.bases())
    is_training = F.col("pickup_datetime") < midnight(cutoff)
    medians = materialize(trip_minutes.learn_medians(trips.where(is_training)))
    trips_to_predict = trips.where(F.col("minutes").isNull() | ~is_training)
    return trip_minutes.predict_minutes(trips_to_predict, medians).select(
        "dispatching_base_num", "pickup_datetime", "minutes", "predicted_minutes"
    )


def driver_attrition_model(
    spark: SparkSession, sf_dir: str, month: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the attrition probability and outcome for each app driver active in ``month``."""
    driver_months = checkpoint(
        attrition.build_driver_month_features(Dataset(spark, sf_dir).hv_trips())
    )
    model_path = new_temp_path(spark, "attrition")
    attrition.train(driver_months, month, model_path)
    return attrition.score(
        driver_months.where(F.col("month") == month), model_path
    ).select(
        HV_DRIVER,
        F.col("trips").alias(f"{month:%B}_trips".lower()),
        "stopped",
        "stop_probability",
    )


def hourly_trip_forecast(
    spark: SparkSession,
    sf_dir: str,
    month: date = date(2024, 5, 1),
    training_months: int = 5,
) -> DataFrame:
    """Return forecast and actual hourly trips per sector, for data completeness checks."""
    return forecast.forecast_month(
        sector_trips(Dataset(spark, sf_dir)), month, training_months
    )


def unusual_shift_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the shifts of both fleets by an outlier score based on hours, distance and earnings."""
    metrics = {name: finite_or_zero(name) for name in ("distance", "fare", "tip")}
    shifts = build_fleet_shifts(
        Dataset(spark, sf_dir).trips_by_fleet(), **metrics
    ).select(
        "fleet",
        "first_trip_id",
        "hack",
        "vehicle",
        "shift_start_time",
        interval_to_hours(shift_length()).alias("total_hours"),
        "trips",
        "trip_seconds",
        *metrics,
    )
    return outliers.score_shifts(shifts)
