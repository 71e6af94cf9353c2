"""Predefined data quality checks over a dataset directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.activity.sectors import sector_trips
from flagfall.audits import for_hire, identifiers, taxi
from flagfall.fleets import YELLOW, Fleet
from flagfall.indicators.feeds import Feeds
from flagfall.sources.dataset import Dataset, union_fleets


def overlapping_trips(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Find taxi trips that start during another in the same cab, causing negative cruise hours."""
    return taxi.find_overlapping_trips(Dataset(spark, sf_dir).taxi_trips(fleet), fleet)


def duplicate_trip_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much duplicate trips inflate monthly farebox and shift earnings."""
    trips = Dataset(spark, sf_dir).trips_by_fleet()
    impact = union_fleets(
        {fleet: taxi.compute_duplicate_impact(trips[fleet], fleet) for fleet in trips}
    )
    return impact.select("fleet", *impact.drop("fleet").columns)


def meter_consistency_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count trips per cab whose duration or total does not match their timestamps or charges."""
    return taxi.count_meter_inconsistencies(Dataset(spark, sf_dir).both_fleets())


def daily_file_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing daily files and trips delivered in another day's file."""
    return taxi.audit_file_completeness(Dataset(spark, sf_dir).both_fleets())


def forhire_filter_audit(
    spark: SparkSession, sf_dir: str, as_of: date = date(2024, 4, 15)
) -> DataFrame:
    """Count all for-hire rows by refresh filter outcome: kept, or the reason for rejection."""
    return for_hire.count_filter_outcomes(Feeds.of(Dataset(spark, sf_dir)), as_of)


def hour_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the hour keys in each delivery against trip pickup times."""
    return for_hire.validate_hour_keys(Feeds.of(Dataset(spark, sf_dir)))


def lookback_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize late-arriving for-hire trips, including those past the refresh lookback window."""
    return for_hire.summarize_late_arrivals(Feeds.of(Dataset(spark, sf_dir)))


def base_list_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report where joining to the base list drops or duplicates traditional trips."""
    dataset = Dataset(spark, sf_dir)
    return for_hire.audit_base_listings(dataset.fhv_trips(), dataset.bases())


def base_reporting_gaps(
    spark: SparkSession, sf_dir: str, min_days: int = 14
) -> DataFrame:
    """Find base reporting gaps of at least ``min_days`` days, a sign of a missing delivery."""
    return for_hire.find_reporting_gaps(Dataset(spark, sf_dir).fhv_trips(), min_days)


def identifier_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile missing, overlong and inconsistent identifiers affecting keys and distinct counts."""
    return identifiers.profile_identifiers(sector_trips(Dataset(spark, sf_dir)))


def frequent_driver_ids(
    spark: SparkSession, sf_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find default or shared licence numbers with an implausible share of a sector's trips."""
    return identifiers.find_frequent_drivers(
        sector_trips(Dataset(spark, sf_dir)), min_percent
    )
