"""Predefined driver activity queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.activity import app_work, estimates, sectors, taxi_drivers
from flagfall.fleets import YELLOW, Fleet
from flagfall.indicators.feeds import counted_hv_trips
from flagfall.shifts.building import REST_HOURS, build_driver_shifts
from flagfall.sources.dataset import Dataset
from flagfall.sources.tables import Table
from flagfall.workspace import new_temp_path


def daily_sector_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily trips, drivers and vehicles per sector, with a 7-day moving average of trips."""
    return sectors.compute_daily_indicators(
        sectors.sector_trips(Dataset(spark, sf_dir))
    )


def driver_sector_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the drivers active in each combination of sectors, per month."""
    return sectors.compute_sector_overlap(sectors.sector_trips(Dataset(spark, sf_dir)))


def driver_retention_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new drivers, by sector."""
    return sectors.compute_retention_cohorts(
        sectors.sector_trips(Dataset(spark, sf_dir))
    )


def hv_driver_shifts(
    spark: SparkSession, sf_dir: str, rest_hours: float = REST_HOURS
) -> DataFrame:
    """Build app driver shifts using the taxi rule, so working time is comparable across sectors."""
    return app_work.build_app_shifts(Dataset(spark, sf_dir).hv_trips(), rest_hours)


def driven_vs_clock_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare reported clock hours with the time app drivers actually carry passengers."""
    return app_work.occupied_hours(Dataset(spark, sf_dir).hv_trips())


def shared_route_occupancy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips for each shared route."""
    return app_work.compute_route_occupancy(Dataset(spark, sf_dir).hv_trips())


def plate_forward_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return app trips with a null plate, which vehicle counts omit, with the last known plate."""
    return app_work.forward_fill_plates(Dataset(spark, sf_dir).hv_trips())


def app_trips_in_taxi_shifts(
    spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW
) -> DataFrame:
    """Find taxi shifts whose cruise hours are overstated because the driver also took app trips."""
    dataset = Dataset(spark, sf_dir)
    return app_work.count_app_trips_in_shifts(
        build_driver_shifts(dataset.taxi_trips(fleet), fleet), dataset.hv_trips()
    )


def approx_monthly_utilisation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct counts behind the app indicators, for use between exact refreshes."""
    return estimates.estimate_utilisation(
        counted_hv_trips(Dataset(spark, sf_dir).hv_trips())
    )


def approx_rolling_drivers(
    spark: SparkSession, sf_dir: str, days: int = 30
) -> DataFrame:
    """Estimate rolling distinct for-hire drivers and vehicles per day from persisted sketches."""
    trips = sectors.filter_trips_with_driver(
        sectors.sector_trips(Dataset(spark, sf_dir))
    )
    for_hire_trips = trips.where(F.col("sector").isin("traditional", "high_volume"))
    sketch_table = Table(
        spark, new_temp_path(spark, "sketches"), estimates.DAILY_SKETCHES_SCHEMA
    )
    sketch_table.overwrite(estimates.build_daily_sketches(for_hire_trips))
    return estimates.estimate_rolling_counts(sketch_table.read(), days)


def approx_trip_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per sector and month."""
    return estimates.estimate_duration_quantiles(
        sectors.sector_trips(Dataset(spark, sf_dir))
    )


def survey_driver_sample(
    spark: SparkSession, sf_dir: str, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible survey sample of each fleet's occasional and regular drivers.

    Selects one in ``sampling_interval`` drivers at random from each stratum (10% by default).
    """
    return taxi_drivers.sample_drivers(
        Dataset(spark, sf_dir).both_fleets(), sampling_interval, seed
    )


def lease_pools(spark: SparkSession, sf_dir: str, fleet: Fleet = YELLOW) -> DataFrame:
    """Find pools of drivers and cabs connected through shared vehicles."""
    return taxi_drivers.find_lease_pools(
        Dataset(spark, sf_dir).taxi_trips(fleet), fleet
    )
