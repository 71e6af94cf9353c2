"""Predefined indicator queries over a dataset directory."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.indicators import breakdowns, feeds
from flagfall.sources.dataset import Dataset
from flagfall.workspace import checkpoint

log = logging.getLogger(__name__)


def fhv_trips_classified(
    spark: SparkSession, sf_dir: str, as_of: date = date(2024, 4, 15)
) -> DataFrame:
    """Return the traditional trips a refresh counts, with licence class and duration in minutes."""
    dataset = Dataset(spark, sf_dir)
    key_range = feeds.get_lookback_key_range(as_of)
    trips = dataset.fhv_trips().where(
        F.col("datetimeid").between(key_range[0], key_range[-1])
    )
    return feeds.classify_trips(trips, dataset.bases()).select(
        "datetimeid",
        "dispatching_base_num",
        feeds.FHV_DRIVER,
        "license_plate",
        "pickup_datetime",
        "license_class",
        "trip_minutes",
    )


def indicator_subtotals(
    spark: SparkSession, sf_dir: str, as_of: date = date(2024, 4, 15)
) -> DataFrame:
    """Roll up distinct driver and vehicle counts by class and month over the lookback window."""
    return breakdowns.compute_subtotals(_load_lookback_trips(spark, sf_dir, as_of))


def indicator_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year growth rates of trips and drivers per class."""
    return breakdowns.compute_trends(Dataset(spark, sf_dir).indicator_history())


def base_market_share(spark: SparkSession, sf_dir: str, places: int = 10) -> DataFrame:
    """Return the top bases by trip count per month and licence class, with their market share."""
    dataset = Dataset(spark, sf_dir)
    return breakdowns.rank_top_bases(dataset.fhv_trips(), dataset.bases(), places)


def shared_trip_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fraction of app trips that were shared, and their driver count, per day."""
    return breakdowns.compute_daily_shared_rates(
        feeds.counted_hv_trips(Dataset(spark, sf_dir).hv_trips())
    )


def _load_lookback_trips(spark: SparkSession, sf_dir: str, as_of: date) -> DataFrame:
    return feeds.Feeds.of(Dataset(spark, sf_dir)).in_lookback(as_of).counted_trips()
