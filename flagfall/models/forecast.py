"""Forecast a month's hourly trip counts as a baseline for detecting gaps in delivered data."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.activity.sectors import create_sectors_df
from flagfall.functions.clock import hour_start, interval, midnight
from flagfall.months import month_of

_RECENT_WINDOW = timedelta(weeks=4)


def count_hourly_trips(
    sector_trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count trips per sector and hour in ``[start_date, end_date)``, zero-filling empty hours."""
    start = midnight(start_date)
    end = midnight(end_date)
    one_hour = interval(hours=1)
    pickup = F.col("pickup_time")
    zero_counts = create_sectors_df(sector_trips.sparkSession).select(
        "sector",
        F.explode(F.sequence(start, end - one_hour, one_hour)).alias("hour_start"),
        F.lit(0).alias("trips"),
    )
    return (
        sector_trips.where((pickup >= start) & (pickup < end))
        .select(
            "sector", hour_start(pickup).alias("hour_start"), F.lit(1).alias("trips")
        )
        .unionByName(zero_counts)
        .groupBy("sector", "hour_start")
        .agg(F.sum("trips").alias("actual_trips"))
    )


def forecast_month(
    sector_trips: DataFrame, month: date, training_months: int
) -> DataFrame:
    """Return actual and forecast trips per sector and hour of ``month``, trained on prior months.

    Weekly seasonality is the average of two estimates: the mean for each hour of the week, which is
    unbiased but noisy, and the product of hour-of-day and day-of-week effects, which is smooth. The
    level is adjusted halfway toward the mean of the last four weeks. The window functions run on
    one row per sector and calendar hour.
    """
    is_training = F.col("hour_start") < midnight(month)
    is_recent = is_training & (F.col("hour_start") >= midnight(month - _RECENT_WINDOW))

    def avg_trips(*partition_columns: str, condition: Column = is_training) -> Column:
        observed_trips = F.when(condition, F.col("actual_trips"))
        return F.avg(observed_trips).over(
            Window.partitionBy("sector", *partition_columns)
        )

    overall_avg = F.nullifzero("overall")
    seasonality = (
        avg_trips("weekday", "hour")
        + avg_trips("weekday") * avg_trips("hour") / overall_avg
    ) / 2
    level_factor = (1 + F.col("recent") / overall_avg) / 2
    return (
        count_hourly_trips(
            sector_trips, month_of(month, -training_months), month_of(month, 1)
        )
        .withColumns({"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")})
        .withColumns({"overall": avg_trips(), "recent": avg_trips(condition=is_recent)})
        .withColumn(
            "forecast_trips", F.coalesce(seasonality * level_factor, F.lit(0.0))
        )
        .where(~is_training)
        .select("sector", "hour_start", "actual_trips", "forecast_trips")
    )
