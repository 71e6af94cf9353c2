"""Predict the probability that an app driver has no trips in the next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.bitsets import BitSet
from flagfall.functions.clock import day_of, month_start
from flagfall.indicators.feeds import HV_DRIVER
from flagfall.workspace import checkpoint

_DAYS = BitSet("days", range(1, 32))
_FEATURES = ("idle_days", "log_active_days", "log_trips", "log_missed_days")


def build_driver_month_features(hv_trips: DataFrame) -> DataFrame:
    """Return one row per driver and active month with month-end features and a ``stopped`` label.

    Idle days are the days since the last pickup. Missed days are idle days multiplied by the
    driver's share of active days up to that pickup. Only ``stopped`` uses data from the next month.
    """
    month = F.col("month")
    next_active_month = F.lead(month).over(Window.partitionBy(HV_DRIVER).orderBy(month))
    idle_days = F.datediff(F.last_day(month), day_of("last_pickup"))
    active_day_rate = _DAYS.size() / F.dayofmonth("last_pickup")
    return (
        hv_trips.where(
            F.col(HV_DRIVER).isNotNull() & F.col("pickup_datetime").isNotNull()
        )
        .groupBy(HV_DRIVER, month_start("pickup_datetime").alias("month"))
        .agg(
            F.count("*").alias("trips"),
            F.max("pickup_datetime").alias("last_pickup"),
            *_DAYS.collect(F.dayofmonth("pickup_datetime")),
        )
        .withColumns(
            {
                "idle_days": idle_days,
                "log_active_days": F.log2(_DAYS.size()),
                "log_trips": F.rint(F.log2("trips")),
                "log_missed_days": F.log2(1 + idle_days * active_day_rate),
                "stopped": ~next_active_month.eqNullSafe(F.add_months(month, 1)),
            }
        )
    )


def train(driver_months: DataFrame, scoring_month: date, model_path: str) -> None:
    """Fit and save a logistic regression on months whose label is known when ``scoring_month`` ends.

    The features have low cardinality, so drivers are aggregated into weighted rows and the cost of
    each iteration does not grow with the driver count. One pseudo-observation per class acts as a
    prior, so the fit is always defined.
    """
    weighted_df = (
        driver_months.where(F.col("month") < scoring_month)
        .groupBy(*(F.col(name).cast("double") for name in ("stopped", *_FEATURES)))
        .count()
    )
    prior = driver_months.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("stopped"), *(F.lit(0.0) for _ in _FEATURES), F.lit(1)
    )
    train_df = checkpoint(
        _with_feature_vector(
            weighted_df.sortWithinPartitions(weighted_df.columns).union(prior)
        )
    )
    estimator = LogisticRegression(labelCol="stopped", weightCol="count", regParam=0.01)
    estimator.fit(train_df).save(model_path)


def score(driver_months: DataFrame, model_path: str) -> DataFrame:
    """Add a ``stop_probability`` column using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _with_feature_vector(driver_months)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*driver_months.columns, probability.alias("stop_probability"))


def _with_feature_vector(df: DataFrame) -> DataFrame:
    feature_array = F.array(*(F.col(name).cast("double") for name in _FEATURES))
    return df.withColumn("features", array_to_vector(feature_array))
