"""Predict a shift's total fare from its start hour, weekday and duration."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.workspace import checkpoint

_OUTLIER_QUANTILES = [0.01, 0.99]
_HOUR_HARMONICS = (1, 2)


def train(shifts: DataFrame, model_path: str) -> None:
    """Fit and save a linear model: an intercept plus an hourly rate by start hour and weekday.

    Some fares are 100 times too large, so the totals are winsorized before fitting. One all-zero
    pseudo-observation acts as a prior, so the fit is defined even without training data.
    """
    features = _feature_columns()
    examples = checkpoint(shifts.select(F.array(*features).alias("features"), "fare"))
    lower, upper = examples.approxQuantile("fare", _OUTLIER_QUANTILES, 0.001) or (
        0.0,
        0.0,
    )
    prior = shifts.sparkSession.range(1).select(
        F.lit([0.0] * len(features)), F.lit(0.0)
    )
    train_df = examples.union(prior).select(
        array_to_vector(F.col("features")).alias("features"),
        F.least(F.greatest("fare", F.lit(lower)), F.lit(upper)).alias("label"),
    )
    LinearRegression(solver="normal", regParam=0.5).fit(train_df).save(model_path)


def predict(shifts: DataFrame, model_path: str) -> DataFrame:
    """Add a ``predicted_fare`` column using the saved model."""
    model = LinearRegressionModel.load(model_path).setPredictionCol("predicted_fare")
    features_df = shifts.withColumn(
        "features", array_to_vector(F.array(*_feature_columns()))
    )
    return model.transform(features_df).drop("features")


def _feature_columns() -> list[Column]:
    angle = F.col("start_hour") * math.radians(15)
    fourier_terms = [
        fn(angle * harmonic) for harmonic in _HOUR_HARMONICS for fn in (F.sin, F.cos)
    ]
    weekday_dummies = [
        (F.weekday("shift_start_time") == day).cast("double") for day in range(1, 7)
    ]
    return [
        F.col("total_hours") * term for term in (1.0, *fourier_terms, *weekday_dummies)
    ]
