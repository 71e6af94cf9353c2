"""Find typical shift patterns by k-means clustering on start hour and duration."""

import logging
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.schemas import DOUBLE, INT, LONG, make_schema

log = logging.getLogger(__name__)

_FEATURES = ("hour_sine", "hour_cosine", "scaled_length")
PATTERN_SCHEMA = make_schema(
    cluster_id=INT, shifts=LONG, **dict.fromkeys(_FEATURES, DOUBLE)
)

_LONG_SHIFT_MINUTES = 8 * 60
_MAX_ITERATIONS = 300


def learn_patterns(shifts: DataFrame) -> DataFrame:
    """Fit up to four centroids to shifts with a ``start_hour`` and ``total_hours`` from 0 to 24.

    A single pass aggregates any number of shifts into at most 24 x 1441 bins of start hour and
    duration in minutes, and weighted k-means then runs on the bins. Clusters are initialized by
    splitting at noon and at eight hours, so the fit is never worse than those fixed labels. MLlib
    does not support this initialization.
    """
    bins = (
        shifts.groupBy(
            "start_hour", F.floor(F.col("total_hours") * 60).alias("minutes")
        )
        .agg(F.count("*"), *map(F.avg, _feature_columns()))
        .collect()
    )
    matrix = np.array(sorted(bins), dtype=float).reshape(-1, 3 + len(_FEATURES))
    hours = matrix[:, 0]
    minutes = matrix[:, 1]
    weights = matrix[:, 2]
    points = matrix[:, 3:]
    initial_labels = 2 * (hours >= 12) + (minutes >= _LONG_SHIFT_MINUTES)
    centroids = _weighted_k_means(points, weights, initial_labels) if bins else []
    return shifts.sparkSession.createDataFrame(centroids, PATTERN_SCHEMA)


def assign_patterns(shifts: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the nearest centroid's ``cluster_id``. ``centroids`` must be small enough to collect."""

    def build_candidate(centroid: dict) -> Column:
        diffs = [
            value - centroid[name] for name, value in zip(_FEATURES, _feature_columns())
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        return F.struct(
            squared_distance.alias("distance"),
            F.lit(centroid["cluster_id"]).alias("id"),
        )

    candidates = [
        build_candidate(centroid.asDict()) for centroid in centroids.collect()
    ]
    nearest_id = F.array_min(F.array(*candidates))["id"] if candidates else F.lit(None)
    return shifts.withColumn("cluster_id", nearest_id.cast("int"))


def _feature_columns() -> list[Column]:
    """Encode the hour cyclically, so 23:00 is near 00:00, and scale duration to six-hour units."""
    angle = F.col("start_hour") * math.radians(15)
    return [F.sin(angle), F.cos(angle), F.col("total_hours") / 6]


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> list[tuple]:
    for _ in range(_MAX_ITERATIONS):
        masks = [labels == label for label in np.unique(labels)]
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
        new_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if (new_labels == labels).all():
            break
        labels = new_labels
    else:
        log.warning(
            "The shift patterns had not settled after %d steps", _MAX_ITERATIONS
        )
    return [
        (i, int(weights[m].sum()), *centroids[i].tolist()) for i, m in enumerate(masks)
    ]
