"""Validate models against brute-force references or held-out months."""

import math
from statistics import geometric_mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagfall.activity.sectors import sector_trips
from flagfall.activity.sql import SECTOR_TRIPS
from flagfall.indicators.sql import TRIP_MINUTES
from flagfall.models import attrition, forecast, queries, rest_threshold
from flagfall.shifts.breaks import compute_idle_gaps
from flagfall.shifts.sql import IDLE_GAPS, SHIFTS
from flagfall.sources.dataset import Dataset
from tests.compare import assert_rows_equal, query_duckdb
from tests.support import APRIL, MAY, taxi_trip, write_dataset


@pytest.fixture(params=["small_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def split_by_brute_force(folder, max_iterations):
    for fleet, gaps in query_duckdb(
        folder, f"SELECT fleet, list(gap) FROM {IDLE_GAPS} GROUP BY 1"
    ):
        hours = np.array([gap / 3600 for gap in gaps if gap > 0])
        threshold = 4.0
        for _ in range(max_iterations):
            groups = hours[hours < threshold], hours[hours >= threshold]
            if all(map(len, groups)):
                threshold = math.sqrt(math.prod(map(geometric_mean, groups)))
        yield fleet, threshold, int((hours < threshold).sum()), int(
            (hours >= threshold).sum()
        )


def test_rest_thresholds_match_brute_force(spark, data):
    assert_rows_equal(
        queries.learn_rest_threshold(spark, data), split_by_brute_force(data, 100)
    )


def test_split_counts_match_threshold_at_iteration_limit(spark, small_data):
    gaps_df = compute_idle_gaps(Dataset(spark, small_data).both_fleets())
    assert_rows_equal(
        rest_threshold.learn_thresholds(gaps_df, 1), split_by_brute_force(small_data, 1)
    )


def test_threshold_is_unchanged_without_long_breaks(spark, tmp_path):
    trips = [taxi_trip("2024-01-05 08:00"), taxi_trip("2024-01-05 09:00")]
    thresholds_df = queries.learn_rest_threshold(
        spark, write_dataset(tmp_path, med_trips=trips)
    )
    assert_rows_equal(thresholds_df, [("med", 4.0, 1, 0)])


def test_shift_clusters_converge_and_beat_fixed_label_baseline(spark, data):
    clustered_df = queries.shift_pattern_clusters(spark, data)
    valid_shifts_sql = (
        f"SELECT first_trip_id, hour(shift_start_time), hours FROM {SHIFTS}"
    )
    valid_shifts_sql += " WHERE hours BETWEEN 0 AND 24"
    assert_rows_equal(
        clustered_df.drop("cluster_id"), query_duckdb(data, valid_shifts_sql)
    )

    _, hour, duration, cluster_ids = np.array(clustered_df.collect()).T
    points = np.c_[
        np.sin(np.radians(15 * hour)), np.cos(np.radians(15 * hour)), duration / 6
    ]

    def compute_centroid_distances(labels):
        unique_labels, labels = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in range(len(unique_labels))]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), labels], distances.min(axis=1)

    assigned_dist, nearest_dist = compute_centroid_distances(cluster_ids)
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert (assigned_dist == nearest_dist).mean() >= 0.97
    assert (
        assigned_dist.sum()
        <= compute_centroid_distances(2 * (hour >= 12) + (duration >= 8))[0].sum()
    )


def test_predicted_fares_beat_median_baseline_on_holdout(spark, small_data):
    shifts_sql = f"FROM {SHIFTS} WHERE hours BETWEEN 0 AND 24 AND hack <> '00000000' AND start_month"
    predictions_df = queries.shift_earnings_model(spark, small_data)
    holdout_rows = query_duckdb(
        small_data, f"SELECT first_trip_id, fare {shifts_sql} >= '{MAY}'"
    )
    assert_rows_equal(predictions_df.drop("predicted_fare"), holdout_rows)
    [(median,)] = query_duckdb(
        small_data, f"SELECT median(fare) {shifts_sql} < '{MAY}'"
    )
    _, actual, predicted = np.array(predictions_df.collect()).T
    assert np.median(abs(actual - predicted)) <= 0.85 * np.median(abs(actual - median))


def test_imputation_returns_one_row_per_eligible_trip(spark, awkward_data):
    imputed_rows = queries.missing_dropoff_imputation(spark, awkward_data).collect()
    expected_sql = f"""
        SELECT dispatching_base_num, pickup_datetime, {TRIP_MINUTES} AS minutes FROM fhv_trips
        WHERE pickup_datetime IS NOT NULL
            AND (minutes IS NULL OR minutes BETWEEN 0 AND 359 AND pickup_datetime >= '{MAY}')
    """
    assert_rows_equal(
        [row[:3] for row in imputed_rows], query_duckdb(awkward_data, expected_sql)
    )
    assert all(0 <= row.predicted_minutes <= 359 for row in imputed_rows)


def test_imputed_minutes_beat_median_baseline_on_holdout(spark, small_data):
    holdout_df = queries.missing_dropoff_imputation(spark, small_data).where(
        "minutes IS NOT NULL"
    )
    train_filter = f"pickup_datetime < '{MAY}' AND {TRIP_MINUTES} BETWEEN 0 AND 359"
    [(median,)] = query_duckdb(
        small_data, f"SELECT median({TRIP_MINUTES}) FROM fhv_trips WHERE {train_filter}"
    )
    actual, predicted = np.array(
        holdout_df.select("minutes", "predicted_minutes").collect()
    ).T
    assert abs(actual - predicted).mean() < abs(actual - median).mean()


def test_churned_drivers_have_higher_attrition_scores(spark, large_data):
    scored_df = queries.driver_attrition_model(spark, large_data)
    outcomes_sql = f"""
        SELECT tlc_driver_license_num AS driver,
            count(*) FILTER (date_trunc('month', pickup_datetime) = '{APRIL}') AS trips,
            count(*) FILTER (date_trunc('month', pickup_datetime) = '{MAY}') = 0
        FROM hv_trips WHERE driver IS NOT NULL GROUP BY driver HAVING trips > 0
    """
    assert_rows_equal(
        scored_df.drop("stop_probability"), query_duckdb(large_data, outcomes_sql)
    )
    stopped, score = np.array(
        scored_df.select("stopped", "stop_probability").collect()
    ).T
    concordance = np.sign(score[stopped == 1][:, None] - score[stopped == 0]) / 2 + 0.5
    assert concordance.mean() >= 0.7
    assert ((score >= 0) & (score <= 1)).all()


def compute_attrition_scores(train_df, features_df, model_path):
    attrition.train(train_df, APRIL, str(model_path))
    scored_df = attrition.score(
        features_df.where(F.col("month") == APRIL), str(model_path)
    )
    return sorted(
        scored_df.select("tlc_driver_license_num", "stop_probability").collect()
    )


def test_attrition_scores_do_not_leak_future_trips(spark, small_data, tmp_path):
    trips_df = Dataset(spark, small_data).hv_trips()
    all_features_df = attrition.build_driver_month_features(trips_df)
    past_features_df = attrition.build_driver_month_features(
        trips_df.where(f"pickup_datetime < '{MAY}'")
    )
    assert_rows_equal(
        compute_attrition_scores(
            all_features_df, all_features_df, tmp_path / "everything"
        ),
        compute_attrition_scores(
            past_features_df, past_features_df, tmp_path / "earlier"
        ),
    )


def test_attrition_fit_is_stable_with_1000x_training_data(spark, large_data, tmp_path):
    features_df = attrition.build_driver_month_features(
        Dataset(spark, large_data).hv_trips()
    )
    replicated_df = features_df.withColumn(
        "twin", F.explode(F.sequence(F.lit(1), F.lit(1000)))
    )
    baseline = dict(
        compute_attrition_scores(features_df, features_df, tmp_path / "few")
    )
    assert dict(
        compute_attrition_scores(replicated_df, features_df, tmp_path / "many")
    ) == pytest.approx(baseline, abs=0.05)


def test_forecast_beats_mean_baseline_without_leakage(spark, large_data):
    forecasts = queries.hourly_trip_forecast(spark, large_data).collect()
    means_sql = f"""
        SELECT sector, count(*) / (152 * 24) FROM {SECTOR_TRIPS}
        WHERE pickup_time >= '2023-12-01' AND pickup_time < '{MAY}' GROUP BY sector
    """
    for sector, mean in query_duckdb(large_data, means_sql):
        actual, predicted = np.array(
            [row[2:] for row in forecasts if row.sector == sector]
        ).T
        assert len(actual) == 744 and (predicted >= 0).all()
        assert ((actual - predicted) ** 2).sum() <= 0.9 * ((actual - mean) ** 2).sum()

    history_df = sector_trips(Dataset(spark, large_data)).where(
        f"pickup_time < '{MAY}'"
    )
    history_only_forecast_df = forecast.forecast_month(history_df, MAY, 5)
    assert_rows_equal(
        history_only_forecast_df,
        [(*row[:2], 0, row.forecast_trips) for row in forecasts],
    )


def test_injected_anomalies_rank_first(spark, tmp_path):
    def make_trip(hack, offset=0.0, **overrides):
        defaults = {
            "fare": 20 + offset,
            "tip": 3 + offset / 4,
            "distance": 4 - offset / 8,
        }
        return taxi_trip(
            "2024-01-05 08:00", 20 + offset, hack=hack, **defaults | overrides
        )

    trips = [make_trip(f"usual {n}", n / 10 - 3) for n in range(60)]
    trips += [
        make_trip("fare", fare=2000.0),
        make_trip("tip", tip=300.0),
        make_trip("no end", dodt=None),
    ]
    scores_df = queries.unusual_shift_scores(
        spark, write_dataset(tmp_path, med_trips=trips)
    )
    ranked_rows = scores_df.orderBy("score_rank").collect()
    assert [row.score_rank for row in ranked_rows] == list(range(1, len(trips) + 1))
    assert {row.hack for row in ranked_rows[:2]} == {"fare", "tip"}
    assert all(
        row.main_reason.startswith(f"high_{row.hack}") for row in ranked_rows[:2]
    )


@pytest.mark.parametrize("folder", ["awkward_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.shift_pattern_clusters, "cluster_id"),
        (queries.shift_earnings_model, "predicted_fare"),
        (queries.missing_dropoff_imputation, "predicted_minutes"),
        (queries.driver_attrition_model, "stop_probability"),
        (queries.hourly_trip_forecast, "forecast_trips"),
        (queries.unusual_shift_scores, "score"),
    ],
)
def test_predictions_are_finite_on_edge_case_or_empty_data(
    spark, request, folder, query, column
):
    predictions = query(spark, request.getfixturevalue(folder)).collect()
    assert all(math.isfinite(row[column]) for row in predictions)
