import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.models.demand import forecast_pickups
from meterflow.models.fares import fit_tariff
from meterflow.models.rides import (
    fit_duration_model,
    fit_tip_model,
    build_tip_dataset,
    predict_durations,
    predict_tips,
    split_train_test,
    build_duration_dataset,
)
from meterflow.models.routes import score_routes
from meterflow.models.stands import propose_stands
from meterflow.plans import models
from meterflow.plans.shared_sql import (
    DROPOFF,
    DURATION_US,
    PICKUP,
    UNIQUE_TRIPS,
    geohash,
    usable,
)
from meterflow.sources.captures import read_capture
from tests.support import (
    T0,
    assert_same_rows,
    collect_dicts,
    events,
    ride,
    setting,
    run_duckdb_query,
    trips,
    collect_sorted_tuples,
)

RIDES_SQL = f"""
    select *, {DURATION_US} / 6e7 as minutes, tpep_pickup_datetime >= '2015-03-25' as is_test
    from {UNIQUE_TRIPS}
    where {usable(*PICKUP)} and {usable(*DROPOFF)} and tpep_pickup_datetime is not null"""


def make_metered_trip(vendor_id, miles, minutes):
    start = datetime(2015, 3, 2)
    return {
        "vendor_id": vendor_id,
        "rate_code": 1,
        "trip_distance": float(miles),
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=minutes),
        "fare_amount": 2.5 + 2 * miles + 0.4 * minutes,
    }


def test_fit_tariff_requires_full_rank_features_and_min_trips(spark):
    rows = [make_metered_trip(1, n, 3 + n * n % 7) for n in range(1, 13)]
    rows += [make_metered_trip(2, n / 10, 3 * n) for n in range(1, 13)]
    rows += [make_metered_trip(3, 0.7, n) for n in range(1, 13)]
    rows += [make_metered_trip(4, n, 3 + n * n % 7) for n in range(1, 10)]
    fitted, *unfitted = collect_sorted_tuples(
        fit_tariff(trips(spark, rows), ["vendor_id"], min_trips=10)
    )
    assert fitted == pytest.approx((1, 12, 2.5, 2, 0.4, 0), abs=1e-6)
    null_fit = (None,) * 4
    assert unfitted == [(2, 12, *null_fit), (3, 12, *null_fit), (4, 9, *null_fit)]


def test_fit_tariff_returns_null_for_constant_distance(spark):
    distances = {vendor_id: 0.1 + vendor_id / 7 for vendor_id in range(40)}
    rows = [
        make_metered_trip(v, miles, n)
        for v, miles in distances.items()
        for n in range(1, 40)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        rates = collect_sorted_tuples(
            fit_tariff(trips(spark, rows), ["vendor_id"]), "per_mile"
        )
    assert set(rates) == {(None,)}


def test_duration_model_beats_median_baseline_on_holdout(spark, data_dir):
    rides = run_duckdb_query(f"{RIDES_SQL} and minutes between 1 and 180", data_dir)
    labels = {r["trip_key"]: r["minutes"] for r in rides if r["is_test"]}
    median = np.median([r["minutes"] for r in rides if not r["is_test"]])
    predictions = collect_sorted_tuples(models.trip_duration_model(spark, data_dir))
    keys, minutes, predicted = map(np.array, zip(*predictions))
    assert dict(zip(keys, minutes)) == pytest.approx(labels) and len(keys) == len(
        labels
    )
    assert np.abs(predicted - minutes).mean() <= 0.55 * np.abs(median - minutes).mean()


def test_tip_model_auc_and_calibration_on_holdout(spark, data_dir):
    rides = run_duckdb_query(
        f"{RIDES_SQL} and tip_amount >= 0 and is_test order by trip_key", data_dir
    )
    predictions = collect_sorted_tuples(models.tip_propensity_model(spark, data_dir))
    assert [row[:2] for row in predictions] == [
        (r["trip_key"], r["tip_amount"] > 0) for r in rides
    ]
    _, tipped, probabilities = map(np.array, zip(*predictions))
    assert (probabilities[tipped][:, None] > probabilities[~tipped]).mean() >= 0.63
    assert abs(probabilities.mean() - tipped.mean()) <= 0.06


def test_ride_models_learn_synthetic_pattern(spark):
    rng, rows = random.Random(10), []
    for index in range(600):
        start = datetime(2015, 3, 1) + timedelta(minutes=73 * index)
        distance_factor = rng.choice([1, 2, 8, 9])
        columns = {
            "tpep_pickup_datetime": start,
            "tpep_dropoff_datetime": start + timedelta(minutes=4 * distance_factor),
            "passenger_count": rng.choice([None, 1, 208]),
            "trip_distance": rng.choice([None, -1.0, 1e9]),
            "tip_amount": float(distance_factor > 5),
        }
        rows.append(
            ride((40.7, -74.0), (40.7 + distance_factor / 100, -74.0), **columns)
        )
    train_df, test_df = split_train_test(
        build_duration_dataset(trips(spark, rows)), models.TEST_FROM
    )
    for row in collect_dicts(predict_durations(fit_duration_model(train_df), test_df)):
        assert row["predicted_minutes"] == pytest.approx(
            row["actual_minutes"], rel=0.05
        )
    train_df, test_df = split_train_test(
        build_tip_dataset(trips(spark, rows)), models.TEST_FROM
    )
    predictions = collect_sorted_tuples(
        predict_tips(fit_tip_model(train_df), test_df), "tipped", "tip_probability"
    )
    assert len(predictions) > 100 and all(
        tipped == (prob > 0.5) for tipped, prob in predictions
    )


def test_forecast_reproduces_synthetic_rush_hour(spark):
    mornings = [datetime(2015, 3, day, 8, 30) for day in range(1, 25)]
    rush_hour_times = [time for time in mornings if time.weekday() < 5] * 20
    pickups = [((40.7, -74.0), time) for time in [*rush_hour_times, None]]
    pickups += [((0.0, 0.0), mornings[0]), ((10.0, 10.0), datetime(2015, 3, 26))]
    rows = [ride(point, point, tpep_pickup_datetime=time) for point, time in pickups]
    forecasts = collect_dicts(
        forecast_pickups(trips(spark, rows), models.TRAIN_FROM, models.TEST_FROM)
    )
    assert len(forecasts) == 168
    for row in forecasts:
        is_rush_hour = row["hour_start"].hour == 8 and row["hour_start"].weekday() < 5
        assert row["forecast_pickups"] == pytest.approx(20 * is_rush_hour, abs=0.5)


def test_predictions_stay_in_range_on_dirty_data(spark, rough_dir):
    duration_predictions = collect_dicts(models.trip_duration_model(spark, rough_dir))
    tip_predictions = collect_dicts(models.tip_propensity_model(spark, rough_dir))
    valid_duration_rides = run_duckdb_query(
        f"{RIDES_SQL} and is_test and minutes between 1 and 180", rough_dir
    )
    assert len(duration_predictions) == len(valid_duration_rides)
    assert len(tip_predictions) == len(
        run_duckdb_query(f"{RIDES_SQL} and is_test and tip_amount >= 0", rough_dir)
    )
    assert all(0 < row["predicted_minutes"] < 200 for row in duration_predictions)
    assert all(0 <= row["tip_probability"] <= 1 for row in tip_predictions)


@pytest.mark.parametrize(
    "query", [models.trip_duration_model, models.tip_propensity_model]
)
def test_holdout_does_not_leak_into_training(spark, tiny_dir, tmp_path, query):
    trips_df = read_capture(spark, tiny_dir, "trips")
    subset_df = trips_df.filter(
        F.col("tpep_pickup_datetime").cast("string") < "2015-03-27"
    )
    subset_df.write.parquet(f"{tmp_path}/trips.parquet")
    subset_predictions_df = query(spark, tmp_path)
    expected_df = query(spark, tiny_dir).join(subset_predictions_df, "trip_key", "semi")
    assert_same_rows(collect_dicts(subset_predictions_df), collect_dicts(expected_df))


@pytest.mark.parametrize(
    "folder, error_share", [("data_dir", 0.93), ("rough_dir", np.inf)]
)
def test_demand_forecast_on_holdout(spark, request, folder, error_share):
    folder = request.getfixturevalue(folder)
    statement = f"""
        select {geohash(*PICKUP, 5)} as cell, date_trunc('hour', tpep_pickup_datetime) as hour
        from {UNIQUE_TRIPS} where {usable(*PICKUP)} and hour >= '2015-03-01'"""
    pickups = [
        (row["cell"], row["hour"]) for row in run_duckdb_query(statement, folder)
    ]
    train_counts = Counter(
        cell for cell, hour in pickups if hour < datetime(2015, 3, 25)
    )
    test_hours = [datetime(2015, 3, 25) + timedelta(hours=n) for n in range(168)]
    counts = Counter(pickups)
    forecasts = collect_sorted_tuples(models.pickup_demand_forecast(spark, folder))
    expected = [
        (cell, hour, counts[cell, hour])
        for cell in sorted(train_counts)
        for hour in test_hours
    ]
    assert [row[:3] for row in forecasts] == expected
    assert all(0 <= row[3] < np.inf for row in forecasts)
    squared_error = sum((actual - forecast) ** 2 for *_, actual, forecast in forecasts)
    assert squared_error <= error_share * sum(
        (row[2] - train_counts[row[0]] / 576) ** 2 for row in forecasts
    )


@pytest.mark.parametrize("folder", ["data_dir", "rough_dir"])
def test_stands_are_centroids_of_compact_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    statement = f"""
        select 111200 * pickup_latitude as y, 84200 * pickup_longitude as x from {UNIQUE_TRIPS}
        where pickup_latitude between 40.5 and 41 and pickup_longitude between -74.3 and -73.6"""
    points = np.array(
        [complex(row["x"], row["y"]) for row in run_duckdb_query(statement, folder)]
    )
    stands = collect_sorted_tuples(models.pickup_stand_clusters(spark, folder))
    assert [stand[0] for stand in sorted(stands, key=lambda s: s[1:3])] == list(
        range(1, 21)
    )
    centroids = np.array(
        [complex(84_200 * lon, 111_200 * lat) for _, lat, lon, *_ in stands]
    )
    distances = np.abs(points[:, None] - centroids)
    for index, (*_, pickup_count, rms_metres) in enumerate(stands):
        in_cluster = distances.argmin(axis=1) == index
        assert pickup_count == in_cluster.sum()
        assert rms_metres == pytest.approx(
            np.sqrt((distances[in_cluster, index] ** 2).mean()), abs=1e-6
        )
        assert abs(points[in_cluster].mean() - centroids[index]) <= 50
    assert (distances.min(axis=1) ** 2).sum() <= 0.02 * (
        np.abs(points - points.mean()) ** 2
    ).sum()


@pytest.mark.parametrize("spots, stands", [(1, 1), (3, 3), (7, 4)])
def test_propose_stands_handles_few_closely_spaced_points(spark, spots, stands):
    rows = [
        ride((40.7 + index * 1e-6, -74.0), (None, None)) for index in range(spots)
    ] * 3
    pickup_counts = [
        stand["pickups"]
        for stand in collect_dicts(propose_stands(trips(spark, rows), stands=4))
    ]
    assert len(pickup_counts) == stands and sum(pickup_counts) == 3 * spots


def test_stand_numbers_stay_consecutive_with_empty_cluster(spark, monkeypatch):
    centroids = [(40.6, -74.0), (40.7, -74.0), (40.8, -74.0)]
    monkeypatch.setattr("meterflow.models.stands._first_centres", lambda *_: centroids)
    rows = [ride(point, point) for point in centroids[::2]]
    assert collect_sorted_tuples(
        propose_stands(trips(spark, rows)), "stand_no", "lat"
    ) == [(1, 40.6), (2, 40.8)]


def test_score_routes_flags_detour_but_not_gps_glitch(spark):
    rng = random.Random(9)

    def generate_track(trip_id, detour_per_step=0.0, glitch_step=None):
        for step in range(21):
            lat = 40.71 + 0.004 * step + rng.gauss(0, 5e-5)
            lon = -73.99 + detour_per_step * min(step, 20 - step) + rng.gauss(0, 5e-5)
            point = (lon, lat) if step == glitch_step else (lat, lon)
            yield {"trip_id": trip_id, "event_ms": T0 + 60_000 * step, "geo": point}

    rows = [row for index in range(20) for row in generate_track(f"usual {index}")]
    rows += [
        *generate_track("detour", detour_per_step=0.005),
        *generate_track("glitch", glitch_step=9),
    ]
    rows += [
        {"trip_id": "lone", "event_ms": T0 + n, "geo": (10.0, 10.0)} for n in range(2)
    ]
    rows += [
        {"trip_id": "blind", "event_ms": T0},
        {"event_ms": T0, "geo": (40.7, -74.0)},
    ]
    scores_df = score_routes(events(spark, rows))
    assert collect_sorted_tuples(scores_df.filter("is_unusual"), "trip_id") == [
        ("detour",)
    ]
    assert collect_sorted_tuples(scores_df.filter("score is null"), "trip_id") == [
        ("lone",)
    ]
    assert scores_df.count() == 23


def test_route_anomaly_rate_is_low_on_real_trips(spark, data_dir):
    scores = collect_dicts(models.unusual_route_scores(spark, data_dir))
    assert len({row["trip_id"] for row in scores}) == len(scores) > 500
    assert sum(row["is_unusual"] for row in scores) <= 0.05 * len(scores)
