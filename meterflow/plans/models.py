"""Queries that fit models on trip data. The last week is held out of training for prediction."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.models import rides
from meterflow.models.demand import forecast_pickups
from meterflow.models.fares import fit_tariff
from meterflow.models.routes import score_routes
from meterflow.models.stands import propose_stands
from meterflow.sources.captures import read_capture
from meterflow.sources.scratch import materialize

TRAIN_FROM = "2015-03-01 00:00:00"
TEST_FROM = "2015-03-25 00:00:00"


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each vendor's effective base fare, price per mile and price per minute.

    Shows whether meters charge consistently across vendors. Returns one row per vendor, with the
    fit error.
    """
    return fit_tariff(_read_trips(spark, data_dir), by=["vendor_id"], min_trips=10)


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ride durations for the holdout week.

    Uses only features known at pickup, so the model can give passengers an ETA.
    """
    dataset = materialize(
        rides.build_duration_dataset(_read_trips(spark, data_dir)), "rides"
    )
    train, test = rides.split_train_test(dataset, TEST_FROM)
    predictions = rides.predict_durations(rides.fit_duration_model(train), test)
    return predictions.select("trip_key", "actual_minutes", "predicted_minutes")


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a recorded tip for each ride in the holdout week.

    Amounts and payment type are excluded from the features to avoid target leakage.
    """
    dataset = materialize(
        rides.build_tip_dataset(_read_trips(spark, data_dir)), "rides"
    )
    train, test = rides.split_train_test(dataset, TEST_FROM)
    predictions = rides.predict_tips(rides.fit_tip_model(train), test)
    return predictions.select("trip_key", "tipped", "tip_probability")


def pickup_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickup counts for the holdout week.

    Supports shift planning a week ahead. Returns one row per cell and hour, including hours with
    no pickups.
    """
    return forecast_pickups(_read_trips(spark, data_dir), TRAIN_FROM, TEST_FROM)


def pickup_stand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pickups to propose 20 cab stand locations.

    Locations are chosen to keep pickups close to a stand. Returns one row per stand, with the
    pickups nearest to it.
    """
    return propose_stands(_read_trips(spark, data_dir))


def unusual_route_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip's deviation from the typical route between its origin and destination areas.

    Identifies trips that may have taken an unnecessary detour. Returns one row per trip with a
    GPS track.
    """
    return score_routes(read_capture(spark, data_dir, "trip_events"))


def _read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "trips")
