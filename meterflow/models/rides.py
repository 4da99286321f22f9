"""Per-ride predictions of duration and tip probability.

Both models are Spark ML pipelines, so they are trained on the cluster and can be saved and loaded.
They require a pickup time and valid pickup and dropoff coordinates; any other feature may be null
or out of range.
"""

import math
from collections.abc import Mapping

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.columns import is_true
from meterflow.functions.geo import METRES_PER_MILE, distance_metres, geohash
from meterflow.functions.time import local_time_literal
from meterflow.operators.trips import (
    PICKUP_TIME,
    dropoff_point,
    duration_minutes,
    has_usable_points,
    pickup_point,
    deduplicate_trips,
)
from meterflow.sources.scratch import held

RIDE_MINUTES_RANGE = (1, 180)

_AREA_CELL_LENGTH = 5
_AREA_SLOTS = 256
_DAILY_HARMONICS = 4
_MAX_MILES = 100


def build_duration_dataset(trips: DataFrame) -> DataFrame:
    """Return rides of plausible duration, with features known at pickup and ``actual_minutes``."""
    rides = _prepare_rides(trips, duration_minutes().alias("actual_minutes"))
    return rides.filter(F.col("actual_minutes").between(*RIDE_MINUTES_RANGE))


def build_tip_dataset(trips: DataFrame) -> DataFrame:
    """Return rides with a known tip and a ``tipped`` label, omitting amounts and payment type."""
    tip = F.col("tip_amount")
    return _prepare_rides(
        trips.filter(tip >= 0), "trip_distance", "rate_code", (tip > 0).alias("tipped")
    )


def split_train_test(
    rides: DataFrame, local_cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rides by pickup time into train (before ``local_cutoff``) and test sets."""
    is_train = F.col(PICKUP_TIME) < local_time_literal(local_cutoff)
    return rides.filter(is_train), rides.filter(~is_train)


def fit_duration_model(rides: DataFrame) -> PipelineModel:
    """Fit a linear regression on log duration, since the log-scale mean is near a typical ride."""
    labelled = rides.withColumn("label", F.log("actual_minutes"))
    regression = LinearRegression(regParam=1e-3, standardization=False, solver="normal")
    log_midpoint = sum(map(math.log, RIDE_MINUTES_RANGE)) / 2
    return _fit(labelled, _pickup_features(), regression, guess=log_midpoint)


def predict_durations(model: PipelineModel, rides: DataFrame) -> DataFrame:
    log_min, log_max = map(math.log, RIDE_MINUTES_RANGE)
    minutes = F.exp(_clamp(F.col("prediction"), log_min, log_max)).alias(
        "predicted_minutes"
    )
    scored = model.transform(_with_features(rides, _pickup_features()))
    return scored.select(*rides.columns, minutes)


def fit_tip_model(rides: DataFrame) -> PipelineModel:
    """Fit a logistic regression by iteratively reweighted least squares, which needs few passes."""
    labelled = rides.withColumn("label", F.col("tipped").cast("double"))
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-2, tol=1e-3, maxIter=10
    )
    return _fit(labelled, _tip_features(), regression, guess=0.5)


def predict_tips(model: PipelineModel, rides: DataFrame) -> DataFrame:
    probability = F.col("prediction").alias("tip_probability")
    return model.transform(_with_features(rides, _tip_features())).select(
        *rides.columns, probability
    )


def _prepare_rides(trips: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_trips(
        trips.filter(F.isnotnull(PICKUP_TIME) & has_usable_points()),
        PICKUP_TIME,
        (distance_metres(pickup_point(), dropoff_point()) / METRES_PER_MILE).alias(
            "direct_miles"
        ),
        geohash(pickup_point(), _AREA_CELL_LENGTH).alias("pickup_area"),
        geohash(dropoff_point(), _AREA_CELL_LENGTH).alias("dropoff_area"),
        "passenger_count",
        *columns,
    )


def _pickup_features() -> dict[str, Column]:
    log_distance = F.log(0.25 + F.least("direct_miles", F.lit(_MAX_MILES)))
    day_angle = (F.hour(PICKUP_TIME) + F.minute(PICKUP_TIME) / 60) * (2 * math.pi / 24)
    fourier_terms = {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(day_angle * harmonic)
        for harmonic in range(1, _DAILY_HARMONICS + 1)
        for trig_fn in (F.sin, F.cos)
    }
    return {
        "length": log_distance,
        "length_squared": F.pow(log_distance, 2),
        "is_weekend": F.weekday(PICKUP_TIME) >= 5,
        "party": _clamp(F.col("passenger_count"), 1, 6),
        **fourier_terms,
    }


def _tip_features() -> dict[str, Column]:
    metered_miles = F.col("trip_distance")
    miles = F.when((metered_miles > 0) & (metered_miles <= _MAX_MILES), metered_miles)
    miles = miles.otherwise(F.least("direct_miles", F.lit(_MAX_MILES)))
    return {
        **_pickup_features(),
        "metered_length": F.log(0.25 + miles),
        "is_airport_fare": is_true(F.col("rate_code") == 2),
    }


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _with_features(rides: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return rides.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    )


def _fit(
    rides: DataFrame, features: Mapping[str, Column], estimator: Estimator, guess: float
) -> PipelineModel:
    """Fit the pipeline. For empty input, return a constant model that predicts ``guess``."""
    if rides.isEmpty():
        constant = SQLTransformer(
            statement=f"select *, {guess}D as prediction from __THIS__"
        )
        return PipelineModel([constant])
    hasher = FeatureHasher(
        inputCols=["pickup_area", "dropoff_area"],
        outputCol="areas",
        numFeatures=_AREA_SLOTS,
    )
    assembler = VectorAssembler(inputCols=[*features, "areas"], outputCol="features")
    vectors = assembler.transform(hasher.transform(_with_features(rides, features)))
    with held(vectors.select("features", "label")) as train_df:
        return PipelineModel([hasher, assembler, estimator.fit(train_df)])
