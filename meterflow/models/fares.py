"""Tariff estimation for metered fares: a base fare, a price per mile and a price per minute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.trips import duration_minutes, deduplicate_trips
from meterflow.sources.tables import Table

METERED_RATE_CODE = 1

TARIFF_SCHEMA = {
    "trips": "bigint",
    "base_fare": "double",
    "per_mile": "double",
    "per_minute": "double",
    "rmse": "double",
}

# Miles and minutes are treated as collinear below this fraction of independent variance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariff(
    trips: DataFrame, by: Sequence[str] = (), min_trips: int = 3
) -> DataFrame:
    """Fit a least-squares tariff per group to valid metered trips, using single-pass covariances.

    The coefficients are null for a group with too few trips or no unique solution.
    """
    fare = F.col("fare_amount")
    miles = F.col("trip_distance")
    minutes = F.col("minutes")
    valid_trips = (
        deduplicate_trips(
            trips.filter(F.col("rate_code") == METERED_RATE_CODE),
            *by,
            fare,
            miles,
            duration_minutes().alias("minutes"),
        )
        .dropna()
        .filter(
            (fare > 0)
            & (fare <= 500)
            & (miles > 0)
            & (miles <= 100)
            & minutes.between(1, 90)
        )
    )
    var_miles = F.var_pop(miles)
    var_minutes = F.var_pop(minutes)
    cov_miles_minutes = F.covar_pop(miles, minutes)
    cov_fare_miles = F.covar_pop(fare, miles)
    cov_fare_minutes = F.covar_pop(fare, minutes)
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    # Compare min and max, since rounding error can give a constant column a non-zero variance.
    both_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    is_full_rank = both_vary & (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    )
    determinant = F.when(is_full_rank & (F.count("*") >= min_trips), determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / determinant
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / determinant
    residual_variance = (
        F.var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return valid_trips.groupBy(*by).agg(
        F.count("*").alias("trips"),
        (F.avg(fare) - per_mile * F.avg(miles) - per_minute * F.avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        F.sqrt(F.abs(residual_variance)).alias("rmse"),
    )


def save_tariff(trips: DataFrame, path: str) -> None:
    """Fit one tariff to all trips and overwrite the table at ``path``."""
    Table(trips.sparkSession, path, TARIFF_SCHEMA).replace(fit_tariff(trips))


def load_tariff(spark: SparkSession, path: str) -> Row:
    return Table(spark, path, TARIFF_SCHEMA).read().first()


def score_dropoffs(
    events: DataFrame,
    tariff: Row,
    allowed_factor: float = 1.25,
    allowed_extra: float = 2.0,
) -> DataFrame:
    """Compare metered dropoff fares with the tariff and flag overcharges. Supports streaming."""
    expected_fare = (
        F.lit(tariff["base_fare"]).cast("double")
        + F.col("trip_distance") * tariff["per_mile"]
        + F.col("trip_duration_minutes") * tariff["per_minute"]
    )
    return (
        events.filter(
            (F.col("event_type") == "dropoff")
            & (F.col("rate_code") == METERED_RATE_CODE)
        )
        .dropna(subset=["trip_distance", "trip_duration_minutes", "fare_amount"])
        .select(
            "event_seq",
            "trip_id",
            "fare_amount",
            expected_fare.alias("expected_fare"),
            (
                F.col("fare_amount") > allowed_factor * expected_fare + allowed_extra
            ).alias("overcharged"),
        )
    )
