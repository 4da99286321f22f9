"""Time and location expressions, cutoff filtering and data quality checks for trip records."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import is_valid_gps_fix, point
from meterflow.functions.time import (
    HOUR_US,
    MINUTE_US,
    local_to_epoch_ms,
    micros_between,
    local_time_literal,
)
from meterflow.operators.dashboard import top_n_rows
from meterflow.operators.ordered import look_back, sum_before
from meterflow.schemas import AMOUNTS, TRIP
from meterflow.sources.scratch import prepare_lookup, materialize

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
DROPOFF_CUTOFF = "2015-03-03 00:00:00"

# Trip times are interpreted at a fixed UTC offset all year, although the local zone observes DST.
FIXED_ZONE = "-05:00"
LOCAL_ZONE = "America/New_York"


def pickup_point() -> Column:
    return point("pickup_latitude", "pickup_longitude")


def dropoff_point() -> Column:
    return point("dropoff_latitude", "dropoff_longitude")


def has_usable_points() -> Column:
    return is_valid_gps_fix(pickup_point()) & is_valid_gps_fix(dropoff_point())


def has_both_times() -> Column:
    return F.col(PICKUP_TIME).isNotNull() & F.col(DROPOFF_TIME).isNotNull()


def duration_micros() -> Column:
    """Return the wall-clock time from pickup to dropoff in microseconds."""
    return micros_between(PICKUP_TIME, DROPOFF_TIME)


def duration_seconds() -> Column:
    """Return the trip duration in whole seconds."""
    return (F.col(DROPOFF_TIME) - F.col(PICKUP_TIME)).cast("bigint")


def duration_minutes() -> Column:
    return duration_micros() / MINUTE_US


def deduplicate_trips(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``trip_key`` and the given columns, dropping duplicates from repeated loads.

    Rows with the same key are duplicates, so only the selected columns need to be shuffled.
    """
    return trips.select("trip_key", *columns).distinct()


def with_utc_times(trips: DataFrame, zone: str = FIXED_ZONE) -> DataFrame:
    """Add ``pickup_ms`` and ``dropoff_ms``, interpreting the wall-clock times in ``zone``."""
    return trips.withColumns(
        {
            "pickup_ms": local_to_epoch_ms(PICKUP_TIME, zone),
            "dropoff_ms": local_to_epoch_ms(DROPOFF_TIME, zone),
        }
    )


def filter_trips_by_cutoff(
    trips: DataFrame, cutoff: str | None = DROPOFF_CUTOFF
) -> DataFrame:
    """Return trips that have both timestamps and end at or before the local ``cutoff``, if set."""
    return trips.filter(has_both_times() & ends_by_cutoff(cutoff))


def ends_by_cutoff(cutoff: str | None) -> Column:
    """Return whether a trip ends at or before the local ``cutoff``; always true for ``None``."""
    return (
        F.lit(True)
        if cutoff is None
        else F.col(DROPOFF_TIME) <= local_time_literal(cutoff)
    )


def count_by_cutoff(trips: DataFrame, cutoff: str = DROPOFF_CUTOFF) -> DataFrame:
    """Count trips whose dropoff time is at or before the cutoff, after it, or null."""
    dropoff = F.col(DROPOFF_TIME)
    return deduplicate_trips(trips, dropoff).agg(
        F.count_if(dropoff <= local_time_literal(cutoff)).alias("kept"),
        F.count_if(dropoff > local_time_literal(cutoff)).alias("after_cutoff"),
        F.count_if(dropoff.isNull()).alias("no_dropoff"),
    )


def preview_trips(
    trips: DataFrame, limit: int = 5, cutoff: str | None = DROPOFF_CUTOFF
) -> DataFrame:
    """Return the earliest ``limit`` trips that pass the preparation cutoff filter."""
    output_columns = (
        "pickup_ms",
        "dropoff_ms",
        "passenger_count",
        "trip_distance",
        "total_amount",
    )
    filtered_trips = deduplicate_trips(
        with_utc_times(filter_trips_by_cutoff(trips, cutoff)),
        PICKUP_TIME,
        *output_columns,
    )
    return top_n_rows(
        filtered_trips, [F.asc(PICKUP_TIME), F.asc("trip_key")], limit
    ).drop(PICKUP_TIME)


def compare_time_conversions(trips: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert trip times to UTC using both the fixed offset and ``zone``, and flag mismatches."""
    times_match = F.col("pickup_ms").eqNullSafe(F.col("zoned_pickup_ms"))
    times_match &= F.col("dropoff_ms").eqNullSafe(F.col("zoned_dropoff_ms"))
    return (
        with_utc_times(deduplicate_trips(trips, PICKUP_TIME, DROPOFF_TIME))
        .withColumn("zoned_pickup_ms", local_to_epoch_ms(PICKUP_TIME, zone))
        .withColumn("zoned_dropoff_ms", local_to_epoch_ms(DROPOFF_TIME, zone))
        .withColumn("differs", ~times_match)
        .drop(PICKUP_TIME, DROPOFF_TIME)
    )


def build_quality_report(
    trips: DataFrame, max_hours: int = 6, amount_tolerance: float = 0.005
) -> DataFrame:
    """Count quality check failures per pickup date and vendor. A record may fail several checks."""
    expected_total = reduce(add, map(F.col, AMOUNTS[:-1]))
    failure_conditions = {
        "with_nulls": reduce(or_, (F.col(name).isNull() for name in TRIP)),
        "bad_duration": ~duration_micros().between(1, max_hours * HOUR_US),
        "bad_position": ~has_usable_points(),
        "negative_total": F.col("total_amount") < 0,
        "total_mismatch": F.abs(F.col("total_amount") - expected_total)
        > amount_tolerance,
        "bad_flag": ~F.col("store_and_fwd_flag").isin("Y", "N"),
    }
    pickup_date = F.col(PICKUP_TIME).cast("date").alias("pickup_date")
    flags = (condition.alias(name) for name, condition in failure_conditions.items())
    return (
        trips.groupBy("trip_key", pickup_date, "vendor_id", *flags)
        .agg(F.count("*").alias("loads"))
        .groupBy("pickup_date", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum(F.col("loads") - 1).alias("reloaded_rows"),
            *(F.count_if(name).alias(name) for name in failure_conditions),
        )
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Pair the k-th refund of a ride with its k-th charge, both ordered by ``trip_key``.

    The outcome is ``matched``, ``excess`` if all of the ride's charges are already matched, or
    ``orphan`` if the ride has no charges.
    """
    total = F.col("total_amount")
    ride_key = F.struct(
        "vendor_id",
        PICKUP_TIME,
        DROPOFF_TIME,
        pickup_point().alias("pickup"),
        dropoff_point().alias("dropoff"),
        F.abs(total).alias("amount"),
    )
    is_refund = F.col("is_refund")
    records = trips.filter(total != 0).select(
        "trip_key", ride_key.alias("ride"), (total < 0).alias("is_refund")
    )
    refunded_rides = prepare_lookup(
        records.filter(is_refund).select("ride").distinct(), "refunded"
    )
    candidates = materialize(
        records.join(refunded_rides, "ride", "semi").distinct(), "involved"
    )
    # Charges sort first, so a refund's running count includes all of its ride's charges.
    running_counts = look_back(
        candidates,
        ["ride"],
        ["is_refund", "trip_key"],
        charges=sum_before((~is_refund).cast("int")),
        refunds=sum_before(is_refund.cast("int")),
    )
    refunds = running_counts.filter(is_refund).withColumnRenamed("refunds", "turn")
    charges = running_counts.filter(~is_refund).selectExpr(
        "ride", "charges turn", "trip_key charge_key"
    )
    outcome = (
        F.when(F.col("charge_key").isNotNull(), "matched")
        .when(F.col("charges") > 0, "excess")
        .otherwise("orphan")
    )
    return refunds.join(charges, ["ride", "turn"], "left").select(
        F.col("trip_key").alias("refund_key"),
        "charge_key",
        F.col("ride.amount").alias("refunded"),
        outcome.alias("outcome"),
    )
