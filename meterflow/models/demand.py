"""Hourly pickup forecasts per geohash cell, based on daily and weekly seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.geo import cell_id, cell_to_geohash, is_valid_gps_fix
from meterflow.functions.time import (
    HOUR_US,
    floor_div,
    from_micros,
    to_micros,
    local_time_literal,
)
from meterflow.operators.trips import PICKUP_TIME, pickup_point, deduplicate_trips
from meterflow.sources.scratch import materialize

WEEK_HOURS = 168

# Prior strength: at this many expected pickups, a deviation from the baseline is shrunk by half.
_PRIOR_PICKUPS = 30.0


def forecast_pickups(
    trips: DataFrame,
    train_from: str,
    forecast_from: str,
    horizon_hours: int = WEEK_HOURS,
    cell_length: int = 5,
) -> DataFrame:
    """Forecast pickups per cell for ``horizon_hours`` from a local hour, alongside actual counts.

    A forecast is the product of the cell's mean, the global hour-of-week factor and the cell's own
    time-of-day factor. Training requires at least a week of data.
    """
    train_period = datetime.fromisoformat(forecast_from) - datetime.fromisoformat(
        train_from
    )
    train_hours = train_period // timedelta(hours=1)
    if train_hours < WEEK_HOURS:
        raise ValueError("the weekly pattern takes at least a week of training")
    origin_us = to_micros(local_time_literal(train_from))
    hour = F.col("hour")
    pickups = deduplicate_trips(
        trips.filter(
            is_valid_gps_fix(pickup_point())
            & (F.col(PICKUP_TIME) >= local_time_literal(train_from))
        ),
        cell_id(pickup_point(), cell_length).alias("cell"),
        floor_div(to_micros(PICKUP_TIME) - origin_us, HOUR_US).alias("hour"),
    )
    counts = (
        pickups.filter(hour < train_hours + horizon_hours)
        .groupBy("cell", "hour")
        .count()
    )
    counts = materialize(counts, "hourly-pickups")
    rates = _weekly_rates(counts.filter(hour < train_hours), origin_us, train_hours)
    first_hour = train_hours + F.pmod(F.col("slot") - train_hours, F.lit(WEEK_HOURS))
    last_hour = F.lit(train_hours + horizon_hours - 1)
    return (
        rates.filter(first_hour <= last_hour)
        .withColumn(
            "hour", F.explode(F.sequence(first_hour, last_hour, F.lit(WEEK_HOURS)))
        )
        .join(counts, ["cell", "hour"], "left")
        .select(
            cell_to_geohash("cell", cell_length).alias("cell"),
            from_micros(origin_us + hour * HOUR_US).alias("hour_start"),
            F.zeroifnull("count").alias("actual_pickups"),
            F.col("rate").alias("forecast_pickups"),
        )
    )


def _weekly_rates(counts: DataFrame, origin_us: Column, train_hours: int) -> DataFrame:
    """Estimate pickups per cell and ``slot``, the hour of the week relative to ``origin_us``."""
    observed = counts.groupBy("cell", (F.col("hour") % WEEK_HOURS).alias("slot")).agg(
        F.sum("count").alias("pickups")
    )
    slot_time = from_micros(origin_us + F.col("slot") * HOUR_US)
    grid = (
        observed.groupBy("cell")
        .agg((F.sum("pickups") / train_hours).alias("level"))
        .withColumn(
            "slot",
            F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1).cast("bigint"))),
        )
        .join(observed, ["cell", "slot"], "left")
        .withColumns(
            {
                "pickups": F.zeroifnull("pickups"),
                "hours": F.ceil((train_hours - F.col("slot")) / WEEK_HOURS),
                "day_part": F.struct(F.weekday(slot_time) >= 5, F.hour(slot_time)),
            }
        )
    )
    slot_totals = grid.groupBy("slot", "day_part").agg(
        F.sum("pickups").alias("pickups"),
        F.sum(F.col("level") * F.col("hours")).alias("flat"),
    )
    day_part_window = Window.partitionBy("day_part")
    daily_factor = _smoothed_ratio(
        F.sum("pickups").over(day_part_window), F.sum("flat").over(day_part_window), 1.0
    )
    profile = daily_factor * _smoothed_ratio(
        F.col("pickups"), daily_factor * F.col("flat"), 3 * _PRIOR_PICKUPS
    )
    baseline = F.col("level") * F.col("profile")
    cell_window = Window.partitionBy("cell", "day_part")
    expected = F.sum(baseline * F.col("hours")).over(cell_window)
    cell_factor = _smoothed_ratio(
        F.sum("pickups").over(cell_window), expected, _PRIOR_PICKUPS
    )
    # Safe to broadcast: the profile has only one row per hour of the week.
    profiles = F.broadcast(slot_totals.select("slot", profile.alias("profile")))
    return grid.join(profiles, "slot").select(
        "cell", "slot", (baseline * cell_factor).alias("rate")
    )


def _smoothed_ratio(observed: Column, expected: Column, prior: float) -> Column:
    """Return the observed-to-expected ratio, shrunk towards 1 when both counts are small."""
    return (observed + prior) / (expected + prior)
