"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.geo import cell_id, cell_to_geohash, has_valid_coordinates
from meterflow.functions.time import DAY_MS, HOUR_MS, floor_to
from meterflow.operators.increments import filter_timed_trip_events
from meterflow.session import limit_partitions

ALL_CELLS = "all"

# A sketch keeps the 2**13 smallest hashes: exact up to that many trips, about 1.1% error above it.
SKETCH_BITS = 13
LAG_PERCENTILES = (50, 95, 99)


def build_hourly_trip_sketches(events: DataFrame, cell_length: int = 6) -> DataFrame:
    """Return the event count and a theta sketch of trip IDs per hour and cell."""
    return (
        filter_timed_trip_events(events, has_valid_coordinates("geo"))
        .groupBy(
            floor_to("event_ms", HOUR_MS).alias("hour_ms"),
            cell_id("geo", cell_length).alias("cell"),
        )
        .agg(
            F.count("*").alias("events"),
            # Hash the IDs first because theta sketches ignore empty strings.
            F.theta_sketch_agg(F.xxhash64("trip_id"), SKETCH_BITS).alias("sketch"),
        )
        .withColumn("cell", cell_to_geohash("cell", cell_length))
    )


def estimate_distinct_trips(
    sketches: DataFrame, widths_ms: Sequence[int] = (HOUR_MS, DAY_MS)
) -> DataFrame:
    """Merge hourly sketches to estimate distinct trips per whole-hour bucket, by cell and overall."""
    estimated_trips = F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS))
    return (
        sketches.withColumn(
            "width_ms", F.explode(F.lit(list(widths_ms)).cast("array<bigint>"))
        )
        .withColumn("cell", F.explode(F.array("cell", F.lit(ALL_CELLS))))
        .groupBy(
            "width_ms",
            floor_to("hour_ms", F.col("width_ms")).alias("bucket_ms"),
            "cell",
        )
        .agg(F.sum("events").alias("events"), estimated_trips.alias("trips"))
    )


def estimate_arrival_lag(events: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Summarize arrival lag per sender and overall. Percentile rank error is about 1 / accuracy."""
    quantiles = [percent / 100 for percent in LAG_PERCENTILES]
    percentile_columns = (
        F.col("lags")[i].alias(f"p{p}_lag_ms") for i, p in enumerate(LAG_PERCENTILES)
    )
    return (
        limit_partitions(events.filter(F.col("event_ms").isNotNull()))
        .select("remote_addr", F.try_subtract("arrival_ms", "event_ms").alias("lag"))
        .rollup("remote_addr")
        .agg(
            (F.grouping("remote_addr") == 1).alias("is_total"),
            F.count("*").alias("events"),
            F.min("lag").alias("min_lag_ms"),
            F.percentile_approx("lag", quantiles, accuracy).alias("lags"),
            F.max("lag").alias("max_lag_ms"),
        )
        .select(
            "is_total",
            "remote_addr",
            "events",
            "min_lag_ms",
            *percentile_columns,
            "max_lag_ms",
        )
    )
