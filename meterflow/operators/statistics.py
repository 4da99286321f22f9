"""Tip statistics: windowed and grouped aggregations, downsampling and anomaly detection."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import is_true
from meterflow.functions.geo import cell_id, cell_to_geohash, is_valid_gps_fix
from meterflow.functions.money import round_amount, sum_tips, tip_percent
from meterflow.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    in_range,
    window_end,
)
from meterflow.operators.increments import (
    EVENT_TIME_ORDER,
    MONEY_INCREMENTS,
    filter_timed_trip_events,
    compute_trip_increments,
    with_increments,
)
from meterflow.operators.ordered import SlicedOrdering

WINDOW_MS = 15 * SECOND_MS


def window_statistics(
    increments: DataFrame, by: Sequence[str] = (), window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count and sum the increments per tumbling window, labelled with its exclusive end."""
    return increments.groupBy(
        *by, window_end("event_ms", window_ms).alias("window_end_ms")
    ).agg(F.count("*").alias("events"), *sum_tips())


def tip_statistics(
    events: DataFrame, condition: Column | None = None, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute the tip percentage per window from cumulative events that match ``condition``."""
    return window_statistics(
        compute_trip_increments(events, condition), window_ms=window_ms
    )


def tip_statistics_between(
    events: DataFrame,
    from_ms: int | None,
    to_ms: int | None,
    condition: Column | None = None,
) -> DataFrame:
    """Compute ``tip_statistics`` for windows ending in an inclusive range; ``None`` is unbounded.

    Only events in those windows are sorted. From earlier events, only the latest reading of each
    ongoing trip is needed, and it is found with an aggregation.
    """
    start_ms = None if from_ms is None else from_ms - WINDOW_MS
    reading_columns = (*EVENT_TIME_ORDER, *MONEY_INCREMENTS.values())
    events = filter_timed_trip_events(events, condition).select(
        "trip_id", *reading_columns
    )
    selected_events = events.filter(in_range("event_ms", start_ms, to_ms))
    ordering = SlicedOrdering(selected_events, ["trip_id"], EVENT_TIME_ORDER)
    if start_ms is not None:
        prior_by_trip = events.filter(F.col("event_ms") < start_ms).groupBy("trip_id")
        last_readings = prior_by_trip.agg(
            F.max(F.struct(*reading_columns)).alias("last")
        ).select("trip_id", "last.*")
        selected_events = selected_events.union(
            last_readings.join(
                selected_events.select("trip_id").distinct(), "trip_id", "semi"
            )
        )
    windows = window_statistics(with_increments(selected_events, ordering))
    return windows.filter(in_range("window_end_ms", from_ms, to_ms))


def tip_statistics_by_filter(
    events: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Compute ``tip_statistics`` for several named filters at once, labelled by ``variant``."""
    matched_variants = F.array(
        *(F.when(condition, name) for name, condition in filters.items())
    )
    tagged = (
        events.filter(reduce(or_, filters.values()))
        .withColumn("variant", F.explode(matched_variants))
        .filter(F.col("variant").isNotNull())
    )
    return window_statistics(
        compute_trip_increments(tagged, keys=["trip_id", "variant"]), by=["variant"]
    )


def hourly_breakdown(increments: DataFrame) -> DataFrame:
    """Aggregate hourly trips and tips by vendor and payment type, by each alone, and overall."""
    grouping_sets = {
        "both": ("vendor_id", "payment_type"),
        "vendor": ("vendor_id",),
        "payment": ("payment_type",),
        "all": (),
    }
    dimensions = grouping_sets["both"]
    grouping_structs = [
        F.struct(
            F.lit(level).alias("breakdown"),
            *(
                F.when(F.lit(name in group_keys), F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        for level, group_keys in grouping_sets.items()
    ]
    per_trip = increments.groupBy(
        "trip_id", floor_to("event_ms", HOUR_MS).alias("hour_ms"), *dimensions
    ).agg(F.sum("tip_delta").alias("tip"), F.sum("total_delta").alias("total"))
    return (
        per_trip.select(
            "trip_id", "hour_ms", "tip", "total", F.inline(F.array(*grouping_structs))
        )
        .groupBy("hour_ms", "breakdown", *dimensions)
        .agg(F.count_distinct("trip_id").alias("trips"), *sum_tips("tip", "total"))
    )


def tips_by_cell(increments: DataFrame, cell_length: int = 6) -> DataFrame:
    """Aggregate increments by their event's geohash cell, excluding those without a valid GPS fix."""
    return (
        increments.filter(is_valid_gps_fix("geo"))
        .groupBy(cell_id("geo", cell_length).alias("cell"))
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("trip_id").alias("trips"),
            *sum_tips(),
        )
        .withColumn("cell", cell_to_geohash("cell", cell_length))
    )


def downsample(
    statistics: DataFrame, widths_ms: Sequence[int] = (MINUTE_MS, HOUR_MS, DAY_MS)
) -> DataFrame:
    """Bucket windows by end time, computing both the mean and the amount-weighted tip percentage."""
    weighted_percent = tip_percent(
        round_amount(F.sum("tip_sum")), round_amount(F.sum("total_sum"))
    )
    return (
        statistics.withColumn(
            "width_ms", F.explode(F.lit(list(widths_ms)).cast("array<bigint>"))
        )
        .groupBy(
            "width_ms", floor_to("window_end_ms", F.col("width_ms")).alias("bucket_ms")
        )
        .agg(
            F.count("*").alias("windows"),
            F.avg("tip_percent").alias("mean_percent"),
            F.min("tip_percent").alias("min_percent"),
            F.max("tip_percent").alias("max_percent"),
            weighted_percent.alias("weighted_percent"),
        )
    )


def flag_anomalies(
    statistics: DataFrame,
    baseline_ms: int = HOUR_MS,
    min_baseline_windows: int = 10,
    min_percentage_points: float = 1.0,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Flag windows whose tip percentage deviates from a rolling baseline of ``baseline_ms``.

    Only windows with a positive pre-tip total are considered. They are partitioned into spans of
    ``baseline_ms`` and replicated into the next span as context, so no task holds over two spans.
    """
    span_start = floor_to("window_end_ms", baseline_ms)
    baseline_window = (
        Window.partitionBy("span")
        .orderBy("window_end_ms")
        .rangeBetween(-baseline_ms, -1)
    )
    abs_difference = F.abs(F.col("tip_percent") - F.col("baseline_mean"))
    is_anomaly = (
        (F.col("baseline_windows") >= min_baseline_windows)
        & (abs_difference > min_percentage_points)
        & (abs_difference > min_z_score * F.col("deviation"))
    )
    return (
        statistics.filter(F.col("total_sum") > F.col("tip_sum"))
        .withColumn("span", F.explode(F.array(span_start, span_start + baseline_ms)))
        .withColumns(
            {
                "baseline_windows": F.count("*").over(baseline_window),
                "baseline_mean": F.avg("tip_percent").over(baseline_window),
                "deviation": F.stddev_samp("tip_percent").over(baseline_window),
            }
        )
        .filter(F.col("span") == span_start)
        .select(
            "window_end_ms",
            "tip_percent",
            "baseline_windows",
            "baseline_mean",
            is_true(is_anomaly).alias("is_anomaly"),
        )
    )
