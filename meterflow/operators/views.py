"""Compute each dashboard panel for all saved views in a single pass over the events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    MAX_CELL_LENGTH,
    cell_id,
    cell_to_geohash,
    parent_cell,
    has_valid_coordinates,
)
from meterflow.functions.time import MINUTE_MS
from meterflow.operators.dashboard import (
    HEATMAP_CELL_LENGTH,
    MAX_EVENT_TYPES,
    count_and_centroid,
    choose_bucket_width,
    tip_series,
)
from meterflow.operators.ranges import coarsen_times, join_ranges
from meterflow.sources.scratch import IterationCheckpointer


def event_counts_by_view(
    events: DataFrame, views: DataFrame, max_event_types: int = MAX_EVENT_TYPES
) -> DataFrame:
    """Count events by type for each view, keeping the first ``max_event_types`` types by name."""
    view_window = Window.partitionBy("view_id").orderBy("event_type")
    typed_events = events.filter(F.col("event_type").isNotNull())
    grouped = coarsen_times(typed_events, "event_ms", views, MINUTE_MS).groupBy(
        "event_ms", "event_type"
    )
    return (
        _join_events_to_views(grouped.count(), views)
        .groupBy("view_id", "event_type")
        .agg(F.sum("count").alias("events"))
        .select(
            "view_id",
            "event_type",
            F.row_number().over(view_window).alias("row_no"),
            "events",
        )
        .filter(F.col("row_no") <= max_event_types)
    )


def heatmaps_by_view(events: DataFrame, views: DataFrame) -> DataFrame:
    """Build a heatmap for each view, using its viewport and geohash length."""
    length = F.col("cell_length")
    valid_length = F.when(length.between(1, MAX_CELL_LENGTH), length).otherwise(
        HEATMAP_CELL_LENGTH
    )
    lat, lon = F.col("geo.lat"), F.col("geo.lon")
    geo_events = events.filter(has_valid_coordinates("geo")).withColumn(
        "finest", cell_id("geo")
    )
    return (
        _join_events_to_views(geo_events, views.withColumn("cell_length", valid_length))
        .filter(
            lat.between(
                F.coalesce("viewport.south", lat), F.coalesce("viewport.north", lat)
            )
        )
        .filter(
            lon.between(
                F.coalesce("viewport.west", lon), F.coalesce("viewport.east", lon)
            )
        )
        .groupBy("view_id", length, parent_cell("finest", length).alias("cell"))
        .agg(*count_and_centroid())
        .withColumn("cell", cell_to_geohash("cell", length))
        .drop("cell_length")
    )


def tip_series_by_view(statistics: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the tip series for each view, with a bucket width based on its time range.

    A null bound defaults to the earliest or latest window with a non-null tip percentage.
    """
    windows, default_bounds = IterationCheckpointer("windows").save(
        statistics.filter(F.col("tip_percent").isNotNull()).select(
            "window_end_ms", "tip_percent"
        ),
        from_ms=F.min("window_end_ms"),
        to_ms=F.max("window_end_ms"),
    )
    bounds = (
        F.coalesce(name, F.lit(value)).alias(name)
        for name, value in default_bounds.items()
    )
    ranges = views.select("view_id", *bounds)
    ranges = ranges.withColumn(
        "width_ms", choose_bucket_width(F.col("from_ms"), F.col("to_ms"))
    )
    return tip_series(
        join_ranges(windows, "window_end_ms", ranges), F.col("width_ms"), ["view_id"]
    )


def _join_events_to_views(events: DataFrame, views: DataFrame) -> DataFrame:
    type_filter = F.col("wanted_type")
    views = views.withColumnRenamed("event_type", "wanted_type")
    return join_ranges(events, "event_ms", views).filter(
        type_filter.isNull() | (type_filter == F.col("event_type"))
    )
