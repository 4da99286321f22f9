"""Queries for the dashboard panels: heatmaps, counts, latest events and the tip time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.geo import (
    cell_id,
    cell_to_geohash,
    parent_cell,
    has_valid_coordinates,
)
from meterflow.functions.time import HOUR_MS, MINUTE_MS, SECOND_MS, floor_to, in_range
from meterflow.session import limit_partitions

HEATMAP_CELL_LENGTH = 7
MAX_EVENT_TYPES = 5
RECENT_EVENTS_LIMIT = 500

# A series uses the smallest of these widths that covers its range in SERIES_BUCKETS steps or fewer.
SERIES_WIDTHS_MS = (
    15 * SECOND_MS,
    *(minutes * MINUTE_MS for minutes in (1, 5, 15, 30)),
    *(hours * HOUR_MS for hours in (1, 3, 12, 24)),
)
SERIES_BUCKETS = 100


def filter_events(
    events: DataFrame,
    from_ms: int | None = None,
    to_ms: int | None = None,
    event_type: str | None = None,
) -> DataFrame:
    """Filter events by inclusive time range and exact event type. ``None`` matches any value."""
    events = events.filter(in_range("event_ms", from_ms, to_ms))
    return (
        events
        if event_type is None
        else events.filter(F.col("event_type") == event_type)
    )


def count_and_centroid() -> list[Column]:
    """Return the aggregates for a heatmap cell: event count and centroid (mean position)."""
    return [
        F.count("*").alias("events"),
        F.avg("geo.lat").alias("lat"),
        F.avg("geo.lon").alias("lon"),
    ]


def heatmap(
    events: DataFrame, cell_length: int = HEATMAP_CELL_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Compute count and centroid per geohash cell. Drops out-of-range points but keeps (0, 0)."""
    return (
        events.filter(has_valid_coordinates("geo"))
        .groupBy(*by, cell_id("geo", cell_length).alias("cell"))
        .agg(*count_and_centroid())
        .withColumn("cell", cell_to_geohash("cell", cell_length))
    )


def build_heatmap_pyramid(
    events: DataFrame, max_length: int = HEATMAP_CELL_LENGTH
) -> DataFrame:
    """Build a heatmap at each geohash length up to ``max_length``, with distinct trip counts."""
    count, lat, lon = count_and_centroid()
    cell_length = F.col("cell_length")
    return (
        events.filter(has_valid_coordinates("geo"))
        .select("trip_id", "geo", cell_id("geo").alias("finest"))
        .withColumn("cell_length", F.explode(F.sequence(F.lit(1), F.lit(max_length))))
        .groupBy(parent_cell("finest", cell_length).alias("cell"), cell_length)
        .agg(count, F.count_distinct("trip_id").alias("trips"), lat, lon)
        .withColumn("cell", cell_to_geohash("cell", cell_length))
    )


def count_events_by_type(events: DataFrame, limit: int = MAX_EVENT_TYPES) -> DataFrame:
    """Count events for the first ``limit`` types, ordered by name rather than frequency."""
    return (
        events.filter(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count("*").alias("events"))
        .orderBy("event_type")
        .limit(limit)
    )


def top_n_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ``order``, numbered by ``row_no``, without a full sort."""
    top_rows = limit_partitions(df).orderBy(*order).limit(limit)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("row_no"), "*"
    )


def get_recent_events(events: DataFrame, limit: int = RECENT_EVENTS_LIMIT) -> DataFrame:
    """Return the latest events by event time, with their type, trip and position."""
    projected = filter_events(events).select(
        "event_seq", "event_ms", "event_type", "trip_id", "geo.lat", "geo.lon"
    )
    return top_n_rows(projected, [F.desc("event_ms"), F.desc("event_seq")], limit)


def choose_bucket_width(from_ms: Column, to_ms: Column) -> Column:
    """Choose the bucket width for a time range from ``SERIES_WIDTHS_MS``."""
    span_ms = to_ms.cast("decimal(20)") - from_ms.cast("decimal(20)")
    candidates = [
        F.when(span_ms <= width * SERIES_BUCKETS, width) for width in SERIES_WIDTHS_MS
    ]
    return F.coalesce(*candidates, F.lit(SERIES_WIDTHS_MS[-1])).cast("bigint")


def tip_series(
    statistics: DataFrame, width_ms: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean of the stored tip percentages, bucketed by window end time."""
    return (
        statistics.filter(F.col("tip_percent").isNotNull())
        .withColumn("width_ms", F.lit(width_ms).cast("bigint"))
        .groupBy(
            *by,
            floor_to("window_end_ms", F.col("width_ms")).alias("bucket_ms"),
            "width_ms"
        )
        .agg(F.count("*").alias("windows"), F.avg("tip_percent").alias("mean_percent"))
    )


def tip_series_between(statistics: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Compute ``tip_series`` for windows ending in an inclusive range, with auto-sized buckets."""
    windows = statistics.filter(in_range("window_end_ms", from_ms, to_ms))
    return tip_series(windows, choose_bucket_width(F.lit(from_ms), F.lit(to_ms)))
